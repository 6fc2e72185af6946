"""Parse text lines into headers and records. Headers are joined to lines, so no file is ever collected."""

from pyspark.sql import DataFrame

from fleetmart.functions.cells import count_cells, is_fast_path_record, split_cells
from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.functions.text import is_one_of, quote, quote_all
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.schema import SOURCES

FILE_KEYS = ["export_id", "table_name"]

_COLUMNS_BY_TABLE = ", ".join(
    f"{quote(name)}, array({quote_all(table.columns)})"
    for name, table in SOURCES.items()
)
DECLARED_COLUMNS = f"map({_COLUMNS_BY_TABLE})[table_name]"


def split_lines(exports: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each line of the known exports' source files into `cells` and attach its file's `header`.

    A file's lowest-numbered line is its header. Its other non-empty lines are records (`is_record`). A record is
    ragged (`is_ragged`) if its quoting is malformed or its cell count differs from the header's. Most records
    pass a single fast-path regex (`is_usual`) and can skip cell-level validation.
    """
    source_lines = project(
        lines.filter(is_one_of("file_name", (f"{name}.csv" for name in SOURCES))),
        "export_id",
        "line_no",
        "line_text",
        table_name="substring_index(file_name, '.', 1)",
    )
    first_lines = aggregate(
        source_lines,
        FILE_KEYS,
        header_no="min(line_no)",
        text="min_by(line_text, line_no)",
    )
    headers = project(
        first_lines.join(exports.select("export_id"), "export_id"),
        *FILE_KEYS,
        "header_no",
        header=split_cells("text"),
    )
    fast_path_cases = (
        f"WHEN {quote(name)} THEN {is_fast_path_record(table, 'line_text')}"
        for name, table in SOURCES.items()
    )
    return add_columns(
        lookup_join(source_lines, headers, FILE_KEYS),
        cells=split_cells("line_text"),
        is_record="line_no > header_no AND line_text <> ''",
        is_ragged=f"is_record AND (size(header) = 0 OR size(header) <> {count_cells('line_text')})",
        is_usual=f"header = {DECLARED_COLUMNS} AND CASE table_name {' '.join(fast_path_cases)} END",
    ).drop("header_no")


def summarize_files(parsed_lines: DataFrame) -> DataFrame:
    """Return the `header` and the `records` and `ragged_records` counts for each file with at least one line."""
    return aggregate(
        parsed_lines,
        [*FILE_KEYS, "header"],
        records="count_if(is_record)",
        ragged_records="count_if(is_ragged)",
    )
