"""Cast export records to their schemas and accept or reject each export as a whole."""

from pyspark.sql import DataFrame

from fleetmart.exports.checks import find_unparsable_cells
from fleetmart.exports.lines import DECLARED_COLUMNS, FILE_KEYS, summarize_files
from fleetmart.exports.manifests import read_manifests
from fleetmart.functions.cells import cast_cell, is_missing
from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    first_matching_label,
    project,
    union_all,
)
from fleetmart.functions.text import quote
from fleetmart.sources.schema import SOURCES, Table

LOADED = "loaded"
# Rejection reasons in order of precedence. Only the first match is recorded.
REJECTION_RULES = {
    "missing_file": f"coalesce(files_found, 0) < {len(SOURCES)}",
    "bad_metadata": "NOT has_row_counts",
    "bad_header": "has_bad_header",
    "bad_record": "has_bad_record",
    "duplicate_id": "has_duplicate_id",
    "count_mismatch": "size(mismatched_tables) > 0",
}


def parse_records(split_lines: DataFrame, table: Table) -> DataFrame:
    """Cast one table's records to its schema by column position and return them with `export_id` and `is_bad`.

    A record is bad if it has the wrong field count, a value overflows its type, or a required value is missing.
    The values are only meaningful if the export's headers match the schema and all of its cells can be parsed.
    """
    cell_exprs = {
        field: f"get(cells, {position})" for position, field in enumerate(table.fields)
    }
    typed_records = add_columns(
        split_lines.filter(f"table_name = {quote(table.name)} AND is_record"),
        **{field.name: cast_cell(field, cell) for field, cell in cell_exprs.items()},
    )
    invalid_value_conditions = (
        f"{field.name} IS NULL"
        + (f" AND NOT {is_missing(cell)}" if field.optional else "")
        for field, cell in cell_exprs.items()
    )
    return project(
        typed_records,
        "export_id",
        *table.columns,
        is_bad=" OR ".join(["is_ragged", *invalid_value_conditions]),
    )


def outcomes(exports: DataFrame, split_lines: DataFrame) -> DataFrame:
    """Return one row per export, with `outcome` set to `loaded` or the rejection reason."""
    files = summarize_files(split_lines)
    header_checks = aggregate(
        files,
        ["export_id"],
        files_found="count(*)",
        has_bad_header=f"any(header <> {DECLARED_COLUMNS})",
    )
    records = union_all(
        project(
            parse_records(split_lines, table),
            "export_id",
            "is_bad",
            table_name=quote(name),
            record_id=table.id,
        )
        for name, table in SOURCES.items()
    )
    flags_by_id = aggregate(
        records,
        [*FILE_KEYS, "record_id"],
        is_bad="any(is_bad)",
        is_repeated="count(*) > 1",
    )
    error_flags = union_all(
        [
            flags_by_id,
            project(find_unparsable_cells(split_lines), "export_id", is_bad="true"),
        ]
    )
    record_checks = aggregate(
        error_flags,
        ["export_id"],
        has_bad_record="any(is_bad)",
        has_duplicate_id="any(is_repeated)",
    )
    return project(
        read_manifests(exports, files)
        .join(header_checks, "export_id", "left")
        .join(record_checks, "export_id", "left"),
        "export_id",
        outcome=first_matching_label(REJECTION_RULES, otherwise=LOADED),
    )
