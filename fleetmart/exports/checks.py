"""Data quality checks for an export's files, cells and manifest, and the quality gate for loading it."""

from pyspark.sql import DataFrame

from fleetmart.exports.lines import DECLARED_COLUMNS, FILE_KEYS
from fleetmart.exports.manifests import read_manifests
from fleetmart.functions.cells import has_valid_format, is_missing
from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    project,
    union_all,
)
from fleetmart.functions.text import quote, quote_all
from fleetmart.operators.ranking import count_with_samples
from fleetmart.quality.findings import (
    CRITICAL,
    ERROR,
    MAX_SAMPLES,
    SEVERITIES,
    WARNING,
    verdict,
)
from fleetmart.sources.schema import SOURCES

# A column name has the same type in every table that uses it. Strings always parse, so they are excluded.
_KIND_BY_COLUMN = {
    field.name: field.kind
    for table in SOURCES.values()
    for field in table.fields
    if field.kind != "string"
}


def check_structure(exports: DataFrame, files: DataFrame) -> DataFrame:
    """Report missing or empty files, missing or unknown columns, and ragged records."""

    def file_level_issue(condition: str) -> str:
        return f"if({condition}, array(''), array())"

    issues = [
        ("missing_table", CRITICAL, "1L", file_level_issue("header IS NULL")),
        ("empty_table", CRITICAL, "0L", file_level_issue("records = 0")),
        (
            "missing_column",
            CRITICAL,
            "records",
            f"array_except({DECLARED_COLUMNS}, header)",
        ),
        (
            "unknown_columns",
            WARNING,
            "records",
            file_level_issue(
                f"array_size(array_except(header, {DECLARED_COLUMNS})) > 0"
            ),
        ),
        (
            "ragged_records",
            ERROR,
            "ragged_records",
            file_level_issue("ragged_records > 0"),
        ),
    ]
    expected_files = project(
        exports, "export_id", table_name=f"explode(array({quote_all(SOURCES)}))"
    )
    variants = [
        (quote(issue_type), quote(severity), row_count, columns)
        for issue_type, severity, row_count, columns in issues
    ]
    return (
        expected_files.join(files, FILE_KEYS, "left")
        .selectExpr(
            *FILE_KEYS,
            explode_variants(
                ["issue_type", "severity", "affected_rows", "column_names"], variants
            ),
        )
        .selectExpr(
            *FILE_KEYS,
            "issue_type",
            "explode(column_names) AS column_name",
            "severity",
            "affected_rows",
        )
    )


def find_unparsable_cells(parsed_lines: DataFrame) -> DataFrame:
    """Return each `cell` whose format is invalid for its column's declared type. Ragged records are skipped.

    Columns are matched by exact header name, regardless of position. For duplicate names, the first is used.
    """
    kind_entries = ", ".join(
        f"{quote(column)}, {quote(kind)}" for column, kind in _KIND_BY_COLUMN.items()
    )
    format_cases = (
        f"WHEN {quote(kind)} THEN {has_valid_format(kind, 'cell')}"
        for kind in sorted(set(_KIND_BY_COLUMN.values()))
    )
    slow_path_records = parsed_lines.filter(
        "is_record AND NOT is_usual AND NOT is_ragged"
    )
    cells = add_columns(
        add_columns(slow_path_records, column_name=f"explode({DECLARED_COLUMNS})"),
        kind=f"try_element_at(map({kind_entries}), column_name)",
        cell="get(cells, int(array_position(header, column_name)) - 1)",
    )
    unparsable = cells.filter(
        f"NOT CASE kind {' '.join(format_cases)} ELSE true END AND NOT {is_missing('cell')}"
    )
    return unparsable.select(*FILE_KEYS, "line_no", "column_name", "cell")


def parse_findings(
    parsed_lines: DataFrame, max_samples: int = MAX_SAMPLES
) -> DataFrame:
    """Count unparsable cells per file and column, keeping the first `max_samples` values as examples."""
    keys = [*FILE_KEYS, "column_name"]
    cells = add_columns(
        find_unparsable_cells(parsed_lines),
        example="struct(line_no, cell)",
        occurrences="1L",
    )
    error_counts = count_with_samples(cells, keys, "example", max_samples, "examples")
    return project(error_counts, *keys, "affected_rows", sample_values="examples.cell")


def check_manifests(exports: DataFrame, files: DataFrame) -> DataFrame:
    """Report manifests that are missing, unreadable or invalid, or that declare the wrong row counts or currency."""
    issue_conditions = {
        "missing_metadata": "NOT is_present",
        "unreadable_metadata": "is_present AND NOT is_readable",
        "invalid_metadata": "is_readable AND NOT has_row_counts",
        "unknown_category": "is_readable AND NOT has_currency",
    }
    variants = [
        (quote(issue_type), condition, "array()")
        for issue_type, condition in issue_conditions.items()
    ]
    has_count_mismatch = "has_row_counts AND size(mismatched_tables) > 0"
    variants.append(
        ("'metadata_row_count_mismatch'", has_count_mismatch, "mismatched_tables")
    )
    issues = explode_variants(["issue_type", "applies", "tables"], variants)
    return project(
        read_manifests(exports, files)
        .selectExpr("export_id", issues)
        .filter("applies"),
        "export_id",
        "issue_type",
        affected_rows="bigint(greatest(size(tables), 1))",
        mismatched_tables="tables",
    )


def run_export_checks(
    exports: DataFrame, parsed_lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Run the structure, parsing and manifest checks and union their findings."""
    cell_findings = add_columns(
        parse_findings(parsed_lines),
        issue_type="'unparsable_value'",
        severity=quote(ERROR),
    )
    manifest_findings = add_columns(
        check_manifests(exports, files), severity=quote(ERROR)
    )
    return union_all(
        [
            check_structure(exports, files),
            cell_findings,
            manifest_findings.withColumnRenamed("mismatched_tables", "sample_values"),
        ]
    )


def evaluate_quality_gate(
    exports: DataFrame, files: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return one row per export with its file and record counts, finding counts by severity, and status."""
    size_aggs = {"files_found": "count(*)", "records": "sum(records)"}
    severity_aggs = {
        f"{severity}_count": f"count_if(severity = {quote(severity)})"
        for severity in SEVERITIES
    }
    summary = (
        exports.select("export_id")
        .join(aggregate(files, ["export_id"], **size_aggs), "export_id", "left")
        .join(aggregate(findings, ["export_id"], **severity_aggs), "export_id", "left")
    )
    return add_columns(
        summary.fillna(0, [*size_aggs, *severity_aggs]), status=verdict(*severity_aggs)
    )
