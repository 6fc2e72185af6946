"""The common schema for data quality findings.

A finding identifies a rule (`FINDING_KEYS`), the offending row's `record_id`, and the number of identical findings
it represents (`occurrences`), so that heavily duplicated rows are never joined or shuffled individually. Checks add
their own detail columns. Listings, the quality report and the quarantine are all derived from these findings.
"""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import add_columns
from fleetmart.functions.text import quote
from fleetmart.operators.copies import explode_duplicates
from fleetmart.operators.ranking import count_with_samples
from fleetmart.sources.schema import Table

CRITICAL, ERROR, WARNING = SEVERITIES = ("critical", "error", "warning")
FINDING_KEYS = ("check_name", "table_name", "column_name", "issue_type", "severity")
MAX_SAMPLES = 5

# If the input has this column, findings keep it so they can be traced to rows with a null or duplicate id.
ROW_HASH = "row_hash"


def get_identity_columns(df: DataFrame) -> list[str]:
    return [ROW_HASH] if ROW_HASH in df.columns else []


def select_check_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the columns a check needs, plus the row hash if present."""
    return df.selectExpr(*columns, *get_identity_columns(df))


def as_findings(violations: DataFrame, table: Table, **labels: str) -> DataFrame:
    """Convert a table's violations to findings, adding `labels` as constant columns."""
    default_occurrences = (
        {} if "occurrences" in violations.columns else {"occurrences": "1L"}
    )
    constants = {
        name: quote(label)
        for name, label in {"table_name": table.name, **labels}.items()
    }
    return add_columns(
        violations, **constants, **default_occurrences, record_id=table.id
    )


def drop_finding_details(findings: DataFrame) -> DataFrame:
    """Drop check-specific columns so that findings from different checks can be unioned."""
    return select_check_columns(findings, *FINDING_KEYS, "record_id", "occurrences")


def explode_findings(findings: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with one row per occurrence."""
    return explode_duplicates(findings.selectExpr(*columns, "occurrences"))


def aggregate_findings(
    findings: DataFrame, *keys: str, max_samples: int = MAX_SAMPLES
) -> DataFrame:
    """Return `affected_rows` and the smallest record ids as `sample_ids` for each key."""
    return count_with_samples(findings, keys, "record_id", max_samples, "sample_ids")


def verdict(critical_count: str, error_count: str, warning_count: str) -> str:
    """Build a SQL expression that derives the overall status from the finding count per severity."""
    return (
        f"CASE WHEN {critical_count} + {error_count} > 0 THEN 'failed' "
        f"WHEN {warning_count} > 0 THEN 'passed_with_warnings' ELSE 'passed' END"
    )
