"""Row-level data quality rules. All rules for a table are evaluated in a single scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fleetmart.functions.frames import add_columns, choose_by_index, project, union_all
from fleetmart.functions.text import is_blank, is_one_of, quote
from fleetmart.quality.findings import CRITICAL, ERROR, WARNING, get_identity_columns
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import DELIVERIES, SOURCES, VEHICLES, Table

EARLIEST_MANUFACTURE_YEAR = 1980
# A parameter rather than the current date, so that validation results are reproducible.
AS_OF_YEAR = 2025

# Ordering constraints between each table's timestamp columns.
TIME_ORDER = {
    "freight_orders": [
        ("created_at", "<=", "requested_pickup_at"),
        ("requested_pickup_at", "<", "promised_delivery_at"),
    ],
    "deliveries": [("actual_departure_at", "<=", "actual_delivery_at")],
    "route_events": [("event_at", "<=", "event_end_at")],
    "maintenance": [("started_at", "<=", "completed_at")],
}


@dataclass(frozen=True)
class RowRule:
    """A validation rule that fails when the SQL predicate `broken_if` is true; a null result passes.

    `details` maps extra columns of the finding to SQL expressions.
    """

    check_name: str
    column_name: str
    issue_type: str
    severity: str
    broken_if: str
    details: Mapping[str, str] = field(default_factory=dict)


def build_primary_key_rules(table: Table) -> list[RowRule]:
    return [
        RowRule(
            "dq_primary_key",
            table.id,
            "missing_primary_key",
            CRITICAL,
            f"{table.id} IS NULL",
        ),
        RowRule(
            "dq_primary_key",
            table.id,
            "non_positive_primary_key",
            ERROR,
            f"{table.id} <= 0",
        ),
    ]


def required_rules(table: Table) -> list[RowRule]:
    def is_missing(column: str) -> str:
        return f"{column} IS NULL" + (
            f" OR {is_blank(column)}" if table.field(column).kind == "string" else ""
        )

    return [
        RowRule(
            "dq_required", column, "missing_required_value", ERROR, is_missing(column)
        )
        for column in table.required
    ]


def category_rules(table: Table) -> list[RowRule]:
    predicates = {
        spec.name: f"NOT {is_one_of(spec.name, spec.accepted)}"
        for spec in table.fields
        if spec.accepted
    }
    return [
        RowRule(
            "dq_category",
            column,
            "unknown_category",
            ERROR,
            predicate,
            {"unknown_value": column},
        )
        for column, predicate in predicates.items()
    ]


def range_rules(table: Table, as_of_year: int = AS_OF_YEAR) -> list[RowRule]:
    invalid_predicates = {
        spec.name: f"NOT {spec.name} {spec.floor}"
        for spec in table.fields
        if spec.floor
    }
    if table is VEHICLES:
        invalid_predicates["manufacture_year"] = (
            f"manufacture_year NOT BETWEEN {EARLIEST_MANUFACTURE_YEAR} AND {as_of_year}"
        )
    outlier_predicates = {
        spec.name: f"{spec.name} > {spec.ceiling}"
        for spec in table.fields
        if spec.ceiling
    }
    rules = []
    for column, predicate in invalid_predicates.items():
        rules.append(
            RowRule(
                "dq_numeric_ranges", column, "invalid_numeric_value", ERROR, predicate
            )
        )
    for column, predicate in outlier_predicates.items():
        issue_type = "cost_outlier" if "cost" in column else "suspicious_outlier"
        rules.append(
            RowRule("dq_numeric_ranges", column, issue_type, WARNING, predicate)
        )
    return rules


def chronology_rules(table: Table) -> list[RowRule]:
    return [
        RowRule(
            "dq_chronology",
            later_column,
            "chronology_violation",
            ERROR,
            f"NOT {earlier_column} {operator} {later_column}",
            {"first_at": earlier_column, "second_at": later_column},
        )
        for earlier_column, operator, later_column in TIME_ORDER.get(table.name, [])
    ]


def delivery_state_rules(table: Table) -> list[RowRule]:
    """Require all optional columns on delivered rows, and a null `actual_delivery_at` for any other status."""
    if table is not DELIVERIES:
        return []
    any_null = " OR ".join(f"{column} IS NULL" for column in table.optional)
    predicates = {
        "missing_status_required_value": f"delivery_status = 'delivered' AND ({any_null})",
        "status_completion_conflict": "delivery_status <> 'delivered' AND actual_delivery_at IS NOT NULL",
    }
    details = {"delivery_status": "delivery_status"}
    return [
        RowRule(
            "dq_delivery_status",
            "delivery_status",
            issue_type,
            ERROR,
            predicate,
            details,
        )
        for issue_type, predicate in predicates.items()
    ]


def all_row_rules(table: Table, as_of_year: int = AS_OF_YEAR) -> list[RowRule]:
    """Return all row-level rules for a table, with the most basic checks first."""
    return [
        *required_rules(table),
        *build_primary_key_rules(table),
        *category_rules(table),
        *range_rules(table, as_of_year),
        *delivery_state_rules(table),
        *chronology_rules(table),
    ]


def any_rule_violated(rules: Sequence[RowRule]) -> str:
    return " OR ".join(f"({rule.broken_if})" for rule in rules) or "false"


def apply_rules(df: DataFrame, table: Table, rules: Sequence[RowRule]) -> DataFrame:
    """Return one finding per row and violated rule. Valid rows are filtered out before findings are built."""
    rule_index_exprs = ", ".join(
        f"if({rule.broken_if}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    violations = add_columns(
        df.filter(any_rule_violated(rules)),
        rule_no=f"explode(array({rule_index_exprs}))",
    ).filter("rule_no IS NOT NULL")
    rule_attrs = ("check_name", "column_name", "issue_type", "severity")
    detail_columns = dict.fromkeys(name for rule in rules for name in rule.details)
    return project(
        violations,
        *get_identity_columns(df),
        table_name=quote(table.name),
        **{
            attr: choose_by_index(
                "rule_no", (quote(getattr(rule, attr)) for rule in rules)
            )
            for attr in rule_attrs
        },
        **{
            name: choose_by_index(
                "rule_no", (rule.details.get(name, "NULL") for rule in rules)
            )
            for name in detail_columns
        },
        offending_value=choose_by_index(
            "rule_no", (f"string({rule.column_name})" for rule in rules)
        ),
        record_id=table.id,
        occurrences="1L",
    )


def row_findings(
    raw: TableReader, rules_of: Callable[[Table], Sequence[RowRule]]
) -> DataFrame:
    """Apply the rules from `rules_of` to every source table that has any, and union the findings."""
    rules_by_table = {table: rules_of(table) for table in SOURCES.values()}
    return union_all(
        apply_rules(raw(table.name), table, rules)
        for table, rules in rules_by_table.items()
        if rules
    )
