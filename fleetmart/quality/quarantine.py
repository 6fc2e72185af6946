"""Separate valid source rows from invalid and orphaned rows."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    first_matching_label,
    project,
    union_all,
)
from fleetmart.functions.text import fingerprint, quote
from fleetmart.operators.joins import lookup_join
from fleetmart.quality import consistency, keys, timelines
from fleetmart.quality.findings import ROW_HASH, WARNING, drop_finding_details
from fleetmart.quality.row_rules import AS_OF_YEAR, all_row_rules
from fleetmart.session import map_concurrently
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import SOURCES, Table
from fleetmart.sources.scratch import materialize

FAULTY, ORPHANED, KEPT = DISPOSITIONS = ("faulty", "orphaned", "kept")

# Cross-row checks whose errors quarantine the offending row. Foreign keys are checked later, against valid parent rows.
_QUARANTINE_CHECKS = (
    keys.duplicate_business_keys,
    timelines.falling_odometers,
    timelines.workshop_overlaps,
    keys.duplicate_ids,
    consistency.contradicting_statuses,
    consistency.unexplained_failures,
    consistency.events_outside_delivery,
    consistency.overloads,
)


def _with_row_hash(df: DataFrame, table: Table) -> DataFrame:
    return add_columns(df, **{ROW_HASH: fingerprint(table.columns)})


def find_cross_row_violations(raw: TableReader) -> DataFrame:
    """Run the cross-row checks on the raw tables and return the critical and error findings.

    Each finding identifies its row by id and hash. Findings without a hash apply to all rows with that id.
    """
    read_hashed = cache(lambda name: _with_row_hash(raw(name), SOURCES[name]))

    def run_check(check: Callable[[TableReader], DataFrame]) -> DataFrame:
        errors = drop_finding_details(check(read_hashed)).filter(
            f"severity <> {quote(WARNING)}"
        )
        return materialize(errors.drop("occurrences"))

    return union_all(
        map_concurrently(raw("deliveries").sparkSession, run_check, _QUARANTINE_CHECKS)
    )


def _matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for an array of the names whose condition is true. The array is only built for rows with a match."""
    any_match = (
        " OR ".join(f"({condition})" for condition in conditions.values()) or "false"
    )
    name_exprs = (
        ", ".join(
            f"if({condition}, {quote(name)}, '')"
            for name, condition in conditions.items()
        )
        or "''"
    )
    return f"if({any_match}, array_remove(array({name_exprs}), ''), array())"


def _with_violations(
    df: DataFrame, table: Table, violations: DataFrame, as_of_year: int
) -> DataFrame:
    """Add a `faults` column listing the row-level and cross-row rules each row violates, excluding warnings."""
    table_violations = violations.filter(f"table_name = {quote(table.name)}")
    # The hash includes the id, so replacing null ids with a placeholder can't cause false matches.
    violations_by_row = aggregate(
        add_columns(
            table_violations.filter(f"{ROW_HASH} IS NOT NULL"),
            joinable_id="coalesce(record_id, 0)",
        ),
        ["joinable_id", ROW_HASH],
        shared_faults="collect_set(issue_type || '.' || column_name)",
    )
    duplicate_ids = project(
        table_violations.filter(f"{ROW_HASH} IS NULL"),
        f"record_id AS {table.id}",
        id_repeats="true",
    )
    hashed_df = add_columns(
        _with_row_hash(df, table), joinable_id=f"coalesce({table.id}, 0)"
    )
    joined_df = lookup_join(
        lookup_join(hashed_df, violations_by_row, ["joinable_id", ROW_HASH], "left"),
        duplicate_ids,
        table.id,
        "left",
    )

    conditions = {f"duplicate_primary_key.{table.id}": "id_repeats"}
    for rule in all_row_rules(table, as_of_year):
        if rule.severity != WARNING:
            conditions[f"{rule.issue_type}.{rule.column_name}"] = rule.broken_if
    return project(
        joined_df,
        *table.columns,
        faults=f"concat({_matching_condition_names(conditions)}, coalesce(shared_faults, array()))",
    )


def _with_unmatched_foreign_keys(
    df: DataFrame, table: Table, valid_parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `lost_parents` column listing the foreign keys that match no valid parent row."""
    unmatched_conditions = {}
    for key in table.foreign_keys:
        parent_keys = valid_parents[key.parent].selectExpr(
            f"{SOURCES[key.parent].id} AS {key.name}", f"true AS has_{key.name}"
        )
        df = lookup_join(df, parent_keys, key.name, "left")
        unmatched_conditions[f"parent_not_kept.{key.name}"] = f"has_{key.name} IS NULL"
    return add_columns(df, lost_parents=_matching_condition_names(unmatched_conditions))


def classify_rows(
    df: DataFrame,
    table: Table,
    violations: DataFrame,
    valid_parents: Mapping[str, DataFrame],
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Add `broken_rules` and `disposition` to every raw row. `valid_parents` maps parent tables to their valid rows."""
    return project(
        _with_unmatched_foreign_keys(
            _with_violations(df, table, violations, as_of_year), table, valid_parents
        ),
        *table.columns,
        broken_rules="sort_array(concat(faults, lost_parents))",
        disposition=first_matching_label(
            {FAULTY: "size(faults) > 0", ORPHANED: "size(lost_parents) > 0"}, KEPT
        ),
    )
