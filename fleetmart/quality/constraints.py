"""Data model constraints that dataset certification doesn't cover."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project, union_all
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordered import order_within_groups
from fleetmart.quality.findings import as_findings
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.period import Period
from fleetmart.sources.schema import SOURCES


def _find_orders_without_delivery(raw: TableReader) -> DataFrame:
    accepted_orders = (
        raw("freight_orders")
        .filter("order_status IN ('assigned', 'completed')")
        .select("order_id")
    )
    return lookup_join(
        accepted_orders,
        raw("deliveries").select("order_id").distinct(),
        "order_id",
        "left_anti",
    )


def _find_overlapping_visits(maintenance: DataFrame) -> DataFrame:
    """Return visits that start before an earlier visit of the same vehicle ends. Ties are ordered by ascending id.

    Each visit expands into two events: a probe that reads the running maximum end time, then an update that adds
    its own end time. A visit with a null id has no order relative to visits with the same start time, so its probe
    sorts before all of them and its update after all of them.
    """
    valid_visits = maintenance.dropna(subset=["vehicle_id", "started_at"])
    keys = ["vehicle_id", "started_at", "maintenance_id"]
    visits = aggregate(
        valid_visits, keys, completed_at="max(completed_at)", occurrences="count(*)"
    )
    events = add_columns(visits, takes="explode(array(false, true))")
    events = add_columns(events, turn="IF(maintenance_id IS NULL, IF(takes, 1, -1), 0)")
    timeline = order_within_groups(
        events, ["vehicle_id"], ["started_at", "turn", "maintenance_id", "takes"]
    )
    running_max_df = timeline.running(
        taken_until="max(IF(takes, completed_at, NULL))"
    ).rows
    return running_max_df.filter("NOT takes AND taken_until > started_at")


def find_constraint_violations(
    raw: TableReader, period: Period = Period()
) -> DataFrame:
    """Return constraint violations in the raw tables as `table_name`, `record_id`, `issue_type` and `occurrences`."""
    row_conditions = {
        ("customers", "reversed_contract"): "contract_end_date < contract_start_date",
        ("routes", "same_region"): "origin_region = destination_region",
        ("drivers", "hired_after_period"): f"hire_date >= {period.end_day}",
        ("maintenance", "incomplete_completion"): (
            "maintenance_status = 'completed' AND (completed_at IS NULL OR downtime_hours IS NULL)"
        ),
    }
    violations = {
        (name, issue): raw(name).filter(condition)
        for (name, issue), condition in row_conditions.items()
    }
    violations["freight_orders", "missing_delivery"] = _find_orders_without_delivery(
        raw
    )
    violations["maintenance", "overlapping_visit"] = _find_overlapping_visits(
        raw("maintenance")
    )
    findings = (
        as_findings(df, SOURCES[name], issue_type=issue)
        for (name, issue), df in violations.items()
    )
    return union_all(
        project(df, "table_name", "record_id", "issue_type", "occurrences")
        for df in findings
    )
