"""Breakdown recovery times and survival analysis of time to breakdown after service."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    project,
    union_all,
)
from fleetmart.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordered import order_within_groups
from fleetmart.sources.period import Period
from fleetmart.sources.scratch import materialize


def get_trip_breakdowns(journeys: DataFrame, events: DataFrame) -> DataFrame:
    """Return breakdown events with their trip's vehicle and route, regardless of trip status."""
    breakdowns = events.filter("event_type = 'breakdown'").select(
        "event_id", "delivery_id", "event_at"
    )
    enriched = lookup_join(
        breakdowns,
        journeys.select("delivery_id", "vehicle_id", "route_id"),
        "delivery_id",
    )
    return enriched.select(
        "event_id", "delivery_id", "vehicle_id", "route_id", "event_at"
    )


def compute_recovery_times(breakdowns: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Compute the hours from each breakdown to the start and completion of the vehicle's next repair.

    Matches the first repair starting at or after the breakdown, breaking ties by lowest id. Recovery time is null
    unless the repair is completed and `completed_at >= started_at`. Each vehicle's timeline is scanned in reverse
    to avoid a range join between breakdowns and repairs.
    """
    finished_at = "IF(maintenance_status = 'completed' AND completed_at >= started_at, completed_at, NULL)"
    repairs = project(
        maintenance.filter("maintenance_type = 'repair'"),
        "vehicle_id",
        event_at="started_at",
        offered=f"struct(started_at, maintenance_id, {finished_at} AS finished_at)",
    )
    sort_keys = [desc("event_at"), asc_nulls_first("event_id"), "offered"]
    timeline = order_within_groups(
        materialize(union_all([breakdowns, repairs])), ["vehicle_id"], sort_keys
    )
    matched = timeline.running(repair="min(offered)").rows.filter(
        "event_id IS NOT NULL"
    )
    matched = materialize(
        add_columns(matched.drop("offered"), repair_id="repair.maintenance_id")
    )
    breakdowns_per_repair = aggregate(
        matched, ["repair_id"], breakdowns_served="count(*)"
    )
    return project(
        lookup_join(matched, breakdowns_per_repair, "repair_id", "left"),
        *(*breakdowns.columns, "repair_id", "breakdowns_served"),
        wait_hours=f"{micros_between('event_at', 'repair.started_at')} / {MICROS_PER_HOUR}",
        recovery_hours=f"{micros_between('event_at', 'repair.finished_at')} / {MICROS_PER_HOUR}",
    )


def _build_survival_intervals(
    breakdowns: DataFrame, maintenance: DataFrame, period: Period
) -> DataFrame:
    """Build an at-risk interval for each completed service, measured in days since that service.

    An interval ends at the next service, the next breakdown or the end of the period, whichever comes first.
    """
    completed = maintenance.filter(
        "maintenance_status = 'completed' AND completed_at IS NOT NULL"
    )
    services = project(
        completed, "vehicle_id", moment="completed_at", is_breakdown="false"
    )
    observed = breakdowns.filter(
        f"event_at >= {period.starts_at} AND event_at < {period.ends_at}"
    )
    events = union_all(
        [
            services,
            project(observed, "vehicle_id", moment="event_at", is_breakdown="true"),
        ]
    )
    timeline = order_within_groups(
        materialize(events.distinct()), ["vehicle_id"], [desc("moment"), "is_breakdown"]
    ).running(
        next_moment="min(moment)", next_breakdown="min(IF(is_breakdown, moment, NULL))"
    )
    intervals = add_columns(
        timeline.rows.filter("NOT is_breakdown"),
        ends_at=f"least(next_moment, {period.ends_at})",
    )
    return project(
        intervals.filter(f"ends_at > greatest(moment, {period.starts_at})"),
        "vehicle_id",
        entry_day=f"int(greatest({micros_between('moment', period.starts_at)}, 0) DIV {MICROS_PER_DAY})",
        exit_day=f"int(({micros_between('moment', 'ends_at')} - 1) DIV {MICROS_PER_DAY} + 1)",
        broke_down="int(next_breakdown <=> ends_at)",
    )


def estimate_survival_after_service(
    breakdowns: DataFrame,
    maintenance: DataFrame,
    vehicles: DataFrame,
    period: Period = Period(),
) -> DataFrame:
    """Estimate Kaplan-Meier survival after service per vehicle type, with Greenwood standard errors.

    Intervals are right-censored at the next service or the period end, and left-truncated at the period start.
    Returns one row per vehicle type and day since service with at least one breakdown.
    """
    intervals = lookup_join(
        _build_survival_intervals(breakdowns, maintenance, period),
        vehicles,
        "vehicle_id",
    )
    at_risk_deltas = explode_variants(
        ["day_no", "change", "broke"],
        [("entry_day", "1", "0"), ("exit_day", "-1", "broke_down")],
    )
    keys = ["vehicle_type", "day_no"]
    daily_counts = aggregate(
        intervals.selectExpr("vehicle_type", at_risk_deltas),
        keys,
        change="sum(change)",
        breakdowns="sum(broke)",
    )
    # Each vehicle type has at most one row per day, so window partitions stay small regardless of interval count.
    window = "OVER (PARTITION BY vehicle_type ORDER BY day_no)"
    risk_table = project(
        daily_counts,
        *keys,
        at_risk=f"sum(change) {window} - change",
        breakdowns="breakdowns",
    )
    log_survival = f"sum(ln(1 - breakdowns / at_risk)) {window}"
    greenwood_sum = (
        f"sum(try_divide(breakdowns / at_risk, at_risk - breakdowns)) {window}"
    )
    curve = add_columns(
        risk_table.filter("breakdowns > 0"),
        survival=f"IF(min(at_risk - breakdowns) {window} = 0, 0, exp({log_survival}))",
        spread=greenwood_sum,
    )
    return add_columns(curve, std_error="nullif(survival, 0) * sqrt(spread)").drop(
        "spread"
    )
