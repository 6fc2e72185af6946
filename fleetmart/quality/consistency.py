"""Cross-table consistency checks between deliveries and their orders, vehicles and incidents.

Raw IDs may be duplicated, in which case a row is checked against every matching record. The lookup side is first
deduplicated on the relevant columns, so duplicates multiply an occurrence count instead of causing join fan-out.
"""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.functions.numbers import (
    OVERLOAD_TOLERANCE,
    quotient_exceeds,
    safe_divide,
)
from fleetmart.functions.text import quote
from fleetmart.functions.times import BUSY_UNTIL
from fleetmart.operators.copies import deduplicate_with_counts
from fleetmart.operators.joins import lookup_join
from fleetmart.quality.findings import (
    CRITICAL,
    ERROR,
    WARNING,
    as_findings,
    select_check_columns,
)
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import DELIVERIES, FREIGHT_ORDERS, ROUTE_EVENTS

# Valid (order_status, delivery_status) combinations.
ALLOWED_STATUS_PAIRS = (
    ("assigned", "planned"),
    ("assigned", "in_transit"),
    ("completed", "delivered"),
    ("completed", "failed"),
    ("cancelled", "cancelled"),
)


def contradicting_statuses(raw: TableReader) -> DataFrame:
    """Find deliveries whose status conflicts with the order status. Null statuses and missing orders also fail."""
    deliveries = select_check_columns(
        raw("deliveries"), "delivery_id", "order_id", "delivery_status"
    )
    orders = deduplicate_with_counts(
        raw("freight_orders").select("order_id", "order_status")
    )
    is_valid_pair = " OR ".join(
        f"order_status <=> '{order_status}' AND delivery_status <=> '{delivery_status}'"
        for order_status, delivery_status in ALLOWED_STATUS_PAIRS
    )
    return as_findings(
        lookup_join(deliveries, orders, "order_id", "left")
        .filter(f"NOT ({is_valid_pair})")
        .fillna(1, ["occurrences"]),
        DELIVERIES,
        check_name="dq_delivery_status",
        column_name="delivery_status",
        issue_type="invalid_status_pair",
        severity=CRITICAL,
    )


def unexplained_failures(raw: TableReader) -> DataFrame:
    """Find failed deliveries with no incident that could explain the failure."""
    failed_deliveries = select_check_columns(
        raw("deliveries").filter("delivery_status = 'failed'"),
        "delivery_id",
        "delivery_status",
    )
    event_delivery_ids = (
        raw("route_events")
        .filter("event_type IS NOT NULL")
        .select("delivery_id")
        .distinct()
    )
    return as_findings(
        lookup_join(failed_deliveries, event_delivery_ids, "delivery_id", "left_anti"),
        DELIVERIES,
        check_name="dq_delivery_status",
        column_name="delivery_status",
        issue_type="missing_failed_reason",
        severity=ERROR,
    )


def events_outside_delivery(raw: TableReader) -> DataFrame:
    """Find incidents that start before their delivery's planned departure or end after its arrival.

    Each delivery's earliest incident start and latest incident end identify the violated delivery intervals, and
    only those are joined back to the individual incidents.
    """
    timestamped_events = raw("route_events").filter("event_at IS NOT NULL")
    events = select_check_columns(
        timestamped_events, "event_id", "delivery_id", "event_at", "event_end_at"
    )
    event_bounds = aggregate(
        events,
        ["delivery_id"],
        first_at="min(event_at)",
        last_end_at="max(event_end_at)",
    )
    delivery_intervals = project(
        raw("deliveries"),
        "delivery_id",
        allowed_from="planned_departure_at",
        allowed_until=BUSY_UNTIL,
    )
    intervals_with_bounds = lookup_join(
        deduplicate_with_counts(delivery_intervals.dropna()),
        event_bounds,
        "delivery_id",
    )
    candidates = lookup_join(
        events,
        intervals_with_bounds.filter(
            "first_at < allowed_from OR last_end_at > allowed_until"
        ),
        "delivery_id",
    )
    return as_findings(
        candidates.filter("event_at < allowed_from OR event_end_at > allowed_until"),
        ROUTE_EVENTS,
        check_name="dq_event_interval",
        column_name="event_at",
        issue_type="event_outside_delivery",
        severity=ERROR,
    )


def overloads(raw: TableReader) -> DataFrame:
    """Find orders whose cargo weight exceeds vehicle capacity: a warning within the tolerance, an error beyond it."""
    deliveries = raw("deliveries").select("delivery_id", "order_id", "vehicle_id")
    weights = deduplicate_with_counts(
        select_check_columns(raw("freight_orders"), "order_id", "cargo_weight_kg"),
        "order_rows",
    )
    capacities = deduplicate_with_counts(
        raw("vehicles").select("vehicle_id", "capacity_kg"), "vehicle_rows"
    )
    vehicle_loads = add_columns(
        lookup_join(
            lookup_join(deliveries, weights, "order_id"), capacities, "vehicle_id"
        ),
        occurrences="order_rows * vehicle_rows",
        capacity_utilization=safe_divide("cargo_weight_kg", "capacity_kg"),
        impossible=(
            f"{quotient_exceeds('cargo_weight_kg', 'capacity_kg', OVERLOAD_TOLERANCE)} "
            "OR capacity_kg = 0 AND cargo_weight_kg > 0"
        ),
        issue_type="if(impossible, 'artificial_overload', 'operational_overload')",
        severity=f"if(impossible, {quote(ERROR)}, {quote(WARNING)})",
    )
    overloaded_df = vehicle_loads.filter(
        f"impossible OR {quotient_exceeds('cargo_weight_kg', 'capacity_kg', '1')}"
    )
    return as_findings(
        overloaded_df,
        FREIGHT_ORDERS,
        check_name="dq_overload",
        column_name="cargo_weight_kg",
    )


def unrepaired_breakdowns(raw: TableReader) -> DataFrame:
    """Find breakdowns with no subsequent repair of the same vehicle. Only each vehicle's latest repair matters."""
    breakdowns = select_check_columns(
        raw("route_events").filter("event_type = 'breakdown'"),
        "event_id",
        "delivery_id",
        "event_at",
    )
    delivery_vehicles = deduplicate_with_counts(
        raw("deliveries").select("delivery_id", "vehicle_id")
    )
    repairs = raw("maintenance").filter("maintenance_type = 'repair'")
    last_repairs = aggregate(repairs, ["vehicle_id"], last_repair_at="max(started_at)")
    with_last_repair = lookup_join(
        lookup_join(breakdowns, delivery_vehicles, "delivery_id", "left"),
        last_repairs,
        "vehicle_id",
        "left",
    )
    return as_findings(
        with_last_repair.filter("(last_repair_at >= event_at) IS NOT TRUE").fillna(
            1, ["occurrences"]
        ),
        ROUTE_EVENTS,
        check_name="dq_breakdown_repair",
        column_name="event_type",
        issue_type="breakdown_without_repair",
        severity=WARNING,
    )
