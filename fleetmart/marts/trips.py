"""The trip fact table: one row per delivery, joined with its order, vehicle and incident totals.

Every mart, report and model derives from this table, so the business definitions are centralized here.
A *journey* is a trip without the columns that depend on incidents.
"""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.functions.numbers import (
    OVERLOAD_TOLERANCE,
    cast_amount,
    quotient_exceeds,
    safe_divide,
    total,
)
from fleetmart.functions.text import fingerprint
from fleetmart.functions.times import business_day, minutes_between
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.schema import DIRECT_COSTS, ROUTE_EVENTS


def _sum_delay_minutes(event_type: str) -> str:
    return f"sum(if(event_type = '{event_type}', delay_minutes, 0))"


EVENT_AGGREGATES = {
    "event_count": "count(*)",
    "event_delay_minutes": "sum(delay_minutes)",
    "loading_delay_minutes": _sum_delay_minutes("loading_delay"),
    "unloading_delay_minutes": _sum_delay_minutes("unloading_delay"),
    "traffic_delay_minutes": _sum_delay_minutes("traffic"),
    "weather_delay_minutes": _sum_delay_minutes("weather"),
    "breakdown_event_count": "count_if(event_type = 'breakdown')",
    "route_deviation_event_count": "count_if(event_type = 'route_deviation')",
    "event_extra_cost": total("extra_cost"),
}

STATUS_FLAGS = {
    f"is_{status}": f"delivery_status = '{status}'"
    for status in ("delivered", "failed", "cancelled")
}
# Derived from columns stored in the delivery marts, so they can be recomputed from the marts.
JOURNEY_DIMENSIONS = {
    "calendar_date": business_day("planned_departure_at"),
    "calendar_month": "trunc(calendar_date, 'MONTH')",
    **STATUS_FLAGS,
    "is_late": "CASE WHEN is_delivered THEN actual_delivery_at > promised_delivery_at END",
    "cycle_minutes": f"CASE WHEN is_delivered THEN {minutes_between('actual_departure_at', 'actual_delivery_at')} END",
    "operational_overload": (
        f"{quotient_exceeds('cargo_weight_kg', 'capacity_kg', '1')} "
        f"AND NOT {quotient_exceeds('cargo_weight_kg', 'capacity_kg', OVERLOAD_TOLERANCE)}"
    ),
}
INCIDENT_FLAGS = {
    "has_loading_delay": "loading_delay_minutes > 0",
    "has_traffic": "traffic_delay_minutes > 0",
    "has_weather": "weather_delay_minutes > 0",
    "has_breakdown": "breakdown_event_count > 0",
}

_SERVICE_METRICS = {
    "departure_delay_minutes": minutes_between(
        "planned_departure_at", "actual_departure_at"
    ),
    "delivery_cycle_hours": "cycle_minutes / 60",
    "delay_minutes": (
        f"CASE WHEN is_delivered THEN greatest(0, {minutes_between('promised_delivery_at', 'actual_delivery_at')}) END"
    ),
    "is_on_time": "NOT is_late",
    "distance_deviation_pct": safe_divide(
        "distance_actual_km - distance_planned_km", "distance_planned_km"
    ),
    "capacity_utilization": safe_divide("cargo_weight_kg", "capacity_kg"),
}

# Null amounts are never treated as zero: they make the trip's cost, profit and margin null.
_FINANCIAL_METRICS = {
    "net_revenue": cast_amount("quoted_revenue - penalty_amount"),
    "financial_data_complete": " AND ".join(
        f"{column} IS NOT NULL" for column in (*DIRECT_COSTS, "penalty_amount")
    ),
    "total_delivery_cost": cast_amount(
        f"CASE WHEN financial_data_complete THEN {' + '.join(DIRECT_COSTS)} + event_extra_cost END"
    ),
    "delivery_profit": cast_amount("net_revenue - total_delivery_cost"),
    "margin_pct": safe_divide("delivery_profit", "net_revenue"),
    "is_loss_making": "delivery_profit < 0",
}
# Derived from other trip columns, so intermediate tables do not need to store them.
TRIP_METRICS = _SERVICE_METRICS | _FINANCIAL_METRICS


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate incident counts, delay minutes and cost per delivery."""
    return aggregate(events, ["delivery_id"], **EVENT_AGGREGATES)


def aggregate_raw_event_costs(raw_events: DataFrame) -> DataFrame:
    """Aggregate incident cost per delivery from the raw feed. The total is null if any incident's cost is null.

    Exact duplicates are counted once; differing rows that share an event id are all counted.
    """
    fingerprinted_events = project(
        raw_events.filter("delivery_id IS NOT NULL"),
        "delivery_id",
        "event_id",
        "event_at",
        "extra_cost",
        version=fingerprint(ROUTE_EVENTS.columns),
    )
    costs = aggregate(
        fingerprinted_events.distinct(),
        ["delivery_id"],
        event_count="count(*)",
        unknown_cost_events="count_if(extra_cost IS NULL)",
        known_extra_cost=cast_amount("coalesce(sum(extra_cost), 0)"),
    )
    return add_columns(
        costs,
        event_extra_cost="CASE WHEN unknown_cost_events = 0 THEN known_extra_cost END",
    )


def with_incidents(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Add each delivery's incident totals and flags. Events are aggregated before the join to avoid fan-out."""
    joined = deliveries.join(aggregate_events(events), "delivery_id", "left")
    totals = project(
        joined,
        *deliveries.columns,
        **{name: f"coalesce({name}, 0)" for name in EVENT_AGGREGATES},
    )
    return add_columns(
        totals, **INCIDENT_FLAGS, has_route_deviation="route_deviation_event_count > 0"
    )


def with_financial_metrics(journeys: DataFrame) -> DataFrame:
    """Add revenue, cost and profit to journeys that already include incident totals."""
    return add_columns(journeys, **_FINANCIAL_METRICS)


def build_journeys(
    deliveries: DataFrame, orders: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Join cleaned deliveries to orders and vehicles, then derive punctuality and capacity metrics."""
    joined = lookup_join(
        lookup_join(deliveries, orders, "order_id"), vehicles, "vehicle_id"
    )
    missing_dimensions = {
        name: expr
        for name, expr in JOURNEY_DIMENSIONS.items()
        if name not in deliveries.columns
    }
    return add_columns(joined, **missing_dimensions, **_SERVICE_METRICS)


def build_trips(
    deliveries: DataFrame, orders: DataFrame, vehicles: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one row per trip. Incidents are joined first, while deliveries are still partitioned by `delivery_id`."""
    return with_financial_metrics(
        build_journeys(with_incidents(deliveries, events), orders, vehicles)
    )
