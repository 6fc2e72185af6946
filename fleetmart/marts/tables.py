"""Builders for the five data marts and the company-wide baseline KPIs."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns
from fleetmart.functions.numbers import total
from fleetmart.functions.text import quote
from fleetmart.functions.times import business_month
from fleetmart.marts.measures import (
    INCIDENT_COUNTS,
    LOSSES,
    MONEY_TOTALS,
    SERVICE_LEVEL,
    STATUS_COUNTS,
    breakdown_rates,
    conditional_rate,
    summarize,
)
from fleetmart.sources.schema import CURRENCY_CODE, DIRECT_COSTS

MART_KEYS = {
    "delivery_performance_mart": ("delivery_id",),
    "delivery_financial_mart": ("delivery_id",),
    "route_daily_mart": ("route_id", "calendar_date"),
    "customer_monthly_mart": ("customer_id", "calendar_month"),
    "vehicle_reliability_mart": ("vehicle_id", "calendar_month"),
}
EXPRESS_SHARE = conditional_rate("priority = 'express'")
# Trip columns required by `build_vehicle_reliability`.
VEHICLE_MONTH_INPUTS = (
    *(
        "vehicle_id",
        "calendar_month",
        "is_delivered",
        "is_late",
        "distance_actual_km",
        "cycle_minutes",
    ),
    *("capacity_utilization", "breakdown_event_count", "has_breakdown"),
)


def build_delivery_performance(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select punctuality, incidents, distance deviation and capacity utilization per trip."""
    return trips.selectExpr(
        "delivery_id",
        "order_id",
        "customer_id",
        "route_id",
        "driver_id",
        "vehicle_id",
        "priority",
        "cargo_type",
        "delivery_status",
        "created_at",
        "requested_pickup_at",
        "promised_delivery_at",
        "planned_departure_at",
        "actual_departure_at",
        "actual_delivery_at",
        "departure_delay_minutes",
        "delivery_cycle_hours",
        "delay_minutes",
        "is_on_time",
        "event_count",
        "event_delay_minutes",
        "loading_delay_minutes",
        "unloading_delay_minutes",
        "traffic_delay_minutes",
        "weather_delay_minutes",
        "breakdown_event_count",
        "distance_planned_km",
        "distance_actual_km",
        "distance_deviation_pct",
        "cargo_weight_kg",
        "capacity_kg",
        "capacity_utilization",
        *extra_columns,
    )


def build_delivery_financial(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select revenue, cost, profit and margin per trip. Penalties reduce revenue and are not counted as costs."""
    return trips.selectExpr(
        "delivery_id",
        "order_id",
        "customer_id",
        "route_id",
        "priority",
        "delivery_status",
        f"{quote(CURRENCY_CODE)} AS currency_code",
        "quoted_revenue",
        "penalty_amount",
        "net_revenue",
        *DIRECT_COSTS,
        "event_extra_cost",
        "financial_data_complete",
        "total_delivery_cost",
        "delivery_profit",
        "margin_pct",
        "is_loss_making",
        *extra_columns,
    )


def build_route_daily(trips: DataFrame) -> DataFrame:
    """Aggregate service-level and financial metrics by route and business day of planned departure."""
    return summarize(
        trips,
        MART_KEYS["route_daily_mart"],
        *STATUS_COUNTS,
        "on_time_count",
        "late_count",
        *SERVICE_LEVEL,
        *MONEY_TOTALS,
        *LOSSES,
        *INCIDENT_COUNTS,
    )


def build_customer_monthly(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate order, service-level and financial metrics by customer and business month of requested pickup.

    Orders and trips are aggregated before the join, so an order counts once whether it has several trips or none.
    """
    keys = list(MART_KEYS["customer_monthly_mart"])
    pickup_month = business_month("requested_pickup_at")
    measures = (
        *STATUS_COUNTS,
        "on_time_delivery_rate",
        "median_delay_minutes",
        *MONEY_TOTALS,
        *LOSSES,
    )
    incident_counts = {
        "breakdown_delivery_count": "breakdown_deliveries",
        "loading_delay_delivery_count": "loading_delay_deliveries",
    }
    order_metrics = aggregate(
        add_columns(orders, calendar_month=pickup_month),
        keys,
        orders_count="count(*)",
        express_order_share=EXPRESS_SHARE,
    )
    trip_metrics = summarize(
        add_columns(trips.drop("calendar_month"), calendar_month=pickup_month),
        keys,
        *measures,
        **incident_counts,
    )
    return (
        order_metrics.join(trip_metrics, keys, "left")
        .fillna(0, [*STATUS_COUNTS, "loss_making_deliveries", *incident_counts])
        .selectExpr(
            *keys, "orders_count", *measures, "express_order_share", *incident_counts
        )
    )


def build_vehicle_reliability(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Aggregate usage, breakdown and maintenance metrics for each vehicle and business month with any activity."""
    keys = list(MART_KEYS["vehicle_reliability_mart"])
    trip_counts = ("deliveries_count", "delivered_count")
    breakdown_counts = ("breakdown_count", "breakdown_deliveries")
    usage_measures = (
        *trip_counts,
        "actual_distance_km",
        "trip_hours",
        *breakdown_counts,
    )
    rate_measures = ("average_capacity_utilization", "late_delivery_rate")
    maintenance_counts = {
        "maintenance_events": "count(*)",
        "scheduled_maintenance_events": "count_if(maintenance_type = 'scheduled')",
        "repair_events": "count_if(maintenance_type = 'repair')",
    }
    maintenance_totals = {
        "maintenance_cost": total("cost_amount"),
        "downtime_hours": total("downtime_hours"),
    }

    maintenance_metrics = aggregate(
        add_columns(maintenance, calendar_month=business_month("started_at")),
        keys,
        **maintenance_counts,
        **maintenance_totals,
    )
    vehicle_months = (
        summarize(trips, keys, *usage_measures, *rate_measures)
        .join(maintenance_metrics, keys, "full")
        .fillna(0, [*trip_counts, *breakdown_counts, *maintenance_counts])
        .selectExpr(
            *keys,
            *usage_measures,
            *maintenance_counts,
            *maintenance_totals,
            *rate_measures,
        )
    )
    return add_columns(
        vehicle_months,
        **breakdown_rates("breakdown_count", "actual_distance_km", "trip_hours"),
    )


def build_baseline_kpis(orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Return a single row with the 17 baseline KPIs."""
    kpis = summarize(
        trips,
        [],
        *STATUS_COUNTS,
        *SERVICE_LEVEL,
        "operational_overload_count",
        *MONEY_TOTALS,
        "loss_making_delivery_rate",
        "loss_amount",
        "data_completeness_rate",
        "breakdown_count",
    )
    return kpis.select(orders.groupBy().count().scalar().alias("orders_count"), "*")
