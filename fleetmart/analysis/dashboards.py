"""Reporting tables for the five management dashboards.

Unlike the marts, dashboards exclude trips with an unknown arrival time from the on-time rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetmart.functions.frames import aggregate, explode_variants, project, union_all
from fleetmart.functions.numbers import safe_divide
from fleetmart.marts.measures import (
    LOSSES,
    MEASURES,
    MONEY_TOTALS,
    conditional_rate,
    summarize,
)
from fleetmart.marts.tables import VEHICLE_MONTH_INPUTS, build_vehicle_reliability
from fleetmart.operators.ranking import with_row_number
from fleetmart.sources.scratch import materialize

_OVER_CAPACITY = "capacity_utilization > 1"
_KPI_COLUMNS = ("sample_size", "primary_kpi", "guardrail")
# Sample size, primary KPI and guardrail expressions for each initiative measured on trips.
_TRIP_INITIATIVE_KPIS = {
    "R1_express": (
        "count_if(priority = 'express')",
        conditional_rate("is_on_time", among="priority = 'express'"),
        conditional_rate("is_on_time", among="priority = 'standard'"),
    ),
    "R2_breakdown": (
        MEASURES["breakdown_deliveries"],
        conditional_rate("is_loss_making", among="has_breakdown"),
        conditional_rate("is_loss_making", among="NOT has_breakdown"),
    ),
    "R3_clients": (
        "coalesce(max(clients), 0)",
        MEASURES["group_margin_pct"],
        MEASURES["loss_making_delivery_rate"],
    ),
    "R4_loading": (
        MEASURES["loading_delay_deliveries"],
        "avg(loading_delay_minutes)",
        MEASURES["punctuality"],
    ),
    "R6_overload": (
        f"count_if({_OVER_CAPACITY})",
        f"avg(capacity_utilization) FILTER (WHERE {_OVER_CAPACITY})",
        "max(capacity_utilization)",
    ),
}
_INITIATIVE_INPUTS = (
    *VEHICLE_MONTH_INPUTS,
    *(
        "customer_id",
        "priority",
        "is_on_time",
        "loading_delay_minutes",
        "has_loading_delay",
    ),
    *("financial_data_complete", "net_revenue", "delivery_profit", "is_loss_making"),
)


def build_executive_dashboard(trips: DataFrame) -> DataFrame:
    """Compute the top-level KPIs.

    Revenue includes trips with incomplete financial data, so the margin is lower than in the marts.
    """
    return summarize(
        trips,
        [],
        "deliveries_count",
        "delivered_count",
        "failed_count",
        on_time_delivery_rate="punctuality",
        total_net_revenue="known_net_revenue",
        total_delivery_profit="total_delivery_profit",
        group_margin_pct=safe_divide("sum(delivery_profit)", "sum(net_revenue)"),
        loss_making_rate="loss_making_delivery_rate",
        failed_rate="failed_rate",
    )


def build_reliability_dashboard(trips: DataFrame) -> DataFrame:
    """Aggregate on-time performance and trip counts per incident type by route and priority."""
    return summarize(
        trips,
        ["route_id", "priority"],
        "deliveries_count",
        "delivered_count",
        on_time_delivery_rate="punctuality",
        median_late_minutes="median_delay_minutes",
        p90_late_minutes="p90_delay_minutes",
        loading_delay_count="loading_delay_deliveries",
        traffic_count="count_if(has_traffic)",
        weather_count="count_if(has_weather)",
        breakdown_count="breakdown_deliveries",
    )


def profitability(trips: DataFrame) -> DataFrame:
    """Aggregate profit and losses by customer and route for trips with complete financial data."""
    complete_financials = trips.filter("financial_data_complete")
    return summarize(
        complete_financials,
        ["customer_id", "route_id"],
        "deliveries_count",
        *MONEY_TOTALS,
        *LOSSES,
    )


def build_fleet_dashboard(vehicle_months: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return monthly metrics for known vehicles, ranked by descending breakdown count."""
    monthly_metrics = vehicle_months.join(vehicles, "vehicle_id").selectExpr(
        "vehicle_id",
        "vehicle_type",
        "calendar_month",
        "deliveries_count",
        "actual_distance_km",
        "trip_hours",
        "breakdown_count",
        "breakdowns_per_10k_km",
        "breakdowns_per_1000_trip_hours",
        "downtime_hours",
        "maintenance_events",
        "maintenance_cost",
        "late_delivery_rate",
    )
    return with_row_number(
        monthly_metrics,
        [],
        [desc("breakdown_count"), "vehicle_id", "calendar_month"],
        "list_position",
    )


def compute_initiative_kpis(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Compute the primary KPI and guardrail metric for each of the six management initiatives.

    Five initiatives share a single aggregation. Customers are counted separately because a distinct count
    would force that aggregation to keep all its partial aggregates per customer.
    """
    trips = materialize(trips.selectExpr(*_INITIATIVE_INPUTS))
    customer_count = aggregate(
        trips.filter("financial_data_complete"),
        [],
        clients="count(DISTINCT customer_id)",
    )
    kpi_aggs = {
        f"{initiative}_{metric}": expr
        for initiative, exprs in _TRIP_INITIATIVE_KPIS.items()
        for metric, expr in zip(_KPI_COLUMNS, exprs, strict=True)
    }
    rows = [
        (f"'{name}'", *(f"{name}_{metric}" for metric in _KPI_COLUMNS))
        for name in _TRIP_INITIATIVE_KPIS
    ]
    trip_kpis = aggregate(
        trips.withColumn("clients", customer_count.scalar()), [], **kpi_aggs
    )
    maintenance_kpis = aggregate(
        build_vehicle_reliability(trips, maintenance),
        [],
        recommendation_id="'R5_maintenance'",
        sample_size="coalesce(sum(maintenance_events), 0)",
        primary_kpi="avg(breakdowns_per_10k_km)",
        guardrail="avg(late_delivery_rate)",
    )
    return union_all(
        [
            project(
                trip_kpis, explode_variants(["recommendation_id", *_KPI_COLUMNS], rows)
            ),
            maintenance_kpis,
        ]
    )
