"""Service and profit metrics by period, priority, route, customer and driver."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns, explode_variants, project
from fleetmart.functions.numbers import positive_or_null, safe_divide, total
from fleetmart.marts.measures import (
    INCIDENT_COUNTS,
    LOSSES,
    MONEY_TOTALS,
    SERVICE_LEVEL,
    STATUS_COUNTS,
    minute_quantiles,
    conditional_rate,
    summarize,
)
from fleetmart.marts.tables import EXPRESS_SHARE
from fleetmart.operators.joins import lookup_join

# Minimum trip count for reliable group metrics; a large sample has at least three times as many.
MIN_GROUP_SIZE = 30
LARGE_SAMPLE_FACTOR = 3
# A trip counts as a detour if it ran more than 10% over its planned distance.
DETOUR_FACTOR = "1.1"


def summarize_by_period(trips: DataFrame) -> DataFrame:
    """Return company-wide metrics per business day and per business month.

    Trips are aggregated once at daily grain and rolled up to months. Rates are computed after the rollup.
    """
    count_cols = (
        *STATUS_COUNTS,
        "on_time_count",
        "loss_making_deliveries",
        *INCIDENT_COUNTS,
    )
    amount_cols = (
        "total_net_revenue",
        "total_delivery_cost",
        "total_delivery_profit",
        "loss_amount",
    )
    grains = [("'day'", "calendar_date"), ("'month'", "trunc(calendar_date, 'MONTH')")]
    daily_totals = summarize(trips, ["calendar_date"], *count_cols, *amount_cols)
    period_totals = aggregate(
        daily_totals.selectExpr(
            "*", explode_variants(["grain", "period_start"], grains)
        ),
        ["grain", "period_start"],
        **{name: f"sum({name})" for name in count_cols},
        **{name: total(name) for name in amount_cols},
    )
    metrics = add_columns(
        period_totals,
        on_time_delivery_rate=safe_divide("on_time_count", "delivered_count"),
        failed_rate=safe_divide("failed_count", "deliveries_count"),
        group_margin_pct=safe_divide("total_delivery_profit", "total_net_revenue"),
    )
    rate_cols = ("on_time_delivery_rate", "failed_rate")
    return metrics.selectExpr(
        "grain",
        "period_start",
        *STATUS_COUNTS,
        *rate_cols,
        *MONEY_TOTALS,
        *LOSSES,
        *INCIDENT_COUNTS,
    )


def summarize_by_priority(trips: DataFrame) -> DataFrame:
    """Return on-time performance, incidents and profit per priority. Unrecognized values get their own rows."""
    return summarize(
        trips,
        ["priority"],
        "deliveries_count",
        "delivered_count",
        *SERVICE_LEVEL,
        *MONEY_TOTALS,
        "loss_making_delivery_rate",
        "breakdown_delivery_rate",
        "loading_delay_delivery_rate",
    )


def summarize_by_route(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one scorecard per known route with at least one trip."""
    metrics = summarize(
        trips,
        ["route_id"],
        "deliveries_count",
        "delivered_count",
        *SERVICE_LEVEL,
        *INCIDENT_COUNTS,
        "total_delivery_profit",
        "group_margin_pct",
        *LOSSES,
    )
    return routes.select(
        "route_id", "route_code", "origin_region", "destination_region"
    ).join(metrics, "route_id")


def summarize_by_region(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Return service and profit metrics for trips on known routes, separately by origin and by destination region."""
    keys = ["dimension", "region"]
    regions_expr = explode_variants(
        keys, [("'origin'", "origin_region"), ("'destination'", "destination_region")]
    )
    trips_with_region = lookup_join(
        trips, routes.selectExpr("route_id", regions_expr), "route_id"
    )
    measures = (
        *(
            "deliveries_count",
            "delivered_count",
            "complete_financial_count",
            "on_time_delivery_rate",
        ),
        *(
            "on_time_margin_of_error",
            "median_delay_minutes",
            "p90_delay_minutes",
            "failed_delivery_rate",
        ),
        *(
            "total_net_revenue",
            "total_delivery_profit",
            "group_margin_pct",
            "loss_amount",
        ),
    )
    distinct_counts = {
        "routes_count": "count(DISTINCT route_id)",
        "customers_count": "count(DISTINCT customer_id)",
    }
    return summarize(trips_with_region, keys, *measures, **distinct_counts).select(
        *keys, *distinct_counts, *measures
    )


def summarize_by_customer(
    trips: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return one scorecard per known customer with at least one trip. Order metrics include orders with no trip."""
    financial_cols = (
        "total_net_revenue",
        "total_delivery_profit",
        "group_margin_pct",
        *LOSSES,
    )
    outcome_cols = (*STATUS_COUNTS, "failed_rate", *financial_cols)
    order_metrics = aggregate(
        orders, ["customer_id"], orders_count="count(*)", express_share=EXPRESS_SHARE
    )
    trip_metrics = summarize(
        trips,
        ["customer_id"],
        *outcome_cols,
        "on_time_delivery_rate",
        loading_delay_count="loading_delay_deliveries",
        breakdown_count="breakdown_deliveries",
    )
    return project(
        customers.join(order_metrics, "customer_id").join(trip_metrics, "customer_id"),
        "customer_id",
        "customer_name",
        "customer_segment",
        "orders_count",
        *outcome_cols,
        "express_share",
        "loading_delay_count",
        "breakdown_count",
        "on_time_delivery_rate",
        volume_band=f"""
            CASE WHEN deliveries_count < {min_group_size} THEN 'small_sample'
                 WHEN deliveries_count < {LARGE_SAMPLE_FACTOR * min_group_size} THEN 'medium_sample'
                 ELSE 'large_sample' END""",
    )


def summarize_by_driver(
    trips: DataFrame, drivers: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return one scorecard per known driver, including those without trips, with the on-time margin of error."""
    metric_cols = (
        "on_time_margin_of_error",
        "p90_delay_minutes",
        "failed_delivery_rate",
        "group_margin_pct",
    )
    count_cols = ["deliveries_count", "delivered_count"]
    metrics = summarize(
        trips, ["driver_id"], *count_cols, "on_time_delivery_rate", *metric_cols
    )
    return project(
        drivers.join(metrics, "driver_id", "left").fillna(0, count_cols),
        "driver_id",
        "driver_code",
        *count_cols,
        "on_time_delivery_rate",
        *metric_cols,
        small_sample=f"deliveries_count < {min_group_size}",
    )


def summarize_profitability_by_segment(
    trips: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return loss rate and margin by each of four dimensions, for trips of known customers.

    Trips are pre-aggregated by all four dimensions, so only the aggregated rows are exploded per dimension.
    """
    segment_exprs = {
        "priority": "priority",
        "customer_segment": "customer_segment",
        "breakdown": "if(has_breakdown, 'with', 'without')",
        "operational_overload": "if(operational_overload, 'with', 'without')",
    }
    count_cols = (
        "deliveries_count",
        "complete_financial_count",
        "loss_making_deliveries",
    )
    subtotals = summarize(
        lookup_join(
            trips, customers.select("customer_id", "customer_segment"), "customer_id"
        ),
        ["priority", "customer_segment", "has_breakdown", "operational_overload"],
        *count_cols,
        "loss_amount",
        "total_delivery_profit",
        "total_net_revenue",
    )
    return aggregate(
        subtotals.selectExpr(
            "*",
            explode_variants(
                ["dimension", "segment"],
                [(f"'{name}'", expr) for name, expr in segment_exprs.items()],
            ),
        ),
        ["dimension", "segment"],
        **{name: f"sum({name})" for name in count_cols},
        loss_making_delivery_rate=safe_divide(
            "sum(loss_making_deliveries)", "sum(complete_financial_count)"
        ),
        loss_amount=total("loss_amount"),
        group_margin_pct=safe_divide(
            "sum(total_delivery_profit)", "sum(total_net_revenue)"
        ),
    )


def compute_unit_metrics(trips: DataFrame) -> DataFrame:
    """Return cost per kilometre, cycle time, and detour, failure and breakdown rates per route and vehicle type."""
    median_cycle, p90_cycle = minute_quantiles(positive_or_null("cycle_minutes"))
    return summarize(
        trips,
        ["route_id", "vehicle_type"],
        "deliveries_count",
        "cost_per_actual_km",
        median_cycle_hours=f"{median_cycle} / 60",
        p90_cycle_hours=f"{p90_cycle} / 60",
        route_deviation_rate=conditional_rate(
            f"distance_actual_km > {DETOUR_FACTOR} * distance_planned_km",
            among="is_delivered AND distance_planned_km > 0 AND distance_actual_km IS NOT NULL",
        ),
        failed_delivery_rate="failed_delivery_rate",
        vehicle_breakdown_rate="breakdown_delivery_rate",
    )
