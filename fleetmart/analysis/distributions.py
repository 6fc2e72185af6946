"""Distributions of profit, losses and departure delays. Ranks and quantiles are exact unless noted otherwise."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    project,
    create_small_df,
)
from fleetmart.functions.numbers import (
    approximate_distinct,
    approximate_quantiles,
    positive_or_null,
    safe_divide,
)
from fleetmart.marts.measures import minute_quantiles, summarize
from fleetmart.operators.ordered import order_within_groups
from fleetmart.operators.quantiles import central_range
from fleetmart.sources.scratch import materialize

HISTOGRAM_BINS = 35
_HISTOGRAM_SCHEMA = "bin_no int, bin_low double, bin_high double, deliveries_count bigint, outside_count bigint"


def select_trip_profitability(trips: DataFrame) -> DataFrame:
    """Select trip-level ids and financial columns for distribution charts."""
    return trips.selectExpr(
        "delivery_id",
        "customer_id",
        "route_id",
        "priority",
        "delivery_status",
        "net_revenue",
        "total_delivery_cost",
        "delivery_profit",
        "margin_pct",
        "is_loss_making",
        "financial_data_complete",
    )


def build_clipped_profit_histogram(
    trips: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Build an equal-width histogram of profit between its 1st and 99th percentiles.

    Outliers are clipped into the outermost bins rather than dropped, and counted in `outside_count`.
    Bins are assigned using decimal arithmetic to avoid floating-point errors at bin edges.
    """
    profits = materialize(
        trips.filter("financial_data_complete").select("delivery_profit")
    )
    bounds = central_range(profits, "delivery_profit")
    if bounds is None:
        return create_small_df(trips.sparkSession, [], _HISTOGRAM_SCHEMA)
    low, high = bounds
    start, range_width = (
        (low, high - low) if low < high else (low - Decimal("0.5"), Decimal(1))
    )

    binned = project(
        profits,
        clipped=f"least(greatest(CAST(delivery_profit AS DECIMAL(32,4)), {low}BD), {high}BD)",
        bin_no=f"least((clipped - {start}BD) * {num_bins} DIV {range_width}BD, {num_bins - 1})",
        is_outside="clipped <> CAST(delivery_profit AS DECIMAL(32,4))",
    )
    bin_counts = aggregate(
        binned, ["bin_no"], profits="count(*)", outside="count_if(is_outside)"
    )
    histogram = aggregate(
        bin_counts,
        [],
        counts="map_from_entries(collect_list((bin_no, profits)))",
        outside="sum(outside)",
    )
    return project(
        add_columns(histogram, bin_no=f"explode(sequence(0, {num_bins - 1}))"),
        "bin_no",
        bin_low=f"{start}D + {range_width}D * bin_no / {num_bins}",
        bin_high=f"{start}D + {range_width}D * (bin_no + 1) / {num_bins}",
        deliveries_count="coalesce(try_element_at(counts, bin_no), 0)",
        outside_count="outside",
    )


def compute_loss_pareto(trips: DataFrame) -> DataFrame:
    """Rank routes and customers by loss amount, with cumulative shares of losses and trips.

    Only includes trips with complete financial data.
    """
    unpivot_expr = explode_variants(
        ["dimension", "entity_id"],
        [("'route'", "route_id"), ("'customer'", "customer_id")],
    )
    entity_trips = trips.filter("financial_data_complete").selectExpr("*", unpivot_expr)
    losses = summarize(
        entity_trips, ["dimension", "entity_id"], "deliveries_count", "loss_amount"
    )
    curves = (
        order_within_groups(losses, ["dimension"], [desc("loss_amount"), "entity_id"])
        .with_totals(all_losses="loss_amount", all_trips="deliveries_count")
        .running(
            include_current=True,
            rank_no="sum(1)",
            losses="sum(loss_amount)",
            trips="sum(deliveries_count)",
        )
    )
    return project(
        curves.rows,
        "dimension",
        "entity_id",
        "rank_no",
        "deliveries_count",
        "loss_amount",
        cumulative_loss_share=safe_divide("losses", "all_losses"),
        cumulative_delivery_share=safe_divide("trips", "all_trips"),
    )


def compute_lateness_by_departure_decile(journeys: DataFrame) -> DataFrame:
    """Compute the late delivery rate per departure delay decile. Ties share a decile, so some deciles may be absent."""
    valid_trips = journeys.filter(
        "is_late IS NOT NULL AND actual_departure_at IS NOT NULL"
    )
    delay_cols = ["departure_delay_minutes", "delay_minutes"]
    delay_counts = summarize(
        valid_trips, delay_cols, trips="deliveries_count", late="late_count"
    )
    cumulative = (
        order_within_groups(delay_counts, [], delay_cols)
        .with_totals(all_trips="trips")
        .running(trips_before="sum(trips)")
        .rows
    )
    # Each window partition has one row per minute of arrival delay, so its size is bounded by the date range.
    lower_delay_count = "min(trips_before) OVER (PARTITION BY departure_delay_minutes)"
    return aggregate(
        add_columns(
            cumulative, decile=f"int(1 + 10 * {lower_delay_count} DIV all_trips)"
        ),
        ["decile"],
        deliveries_count="sum(trips)",
        min_departure_delay="min(departure_delay_minutes)",
        max_departure_delay="max(departure_delay_minutes)",
        late_delivery_rate=safe_divide("sum(late)", "sum(trips)"),
        median_delay_minutes=minute_quantiles(
            positive_or_null("delay_minutes"), weight="trips"
        )[0],
    )


def estimate_delay_quantiles(journeys: DataFrame) -> DataFrame:
    """Approximate delay quantiles and affected customer counts per route and month using fixed-size sketches."""
    quantiles = approximate_quantiles("delay_minutes", [0.5, 0.9])
    return aggregate(
        journeys.filter("delay_minutes > 0"),
        ["route_id", "calendar_month"],
        delayed_count="count(*)",
        approx_customers=approximate_distinct("customer_id"),
        median_delay_minutes=f"{quantiles}[0]",
        p90_delay_minutes=f"{quantiles}[1]",
    )
