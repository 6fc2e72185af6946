"""Costs of road incidents and their association with delivery delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    project,
    create_small_df,
)
from fleetmart.functions.numbers import positive_or_null, safe_divide, total
from fleetmart.marts.measures import minute_quantiles, summarize

INCIDENT_KINDS = {
    "any_event": "event_count > 0",
    "loading_delay": "has_loading_delay",
    "breakdown": "has_breakdown",
    "traffic": "has_traffic",
    "weather": "has_weather",
    "route_deviation": "has_route_deviation",
}


def compare_incident_impact(trips: DataFrame) -> DataFrame:
    """Compare delays and profit for trips with and without each incident type. Always returns twelve rows.

    Trips are pre-aggregated by incident flags and delay, so only aggregated rows are exploded across the six types.
    """
    keys = ["event_type", "comparison_group"]
    preaggregated = summarize(
        add_columns(
            trips, **INCIDENT_KINDS, late_minutes=positive_or_null("delay_minutes")
        ),
        [*INCIDENT_KINDS, "late_minutes"],
        trips="deliveries_count",
        delivered="delivered_count",
        late="late_count",
        complete="complete_financial_count",
        profit="total_delivery_profit",
        event_cost=total("event_extra_cost"),
    )
    median_delay, p90_delay = minute_quantiles("late_minutes", weight="trips")
    group_exprs = [
        (f"'{kind}'", f"if({kind}, 'with', 'without')") for kind in INCIDENT_KINDS
    ]
    group_metrics = aggregate(
        preaggregated.selectExpr("*", explode_variants(keys, group_exprs)),
        keys,
        deliveries_count="sum(trips)",
        delivered_count="sum(delivered)",
        late_delivery_rate=safe_divide("sum(late)", "sum(delivered)"),
        median_delay_minutes=median_delay,
        p90_delay_minutes=p90_delay,
        event_extra_cost=total("event_cost"),
        average_delivery_profit=safe_divide("sum(profit)", "sum(complete)"),
        profit_missing_rate=safe_divide("sum(trips - complete)", "sum(trips)"),
        delay_missing_rate=safe_divide("sum(trips - delivered)", "sum(trips)"),
    )
    all_groups = create_small_df(
        trips.sparkSession,
        (
            {"event_type": kind, "comparison_group": group}
            for kind in INCIDENT_KINDS
            for group in ("with", "without")
        ),
        "event_type string, comparison_group string",
    )
    rate_with, rate_without = (
        f"max(CASE WHEN comparison_group = '{group}' THEN late_delivery_rate END) OVER (PARTITION BY event_type)"
        for group in ("with", "without")
    )
    return add_columns(
        all_groups.join(broadcast(group_metrics), keys, "left").fillna(
            0, ["deliveries_count", "delivered_count"]
        ),
        late_rate_absolute_difference=f"{rate_with} - {rate_without}",
        late_rate_relative_ratio=safe_divide(rate_with, rate_without),
    )


def summarize_costs_by_event_type(events: DataFrame) -> DataFrame:
    """Aggregate frequency, cost and duration by raw event type, including events with no matching delivery.

    Two grouping sets pre-aggregate the events in one pass: distinct deliveries per type, and a delay histogram
    per type. Combining a distinct count and a percentile in one aggregation would keep a histogram per delivery.
    """
    grouping_sets = [["event_type", "delivery_id"], ["event_type", "delay_minutes"]]
    preaggregated = events.groupingSets(
        grouping_sets, "event_type", "delivery_id", "delay_minutes"
    ).agg(count("*").alias("events"), F.sum("extra_cost").alias("cost"))
    median_minutes, p90_minutes = minute_quantiles("delay_minutes", weight="events")
    return aggregate(
        preaggregated,
        ["event_type"],
        event_count="sum(CASE WHEN delivery_id IS NULL THEN events END)",
        deliveries_count="count(delivery_id)",
        extra_cost=total("CASE WHEN delivery_id IS NULL THEN cost END"),
        median_event_delay_minutes=median_minutes,
        p90_event_delay_minutes=p90_minutes,
    )


def attribute_delays(journeys: DataFrame, events: DataFrame) -> DataFrame:
    """Return the share of delay attributed to incidents and the top contributing event type per delayed delivery.

    The share is not capped at 1, since incidents can overlap or be absorbed by slack in the schedule.
    """
    by_type = aggregate(
        events, ["delivery_id", "event_type"], minutes="sum(delay_minutes)"
    )
    by_delivery = aggregate(
        by_type,
        ["delivery_id"],
        event_minutes="sum(minutes)",
        main_type="min(struct(-minutes AS lightness, event_type)).event_type",
        main_minutes="max(minutes)",
    )
    return project(
        journeys.filter("delay_minutes > 0").join(by_delivery, "delivery_id", "left"),
        "delivery_id",
        "delay_minutes",
        event_delay_minutes="coalesce(event_minutes, 0)",
        event_attributed_delay_share=safe_divide(
            "event_delay_minutes", "delay_minutes"
        ),
        main_event_type="main_type",
        main_event_minutes="main_minutes",
    )
