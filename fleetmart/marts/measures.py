"""Aggregate measures over trips, defined once and shared by marts, summaries and dashboards.

Rates and margins are ratios of sums, never means of ratios. Monetary totals include only trips with complete
financial data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate
from fleetmart.functions.numbers import positive_or_null, safe_divide, total


def minute_quantiles(minutes: str, weight: str = "1") -> tuple[str, str]:
    """Return SQL expressions for the exact median and p90 of a whole-minute duration, with row frequency `weight`.

    Spark keeps one counter per distinct value and merges these histograms before the shuffle, so the aggregation
    state is bounded by the number of minutes in the observed period, regardless of group size. For values with
    unbounded cardinality, such as monetary amounts, use `operators.quantiles`.
    """
    percentiles = f"percentile({minutes}, array(0.5D, 0.9D), {weight})"
    return f"{percentiles}[0]", f"{percentiles}[1]"


def breakdown_rates(breakdowns: str, distance_km: str, hours: str) -> dict[str, str]:
    """Return SQL expressions for breakdowns per 10,000 km and per 1,000 trip hours."""
    return {
        "breakdowns_per_10k_km": safe_divide(f"10000 * {breakdowns}", distance_km),
        "breakdowns_per_1000_trip_hours": safe_divide(f"1000 * {breakdowns}", hours),
    }


def conditional_rate(condition: str, among: str = "true") -> str:
    """Return a SQL expression for the fraction of rows matching `among` that also satisfy `condition`.

    Rows where `condition` is null are excluded from the denominator.
    """
    return safe_divide(
        f"count_if(({among}) AND ({condition}))",
        f"count_if(({among}) AND ({condition}) IS NOT NULL)",
    )


LOSS = "CASE WHEN is_loss_making THEN -delivery_profit WHEN financial_data_complete THEN 0 END"

_MEDIAN_DELAY, _P90_DELAY = minute_quantiles(positive_or_null("delay_minutes"))
_COMPLETE_REVENUE = total("CASE WHEN financial_data_complete THEN net_revenue END")
_ON_TIME_RATE = safe_divide("count_if(is_on_time)", "count_if(is_delivered)")
_ON_TIME_VARIANCE = safe_divide(
    f"{_ON_TIME_RATE} * (1 - {_ON_TIME_RATE})", "count_if(is_delivered)"
)
_COST_COMPLETE_FILTER = (
    "FILTER (WHERE is_delivered AND financial_data_complete AND distance_actual_km > 0)"
)

MEASURES = {
    "deliveries_count": "count(*)",
    "delivered_count": "count_if(is_delivered)",
    "failed_count": "count_if(is_failed)",
    "cancelled_count": "count_if(is_cancelled)",
    "failed_rate": conditional_rate("is_failed"),
    "failed_delivery_rate": conditional_rate(
        "is_failed", among="is_delivered OR is_failed OR is_cancelled"
    ),
    "on_time_count": "count_if(is_on_time)",
    "late_count": "count_if(is_late)",
    # These two rates divide by all delivered trips; punctuality excludes trips with an unknown arrival time.
    "on_time_delivery_rate": _ON_TIME_RATE,
    "late_delivery_rate": safe_divide("count_if(is_late)", "count_if(is_delivered)"),
    "punctuality": conditional_rate("is_on_time"),
    "on_time_margin_of_error": f"1.96D * sqrt({_ON_TIME_VARIANCE})",
    "median_delay_minutes": _MEDIAN_DELAY,
    "p90_delay_minutes": _P90_DELAY,
    "complete_financial_count": "count_if(financial_data_complete)",
    "data_completeness_rate": conditional_rate("financial_data_complete"),
    "total_net_revenue": _COMPLETE_REVENUE,
    "known_net_revenue": total("net_revenue"),
    "total_delivery_cost": total("total_delivery_cost"),
    "total_delivery_profit": total("delivery_profit"),
    "group_margin_pct": safe_divide("sum(delivery_profit)", _COMPLETE_REVENUE),
    "cost_per_actual_km": safe_divide(
        f"sum(total_delivery_cost) {_COST_COMPLETE_FILTER}",
        f"sum(distance_actual_km) {_COST_COMPLETE_FILTER}",
    ),
    "loss_making_deliveries": "count_if(is_loss_making)",
    "loss_making_delivery_rate": conditional_rate("is_loss_making"),
    "loss_amount": total(LOSS),
    "breakdown_count": "coalesce(sum(breakdown_event_count), 0)",
    "breakdown_deliveries": "count_if(has_breakdown)",
    "loading_delay_deliveries": "count_if(has_loading_delay)",
    "breakdown_delivery_rate": conditional_rate("has_breakdown"),
    "loading_delay_delivery_rate": conditional_rate("has_loading_delay"),
    "operational_overload_count": "count_if(operational_overload)",
    "average_capacity_utilization": "avg(capacity_utilization)",
    "actual_distance_km": total(
        f"CASE WHEN is_delivered THEN {positive_or_null('distance_actual_km')} END"
    ),
    "trip_hours": f"sum({positive_or_null('cycle_minutes')}) / 60",
}

STATUS_COUNTS = (
    "deliveries_count",
    "delivered_count",
    "failed_count",
    "cancelled_count",
)
SERVICE_LEVEL = ("on_time_delivery_rate", "median_delay_minutes", "p90_delay_minutes")
MONEY_TOTALS = (
    "total_net_revenue",
    "total_delivery_cost",
    "total_delivery_profit",
    "group_margin_pct",
)
LOSSES = ("loss_making_deliveries", "loss_amount")
INCIDENT_COUNTS = ("breakdown_deliveries", "loading_delay_deliveries")


def summarize(
    trips: DataFrame, keys: Sequence[str], /, *measures: str, **others: str
) -> DataFrame:
    """Group trips by `keys` and compute the named measures.

    `others` maps additional output columns to either a SQL expression or the name of a measure to alias.
    """
    exprs = {name: MEASURES[name] for name in measures}
    return aggregate(
        trips,
        keys,
        **exprs,
        **{name: MEASURES.get(expr, expr) for name, expr in others.items()},
    )
