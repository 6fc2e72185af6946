"""Trip performance by operating condition: weekday, season, cargo type, load, detour and priority."""

from pyspark.sql import DataFrame

from fleetmart.analysis.summaries import DETOUR_FACTOR
from fleetmart.functions.frames import aggregate, explode_variants
from fleetmart.functions.numbers import quotient_exceeds, safe_divide
from fleetmart.functions.text import quote
from fleetmart.marts.measures import summarize
from fleetmart.sources.schema import DIRECT_COSTS

# A trip with a null condition is excluded from that dimension only.
CONDITION_DIMENSIONS = {
    "weekday": "array('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun')[weekday(calendar_date)]",
    "season": "array('winter', 'spring', 'summer', 'autumn')[int(month(calendar_date) % 12 DIV 3)]",
    "cargo_type": "cargo_type",
    "load": """
        CASE WHEN operational_overload THEN 'tolerated_overload'
             WHEN capacity_utilization > 1 THEN 'beyond_tolerance'
             WHEN capacity_utilization > 0.5 THEN 'over_half'
             WHEN capacity_utilization > 0 THEN 'up_to_half' END""",
    "detour": f"""
        CASE WHEN distance_planned_km > 0 AND distance_actual_km > 0
             THEN if({quotient_exceeds("distance_actual_km", "distance_planned_km", DETOUR_FACTOR)}, 'with', 'without')
        END""",
}
# Sign of each profit component: +1 for revenue, -1 for costs and penalties.
PROFIT_COMPONENT_SIGNS = {"quoted_revenue": 1} | dict.fromkeys(
    ("penalty_amount", *DIRECT_COSTS, "event_extra_cost"), -1
)


def summarize_by_condition(trips: DataFrame) -> DataFrame:
    """Aggregate trip metrics by dimension and condition."""
    unpivot_expr = explode_variants(
        ["dimension", "condition"],
        [(quote(name), expr) for name, expr in CONDITION_DIMENSIONS.items()],
    )
    return summarize(
        trips.selectExpr("*", unpivot_expr).filter("condition IS NOT NULL"),
        ["dimension", "condition"],
        "deliveries_count",
        "late_delivery_rate",
        "p90_delay_minutes",
        "breakdown_delivery_rate",
        "cost_per_actual_km",
        "group_margin_pct",
    )


def compare_express_to_standard(trips: DataFrame) -> DataFrame:
    """Compare the mean of each profit component for express and standard trips, weighted by the express route mix.

    Only includes trips with complete financial data on routes that have both priorities. The `profit_effect`
    values sum to the difference in mean profit between express and standard trips.
    """
    express_filter, standard_filter = (
        f"FILTER (WHERE priority = '{priority}')"
        for priority in ("express", "standard")
    )
    route_stats = aggregate(
        trips.filter("financial_data_complete"),
        ["route_id"],
        weight=f"count(*) {express_filter}",
        standard_trips=f"count(*) {standard_filter}",
        **{
            f"express_{component}": f"avg(double({component})) {express_filter}"
            for component in PROFIT_COMPONENT_SIGNS
        },
        **{
            f"standard_{component}": f"avg(double({component})) {standard_filter}"
            for component in PROFIT_COMPONENT_SIGNS
        },
    )
    components = [
        (quote(name), str(sign), f"express_{name}", f"standard_{name}")
        for name, sign in PROFIT_COMPONENT_SIGNS.items()
    ]
    comparable_routes = route_stats.filter("weight > 0 AND standard_trips > 0")
    return aggregate(
        comparable_routes.selectExpr(
            "weight",
            explode_variants(["part", "sign", "express", "standard"], components),
        ),
        ["part"],
        express_trips="sum(weight)",
        express_mean=safe_divide("sum(weight * express)", "sum(weight)"),
        standard_mean=safe_divide("sum(weight * standard)", "sum(weight)"),
        profit_effect=safe_divide(
            "sum(weight * sign * (express - standard))", "sum(weight)"
        ),
    )
