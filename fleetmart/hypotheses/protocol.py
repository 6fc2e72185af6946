"""The pre-registered analysis protocol: hypotheses, minimum sample sizes, models and thresholds."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from fleetmart.stats.design import Model

QUESTIONS = {
    "H1": "Does loading delay raise the odds of a late delivery?",
    "H2": "Does express priority change the odds of a late delivery?",
    "H3": "Does a breakdown raise the odds of a loss?",
    "H4": "Does last month's preventive maintenance change the breakdown rate?",
    "H5": "Do customers differ in profit once their mix of trips is accounted for?",
    "H6": "Does a tolerated overload change the risk of a loss?",
}

ALPHA = 0.05
MIN_CUSTOMER_TRIPS = 90
MIN_EVENTS_PER_PARAMETER = 10
MAX_CONDITION_NUMBER = 1000
MAX_DISPERSION = 1.5
MAX_LOG_INTERVAL_WIDTH = 10

# Minimum effect sizes for practical significance.
PRACTICAL_RISK_DIFFERENCE = {"H1": 0.01, "H2": 0.005, "H3": 0.02, "H6": 0.02}
TWO_SIDED_HYPOTHESES = ("H2", "H6")
PRACTICAL_RATE_CHANGE = 0.2
PRACTICAL_PROFIT_DIFFERENCE = 5000

# Minimum sample sizes for each test. For H5, `exposed` counts the customers with enough trips.
MINIMUM_SIZES = {
    "H1": {"exposed": 200, "unexposed": 200, "events": 350},
    "H2": {"exposed": 500, "unexposed": 500, "events": 400},
    "H3": {"exposed": 100, "unexposed": 100, "events": 350},
    "H4": {"observations": 500, "events": 180, "exposed": 1, "unexposed": 1},
    "H5": {"exposed": 10},
    "H6": {"exposed": 100, "unexposed": 100, "events": 200, "exposed_events": 20},
}
OVERLOAD_MINIMUM_OVERALL = {"exposed": 100, "exposed_events": 20}
OVERLOAD_MINIMUM_PER_TYPE = {"exposed": 30, "exposed_events": 5}
MIN_BREAKDOWNS_PER_TYPE = 30
ROUTE_CLASS_MINIMUM = {"events": 30, "exposed": 1, "unexposed": 1}


def meets_minimums(sizes: Mapping[str, int], minimums: Mapping[str, int]) -> bool:
    return all(sizes[name] >= minimum for name, minimum in minimums.items())


def risk_difference_matters(hypothesis_id: str, difference: float | None) -> bool:
    if difference is None:
        return False
    effect_size = (
        abs(difference) if hypothesis_id in TWO_SIDED_HYPOTHESES else difference
    )
    return effect_size >= PRACTICAL_RISK_DIFFERENCE[hypothesis_id]


def rate_ratio_matters(rate_ratio: float | None) -> bool:
    return (
        rate_ratio is not None
        and not 1 - PRACTICAL_RATE_CHANGE < rate_ratio < 1 + PRACTICAL_RATE_CHANGE
    )


def lost_profit_matters(profit_effect: float | None) -> bool:
    return profit_effect is not None and profit_effect <= -PRACTICAL_PROFIT_DIFFERENCE


class Contrast(NamedTuple):
    """A binary outcome compared between exposed and unexposed trips, restricted to trips with a known outcome."""

    outcome: str
    exposure: str


CONTRASTS = {
    "H1": Contrast("is_late", "has_loading_delay"),
    "H2": Contrast("is_late", "is_express"),
    "H3": Contrast("is_loss_making", "has_breakdown"),
    "H6": Contrast("is_loss_making", "operational_overload"),
}

_DISTANCE_COVARIATE = "distance_planned_1000km"

LOADING_DELAY = Model(
    "primary",
    *CONTRASTS["H1"],
    flags=("has_loading_delay",),
    covariates=(_DISTANCE_COVARIATE,),
    factors=(
        "route_id",
        "priority",
        "cargo_type",
        "vehicle_type",
        "customer_segment",
        "calendar_month",
    ),
)
LOADING_DURATION = replace(
    LOADING_DELAY,
    name="duration",
    exposure="log_loading_minutes",
    flags=(),
    covariates=(
        "log_loading_minutes",
        _DISTANCE_COVARIATE,
    ),
)
EXPRESS = Model(
    "primary",
    *CONTRASTS["H2"],
    flags=("is_express", "has_loading_delay", "has_traffic", "has_weather"),
    covariates=(_DISTANCE_COVARIATE,),
    factors=(
        "route_id",
        "cargo_type",
        "vehicle_type",
        "customer_segment",
        "calendar_month",
    ),
)
EXPRESS_WITHOUT_INCIDENTS = replace(EXPRESS, name="no_events", flags=("is_express",))
BREAKDOWN_LOSS = Model(
    "primary",
    *CONTRASTS["H3"],
    flags=("has_breakdown", "operational_overload", "has_loading_delay"),
    covariates=(_DISTANCE_COVARIATE,),
    factors=(
        "route_id",
        "priority",
        "vehicle_type",
        "customer_segment",
        "calendar_month",
    ),
)
BREAKDOWN_PROFIT = replace(BREAKDOWN_LOSS, name="untrimmed", outcome="delivery_profit")
BREAKDOWNS_PER_KM = Model(
    "km",
    "breakdown_count",
    "serviced_before",
    flags=("serviced_before",),
    covariates=("vehicle_age_years",),
    factors=("vehicle_type", "calendar_month"),
    offset="log_km",
)
BREAKDOWNS_PER_HOUR = replace(BREAKDOWNS_PER_KM, name="hours", offset="log_hours")
MAINTENANCE_CONTROLS = replace(
    BREAKDOWNS_PER_KM, name="per_vehicle_type", exposure=None, flags=()
)
CUSTOMER_CONTROLS = Model(
    "customers",
    "delivery_profit",
    flags=(
        "has_loading_delay",
        "has_traffic",
        "has_weather",
        "has_breakdown",
        "has_route_deviation",
    ),
    covariates=(_DISTANCE_COVARIATE,),
    factors=("route_id", "priority", "cargo_type", "vehicle_type", "calendar_month"),
)
OVERLOAD_CONTROLS = Model(
    "per_vehicle_type",
    "is_loss_making",
    covariates=(_DISTANCE_COVARIATE,),
    factors=(
        "vehicle_type",
        "route_class",
        "priority",
        "customer_segment",
        "calendar_month",
    ),
)
ROUTE_RESIDUALS = Model(
    "routes",
    "is_late",
    flags=("has_traffic", "has_weather", "has_route_deviation"),
    factors=("route_id",),
)

# Each logistic test's primary model, followed by its sensitivity models.
LOGISTIC_MODELS = {
    "H1": (LOADING_DELAY, LOADING_DURATION),
    "H2": (EXPRESS, EXPRESS_WITHOUT_INCIDENTS),
    "H3": (BREAKDOWN_LOSS,),
}
