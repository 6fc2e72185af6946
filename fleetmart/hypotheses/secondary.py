"""Secondary analyses, documented but not pre-registered. They form a separate false discovery rate family."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetmart.functions.frames import add_columns, explode_variants
from fleetmart.functions.numbers import safe_divide
from fleetmart.functions.text import quote
from fleetmart.hypotheses.protocol import MIN_EVENTS_PER_PARAMETER
from fleetmart.hypotheses.samples import WITHIN_LOAD_TOLERANCE, materialize_trips
from fleetmart.stats.design import Model, prepare
from fleetmart.stats.fixed_effects import GroupEffects, fit_group_effects
from fleetmart.stats.glm import LEAST_SQUARES, LOGISTIC, Family, fit_glm
from fleetmart.stats.results import DEPENDENT_TERMS, Fit

ASSOCIATION_DISCLAIMER = (
    "an association outside the pre-registered family; it does not establish a cause"
)

_ELIGIBILITY_FILTER = f"""
    financial_data_complete AND is_late IS NOT NULL AND departure_delay_minutes IS NOT NULL AND net_revenue > 0
    AND distance_planned_km > 0 AND distance_actual_km > 0 AND capacity_utilization > 0 AND {WITHIN_LOAD_TOLERANCE}"""
_DERIVED_COLUMNS = {
    "friday_to_sunday": "weekday(calendar_date) >= 4",
    "cost_per_km": safe_divide("total_delivery_cost", "distance_actual_km"),
    "vehicle_age_years": "year(calendar_date) - manufacture_year",
}


class SecondaryAnalysis(NamedTuple):
    """A model and its GLM family. Setting `per_customer` adds customer fixed effects."""

    model: Model
    family: Family
    per_customer: bool = False


def _model(
    name: str, outcome: str, *covariates: str, factors: tuple[str, ...] = ()
) -> Model:
    """Build a model that controls for route and vehicle type. The first covariate is the exposure."""
    return Model(
        name,
        outcome,
        covariates[0],
        covariates=covariates,
        factors=("route_id", "vehicle_type", *factors),
    )


_TIMING_FACTORS = ("priority", "calendar_month")
SECONDARY_ANALYSES = (
    SecondaryAnalysis(
        _model(
            "departure", "is_late", "departure_delay_minutes", factors=_TIMING_FACTORS
        ),
        LOGISTIC,
    ),
    SecondaryAnalysis(
        _model("weekend", "is_late", "friday_to_sunday", factors=_TIMING_FACTORS),
        LOGISTIC,
    ),
    SecondaryAnalysis(
        _model(
            "overload", "has_breakdown", "operational_overload", "distance_actual_km"
        ),
        LOGISTIC,
    ),
    SecondaryAnalysis(
        _model("load", "margin_pct", "capacity_utilization", "distance_planned_km"),
        LEAST_SQUARES,
        True,
    ),
    SecondaryAnalysis(
        _model("express", "margin_pct", "is_express"), LEAST_SQUARES, True
    ),
    SecondaryAnalysis(
        _model("detour", "total_delivery_cost", "distance_deviation_pct"), LEAST_SQUARES
    ),
    SecondaryAnalysis(_model("age", "cost_per_km", "vehicle_age_years"), LEAST_SQUARES),
)


def filter_eligible_trips(model_trips: DataFrame) -> DataFrame:
    """Build the shared sample: trips with complete financials, known times, and valid revenue, distances and load."""
    models = (analysis.model for analysis in SECONDARY_ANALYSES)
    return materialize_trips(
        add_columns(model_trips.filter(_ELIGIBILITY_FILTER), **_DERIVED_COLUMNS),
        models,
        "customer_id",
    )


def compute_sample_sizes(trips: DataFrame) -> DataFrame:
    """Count observations for each analysis, and events for those with a binary outcome."""
    size_exprs = (
        (
            quote(model.name),
            "count(*)",
            f"count_if({model.outcome})" if family is LOGISTIC else "bigint(NULL)",
        )
        for model, family, _ in SECONDARY_ANALYSES
    )
    return trips.selectExpr(
        explode_variants(["test_name", "observations", "events"], size_exprs)
    )


def fit_analysis(
    trips: DataFrame, analysis: SecondaryAnalysis
) -> tuple[Fit, GroupEffects | None]:
    """Fit a secondary analysis and return the fit along with its customer fixed effects, if any.

    Logistic models require at least ten events per term and report effects as log odds.
    """
    sample = prepare(trips, analysis.model)
    if not analysis.per_customer:
        has_enough_events = sample.overall.events >= MIN_EVENTS_PER_PARAMETER * len(
            sample.design.terms
        )
        fit = fit_glm(
            sample,
            analysis.family,
            has_enough_events or analysis.family is LEAST_SQUARES,
        )
        return replace(fit, multiplicative=False), None
    effects = fit_group_effects(trips, "customer_id", sample.design)
    return (
        effects.fit if effects else Fit.without_estimates(sample, DEPENDENT_TERMS)
    ), effects
