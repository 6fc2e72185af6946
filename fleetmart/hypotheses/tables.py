"""Build effect, coefficient and diagnostic tables from fitted models."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import project, create_small_df
from fleetmart.functions.text import quote
from fleetmart.hypotheses.protocol import MAX_CONDITION_NUMBER, MIN_EVENTS_PER_PARAMETER
from fleetmart.stats.fixed_effects import GroupEffects
from fleetmart.stats.results import Fit

FitsByHypothesis = Mapping[str, Iterable[Fit]]

CI_SCHEMA = "ci_low double, ci_high double"


def summarize_fit(fit: Fit) -> dict:
    """Return a fit's model name, sample counts, exposure effect and extra statistics as one record."""
    sample_info = {
        "model_name": fit.model.name,
        "observations": fit.observations,
        "events": fit.events,
    }
    return sample_info | fit.effect() | fit.extras


def build_effect_table(
    spark: SparkSession, records: Iterable[dict], ddl: str, **aliases: str
) -> DataFrame:
    """Create a DataFrame from records. `aliases` maps generic keys, such as `estimate`, to output column names."""
    return create_small_df(
        spark,
        (
            {aliases.get(key, key): value for key, value in record.items()}
            for record in records
        ),
        ddl,
    )


def build_coefficient_table(spark: SparkSession, fits: FitsByHypothesis) -> DataFrame:
    """Return one row per term of each fitted model. `scale` marks the estimate and CI as ratios or differences."""
    records = (
        {"hypothesis_id": hypothesis_id, "model_name": fit.model.name, "term": term}
        | {"scale": "ratio" if fit.multiplicative else "difference"}
        | fit.effect(term)
        for hypothesis_id, hypothesis_fits in fits.items()
        for fit in hypothesis_fits
        if fit.fitted
        for term in fit.terms
    )
    key_schema = "hypothesis_id string, model_name string, term string"
    return create_small_df(
        spark,
        records,
        f"{key_schema}, scale string, estimate double, {CI_SCHEMA}, p_value double",
    )


def build_absorbed_coefficient_table(
    hypothesis_id: str, effects: GroupEffects
) -> DataFrame:
    """Return extra `build_coefficient_table` rows for an absorbed fixed effect, which may have high cardinality."""
    return project(
        effects.coefficients().filter(f"term = {quote(effects.absorbed.factor)}"),
        f"{quote(hypothesis_id)} AS hypothesis_id",
        f"{quote(effects.fit.model.name)} AS model_name",
        "term || '[' || level || ']' AS term",
        *("'difference' AS scale", "estimate", "ci_low", "ci_high", "p_value"),
    )


def is_stable(fit: Fit) -> bool:
    """Return whether the model was fitted with a well-conditioned design matrix and enough events per parameter."""
    has_enough_events = (
        fit.events is None or fit.events_per_parameter >= MIN_EVENTS_PER_PARAMETER
    )
    return (
        fit.fitted and fit.condition_number < MAX_CONDITION_NUMBER and has_enough_events
    )


def build_diagnostic_table(spark: SparkSession, fits: FitsByHypothesis) -> DataFrame:
    """Return fit diagnostics for each model. `warning` records why a model has no estimates."""
    records = (
        {
            "hypothesis_id": hypothesis_id,
            "model_name": fit.model.name,
            "parameter_count": fit.parameter_count,
            "condition_number": fit.condition_number,
            "events_per_parameter": fit.events_per_parameter,
            "dispersion": fit.extras.get("dispersion"),
            "fitted": fit.fitted,
            "passed": is_stable(fit),
            "warning": fit.problem,
        }
        for hypothesis_id, hypothesis_fits in fits.items()
        for fit in hypothesis_fits
    )
    return create_small_df(
        spark,
        records,
        "hypothesis_id string, model_name string, parameter_count bigint, condition_number double, "
        "events_per_parameter double, dispersion double, fitted boolean, passed boolean, warning string",
    )
