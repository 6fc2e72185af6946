"""Fallback models with coarser controls, for tests with too few events to fit the full model.

The order of simplifications is fixed in advance and the stopping rule uses only counts, so model selection
cannot be influenced by the resulting estimates.
"""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, add_columns
from fleetmart.hypotheses.protocol import LOGISTIC_MODELS, MIN_EVENTS_PER_PARAMETER
from fleetmart.hypotheses.samples import filter_known_outcome
from fleetmart.stats.design import Model, prepare
from fleetmart.stats.glm import LOGISTIC, fit_glm

# Factor replacements for each step. A factor mapped to None is replaced by a linear monthly trend.
FALLBACK_STEPS = {
    "route_class": {"route_id": "route_class"},
    "merged_categories": {"cargo_type": "cargo_group", "vehicle_type": "vehicle_group"},
    "linear_month": {"calendar_month": None},
}
_MERGED_CATEGORIES = {
    "cargo_group": "if(cargo_type = 'general', 'general', 'special')",
    "vehicle_group": "if(vehicle_type = 'van', 'van', 'truck')",
}


def _iter_fallback_models(model: Model) -> Iterator[Model]:
    """Yield the full model, then progressively simpler ones. Simplifications are cumulative."""
    yield (model := replace(model, name="full"))
    for name, replacements in FALLBACK_STEPS.items():
        factors = [replacements.get(factor, factor) for factor in model.factors]
        trend = ("month_index",) if None in factors else ()
        model = replace(
            model,
            name=name,
            factors=tuple(filter(None, factors)),
            covariates=(*model.covariates, *trend),
        )
        yield model


def fit_with_fallback(trips: DataFrame, hypothesis_id: str) -> list[dict]:
    """Fit the first model with enough events per parameter and return one record per step tried.

    That step's `decision` is `selected`, or `unstable` if it has no unique finite fit. Earlier steps are `too_sparse`.
    """
    primary_model = LOGISTIC_MODELS[hypothesis_id][0]
    df = filter_known_outcome(trips, primary_model)
    month_number = "12 * year(calendar_month) + month(calendar_month)"
    first_month = (
        aggregate(df, [], number=f"coalesce(min({month_number}), 0)").first().number
    )
    df = add_columns(
        df, **_MERGED_CATEGORIES, month_index=f"{month_number} - {first_month}"
    )

    steps = []
    for step_no, model in enumerate(_iter_fallback_models(primary_model)):
        sample = prepare(df, model)
        parameter_count = len(sample.design.terms)
        step = {
            "hypothesis_id": hypothesis_id,
            "step_no": step_no,
            "specification": model.name,
        }
        step |= sample.sizes(model.exposure)
        step |= {
            "parameter_count": parameter_count,
            "events_per_parameter": sample.overall.events / parameter_count,
        }
        if step["events_per_parameter"] >= MIN_EVENTS_PER_PARAMETER:
            fit = fit_glm(sample, LOGISTIC)
            return [
                *steps,
                step
                | fit.effect()
                | {"decision": "selected" if fit.fitted else "unstable"},
            ]
        steps.append(step | {"decision": "too_sparse"})
    return steps
