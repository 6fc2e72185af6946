"""Unpenalised least-squares, logistic and Poisson regression with robust (sandwich) standard errors.

`pyspark.ml` has no robust standard errors or separation detection, and it silently regularises a singular
design matrix. A pre-registered test needs strict handling of all three.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from fleetmart.stats.bordered import Bordered, EncodedRows
from fleetmart.stats.design import LevelStats, Chunk, Sample
from fleetmart.stats.newton import NoEstimate, maximize
from fleetmart.stats.results import DEPENDENT_TERMS, SEPARATION, TOO_FEW_ROWS, Fit
from fleetmart.stats.sums import Sums
from fleetmart.stats.tails import Z_95

_WARM_START_STEPS = 6
_WARM_START_RIDGE = 1e-3
_WARM_START_ROWS_PER_LEVEL = 20
_FULL_LEVERAGE = 1 - 1e-8


@dataclass(frozen=True)
class Family:
    """An outcome distribution with its canonical link.

    `is_degenerate` checks whether a level's outcomes alone would make its coefficient diverge.
    `corrects_leverage` selects HC3 standard errors instead of the uncorrected sandwich estimator (HC0).
    """

    mean: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]
    cumulant: Callable[[np.ndarray], np.ndarray]
    first_guess: Callable[[np.ndarray], np.ndarray]
    is_degenerate: Callable[[LevelStats], bool]
    corrects_leverage: bool


def _logistic(eta: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -eta))


def bounded_exp(eta: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(eta, -300, 300))


LEAST_SQUARES = Family(
    mean=lambda eta: eta,
    variance=np.ones_like,
    cumulant=lambda eta: eta**2 / 2,
    first_guess=lambda y: y,
    is_degenerate=lambda stats: False,
    corrects_leverage=True,
)
LOGISTIC = Family(
    mean=_logistic,
    variance=lambda mean: mean * (1 - mean),
    cumulant=lambda eta: np.logaddexp(0, eta),
    first_guess=lambda y: 2 * y - 1,
    is_degenerate=lambda stats: stats.events in (0, stats.rows),
    corrects_leverage=True,
)
POISSON = Family(
    mean=bounded_exp,
    variance=lambda mean: mean,
    cumulant=bounded_exp,
    first_guess=lambda y: np.log(y + 0.5),
    is_degenerate=lambda stats: stats.events == 0,
    corrects_leverage=False,
)


def hc3_weights(residuals: np.ndarray, leverage: np.ndarray) -> np.ndarray:
    """Return squared leave-one-out residuals. Rows with leverage 1 are fitted exactly and add no variance."""
    return (
        np.divide(
            residuals,
            1 - leverage,
            out=np.zeros_like(residuals),
            where=leverage < _FULL_LEVERAGE,
        )
        ** 2
    )


def cross_products(chunk: Chunk) -> Sums:
    return {
        "gram": chunk.x.gram(np.ones(len(chunk.y))).packed,
        "moment": chunk.x.sums(chunk.y),
    }


def _compute_warm_start_stats(family: Family, chunk: Chunk) -> Sums:
    """Compute cross products and an approximate IRLS fit for a single chunk.

    Initialising Newton's method with the precision-weighted mean of these fits halves its passes. Chunks with
    few rows per level run a single iteration to avoid overfitting.
    """
    x, y, offset = chunk
    eta = family.first_guess(y)
    for _ in range(
        _WARM_START_STEPS if len(y) >= _WARM_START_ROWS_PER_LEVEL * x.levels else 1
    ):
        mean = family.mean(eta)
        weights = family.variance(mean)
        precision = x.gram(weights)
        rhs = x.sums(weights * (eta - offset) + y - mean)
        eta = np.clip(x @ _ridge_solve(precision, rhs) + offset, -30, 30)
    return cross_products(chunk) | {"precision": precision.packed, "pull": rhs}


def _ridge_solve(precision: Bordered, rhs: np.ndarray) -> np.ndarray:
    return precision.plus_diagonal(
        _WARM_START_RIDGE + 1e-10 * precision.diagonal
    ).solve(rhs)


def _compute_derivatives(
    family: Family, coefficients: np.ndarray, chunk: Chunk
) -> Sums:
    eta = chunk.x @ coefficients + chunk.offset
    mean = family.mean(eta)
    return {
        "log_likelihood": np.sum(chunk.y * eta - family.cumulant(eta)),
        "score": chunk.x.sums(chunk.y - mean),
        "information": chunk.x.gram(family.variance(mean)).packed,
    }


def _risk_contrast(coefficients: np.ndarray, flag: int, x: EncodedRows) -> Sums:
    """Sum the difference in predicted risk between flag = 1 and flag = 0, and its gradient, over all rows."""
    sums = {"risk_gap": 0.0, "risk_gradient": 0.0}
    for value, sign in ((1, 1), (0, -1)):
        counterfactual = replace(x, dense=x.dense.copy())
        counterfactual.dense[:, flag] = value
        risk = _logistic(counterfactual @ coefficients)
        sums["risk_gap"] += sign * risk.sum()
        sums["risk_gradient"] += sign * counterfactual.sums(risk * (1 - risk))
    return sums


def _compute_inference_stats(
    family: Family,
    coefficients: np.ndarray,
    bread: Bordered,
    flag: int | None,
    chunk: Chunk,
) -> Sums:
    x = chunk.x
    mean = family.mean(x @ coefficients + chunk.offset)
    variance = family.variance(mean)
    residuals = chunk.y - mean
    leverage = (
        variance * x.quadratic(bread)
        if family.corrects_leverage
        else np.zeros(len(mean))
    )
    sums = {
        "information": x.gram(variance).packed,
        "meat": x.gram(hc3_weights(residuals, leverage)).packed,
        "pearson": np.sum(residuals[variance > 0] ** 2 / variance[variance > 0]),
    }
    return sums if flag is None else sums | _risk_contrast(coefficients, flag, x)


def _estimate_coefficients(
    sample: Sample, family: Family, initial_sums: Sums
) -> tuple[np.ndarray, Bordered]:
    """Return the estimated coefficients and the information matrix evaluated at them."""
    if family is LEAST_SQUARES:
        gram = Bordered(initial_sums["gram"])
        return gram.solve(initial_sums["moment"]), gram
    warm_start = _ridge_solve(Bordered(initial_sums["precision"]), initial_sums["pull"])
    coefficients, sums = maximize(
        lambda beta: sample.total(partial(_compute_derivatives, family, beta)),
        warm_start,
    )
    return coefficients, Bordered(sums["information"])


def _risk_difference(difference: float, variance: float) -> dict[str, float]:
    std_error = float(np.sqrt(max(variance, 0)))
    return {
        "risk_difference": difference,
        "risk_difference_se": std_error,
        "risk_difference_ci_low": difference - Z_95 * std_error,
        "risk_difference_ci_high": difference + Z_95 * std_error,
    }


def _with_standard_errors(
    fit: Fit,
    sample: Sample,
    family: Family,
    coefficients: np.ndarray,
    information: Bordered,
) -> Fit:
    model, num_rows = fit.model, fit.observations
    flag = (
        fit.terms.index(model.exposure)
        if family is LOGISTIC and model.exposure in model.flags
        else None
    )
    sums = sample.total(
        partial(
            _compute_inference_stats,
            family,
            coefficients,
            information.inverse_part(),
            flag,
        )
    )
    information = Bordered(sums["information"])
    meat = Bordered(sums["meat"])
    cov = information.sandwich_part(meat)

    extras = {}
    if flag is not None:
        influence = information.solve(sums["risk_gradient"][:, None] / num_rows)
        extras |= _risk_difference(
            float(sums["risk_gap"]) / num_rows, np.vdot(influence, meat @ influence)
        )
    if family is POISSON and num_rows > len(coefficients):
        extras["dispersion"] = float(sums["pearson"]) / (num_rows - len(coefficients))
    return replace(
        fit,
        coefficients=coefficients,
        variances=cov.diagonal,
        covariance=cov.corner,
        extras=extras,
    )


def fit_glm(sample: Sample, family: Family, feasible: bool = True) -> Fit:
    """Fit a GLM. If `feasible` is false or there is no unique finite solution, return only design metadata.

    A logistic fit whose exposure is a flag also reports the standardised `risk_difference` with its delta-method
    standard error and confidence interval. A Poisson fit reports its Pearson `dispersion`.
    """
    is_linear = family is LEAST_SQUARES
    has_separation = any(
        family.is_degenerate(stats)
        for levels in sample.cells.values()
        for stats in levels.values()
    )
    needs_iteration = feasible and not has_separation and not is_linear
    if needs_iteration:
        sample = sample.for_many_passes()
    initial_sums = sample.total(
        partial(_compute_warm_start_stats, family)
        if needs_iteration
        else cross_products
    )
    fit = Fit(
        sample.design.model,
        sample.design.terms,
        observations=sample.overall.rows,
        events=None if is_linear else int(sample.overall.events),
        multiplicative=not is_linear,
        condition_number=Bordered(initial_sums["gram"]).condition_number(),
    )
    if not feasible:
        return replace(fit, problem=TOO_FEW_ROWS)
    if fit.condition_number is None:
        return replace(fit, problem=DEPENDENT_TERMS)
    if has_separation:
        return replace(fit, problem=SEPARATION)
    try:
        return _with_standard_errors(
            fit, sample, family, *_estimate_coefficients(sample, family, initial_sums)
        )
    except NoEstimate as exc:
        return replace(fit, problem=str(exc))
