"""Dense, single-node reference implementations of the estimators, following their mathematical definitions."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

Z_CRITICAL_95 = 1.959963984540054


def build_design_matrix(
    df: pd.DataFrame, numeric_columns: list[str], categorical_columns: list[str]
) -> pd.DataFrame:
    indicators = [
        pd.get_dummies(df[column], prefix=column, drop_first=True)
        for column in categorical_columns
    ]
    return (
        pd.concat([df[numeric_columns], *indicators], axis=1)
        .assign(intercept=1)
        .astype(float)
    )


@dataclass
class FitResult:
    terms: list[str]
    beta: np.ndarray
    covariance: np.ndarray

    def of(
        self, term: str, estimate_key: str = "estimate", scale=lambda value: value
    ) -> dict[str, float]:
        index = self.terms.index(term)
        estimate = self.beta[index]
        std_error = math.sqrt(self.covariance[index, index])
        ci_bounds = {
            "ci_low": scale(estimate - Z_CRITICAL_95 * std_error),
            "ci_high": scale(estimate + Z_CRITICAL_95 * std_error),
        }
        return {
            estimate_key: scale(estimate),
            **ci_bounds,
            "p_value": math.erfc(abs(estimate / std_error) / math.sqrt(2)),
        }

    def wald(self, terms: list[str]) -> float:
        indices = [self.terms.index(term) for term in terms]
        return self.beta[indices] @ np.linalg.solve(
            self.covariance[np.ix_(indices, indices)], self.beta[indices]
        )


def expit(eta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-eta))


def _fit_glm(
    design: pd.DataFrame, outcome, inverse_link, variance_fn, offset=0.0, hc3=True
) -> FitResult:
    x = design.to_numpy()
    y = np.asarray(outcome, float)
    beta = np.where(design.columns == "intercept", -np.mean(offset), 0.0)
    for _ in range(60):
        mean = inverse_link(x @ beta + offset)
        inverse_information = np.linalg.inv(x.T @ (x * variance_fn(mean)[:, None]))
        beta = beta + inverse_information @ x.T @ (y - mean)
    leverage = variance_fn(mean) * ((x @ inverse_information) * x).sum(axis=1) * hc3
    scores = (
        x
        * np.where(leverage > 1 - 1e-8, 0, (y - mean) / np.maximum(1 - leverage, 1e-8))[
            :, None
        ]
    )
    return FitResult(
        list(design.columns),
        beta,
        inverse_information @ scores.T @ scores @ inverse_information,
    )


def fit_ols(design: pd.DataFrame, outcome) -> FitResult:
    return _fit_glm(design, outcome, lambda eta: eta, np.ones_like)


def fit_logistic(design: pd.DataFrame, outcome) -> FitResult:
    return _fit_glm(design, outcome, expit, lambda mean: mean * (1 - mean))


def fit_poisson(design: pd.DataFrame, outcome, offset) -> FitResult:
    return _fit_glm(
        design, outcome, np.exp, lambda mean: mean, np.asarray(offset), hc3=False
    )


def _numerical_gradient(function, params: np.ndarray, step: float) -> np.ndarray:
    deltas = step * np.eye(len(params))
    return np.array(
        [
            (function(params + delta) - function(params - delta)) / (2 * step)
            for delta in deltas
        ]
    )


def fit_negative_binomial(design: pd.DataFrame, outcome, offset) -> FitResult:
    """Fit by maximum likelihood using only numerical derivatives. The last parameter is ln(alpha)."""
    x, y, offset = design.to_numpy(), np.asarray(outcome, float), np.asarray(offset)
    unique_counts, inverse_indices = np.unique(y, return_inverse=True)

    def compute_log_likelihoods(params: np.ndarray) -> np.ndarray:
        size = math.exp(-params[-1])
        mean = np.exp(x @ params[:-1] + offset)
        log_gamma_ratios = np.array(
            [math.lgamma(count + size) - math.lgamma(size) for count in unique_counts]
        )[inverse_indices]
        return (
            log_gamma_ratios
            + size * np.log(size / (size + mean))
            + y * np.log(mean / (size + mean))
        )

    def compute_score(params: np.ndarray) -> np.ndarray:
        return _numerical_gradient(compute_log_likelihoods, params, 1e-4).sum(axis=1)

    params = np.append(fit_poisson(design, outcome, offset).beta, -0.5)
    for _ in range(12):
        inverse_information = np.linalg.inv(
            -_numerical_gradient(compute_score, params, 1e-4)
        )
        params = params + inverse_information @ compute_score(params)
    scores = _numerical_gradient(compute_log_likelihoods, params, 1e-4)
    return FitResult(
        [*design.columns, "log_alpha"],
        params,
        inverse_information @ scores @ scores.T @ inverse_information,
    )


def standardized_risk_difference(
    design: pd.DataFrame, fit: FitResult, exposure_column: str
) -> dict[str, float]:
    x_exposed, x_unexposed = (
        design.assign(**{exposure_column: value}).to_numpy() for value in (1.0, 0.0)
    )

    def compute_risk_difference(beta: np.ndarray) -> float:
        return np.mean(expit(x_exposed @ beta) - expit(x_unexposed @ beta))

    gradient = _numerical_gradient(compute_risk_difference, fit.beta, 1e-5)
    return {
        "risk_difference": compute_risk_difference(fit.beta),
        "risk_difference_se": math.sqrt(gradient @ fit.covariance @ gradient),
    }


def benjamini_hochberg(p_values: list[float]) -> list[float]:
    scaled_pairs = [
        (p, p * len(p_values) / sum(other_p <= p for other_p in p_values))
        for p in p_values
    ]
    return [
        min(1.0, *(scaled_p for other_p, scaled_p in scaled_pairs if other_p >= p))
        for p in p_values
    ]


def fisher_exact(a: int, b: int, c: int, d: int) -> float:
    weights = [
        math.comb(a + b, k) * math.comb(c + d, a + c - k)
        for k in range(min(a + b, a + c) + 1)
    ]
    return sum(weight for weight in weights if weight <= weights[a]) / sum(weights)
