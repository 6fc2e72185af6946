"""Model fit results: coefficients with robust standard errors, or the reason the fit failed."""

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from fleetmart.stats.bordered import has_full_rank
from fleetmart.stats.design import Model, Sample
from fleetmart.stats.tails import Z_95, chi_square_sf, normal_two_sided_p_value

TOO_FEW_ROWS = "the sample is below the minimum sizes"
DEPENDENT_TERMS = "the terms are linearly dependent"
SEPARATION = "separation: the likelihood has no finite maximum"
NO_CONVERGENCE = "the fit did not converge"
NO_OVERDISPERSION = "the likelihood is highest without overdispersion"


@dataclass(frozen=True)
class Fit:
    """The result of fitting a model. If `problem` is set, there are no estimates.

    If `multiplicative` is true, effects are exponentiated and reported as ratios. `variances` covers all terms,
    while `covariance` covers only the leading terms used in joint tests. `absorbed_terms` is the number of
    terms that were fitted but are not listed in `terms`.
    """

    model: Model
    terms: list[str]
    observations: int
    events: int | None
    multiplicative: bool
    condition_number: float | None = None
    problem: str | None = None
    coefficients: np.ndarray | None = None
    variances: np.ndarray | None = None
    covariance: np.ndarray | None = None
    absorbed_terms: int = 0
    extras: dict[str, float] = field(default_factory=dict)

    @classmethod
    def without_estimates(cls, sample: Sample, problem: str) -> "Fit":
        """Create the result for a least-squares model that could not be fitted."""
        return cls(
            sample.design.model,
            sample.design.terms,
            sample.overall.rows,
            None,
            False,
            problem=problem,
        )

    @property
    def fitted(self) -> bool:
        return self.problem is None

    @cached_property
    def _places(self) -> dict[str, int]:
        return {term: index for index, term in enumerate(self.terms)}

    @property
    def parameter_count(self) -> int:
        return len(self.terms) + self.absorbed_terms

    @property
    def events_per_parameter(self) -> float | None:
        return None if self.events is None else self.events / self.parameter_count

    def effect(self, term: str | None = None) -> dict[str, float | None]:
        """Return a term's estimate, 95% Wald confidence interval and two-sided p-value.

        `term` defaults to the exposure. `std_error` is on the coefficient scale.
        """
        if not self.fitted:
            return dict.fromkeys(
                ("estimate", "ci_low", "ci_high", "std_error", "p_value")
            )
        index = self._places[term or self.model.exposure]
        coefficient = self.coefficients[index]
        std_error = float(np.sqrt(max(self.variances[index], 0)))
        values = coefficient + Z_95 * std_error * np.array([0, -1, 1])
        with np.errstate(over="ignore"):
            estimate, low, high = (
                np.exp(values) if self.multiplicative else values
            ).tolist()
        p_value = (
            normal_two_sided_p_value(coefficient / std_error) if std_error else None
        )
        return {
            "estimate": estimate,
            "ci_low": low,
            "ci_high": high,
            "std_error": std_error,
            "p_value": p_value,
        }

    def wald_statistic(self, terms: list[str]) -> float | None:
        """Return the joint Wald statistic for the given terms, or None if their covariance is singular."""
        indices = [self._places[term] for term in terms]
        coefficients = self.coefficients[indices]
        covariance = self.covariance[np.ix_(indices, indices)]
        return (
            float(coefficients @ np.linalg.solve(covariance, coefficients))
            if has_full_rank(covariance)
            else None
        )

    def joint_p_value(self, terms: list[str]) -> float | None:
        """Return the p-value of the chi-square Wald test that the given terms' coefficients are all zero."""
        statistic = self.wald_statistic(terms) if self.fitted else None
        return None if statistic is None else chi_square_sf(statistic, len(terms))
