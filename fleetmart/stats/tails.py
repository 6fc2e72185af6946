"""Tail probabilities for the normal, chi-square and F distributions and Fisher's exact test."""

import math
from statistics import NormalDist

import numpy as np

Z_95 = NormalDist().inv_cdf(0.975)
# Relative tolerance for treating two tables as equally likely in Fisher's exact test.
FISHER_TIE_TOLERANCE = 1e-7


def normal_two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_sf(statistic: float, dof: int) -> float:
    """Evaluate the chi-square survival function as a finite series, for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = np.arange(dof / 2 - 1, -0.25, -1)
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def _incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function as a continued fraction using Lentz's method."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(1 - x, b, a)
    fraction, numerator, denominator = 1.0, 1.0, 0.0
    for index in range(1, 200 + 20 * math.isqrt(int(a + b))):
        m = index // 2
        term = (
            (-(a + m) * (a + b + m) if index % 2 else m * (b - m))
            * x
            / ((a + index - 1) * (a + index))
        )
        denominator = 1 / (1 + term * denominator or 1e-300)
        numerator = 1 + term / numerator or 1e-300
        fraction *= numerator * denominator
        if index % 2 and abs(numerator * denominator - 1) < 1e-15:
            break
    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    return math.exp(log_prefactor) / (a * fraction)


def f_sf(statistic: float, numerator_dof: int, denominator_dof: int) -> float:
    x = denominator_dof / (denominator_dof + numerator_dof * statistic)
    return _incomplete_beta(x, denominator_dof / 2, numerator_dof / 2)


def fisher_exact_two_sided(a: int, b: int, c: int, d: int) -> float:
    """Return the two-sided p-value of Fisher's exact test for the contingency table [[a, b], [c, d]].

    Probabilities are computed from the ratios between adjacent tables to avoid factorials. Tables more than
    45 standard deviations from the mean can be skipped because their probabilities underflow a double.
    """
    row_sum = a + b
    col_sum = a + c
    total = a + b + c + d
    if min(row_sum, col_sum, total - row_sum, total - col_sum) == 0:
        return 1.0
    mean = row_sum * col_sum / total
    radius = 45 * math.sqrt(mean * (1 - row_sum / total) * (1 - col_sum / total)) + 500
    k_min = max(0, row_sum + col_sum - total, int(mean - radius))
    k_max = min(row_sum, col_sum, int(mean + radius))
    if not k_min <= a <= k_max:
        return 0.0
    k = np.arange(k_min, k_max, dtype=float)
    ratios = (
        (row_sum - k) * (col_sum - k) / ((k + 1) * (total - row_sum - col_sum + k + 1))
    )
    log_weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    weights = np.exp(log_weights - log_weights.max())
    tail_mask = log_weights <= log_weights[a - k_min] + FISHER_TIE_TOLERANCE
    return min(1.0, float(weights[tail_mask].sum() / weights.sum()))
