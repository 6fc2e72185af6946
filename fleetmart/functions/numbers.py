"""Numeric expressions. Money uses exact decimals; ratios are doubles and are null on division by zero."""

from collections.abc import Iterable

# Sketch sizes: a standard error of 0.8% for distinct counts, and a rank error of 0.05% for quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_ACCURACY = 2000

# Loads up to 5% above capacity are tolerated; anything heavier is treated as a data error.
OVERLOAD_TOLERANCE = "1.05"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def cast_amount(value: str) -> str:
    """Cast to the output type used for all derived or summed decimals."""
    return f"CAST({value} AS DECIMAL(38,2))"


def total(value: str) -> str:
    """Return the exact decimal sum, or null for empty input."""
    return cast_amount(f"sum({value})")


def positive_or_null(value: str) -> str:
    """Return the value if it is positive, otherwise null."""
    return f"CASE WHEN {value} > 0 THEN {value} END"


def quotient_exceeds(numerator: str, denominator: str, threshold: str) -> str:
    """Check whether numerator / denominator > threshold without rounding. False for a zero denominator."""
    bound = f"{threshold} * {denominator}"
    return f"({denominator} > 0 AND {numerator} > {bound} OR {denominator} < 0 AND {numerator} < {bound})"


def approximate_distinct(integer_expr: str) -> str:
    return (
        f"hll_sketch_estimate(hll_sketch_agg({integer_expr}, {DISTINCT_SKETCH_BITS}))"
    )


def approximate_quantiles(value: str, quantiles: Iterable[float]) -> str:
    """Estimate an array of quantiles from a single sketch, so the estimates are monotonic in the quantile."""
    quantile_literals = ", ".join(f"{quantile}D" for quantile in quantiles)
    return f"percentile_approx(double({value}), array({quantile_literals}), {QUANTILE_SKETCH_ACCURACY})"
