"""Mann-Whitney U test, computed with a running sum over sorted distinct values to avoid pairwise comparisons."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, project
from fleetmart.operators.ordered import order_within_groups


def mann_whitney(df: DataFrame, value_col: str, flag_col: str) -> DataFrame:
    """Return one row with both group sizes, the flagged group's exact U, U as a fraction of all pairs, and z-score.

    Ties count as 0.5. The z-score has a tie correction but no continuity correction.
    """
    value_counts_df = aggregate(
        df,
        [value_col],
        flagged=f"count_if({flag_col})",
        others=f"count_if(NOT {flag_col})",
    )
    totals_df = aggregate(
        order_within_groups(value_counts_df, [], [value_col])
        .running(others_below="sum(others)")
        .rows,
        [],
        exposed="coalesce(sum(flagged), 0)",
        unexposed="coalesce(sum(others), 0)",
        half_wins="sum(CAST(flagged AS DECIMAL(19,0)) * (2 * others_below + others))",
        tie_mass="sum(pow(flagged + others, 3) - flagged - others)",
        distinct_values="count(*)",
    )
    num_rows = "double(exposed + unexposed)"
    num_pairs = "(double(exposed) * unexposed)"
    variance = f"{num_pairs} / 12 * ({num_rows} + 1 - try_divide(tie_mass, {num_rows} * ({num_rows} - 1)))"
    return project(
        totals_df,
        "exposed",
        "unexposed",
        u_statistic=f"CASE WHEN {num_pairs} > 0 THEN double(half_wins) / 2 END",
        superiority=f"try_divide(u_statistic, {num_pairs})",
        z_score=f"CASE WHEN distinct_values > 1 THEN try_divide(u_statistic - {num_pairs} / 2, sqrt({variance})) END",
    )
