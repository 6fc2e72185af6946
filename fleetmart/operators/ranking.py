"""Top-N, row numbering and sample values, computed without sending a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from fleetmart.functions.frames import aggregate, add_columns
from fleetmart.operators.ordered import order_within_groups

SAMPLE_SALT_BUCKETS = 1024


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return (
        order_within_groups(df, keys, order_by)
        .running(include_current=True, **{output_col: "sum(1)"})
        .rows
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Up to the session's `windowGroupLimitThreshold`, Spark applies the limit in each task before the shuffle.
    Larger limits fall back to range-partitioned row numbering.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked_df = with_row_number(df, keys, order_by, output_col)
    return ranked_df.filter(f"{output_col} <= {limit}").withColumn(
        output_col, col(output_col).cast("bigint")
    )


def count_with_samples(
    df: DataFrame, keys: Sequence[str], sample_col: str, limit: int, output_col: str
) -> DataFrame:
    """Sum `occurrences` as `affected_rows` per group, and collect the smallest distinct non-null `sample_col` values.

    Values are hashed into salt buckets, each contributing at most its `limit` smallest, so the final aggregation
    collects a bounded number of candidates regardless of group size.
    """
    salted_keys = (
        f"{', '.join(keys)}, pmod(xxhash64({sample_col}), {SAMPLE_SALT_BUCKETS})"
    )
    value_counts = aggregate(df, [*keys, sample_col], occurrences="sum(occurrences)")
    ranked_df = add_columns(
        value_counts,
        place=f"row_number() OVER (PARTITION BY {salted_keys} ORDER BY {sample_col} NULLS LAST)",
    )
    samples_expr = f"slice(sort_array(collect_list(CASE WHEN place <= {limit} THEN {sample_col} END)), 1, {limit})"
    return aggregate(
        ranked_df, keys, affected_rows="sum(occurrences)", **{output_col: samples_expr}
    )
