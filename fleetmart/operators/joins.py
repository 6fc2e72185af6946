"""Join helpers that let adaptive query execution (AQE) split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_BYTES = 64 << 20


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in no-op expressions to hide the existing partitioning from the optimizer."""
    return df.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key.

    Spark broadcasts the lookup table if it is below the session's broadcast threshold. Otherwise, AQE splits
    a skewed partition of `df` across tasks, but only if both sides come directly from a shuffle and no downstream
    step relies on the join's partitioning. Aggregating the lookup table or the result by the join key would
    silently disable that optimization, so the partitioning is masked before and after the join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _mask_partitioning(
        df.join(_mask_partitioning(lookup_df, join_keys), join_keys, how), join_keys
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `MAX_BROADCAST_BYTES`.

    Expects a materialized table with primitive columns. The session's broadcast threshold considers only the small
    side, so Spark may shuffle gigabytes of wide rows rather than broadcast a table just above it. The size is
    computed eagerly; larger tables are returned unchanged.
    """
    size_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *size_exprs])
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
