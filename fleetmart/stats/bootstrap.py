"""Distributed classical bootstrap: sample n rows with replacement from n rows without collecting them.

Rows are hashed into blocks by id. Each replicate's n draws are allocated to the blocks multinomially, and
each block then samples from its own rows. Every RNG is seeded by its stratum and block range, so the result
depends only on the seed and the data, not on row order, partitioning or task retries.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmart.functions.frames import aggregate, project

REPLICATES = 500
SEED = 42
BLOCK_ROWS = 8192
# Cap the block count to bound the size of the broadcast offsets. Past the cap, blocks get larger instead.
MAX_BLOCKS = 1 << 18


def _sample_block_draw_counts(
    block: int, offsets: np.ndarray, replicates: int, seed_prefix: list[int]
) -> np.ndarray:
    """Sample the number of draws allocated to one block in each replicate.

    Draws are recursively split between two halves of the block range using a binomial distribution. Every
    block reproduces the same seeded splits, so the counts sum to n without communication between tasks.
    """
    low, high = 0, len(offsets) - 1
    draws = np.full(replicates, offsets[-1])
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (offsets[middle] - offsets[low]) / (
            offsets[high] - offsets[low]
        )
        left_draws = np.random.default_rng([*seed_prefix, low, high]).binomial(
            draws, left_fraction
        )
        draws, low, high = (
            (left_draws, low, middle)
            if block < middle
            else (draws - left_draws, middle, high)
        )
    return draws


def _compute_block_offsets(
    blocked_df: DataFrame, num_blocks: int
) -> dict[int, np.ndarray]:
    """Return, per stratum, the starting row offset of each block followed by the total row count."""
    counts = aggregate(blocked_df, ["stratum", "block"], size="count(*)").toArrow()
    strata, block_ids, sizes = (column.to_numpy() for column in counts)
    return {
        int(stratum): np.bincount(
            block_ids + 1, sizes * (strata == stratum), num_blocks + 1
        )
        .astype(np.int64)
        .cumsum()
        for stratum in np.unique(strata)
    }


def compute_bootstrap_totals(
    df: DataFrame,
    replicates: int = REPLICATES,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Resample within each stratum and sum the sampled amounts by `stratum`, `replicate` and `label`.

    `df` must have a `stratum` (low-cardinality non-negative int), a unique `row_id`, a bigint `label` and a
    monetary `amount`. It is scanned three times. A label is omitted from a replicate if it only draws zeros.
    """
    num_blocks = min(
        max(1, math.ceil(df.filter("amount <> 0").count() / block_rows)), MAX_BLOCKS
    )
    # Zero amounts receive draws but don't affect the totals, so their block is counted and never sampled.
    blocked_df = project(
        df,
        "stratum",
        "row_id",
        "label",
        cents="double(amount * 100)",
        block=f"if(amount = 0, {num_blocks}, pmod(xxhash64(row_id), {num_blocks}))",
    )
    offsets = df.sparkSession.sparkContext.broadcast(
        _compute_block_offsets(blocked_df, num_blocks + 1)
    )

    def resample_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        stratum = table["stratum"][0].as_py()
        block = table["block"][0].as_py()
        cents = table["cents"].to_numpy()
        labels, label_indices = np.unique(
            table["label"].to_numpy(), return_inverse=True
        )
        rng = np.random.default_rng([seed, stratum, block, block + 1])
        totals = np.zeros((replicates, len(labels)))
        for replicate, draws in enumerate(
            _sample_block_draw_counts(
                block, offsets.value[stratum], replicates, [seed, stratum]
            )
        ):
            sampled_indices = rng.integers(len(table), size=draws)
            totals[replicate] = np.bincount(
                label_indices[sampled_indices], cents[sampled_indices], len(labels)
            )
        replicate, label = np.nonzero(totals)
        keys = {
            "stratum": np.full(len(label), stratum, np.int32),
            "replicate": replicate,
            "label": labels[label],
        }
        return pa.table({**keys, "cents": totals[replicate, label]})

    grouped = blocked_df.filter(f"block < {num_blocks}").groupBy("stratum", "block")
    subtotals_df = grouped.applyInArrow(
        resample_block, "stratum int, replicate bigint, label bigint, cents double"
    )
    return aggregate(
        subtotals_df,
        ["stratum", "replicate", "label"],
        total="sum(CAST(cents AS DECIMAL(28,0))) * 0.01",
    )
