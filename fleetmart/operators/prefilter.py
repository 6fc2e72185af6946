"""Prefilter the large side of a join before the shuffle, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, getbit, substring

from fleetmart.functions.frames import aggregate, project, union_all
from fleetmart.sources.scratch import materialize

MAX_BROADCAST_IDS = 250_000
CHUNKS = 2048
# Size of each bitmap returned by `bitmap_construct_agg`.
_CHUNK_BYTES = 4096
# Leave the high bit of each byte unset so that the byte can be read as an ASCII character.
_BITS_PER_BYTE = 7


def may_be_among(hashes: DataFrame, hash_expr: str) -> Column:
    """Build a Bloom filter predicate that is true whenever the 64-bit `hash_expr` value also occurs in `hashes`.

    The filter is a fixed 8 MiB bitmap. The false positive rate is about 2% for a million hashes and nearly 100%
    for a billion, so an exact join must follow. A null hash never matches.
    """
    byte_index = f"int({hash_expr} & {CHUNKS * _CHUNK_BYTES - 1})"
    bit_index = f"int(pmod({hash_expr}, {_BITS_PER_BYTE}))"
    bit_positions = project(
        hashes,
        chunk=f"{byte_index} div {_CHUNK_BYTES}",
        place=f"{byte_index} % {_CHUNK_BYTES} * 8L + {bit_index}",
    )
    chunk_ids = hashes.sparkSession.range(CHUNKS, numPartitions=1).toDF("chunk")
    # Distinct bit positions are bounded by the bitmap size, and much cheaper to shuffle than one bitmap per task.
    bit_positions = union_all(
        [bit_positions.filter("chunk IS NOT NULL").distinct(), chunk_ids]
    ).repartition("chunk")
    chunks = aggregate(
        bit_positions, ["chunk"], bits="string(bitmap_construct_agg(place))"
    )
    bitmap = aggregate(
        chunks,
        [],
        bitmap="binary(array_join(sort_array(collect_list(struct(chunk, bits))).bits, ''))",
    )
    return (
        getbit(
            F.ascii(substring(bitmap.scalar(), expr(byte_index) + 1, 1).cast("string")),
            expr(bit_index),
        )
        == 1
    )


class IdSet:
    """A materialized single-column set of IDs, used to split wide tables without a full shuffle.

    Small sets are broadcast. For larger sets, only rows that pass the `may_be_among` prefilter are joined.
    """

    def __init__(self, ids: DataFrame):
        (self.column,) = ids.columns
        self.ids = materialize(ids)
        self.is_small = self.ids.count() <= MAX_BROADCAST_IDS

    def _joined(self, df: DataFrame, ids: DataFrame) -> list[DataFrame]:
        return [
            df.join(ids, self.column, how).select(*df.columns)
            for how in ("left_semi", "left_anti")
        ]

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Split `df` into the rows whose ID is in the set and all remaining rows."""
        if self.is_small:
            return self._joined(df, broadcast(self.ids))
        is_candidate = may_be_among(self.ids, f"xxhash64(bigint({self.column}))")
        matched_df, false_positives = self._joined(df.filter(is_candidate), self.ids)
        return [matched_df, false_positives.union(df.filter(~is_candidate))]
