"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Rows are processed with DataFrame functions only. The capacity search runs over a bounded histogram of candidate
cut points, which Spark refines only around the selected cuts.
"""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import aggregate, project
from fleetmart.llm.corpus import TEXT_BYTES, count_bounds_below, deduplicate_by_doc_id
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordered import order_within_groups
from fleetmart.sources.scratch import materialize

FIRST_CELLS = 4096
CELLS_PER_SPLIT = 256
NEIGHBOURS_SPLIT = 2


class _ByteRange(NamedTuple):
    """A histogram cell: the byte offsets of its first and last group boundary, and its boundary count."""

    first: int
    last: int
    boundaries: int


class _GroupBoundaries:
    """A histogram of cumulative group sizes that is exact at cell endpoints.

    Any offset inside a cell is assumed to be a valid cut, which can only underestimate the capacity. `doubts`
    tracks the cells where a lookup used this approximation; if it is empty, the results are exact.
    """

    def __init__(self, ends: DataFrame, total: int):
        self._ends = ends
        self._cells = [
            _ByteRange(0, 0, 1),
            *self._summarize(ends, expr(f"end div {total // FIRST_CELLS + 1}")),
        ]
        self.doubts: set[int] = set()

    @staticmethod
    def _summarize(ends: DataFrame, *cell) -> list[_ByteRange]:
        cell_stats = (
            ends.groupBy(*cell).agg(F.min("end"), F.max("end"), count("*")).collect()
        )
        return sorted(_ByteRange(*row[-3:]) for row in cell_stats)

    def _within(self, index: int, place: int, otherwise: int) -> int:
        cell = self._cells[index]
        if cell.first < place < cell.last and cell.boundaries > 2:
            self.doubts.add(index)
            return place
        return otherwise

    def at_or_before(self, place: int) -> int:
        index = bisect_right(self._cells, place, key=lambda cell: cell.first) - 1
        first, last, _ = self._cells[index]
        return self._within(index, place, last if last <= place else first)

    def at_or_after(self, place: int) -> int:
        index = bisect_left(self._cells, place, key=lambda cell: cell.last)
        first, last, _ = self._cells[index]
        return self._within(index, place, first if first >= place else last)

    def sharpen(self) -> None:
        """Subdivide the cells with approximate cuts, and their neighbours, into which the cuts are likely to move."""
        nearby = {
            index + shift
            for index in self.doubts
            for shift in range(-NEIGHBOURS_SPLIT, NEIGHBOURS_SPLIT + 1)
        }
        coarse = [
            cell
            for index, cell in enumerate(self._cells)
            if index in nearby and cell.boundaries > 2
        ]
        edges = [edge for cell in coarse for edge in (cell.first - 1, cell.last)]
        widths = [
            (
                (c.last - c.first) // CELLS_PER_SPLIT + 1
                if c.boundaries > CELLS_PER_SPLIT
                else 1
            )
            for c in coarse
        ]
        in_range = self._ends.withColumn(
            "edge", count_bounds_below(col("end"), edges)
        ).filter("edge % 2 = 1")
        width_expr = f"from_json('{widths}', 'array<bigint>')[edge div 2]"
        start_expr = f"from_json('{[cell.first for cell in coarse]}', 'array<bigint>')[edge div 2]"
        refined = self._summarize(
            in_range, "edge", expr(f"(end - {start_expr}) div {width_expr}")
        )
        self._cells = sorted({*self._cells} - {*coarse} | {*refined})
        self.doubts.clear()


def _find_min_capacity(
    boundaries: _GroupBoundaries, total: int, num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = boundaries.at_or_before(offset + capacity)
        return offset == total

    return bisect_left(range(total + 1), True, key=is_feasible)


def _compute_balanced_cuts(
    boundaries: _GroupBoundaries, total: int, num_shards: int, capacity: int
) -> list[int]:
    """Return cuts that balance shard sizes within `capacity`; greedy packing would underfill the last shards."""
    min_cuts = [total]
    for _ in range(num_shards - 1):
        min_cuts.append(boundaries.at_or_after(min_cuts[-1] - capacity))
    cuts = [0]
    for remaining in range(num_shards, 1, -1):
        target = cuts[-1] + (total - cuts[-1]) // remaining
        before = boundaries.at_or_before(target)
        after = boundaries.at_or_after(target)
        nearest = (
            before if before > cuts[-1] and target - before <= after - target else after
        )
        cuts.append(
            min(
                max(nearest, min_cuts[remaining - 1]),
                boundaries.at_or_before(cuts[-1] + capacity),
            )
        )
    return cuts[1:]


def compute_minimax_cuts(ends: DataFrame, num_shards: int) -> list[int]:
    """Return the end offset of every shard but the last, given the running total of positive sizes in `end`."""
    total = ends.agg(F.max("end")).first()[0] or 0
    boundaries = _GroupBoundaries(ends.select("end"), total)
    while True:
        capacity = _find_min_capacity(boundaries, total, num_shards)
        boundaries.doubts.clear()
        cuts = _compute_balanced_cuts(boundaries, total, num_shards, capacity)
        if not boundaries.doubts:
            return cuts
        boundaries.sharpen()


def assign_shards(
    docs: DataFrame, num_shards: int, row_overhead: int = 16
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `text_crc32`, `shard` and consecutive `slot` within that shard.

    Shards and slots are zero-based. `size` is the text's UTF-8 byte length plus `row_overhead`; null text is treated
    as empty. Identical texts form a group that is never split across shards. Groups are ordered by their minimum
    `doc_id`, and documents within a group by `doc_id`. The largest shard is minimal over all contiguous partitions.
    With fewer groups than shards, the last shards stay empty.
    """
    if num_shards < 1 or row_overhead < 1:
        raise ParameterError(
            "the number of shards and the overhead of a row must be positive"
        )
    texts = project(
        deduplicate_by_doc_id(docs.select("doc_id", "text")),
        "doc_id",
        content=TEXT_BYTES,
    )
    size_expr = f"length(content) + {row_overhead}L"
    hashed = project(
        texts,
        "doc_id",
        size=size_expr,
        text_crc32="crc32(content)",
        digest="unhex(sha2(content, 256))",
    )
    hashed = materialize(hashed)
    groups = materialize(
        aggregate(hashed, ["digest"], first_id="min(doc_id)", weight="sum(size)")
    )
    groups = materialize(
        order_within_groups(groups, [], ["first_id"])
        .running(include_current=True, end="sum(weight)")
        .rows
    )
    shard = count_bounds_below(col("end"), compute_minimax_cuts(groups, num_shards))
    sharded = lookup_join(
        hashed, groups.select("digest", "first_id", shard.alias("shard")), "digest"
    ).drop("digest")
    numbered = (
        order_within_groups(sharded, ["shard"], ["first_id", "doc_id"])
        .running(slot="sum(1)")
        .rows
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write a new Parquet dataset partitioned by `shard` and sorted by `slot`. Large shards span multiple files."""
    docs = deduplicate_by_doc_id(docs.drop("shard", "slot"))
    sharded = docs.join(
        assign_shards(docs, num_shards).select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
