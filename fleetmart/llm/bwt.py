"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). As in Egidi and
Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), common prefixes are found in the same
passes, and resolved rows are skipped. The merge reads only the BWTs and never compares suffixes directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetmart.llm.arrays import lengths_to_offsets, run_start_mask

PASSES_PER_PRUNING = 4


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A multi-string BWT, where `symbols` holds the byte preceding each suffix in sorted suffix order.

    `heads` lists the rows of whole strings, which have no preceding byte. The first rows are the strings' empty
    suffixes, in input order.
    """

    symbols: np.ndarray
    heads: np.ndarray

    def longer_rows(self) -> np.ndarray:
        """Return the last-to-first (LF) mapping from each non-head row to the row of the suffix one byte longer."""
        sort_keys = self.symbols.astype(np.int16)
        sort_keys[self.heads] = -1
        lf_mapping = np.empty(len(sort_keys), np.intp)
        lf_mapping[sort_keys.argsort(kind="stable")] = np.arange(len(sort_keys))
        return lf_mapping


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling, packing as many ranks as fit into each pass's sort key."""
    size, prefix_length = len(ranks), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        sort_keys = np.zeros(size, np.int64)
        for i in range(63 // rank_bits):
            shifted_ranks = ranks[i * prefix_length :]
            sort_keys <<= rank_bits
            sort_keys[: len(shifted_ranks)] |= shifted_ranks
        order = sort_keys.argsort()
        is_new_rank = run_start_mask(sort_keys[order])
        if is_new_rank.all():
            return order
        ranks[order] = is_new_rank.cumsum() - 1
        prefix_length *= 63 // rank_bits


def transform(content: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one or more concatenated strings. Each gets a unique sentinel that sorts below all bytes."""
    num_strings = len(offsets) - 1
    terminated = np.insert(
        content.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )
    preceding = terminated[_build_suffix_array(terminated.copy()) - 1] - num_strings
    return BurrowsWheelerTransform(
        preceding.clip(0).astype(np.uint8), np.flatnonzero(preceding < 0)
    )


class Interleave:
    """Globally numbered rows of several BWTs, sorted by the first `depth` bytes of their suffixes.

    Adjacent rows with the same id in `blocks` share a prefix of at least `depth` bytes, so two rows first split
    into different blocks at a depth one greater than the length of their longest common prefix (LCP).
    """

    def __init__(self, transforms: Sequence[BurrowsWheelerTransform]):
        self._bases = lengths_to_offsets([len(bwt.symbols) for bwt in transforms])
        self._strings = [len(bwt.heads) for bwt in transforms]
        self._longer = np.concatenate(
            [base + bwt.longer_rows() for base, bwt in zip(self._bases, transforms)]
        )
        self.symbols = np.concatenate([bwt.symbols for bwt in transforms])
        self.rows = np.arange(len(self.symbols))
        self.blocks = np.zeros(len(self.rows), np.int32)
        self.depth = 0

    def locate(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string id and suffix length of each row, given the lengths of all strings."""
        row_string_ids, suffix_lengths = np.empty((2, len(self.symbols)), np.int32)
        rows = np.concatenate(
            [base + np.arange(count) for base, count in zip(self._bases, self._strings)]
        )
        string_ids = np.arange(len(rows))
        for length in range(lengths.max() + 1):
            row_string_ids[rows], suffix_lengths[rows] = string_ids, length
            can_extend = lengths[string_ids] > length
            rows = self._longer[rows[can_extend]]
            string_ids = string_ids[can_extend]
        return row_string_ids, suffix_lengths

    def keep(self, mask: np.ndarray) -> None:
        self.rows, self.blocks = self.rows[mask], self.blocks[mask]

    def refine(self) -> None:
        """Stable-sort the rows by symbol and extend each suffix by one byte using the LF mapping."""
        symbols = self.symbols[self.rows]
        order = symbols.argsort(kind="stable")
        self.rows = self._longer[self.rows[order]]
        self.blocks = (
            run_start_mask(symbols[order]) | run_start_mask(self.blocks[order])
        ).cumsum(dtype=np.int32)
        self.depth += 1

    def drop_unique(self) -> None:
        """Prune singleton blocks, since a unique prefix stays unique when bytes are prepended."""
        is_block_start = run_start_mask(self.blocks)
        self.keep(~(is_block_start & np.roll(is_block_start, -1)))


def find_repeated_intervals(
    transforms: Sequence[BurrowsWheelerTransform], lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Find the intervals of the merged suffix array whose suffixes share their first `depth` bytes.

    Returns the interval id, string id and start offset of each such suffix, in merged order. String ids are
    consecutive across `transforms`, and `lengths` holds the length of each string.
    """
    merged = Interleave(transforms)
    row_string_ids, suffix_lengths = merged.locate(lengths)
    suffix_starts = lengths[row_string_ids] - suffix_lengths
    merged.keep(suffix_starts >= depth)
    while merged.depth < depth and len(merged.rows):
        merged.refine()
        if (depth - merged.depth) % PASSES_PER_PRUNING == 0:
            merged.drop_unique()
    return merged.blocks, row_string_ids[merged.rows], suffix_starts[merged.rows]
