"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from fleetmart.llm.arrays import RollingHash, lengths_to_offsets


class Tile(NamedTuple):
    text_start: int
    item_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.taken = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens.view(np.uint64))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of `length` tokens that overlap no tile."""
        covered_counts = lengths_to_offsets(self.taken)
        starts = np.flatnonzero(covered_counts[length:] == covered_counts[:-length])
        return starts, self._hashes.windows(length)[starts]


def find_greedy_tiles(text: np.ndarray, item: np.ndarray, min_match: int) -> list[Tile]:
    """Find non-overlapping matches of at least `min_match` 64-bit tokens, longest first, allowing reordering.

    Ties are broken by the earliest position in the item, then in the text. The longest match length is found by
    binary search over window hashes, which avoids a scan for every pair of positions on repetitive input.
    """
    text_seq = _TokenSequence(text)
    item_seq = _TokenSequence(item)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item_seq.free_windows(length)[1], text_seq.free_windows(length)[1]
        ).any()

    tiles = []
    lengths = range(min_match, min(len(text), len(item)) + 1)
    while num_feasible := bisect_left(lengths, True, key=has_no_match):
        length, lengths = lengths[num_feasible - 1], lengths[: num_feasible - 1]
        starts_by_hash: dict[int, list[int]] = {}
        for start, digest in zip(
            *(column[::-1].tolist() for column in text_seq.free_windows(length))
        ):
            starts_by_hash.setdefault(digest, []).append(start)
        for item_start, digest in zip(
            *(column.tolist() for column in item_seq.free_windows(length))
        ):
            item_span = slice(item_start, item_start + length)
            while starts_by_hash.get(digest) and not item_seq.taken[item_span].any():
                text_start = starts_by_hash[digest].pop()
                text_span = slice(text_start, text_start + length)
                if not text_seq.taken[text_span].any() and np.array_equal(
                    text[text_span], item[item_span]
                ):
                    text_seq.taken[text_span] = item_seq.taken[item_span] = True
                    tiles.append(Tile(text_start, item_start, length))
    return tiles
