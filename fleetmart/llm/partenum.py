"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006) and exact
verification of the resulting candidate pairs. Each set is an ascending array of distinct 64-bit hashes.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

from fleetmart.errors import ParameterError
from fleetmart.llm.arrays import mix64

MIN_PARTITIONS = 16
SKETCH_BITS_PER_FEATURE = 4


class PartEnum:
    """Generates signatures such that any two sets with Jaccard similarity >= `threshold` share at least one.

    Similar sets have similar sizes, so they share a size band, within which they differ in at most k features.
    Features are hashed into partitions, each split into `subparts`. Every way of excluding `omitted` subparts from
    a partition gives one signature over the rest. Each differing feature affects a fixed number d of signatures.

    There are more partitions than the guarantee requires, so prefix filtering applies: each set keeps only its first
    d * k + 1 signatures in a global order. Empty and boilerplate-only signatures sort last, since unrelated sets
    would share them.
    """

    def __init__(self, threshold: Fraction, subparts: int = 3, omitted: int = 1):
        if not 0 <= omitted < subparts:
            raise ParameterError("a signature must keep at least one subpart")
        self._shared, self._whole = threshold.as_integer_ratio()
        self._subparts = subparts
        self._subsets = np.array(
            list(combinations(range(subparts), subparts - omitted))
        )
        self._spoiled = int((self._subsets == 0).sum())

    def _max_distance(self, size: int) -> int:
        return size * (self._whole - self._shared) // self._shared

    def signatures(self, features: np.ndarray, is_common: np.ndarray) -> np.ndarray:
        """Return signatures for the set's size band and those of smaller potential matches. Bands double in size."""
        size = len(features)
        if size == 0:
            return features
        min_match_size = -(-size * self._shared // self._whole)
        prefix_length = self._spoiled * self._max_distance(size) + 1
        bands = range(min_match_size.bit_length(), size.bit_length() + 1)
        return np.concatenate(
            [
                np.sort(self._in_band(band, features, is_common))[:prefix_length]
                for band in bands
            ]
        )

    def _in_band(
        self, band: int, features: np.ndarray, is_common: np.ndarray
    ) -> np.ndarray:
        """Compute all signatures for a band. The top byte ranks them by descending uncommon, then total, feature count."""
        num_partitions = max(
            MIN_PARTITIONS, 3 * (self._max_distance(1 << band) + 1) // 2
        )
        cell_ids = ((features >> 32) * (num_partitions * self._subparts) >> 32).view(
            np.int64
        )
        cell_sums = np.zeros(num_partitions * self._subparts, np.uint64)
        np.add.at(cell_sums, cell_ids, features)

        def sum_by_subset(cell_values: np.ndarray) -> np.ndarray:
            return (
                cell_values.reshape(self._subparts, -1)[self._subsets.T]
                .sum(axis=0)
                .ravel()
            )

        def score_sparsity(ids: np.ndarray) -> np.ndarray:
            return np.maximum(
                15 - sum_by_subset(np.bincount(ids, minlength=len(cell_sums))), 0
            ).view(np.uint64)

        subset_sums = sum_by_subset(cell_sums)
        subset_ids = np.arange(
            band << 40, (band << 40) + len(subset_sums), dtype=np.uint64
        )
        return (
            score_sparsity(cell_ids[~is_common]) << 60
            | score_sparsity(cell_ids) << 56
            | mix64(subset_sums + subset_ids) >> 8
        )


class Block:
    """A bounded block of sets to match other sets against, each labelled with its current connected component.

    Each sketch bit stores the parity of the features hashed to it, so Hamming distance is a lower bound on the number
    of differing features. Sets are intersected only if they pass this filter and are still in different components.
    """

    def __init__(
        self, threshold: Fraction, labels: Sequence[int], sets: Sequence[np.ndarray]
    ):
        self._shared, self._whole = threshold.as_integer_ratio()
        self._labels, self._sets = np.array(labels), sets
        self._sizes = np.array([len(features) for features in sets])
        self._bits = 64 * (1 + SKETCH_BITS_PER_FEATURE * int(self._sizes.mean()) // 64)
        self._sketches = np.array([self._sketch(features) for features in sets])

    def _sketch(self, features: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            (features % self._bits).view(np.int64), minlength=self._bits
        )
        return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)

    def _close(self, distance: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return distance * (self._whole + self._shared) <= total_size * (
            self._whole - self._shared
        )

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield enough edges between labels to connect all similar sets within the block."""
        for index in range(1, len(self._sets)):
            yield from self.links_of(int(self._labels[index]), self._sets[index], index)

    def links_of(
        self, label: int, features: np.ndarray, limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield one edge to every other component with a similar set among the first `limit` sets."""
        lower_bounds = np.bitwise_count(
            self._sketches[:limit] ^ self._sketch(features)
        ).sum(axis=1, dtype=np.int64)
        candidates = np.flatnonzero(
            self._close(lower_bounds, self._sizes[:limit] + len(features))
        )
        candidates = candidates[lower_bounds[candidates].argsort()]
        while len(candidates := candidates[self._labels[candidates] != label]):
            candidate = candidates[0]
            candidates = candidates[1:]
            total_size = self._sizes[candidate] + len(features)
            intersection_size = len(
                np.intersect1d(features, self._sets[candidate], assume_unique=True)
            )
            if self._close(total_size - 2 * intersection_size, total_size):
                yield label, int(self._labels[candidate])
                self._labels[self._labels == self._labels[candidate]] = label
