"""Order MinHash fingerprints, which reflect edit distance, whereas plain MinHash reflects only set overlap.

The method follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Each k-mer is tagged with its occurrence number, so repetition affects the fingerprint. For each of several
random permutations, the smallest few k-mers are selected, sorted by text position and hashed as a tuple, so
reordering passages affects it too.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, sequence, size, substring

from fleetmart.errors import ParameterError
from fleetmart.llm.arrays import (
    RollingHash,
    flatten_bytes,
    mix64,
    run_start_mask,
    chunk_texts,
)

# Masks for packing a hash (high 32 bits) and a position (low 32 bits) into one sort key.
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)
_DIGITS_PER_TUPLE = 8
_EXTRA_DRAWS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `tuples` hashes, each covering `tuple_size` k-mers of `kmer_bytes` UTF-8 bytes.

    Text shorter than `kmer_bytes` is treated as a single k-mer, and null text as empty. Identical texts, including
    duplicate rows, get identical fingerprints. No shuffle is required.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    tuples: int = 64

    def __post_init__(self):
        if min(self.kmer_bytes, self.tuple_size) < 1 or self.tuples not in (
            1 << power for power in range(16)
        ):
            raise ParameterError(
                "sizes must be positive, and the number of tuples a power of two up to 32768"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of a text column, encoded as eight hex digits per tuple."""

        @arrow_udf("string")
        def order_minhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    digest
                    for chunk in chunk_texts(texts)
                    for digest in self.of_texts(texts[chunk])
                ],
                pa.string(),
            )

        return order_minhash(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching tuples, from 0 to 1."""

        def tuples_match(start: Column) -> Column:
            left_hash, right_hash = (
                substring(side.cast("binary"), start, _DIGITS_PER_TUPLE)
                for side in (left, right)
            )
            return left_hash == right_hash

        starts = sequence(
            lit(1), lit(self.tuples * _DIGITS_PER_TUPLE), lit(_DIGITS_PER_TUPLE)
        )
        return size(F.filter(starts, tuples_match)) / self.tuples

    def of_texts(self, texts: pa.Array) -> Iterator[str]:
        content, offsets = flatten_bytes(texts)
        hasher = RollingHash(content)
        window_hashes = hasher.windows(self.kmer_bytes)
        text_hashes = hasher.spans(offsets[:-1], offsets[1:])
        weights = mix64(np.arange(1, self.tuple_size + 1, dtype=np.uint64)) | 1
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            num_kmers = end - start - self.kmer_bytes + 1
            kmers = (
                window_hashes[start : start + num_kmers]
                if num_kmers > 0
                else text_hashes[row : row + 1]
            )
            occurrence_hashes, positions = _hash_kmer_occurrences(kmers)
            selected = self._smallest(occurrence_hashes)
            in_text_order = selected[
                np.arange(self.tuples)[:, None], positions[selected].argsort()
            ]
            tuple_hashes = (
                occurrence_hashes[in_text_order] @ weights[: selected.shape[1]]
            )
            yield (tuple_hashes >> 32).astype(">u4").tobytes().hex()

    def _smallest(self, occurrence_hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the lowest-ranked k-mers in each tuple's random permutation.

        In each round, k-mers are assigned to tuples in ascending hash order, with each k-mer following its own
        probe sequence through all tuples. A tuple ranks k-mers by assignment order, so a few hundred draws are
        enough to fill every tuple.
        """
        num_kmers = len(occurrence_hashes)
        tuple_size = min(self.tuple_size, len(occurrence_hashes))
        hash_order = (
            np.sort(occurrence_hashes & _HIGH | np.arange(num_kmers, dtype=np.uint64))
            & _LOW
        ).view(np.int64)
        num_draws = self.tuples * (tuple_size + _EXTRA_DRAWS)
        while True:
            candidates = hash_order[:num_draws]
            probe_seeds = occurrence_hashes[candidates]
            rounds = np.arange(
                min(-(-num_draws // num_kmers), self.tuples), dtype=np.uint64
            )[:, None]
            tuple_ids = (probe_seeds + rounds * (probe_seeds >> 16 | 1)).astype(
                np.uint16
            ).ravel() & (self.tuples - 1)
            counts = np.bincount(tuple_ids, minlength=self.tuples)
            if counts.min() >= tuple_size:
                first_draws = (counts.cumsum() - counts)[:, None] + np.arange(
                    tuple_size
                )
                return candidates[
                    tuple_ids.argsort(kind="stable")[first_draws] % len(candidates)
                ]
            num_draws *= 2


def _hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text position of each (k-mer, 0-based occurrence number) pair."""
    index = np.arange(len(kmers), dtype=np.uint64)
    packed_keys = np.sort(kmers & _HIGH | index)
    kmer_ids = packed_keys & _HIGH
    occurrences = index - np.maximum.accumulate(index * run_start_mask(kmer_ids))
    return mix64(kmer_ids | occurrences), (packed_keys & _LOW).view(np.int64)
