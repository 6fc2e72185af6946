"""Executor-side NumPy and Arrow helpers for hashing, ragged arrays and size-bounded text chunks."""

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A chunk of this size still fits in the CPU cache with an 8-byte hash per input byte.
CACHE_FRIENDLY_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    """Return `count` consecutive powers of `base` modulo 2^64. The first exponent depends only on `count`."""
    block_size = isqrt(count) + 1
    low_powers = np.cumprod(np.full(block_size, base, np.uint64))
    return np.multiply.outer(
        np.cumprod(np.full(block_size, low_powers[-1])), low_powers
    ).ravel()[:count]


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of unsigned integers. Hashes any span in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = _powers(_BASE, len(symbols) + 1)
        self._sums[0] = 0
        self._sums[1:] *= symbols
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _powers(_BASE_INVERSE, len(symbols) + 1)

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` symbols, indexed by start position."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each [start, end) span."""
        return mix64(
            mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
            + (ends - starts).astype("u8")
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the zero-copy inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the last row, is less than `limit`."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def chunk_texts(texts: pa.Array, limit: int = CACHE_FRIENDLY_BYTES) -> Iterator[slice]:
    """Yield slices of about `limit` bytes to bound a task's memory use. Individual texts are never split."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
