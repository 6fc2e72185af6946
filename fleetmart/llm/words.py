"""Vectorized word splitting for batches of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmart.llm.arrays import (
    RollingHash,
    to_list_array,
    unflatten_bytes,
    lengths_to_offsets,
)

# Letters, digits and marks. The last entry covers every code point beyond the Basic Multilingual Plane.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LNM" for code_point in range(0xFFFF)]
    + [True]
)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. The words of text i are at indices `offsets[i]:offsets[i + 1]`."""

    symbols: RollingHash
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.symbols.spans(self.starts, self.ends)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash up to the first `prefix_length` symbols of each word."""
        return self.symbols.spans(
            self.starts, np.minimum(self.ends, self.starts + prefix_length)
        )


def _build_words(symbols: np.ndarray, word_mask: np.ndarray, texts: list) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return Words(
        RollingHash(symbols),
        starts,
        ends,
        starts.searchsorted(lengths_to_offsets([len(t) + 1 for t in texts])),
    )


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return [content or b"" for content in texts.cast(pa.large_binary()).to_pylist()]


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, digits and marks, ignoring case and punctuation."""
    lowercased = [
        content.decode(errors="replace").lower() for content in _to_bytes(texts)
    ]
    code_points = np.frombuffer(" ".join(lowercased).encode("utf-32-le"), np.uint32)
    return _build_words(
        code_points, _IS_WORD_CHAR.take(code_points, mode="clip"), lowercased
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    contents = _to_bytes(texts)
    symbols = np.frombuffer(b" ".join(contents).lower(), np.uint8)
    return _build_words(
        symbols, (symbols != 0x20) & ((symbols < 0x09) | (symbols > 0x0D)), contents
    )


def encode_by_word(
    content: np.ndarray,
    offsets: np.ndarray,
    is_boundary: np.ndarray,
    encode: Callable[[list[str]], pa.ListArray],
) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once.

    `is_boundary` marks the bytes before which a text can be split without changing its tokenization.
    `encode` is called once, with the distinct words in ascending order, and returns the token ids of each.
    """
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = unflatten_bytes(content, boundaries).dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    encoded = encode(
        words.dictionary.take(order)
        .cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    token_ids = encoded.take(pc.sort_indices(order)).take(words.indices)
    return to_list_array(
        token_ids.offsets.to_numpy()[boundaries.searchsorted(offsets)], token_ids.values
    )
