"""Encode text as token ids using a `tokenizers` definition."""

from collections.abc import Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetmart.llm.arrays import to_list_array, flatten_bytes, lengths_to_offsets
from fleetmart.llm.words import encode_by_word

WORDS_PER_STRING = 64
STRINGS_PER_CALL = 16
REMEMBERED_WORD_BYTES = 1 << 22


def _find_safe_split_points(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level pre-tokenizer splits regardless of context.

    These are spaces next to a visible ASCII character, and commas and full stops after an ASCII letter.
    """
    is_visible = np.pad((content > 0x20) & (content < 0x7F), 1)
    is_split = (content == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_split[1:] |= ((content == ord(",")) | (content == ord(".")))[1:] & (
        (content | 0x20) - ord("a") < 26
    )[:-1]
    return is_split


def _concat_plain_words(words: list[str]) -> Iterator[str]:
    """Yield words in order, joining runs of space-prefixed alphanumeric words, which split back unchanged."""
    for is_plain, run in groupby(
        words, lambda word: word[0] == " " and word[1:].isalnum()
    ):
        yield from map("".join, batched(run, WORDS_PER_STRING if is_plain else 1))


class TextEncoder:
    """Encode text to the same ids as the tokenizer, without adding special tokens.

    A plain byte-level tokenizer never merges across words, so each distinct word is tokenized only once per call.
    The first `REMEMBERED_WORD_BYTES` of words are cached with their ids for reuse in later calls.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                t.content.isascii()
                and not (t.lstrip or t.rstrip or set(t.content) & set(" ,."))
                for t in added
            )
        )
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(n) or "") for n in range(self.vocabulary_size)]
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [self._ids(text or "") for text in texts.to_pylist()],
                pa.list_(pa.int32()),
            )
        content, offsets = flatten_bytes(texts)
        return encode_by_word(
            content, offsets, _find_safe_split_points(content), self._encode_words
        )

    def _ids(self, text: str | tuple[str, ...]) -> list[int]:
        options = {
            "is_pretokenized": not isinstance(text, str),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        batches = batched(
            _concat_plain_words(words.to_numpy(zero_copy_only=False).tolist()),
            STRINGS_PER_CALL,
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.int32)
        _, word_offsets = flatten_bytes(words)
        return to_list_array(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(word_offsets), ids
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        word_array = pa.array(words, pa.string())
        indices = np.array(pc.index_in(word_array, self._known_words).fill_null(-1))
        is_new = indices < 0
        new_words = word_array.filter(is_new)
        indices[is_new] = len(self._known_words) + np.arange(len(new_words))
        all_words = pa.concat_arrays([self._known_words, new_words])
        all_ids = pa.concat_arrays([self._known_ids, self._tokenize_words(new_words)])
        cutoff = (
            flatten_bytes(all_words)[1].searchsorted(REMEMBERED_WORD_BYTES, "right") - 1
        )
        if cutoff > len(self._known_words):
            # Copy the slices so that entries beyond the cache limit can be freed.
            self._known_words, self._known_ids = (
                pa.concat_arrays([array[:cutoff]]) for array in (all_words, all_ids)
            )
        return all_ids.take(indices)
