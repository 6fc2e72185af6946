"""Shared-prefix Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

Processing words in sorted order is a depth-first traversal of their trie. A stack holds the forward scores along
the current path, so the scores of a prefix are computed once for all words that start with it.

A unigram model scores pieces. A BPE model ranks merges instead, and its segmentation is the only one in which
every adjacent pair of pieces, encoded in isolation, yields the same two pieces. Disallowing all other transitions
makes the best path exactly the BPE result.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from math import inf

import numpy as np
import pyarrow as pa

from fleetmart.llm.arrays import to_list_array, lengths_to_offsets

MAX_CACHE_ENTRIES = 1 << 20
UNKNOWN_PENALTY = 10.0


class _MemoDict(dict):
    """A dict that computes and caches missing values. A lookup is several times faster than a cached function call."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class MergeOrder:
    """Determines which pieces can be adjacent when BPE merges are applied by highest score, then leftmost position."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._history = _MemoDict(self._merge)

    def _merge(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on a piece and return (next merge score, first symbol, last symbol) for each stage."""
        symbols, stages = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            stages.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether `right` merges into a single piece and no merge crosses its boundary with `left`.

        `left` is empty at the start of a word.
        """
        right_stages = self._history[right]
        if right_stages[-1][1] != right or not left:
            return right_stages[-1][1] == right
        left_stages, i, j = self._history[left], 0, 0
        while True:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_stages[i],
                right_stages[j],
            )
            boundary_score = self._scores.get(last_symbol + first_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


class Segmenter:
    """Segments words using piece `scores`, which are treated as BPE merge priorities if `by_merging` is set.

    `ids` maps pieces to token ids. An out-of-vocabulary character falls back to its `<0xNN>` byte pieces, or to
    `unknown_id` if any of them is missing.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        ids: Mapping[str, int],
        unknown_id: int,
        by_merging: bool,
    ):
        self._ids, self._unknown_id = ids, unknown_id
        self._gains = dict.fromkeys(scores, 0.0) if by_merging else scores
        self._unknown_gain = (
            0.0 if by_merging else min(scores.values()) - UNKNOWN_PENALTY
        )
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._may_follow = (
            MergeOrder(scores).may_follow if by_merging else lambda left, right: True
        )
        self._has_one_path = by_merging
        self._steps = _MemoDict(self._step)
        self._moves = _MemoDict(lambda state: _MemoDict(partial(self._move, state)))

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self._gains:
            return [self._ids[piece]]
        byte_ids = [self._ids.get(f"<0x{byte:02X}>") for byte in piece.encode()]
        return [self._unknown_id] if None in byte_ids else byte_ids

    def _step(self, piece: str) -> tuple:
        """Build a lattice edge: (piece, relative start offset, score, reversed token ids, predecessor lookup)."""
        can_follow = _MemoDict(lambda left: self._may_follow(left, piece))
        return (
            piece,
            -len(piece),
            self._gains.get(piece, self._unknown_gain),
            self._ids_of(piece)[::-1],
            can_follow,
        )

    def _move(self, state: str, char: str) -> tuple[_MemoDict, list[tuple]]:
        """Consume `char` and return the next state's transitions and the lattice edges of the pieces ending there.

        A state is the longest suffix of the input that is also a prefix of a vocabulary piece.
        """
        suffixes = [(state + char)[start:] for start in range(len(state) + 2)]
        edges = [
            self._steps[suffix]
            for suffix in suffixes
            if suffix in self._gains or len(suffix) == 1
        ]
        return (
            self._moves[
                next(suffix for suffix in suffixes if suffix in self._beginnings)
            ],
            edges,
        )

    def _bound_memory(self) -> None:
        if (
            sum(
                map(
                    len,
                    [
                        *self._moves.values(),
                        *(edge[-1] for edge in self._steps.values()),
                    ],
                )
            )
            > MAX_CACHE_ENTRIES
        ):
            self._moves.clear()
            self._steps.clear()

    def segment(self, words: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each word. Any input order works, but sorted input maximizes prefix reuse."""
        self._bound_memory()
        has_one_path, neg_inf = self._has_one_path, -inf
        # One node per character: (transitions, forward score, last piece, its reversed token ids, backpointer).
        stack = [(self._moves[""], 0.0, "", None, None)]
        reversed_ids, lengths, prev_word = [], [], ""
        for word in words:
            prefix_length = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_length += 1
            del stack[prefix_length + 1 :]
            node = stack[-1]
            for char in word[prefix_length:]:
                transitions, edges = node[0][char]
                best_score = neg_inf
                for piece, start_offset, piece_score, ids, can_follow in edges:
                    prev_node = stack[start_offset]
                    if (
                        can_follow[prev_node[2]]
                        and (score := prev_node[1] + piece_score) > best_score
                    ):
                        best_score = score
                        node = (transitions, score, piece, ids, prev_node)
                        if has_one_path:
                            break
                stack.append(node)
            word_start = len(reversed_ids)
            while node[3]:
                reversed_ids += node[3]
                node = node[4]
            lengths.append(len(reversed_ids) - word_start)
            prev_word = word
        return to_list_array(
            lengths_to_offsets(lengths[::-1]), np.array(reversed_ids, np.int32)[::-1]
        )[::-1]
