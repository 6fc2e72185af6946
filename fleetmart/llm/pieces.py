"""SentencePiece encoding and decoding of text columns."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from fleetmart.errors import ParameterError
from fleetmart.llm.arrays import chunk_by_size, flatten_bytes, chunk_texts
from fleetmart.llm.viterbi import Segmenter
from fleetmart.llm.words import encode_by_word

WORD_BOUNDARY_MARKER = "▁"
TRIE_TEXT_BYTES = 1 << 23
STREAMED_TEXT_BYTES = 1 << 21
DECODED_IDS = 1 << 20


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a run of word boundary markers."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    mask = np.zeros(len(content), bool)
    mask[:-2] = (
        (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
    )
    mask[3:] &= ~mask[:-3]
    return mask


def _build_splittable_pair_mask(pieces: Iterable[str]) -> np.ndarray:
    """Flag byte pairs that span a character boundary and occur in no piece, indexed as little-endian uint16."""
    is_splittable = np.ones((256, 256), bool)
    is_splittable[0x80:0xC0] = False
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        is_splittable[second, first] = False
    return is_splittable.ravel()


class PieceCodec:
    """Encodes and decodes text with a unigram or BPE model. The model file is only needed on the submitting machine.

    Text is normalized and word boundaries are marked using the model's rules. Each task then processes a few
    megabytes of text at a time, segmenting the distinct words with shared-prefix Viterbi. Punctuation that no piece
    joins to a word is treated as a separate word. Rows are processed independently, with no shuffle.
    """

    def __init__(self, model_path: str):
        self._model = Path(model_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._scores = {
            p: processor.get_score(i)
            for p, i in self._ids.items()
            if not any(check(i) for check in special_checks)
        }
        self._unknown_id = processor.unk_id()
        self._adds_mark = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        self._surfaces = [self._surface(processor, piece) for piece in pieces]
        self._unjoined = _build_splittable_pair_mask(self._scores)
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._scores
        ):
            raise ParameterError(f"{model_path} has pieces that span words")

    def _surface(self, processor: SentencePieceProcessor, piece: str) -> bytes:
        if piece in self._scores:
            return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        piece_id = self._ids[piece]
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(piece_id)
            else processor.decode([piece_id]).encode()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as piece ids, without BOS or EOS tokens. Null or empty text gives an empty array."""

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.batch_encoder(), batches)

        return encode_pieces(make_valid_utf8(text))

    def encode_checked(self, text: Column | str) -> Column:
        """Encode text as a struct of `ids` and `round_trips`, which is true if the ids decode back to the input."""

        @arrow_udf("ids array<int>, round_trips boolean")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.batch_encoder()
            for texts in batches:
                ids = encode(texts)
                round_trips = pc.equal(self.decode_batch(ids), texts.fill_null(""))
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "round_trips"]
                )

        return encode_and_decode(make_valid_utf8(text))

    def with_ids(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Append the piece ids of `text` as the last column. Like `encode`, but emits small batches to save memory."""

        def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = self.batch_encoder()
            for batch in batches:
                for chunk in chunk_texts(batch["text"], STREAMED_TEXT_BYTES):
                    yield batch[chunk].append_column(
                        output_col, encode(batch["text"][chunk])
                    )

        docs = docs.drop(output_col).withColumn("text", make_valid_utf8("text"))
        return docs.mapInArrow(
            add_ids, docs.withColumn(output_col, lit(None).cast("array<int>")).schema
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to the normalized form of the original text.

        A literal word boundary marker decodes to a space. A null array is treated as empty, null or out-of-vocabulary
        ids map to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode_pieces(ids)

    def batch_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes a batch of texts. It gets faster as it sees more of the vocabulary."""
        processor = SentencePieceProcessor(model_proto=self._model)
        # BPE models store integer merge ranks, whereas unigram models store log probabilities.
        is_bpe = all(score.is_integer() for score in self._scores.values())
        segmenter = Segmenter(self._scores, self._ids, self._unknown_id, is_bpe)

        def encode_chunk(texts: pa.Array) -> pa.Array:
            normalized = pa.array(
                [processor.normalize(text or "").encode() for text in texts.to_pylist()]
            )
            content, offsets = flatten_bytes(normalized)
            split_mask = _word_start_mask(content)
            split_mask[1:] |= self._unjoined[
                content[1:].astype(np.uint16) << 8 | content[:-1]
            ]
            return encode_by_word(content, offsets, split_mask, segmenter.segment)

        return lambda texts: pa.concat_arrays(
            [
                encode_chunk(texts[chunk])
                for chunk in chunk_texts(texts, TRIE_TEXT_BYTES)
            ]
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        surfaces = pa.array(self._surfaces, pa.binary())
        dummy_prefix = b" " if self._adds_mark else b""

        def decode_chunk(chunk_lists: pa.Array) -> pa.Array:
            ids = chunk_lists.flatten().fill_null(-1).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < len(surfaces)), ids, self._unknown_id
            )
            piece_bytes = pa.ListArray.from_arrays(
                pc.subtract(chunk_lists.offsets, chunk_lists.offsets[0]),
                surfaces.take(valid_ids),
            )
            contents = pc.binary_join(piece_bytes, b"").to_pylist()
            return pa.array(
                [
                    content.removeprefix(dummy_prefix).decode(errors="replace")
                    for content in contents
                ]
            )

        id_lists = id_lists.fill_null([])
        chunks = chunk_by_size(id_lists.value_lengths().to_numpy(), DECODED_IDS)
        return pa.concat_arrays([decode_chunk(id_lists[chunk]) for chunk in chunks])
