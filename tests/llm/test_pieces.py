from itertools import product
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fleetmart.llm import queries
from fleetmart.llm.corpus import read_table, tokenizer_path
from fleetmart.llm.pieces import PieceCodec
from fleetmart.llm.viterbi import Segmenter
from tests.comparing import to_records
from tests.llm.building import (
    make_documents_df,
    make_df,
    generate_text,
    make_dirty_documents_df,
)

ALL_WORDS = sorted(
    "".join(letters) for size in range(1, 7) for letters in product("abc", repeat=size)
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))


def segment_all_words(scores: dict[str, float], by_merging: bool) -> list[list[str]]:
    pieces = list(scores)
    segmentations = Segmenter(
        scores,
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        -1,
        by_merging,
    ).segment(ALL_WORDS)
    return [[pieces[piece_id] for piece_id in ids] for ids in segmentations.to_pylist()]


def generate_vocabulary(rng: Random) -> list[str]:
    return [
        "a",
        "b",
        "c",
        *rng.sample([word for word in ALL_WORDS if 1 < len(word) < 5], 60),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_unigram_segmentation_maximizes_score(seed):
    rng = Random(seed)
    scores = {piece: -rng.uniform(1, 9) for piece in generate_vocabulary(rng)}

    def compute_best_score(word: str) -> float:
        prefixes = (word[:end] for end in range(1, len(word) + 1))
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
                if prefix in scores
            ),
            default=0,
        )

    for word, pieces in zip(
        ALL_WORDS, segment_all_words(scores, by_merging=False), strict=True
    ):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == pytest.approx(compute_best_score(word))


@pytest.mark.parametrize("seed", range(10))
def test_bpe_segmentation_matches_naive_bpe_with_tied_ranks(seed):
    rng = Random(seed)
    scores = {piece: float(-rng.randrange(8)) for piece in generate_vocabulary(rng)}

    def apply_naive_bpe(word: str) -> list[str]:
        pieces = list(word)
        while pairs := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a + b in scores
        ]:
            _, merge_idx = min(pairs)
            pieces[merge_idx : merge_idx + 2] = [
                pieces[merge_idx] + pieces[merge_idx + 1]
            ]
        return pieces

    assert segment_all_words(scores, by_merging=True) == list(
        map(apply_naive_bpe, ALL_WORDS)
    )


def test_codec_matches_sentencepiece_on_random_text(codec, library):
    rng = Random(0)
    fragments = [*"aeth  \n\t.-=é梦😀▁\x00", " " * 7, "<s>", "<0x41>", "ing", "the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    encoded = codec.batch_encoder()(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert codec.decode_batch(encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, sample_dir, library
):
    encoded_df = queries.piece_round_trip(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    records = to_records(encoded_df)
    assert records and all(
        row["round_trips"] and row["piece_ids"] == library.encode(row["text"])
        for row in records
    )


def test_edge_case_rows_round_trip(cluster_like, codec):
    texts = {
        0: " two  spaces ",
        1: None,
        2: "",
        3: "\r\n",
        4: generate_text(Random(0), 50_000),
        5: "ab" * 50_000,
    }
    encoded_df = make_dirty_documents_df(cluster_like, texts, "ids").withColumn(
        "ids", codec.encode("text")
    )
    records = to_records(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(records) == len(texts) + 3 and all(
        row["decoded"] == (row["text"] or "") for row in records
    )
    assert (
        make_documents_df(cluster_like, []).select(codec.encode("text")).collect() == []
    )


def test_decode_handles_null_empty_control_and_invalid_ids(spark, codec, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None],
        [-5],
        [32_000],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded_df = make_df(spark, [(ids,) for ids in id_lists], "ids array<int>").select(
        codec.decode("ids")
    )
    assert [text.strip() for (text,) in decoded_df.collect()] == [
        "",
        "",
        "hi",
        "⁇",
        "⁇",
        "⁇",
        "\ufffd",
    ]
