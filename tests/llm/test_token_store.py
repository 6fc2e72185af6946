import pickle
from itertools import accumulate
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from fleetmart.errors import InputError, TargetError
from fleetmart.llm import queries
from fleetmart.llm.corpus import read_table, tokenizer_path
from fleetmart.llm.token_ids import TextEncoder
from fleetmart.llm.token_store import read_tokens, write_tokens
from tests.comparing import assert_same_rows, index_by_key
from tests.llm.building import make_documents_df, generate_text, make_dirty_documents_df


@pytest.fixture
def tokenizer():
    return tokenizer_path(queries.BYTE_TOKENIZER)


def encode_with_reference_tokenizer(
    path: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_reference_tokenizer(name):
    rng, path = Random(0), tokenizer_path(name)
    fragments = [
        *"aZ9   \n\t.,'é梦😀\x00\x1c\xa0\u2003",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    assert TextEncoder(Path(path).read_text()).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(path, texts)


def test_unpickled_encoder_tokenizes_only_uncached_words(tokenizer, monkeypatch):
    encoder = TextEncoder(Path(tokenizer).read_text())
    encoder.encode(pa.array(["one two three"]))
    encoder = pickle.loads(pickle.dumps(encoder))
    cache_misses = []
    original_tokenize = encoder._ids
    texts = ["one three four", None, "one two"]
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda strings: cache_misses.extend(strings) or original_tokenize(strings),
    )
    for _ in range(2):
        assert encoder.encode(
            pa.array(texts)
        ).to_pylist() == encode_with_reference_tokenizer(tokenizer, texts)
    assert cache_misses == [" four"]


@pytest.mark.parametrize("limit", [0, 3000])
def test_encoding_matches_reference_when_word_cache_is_full(
    tokenizer, monkeypatch, limit
):
    monkeypatch.setattr("fleetmart.llm.token_ids.REMEMBERED_WORD_BYTES", limit)
    rng = Random(2)
    encoder = TextEncoder(Path(tokenizer).read_text())
    for batch_size in (1, 20, 0, 100, 100):
        texts = [generate_text(rng, 10) for _ in range(batch_size)]
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == encode_with_reference_tokenizer(tokenizer, texts)
    assert (
        0.9 * limit <= len("".join(encoder._known_words.to_pylist()).encode()) <= limit
    )


def test_stored_tokens_match_reference_tokenizer_on_sample(
    spark, sample_dir, tokenizer
):
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    token_arrays = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in encode_with_reference_tokenizer(tokenizer, texts)
    ]
    token_counts = [len(array) for array in token_arrays]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(crc32, token_arrays),
    )
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_dirty_input_is_stored_as_standard_zstd_sorted_by_doc_id(
    cluster_like, tmp_path, tokenizer
):
    rng, store_dir = Random(1), tmp_path / "a store"
    texts = {
        40: "same",
        -3: None,
        7: "",
        1 << 60: generate_text(rng, 50_000),
        8: "same",
    }
    texts |= {doc_id: generate_text(rng, 20) for doc_id in range(400, 100, -1)}
    write_tokens(
        make_dirty_documents_df(cluster_like, texts, "ids", "start", "file", "size"),
        str(store_dir),
        tokenizer,
    )
    expected = {
        doc_id: [*ids, 0]
        for doc_id, ids in sorted(
            zip(texts, encode_with_reference_tokenizer(tokenizer, list(texts.values())))
        )
    }
    assert {
        doc_id: row["ids"]
        for doc_id, row in index_by_key(
            read_tokens(cluster_like, str(store_dir)), "doc_id"
        ).items()
    } == expected
    assert read_tokens(cluster_like, str(store_dir), "doc_id = 8").collect() == [
        (8, 2, 2, expected[8])
    ]

    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zstd").read_bytes()
    )
    compressed = b"".join(
        path.read_bytes() for path in sorted((store_dir / "frames").glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in expected.values() for token in ids
    ]

    short_docs = (
        cluster_like.read.parquet(str(store_dir / "index.parquet"))
        .filter("doc_id BETWEEN 101 AND 400")
        .collect()
    )
    size_without_dict = sum(
        len(zstandard.compress(np.array(expected[row.doc_id], "<u2").tobytes()))
        for row in short_docs
    )
    assert (
        dictionary.dict_id()
        and sum(row.length for row in short_docs) < 0.8 * size_without_dict
    )


def test_empty_store_round_trips_and_rejects_overwrite_and_wrong_dictionary(
    spark, tmp_path, tokenizer
):
    store_dir = str(tmp_path / "store")
    with pytest.raises(InputError, match="no finished"):
        read_tokens(spark, store_dir)
    write_tokens(make_documents_df(spark, []), store_dir, tokenizer)
    assert read_tokens(spark, store_dir).collect() == []
    with pytest.raises(TargetError):
        write_tokens(make_documents_df(spark, []), store_dir, tokenizer)

    # Build a store whose compression dictionary deliberately does not match its manifest.
    (mismatched_dir := tmp_path / "other").mkdir()
    (mismatched_dir / "manifest.json").write_bytes(
        (tmp_path / "store" / "manifest.json").read_bytes()
    )
    (mismatched_dir / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(InputError, match="dictionary"):
        read_tokens(spark, str(mismatched_dir))


def test_end_id_above_uint16_widens_token_dtype(spark, tmp_path, tokenizer):
    write_tokens(
        make_documents_df(spark, [None]),
        str(tmp_path / "store"),
        tokenizer,
        end_id=70_000,
    )
    assert read_tokens(spark, str(tmp_path / "store")).first().ids == [70_000]
