from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetmart.llm import bwt, queries, repeats
from fleetmart.llm.arrays import flatten_bytes
from fleetmart.llm.corpus import read_table
from tests.comparing import assert_same_rows, index_by_key
from tests.llm.building import (
    make_documents_df,
    generate_text,
    perturb_text,
    make_dirty_documents_df,
)


def brute_force_repeats(
    texts: dict[int, str | None], window_size: int
) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (window := content[start : start + window_size]) in seen:
                repeat_mask[start : start + window_size] = b"\x01" * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(content)), repeat_mask.__getitem__)
            if is_repeat
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated = bytes(
            byte for byte, is_repeat in zip(content, repeat_mask) if not is_repeat
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(content),
            "spans": spans,
            "kept": deduplicated,
        }
    return results


def test_bwt_returns_bytes_preceding_sorted_suffixes():
    strings = [b"banana", b"", b"bandana", b"banana", b"\x00\xff"]
    suffixes = sorted(
        (text[start:], n, start)
        for n, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    result = bwt.transform(*flatten_bytes(pa.array(strings)))
    assert result.symbols.tolist() == [
        strings[n][start - 1] if start else 0 for _, n, start in suffixes
    ]
    assert result.heads.tolist() == [
        row for row, (_, _, start) in enumerate(suffixes) if start == 0
    ]


@pytest.mark.parametrize("depth", [1, 3, 6, 9])
def test_merged_shard_intervals_match_global_suffix_sort(depth):
    rng = Random(depth)
    strings = [bytes(rng.choices(b"\x00ab", k=rng.randrange(60))) for _ in range(30)]
    shards = [
        bwt.transform(*flatten_bytes(pa.array(strings[start : start + 10])))
        for start in (0, 10, 20)
    ]
    intervals, string_ids, starts = bwt.find_repeated_intervals(
        shards, np.array(list(map(len, strings))), depth
    )
    actual = [strings[n][start : start + depth] for n, start in zip(string_ids, starts)]
    windows = sorted(
        text[start : start + depth]
        for text in strings
        for start in range(len(text) - depth + 1)
    )
    assert actual == [window for window in windows if windows.count(window) > 1]
    assert (np.diff(intervals) == 0).tolist() == [
        len(commonprefix(pair)) == depth for pair in zip(actual, actual[1:])
    ]


def test_repeated_substrings_match_brute_force_on_sample(spark, sample_dir):
    expected = brute_force_repeats(
        dict(
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        ),
        100,
    )
    expected_rows = (
        (
            doc_id,
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            sha256(row["kept"]).hexdigest(),
        )
        for doc_id, row in expected.items()
    )
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected_rows)


def test_handles_dirty_rows_skewed_anchors_and_chunked_texts(cluster_like, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_FRAGMENTS_PER_ANCHOR", 3)
    monkeypatch.setattr(repeats, "WINDOWS_PER_PIECE", 5000)
    rng = Random(0)
    passage = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    texts = {
        -7: long_text,
        1: None,
        2: "",
        3: "é" * 50,
        4: "x" + "é" * 50,
        5: "a" * 99,
        6: "a" * 99,
        7: "abc" * 400,
    }
    texts |= {
        8: perturb_text(rng, long_text, 300),
        9: "y" + "é" * 50 + "è",
        10: "z" + "é" * 50 + "ê",
        11: "q" * 101,
    }
    texts |= {
        100 - n: f"{generate_text(rng, n % 9)} {passage} {generate_text(rng, n % 7)}"
        for n in range(60)
    }
    result_df = repeats.remove_repeated_spans(
        make_dirty_documents_df(
            cluster_like, texts, "spans", "content", "start", "kept"
        )
    )
    assert index_by_key(result_df, "doc_id") == brute_force_repeats(texts, 100)


def test_short_windows_match_brute_force_on_binary_alphabet(spark):
    rng = Random(1)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(80))) for n in range(60)}
    assert index_by_key(
        repeats.remove_repeated_spans(make_documents_df(spark, texts), 13), "doc_id"
    ) == brute_force_repeats(texts, 13)


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeated_spans(make_documents_df(spark, [])).collect() == []
