from random import Random

import numpy as np

from fleetmart.llm import queries
from fleetmart.llm.corpus import read_table
from fleetmart.llm.decontamination import find_leaks
from fleetmart.llm.tiling import find_greedy_tiles
from tests.comparing import index_by_key
from tests.llm.building import (
    make_documents_df,
    make_df,
    generate_text,
    make_dirty_documents_df,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_matches(text: list, item: list, min_match: int) -> list[tuple]:
    text, item, tiles = list(text), list(item), []

    def get_match_length(t: int, i: int) -> int:
        return next(
            (
                n
                for n, (a, b) in enumerate(zip([*text[t:], None], [*item[i:], None]))
                if a is None or a != b
            )
        )

    while True:
        matches = (
            (get_match_length(t, i), -i, -t)
            for t in range(len(text))
            for i in range(len(item))
        )
        length, i, t = max(matches, default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((-t, -i, length))
        text[-t : length - t] = item[-i : length - i] = [None] * length


def test_greedy_tiles_match_brute_force_including_ties():
    rng = Random(0)
    for _ in range(300):
        text, item = (rng.choices(range(3), k=rng.randrange(30)) for _ in range(2))
        min_match = rng.randint(1, 4)
        assert find_greedy_tiles(
            np.array(text, int), np.array(item, int), min_match
        ) == brute_force_matches(text, item, min_match)


def test_detects_reordered_and_partial_leaks_in_dirty_data(cluster_like):
    rng = Random(1)
    a, b, c, d = (" ".join(f"{letter}{n}" for n in range(6)) for letter in "abcd")
    item = f"{a}. {b}, {c}? {d}"
    texts = {
        0: f"Before {item} after",
        1: f"{d.upper()}! filler {c}; {a}\n{b}",
        2: f"{a} filler {c}",
        3: f"{a} filler {c[:-3]}",
        4: f"{a} " * 50,
        5: f"{generate_text(rng, 60_000)} {item}",
        6: None,
        7: "",
        8: "too short",
    }
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, generate_text(rng, 20)),
    ]
    docs_df = make_dirty_documents_df(
        cluster_like, texts, "item_id", "tokens", "seeds", "coverage"
    )
    actual = index_by_key(
        find_leaks(docs_df, make_df(cluster_like, items, BENCHMARK_SCHEMA)),
        "doc_id",
        "item_id",
    )
    expected = {
        (doc_id, item_id): coverage
        for doc_id, coverage in {0: 1, 1: 1, 2: 0.5, 5: 1}.items()
        for item_id in (1, 2)
    }
    assert {key: row["coverage"] for key, row in actual.items()} == expected
    assert [tuple(tile.values()) for tile in actual[1, 1]["tiles"]] == [
        (13, 0, 12),
        (7, 12, 6),
        (0, 18, 6),
    ]
    assert actual[5, 1]["tiles"] == [
        {"text_start": 60_000, "item_start": 0, "length": 24}
    ]


def test_prefix_shared_by_all_items_counts_towards_coverage(spark):
    prefix = "which of the following is true"
    items = [
        (n, " ".join([prefix, *(f"w{n}x{k}" for k in range(14))])) for n in range(40)
    ] + [(99, f"{prefix} now")]
    docs_df = make_documents_df(
        spark, [prefix, f"w7x3 w7x4 w7x5 w7x6 and {prefix}", "w8x3 w8x4 w8x5 w8x6"]
    )
    actual = index_by_key(
        find_leaks(docs_df, make_df(spark, items, BENCHMARK_SCHEMA)),
        "doc_id",
        "item_id",
    )
    assert actual.keys() == {(0, 99), (1, 99), (1, 7)}


def test_detects_verbatim_leaks_in_sample_and_flags_few_documents(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    actual = index_by_key(queries.benchmark_leaks(spark, sample_dir), "doc_id")
    docs = read_table(spark, sample_dir, "documents").collect()
    verbatim_leaks = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    ]
    assert len(actual) == len(docs) and verbatim_leaks
    assert all(
        item_id in actual[doc_id]["item_ids"] for doc_id, item_id in verbatim_leaks
    )
    assert sum(row["contaminated"] for row in actual.values()) < len(docs) / 20


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    text = "one two three four five"
    assert (
        find_leaks(
            make_documents_df(spark, []), make_df(spark, [(1, text)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, [text]), make_df(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
