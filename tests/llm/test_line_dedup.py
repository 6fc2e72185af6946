from itertools import combinations
from random import Random

import pytest

from fleetmart.llm.line_dedup import (
    LshConfig,
    _compute_band_hashes,
    _extract_lines,
    dedup_lines,
)
from fleetmart.llm.union_find import union_edges
from fleetmart.sources.scratch import workspace
from tests.comparing import index_by_key
from tests.llm.building import (
    make_documents_df,
    make_df,
    generate_text,
    perturb_text,
    make_dirty_documents_df,
)


def brute_force_removed_lines(texts: dict[int, str | None]) -> dict[int, list[int]]:
    """Return the line indices to remove from each document by comparing all pairs of lines."""
    lines = {
        (doc_id, line_idx): raw_line.strip(" \t\r")
        for doc_id, text in texts.items()
        for line_idx, raw_line in enumerate((text or "").split("\n"))
    }
    shingle_sets = {
        line_key: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
        for line_key, line in lines.items()
        if line
    }
    roots = {line_key: line_key for line_key in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if roots[a] != roots[b] and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                line_key: min_root if root == max_root else root
                for line_key, root in roots.items()
            }
    return {
        doc_id: [
            line_idx
            for (line_doc_id, line_idx), root in roots.items()
            if line_doc_id == doc_id and root != (doc_id, line_idx)
        ]
        for doc_id in texts
    }


def test_dedup_matches_brute_force_on_clusters_chains_and_edge_cases(
    cluster_like, monkeypatch
):
    monkeypatch.setattr("fleetmart.llm.line_dedup.MEMBERS_PER_LANE", 4)
    rng = Random(0)
    base_line = generate_text(rng, 40)
    long_line = generate_text(rng, 20_000)
    chain = [generate_text(rng, 40)]
    for _ in range(8):
        chain.append(perturb_text(rng, chain[-1], 1))
    lines = [
        *chain,
        *(perturb_text(rng, base_line, rng.randint(1, 3)) for _ in range(50)),
        *["Home", " Home\r"] * 10,
    ]
    lines += [generate_text(rng, 10) for _ in range(30)] + ["", " ", "home"] * 3
    rng.shuffle(lines)
    texts = {i - 5: "\n".join(lines[i::20]) for i in range(20)}
    texts |= {
        20: None,
        21: "",
        22: "\n\n",
        23: long_line,
        24: f"{perturb_text(rng, long_line, 50)}\n",
    }
    texts |= {
        25: "😀bcdefghijk",
        26: "😀bcdefghijkl",
        27: "mnopqrstuv",
        28: "mnopqrstuvw",
    }
    actual = index_by_key(
        dedup_lines(
            make_dirty_documents_df(
                cluster_like, texts, "line", "key", "root", "removed_lines"
            )
        ),
        "doc_id",
    )

    expected = brute_force_removed_lines(texts)
    assert expected[26] == [0] and expected[28] == []
    assert {doc_id: row["removed_lines"] for doc_id, row in actual.items()} == expected
    for doc_id, text in texts.items():
        expected_text = text and "\n".join(
            line
            for line_idx, line in enumerate(text.split("\n"))
            if line_idx not in expected[doc_id]
        )
        assert (
            actual[doc_id]["text"] == expected_text and actual[doc_id]["key"] == "other"
        )


def test_high_recall_at_similarity_threshold(spark):
    rng = Random(1)
    lines = [
        "".join(rng.choices("abcdefghij", k=7 + 5 * rng.randint(4, 40)))
        for _ in range(1000)
    ]
    docs_df = make_documents_df(
        spark, [f"{line}\n{line[(len(line) - 7) // 5 :]}" for line in lines]
    )
    assert LshConfig().recall(0.8) > 0.99
    assert dedup_lines(docs_df).filter("removed_lines = array(1)").count() >= 985


def test_deduplicates_all_repetitive_lines_with_identical_shingles(spark):
    rng = Random(3)
    phrases = [
        "".join(rng.choices("abcdefghij", k=rng.randint(12, 40))) for _ in range(60)
    ]
    equal_length = [
        f"{phrase * 200}\n{(phrase[1:] + phrase[0]) * 200}" for phrase in phrases[:30]
    ]
    unequal_length = [f"{phrase * 2}\n{phrase * 300}" for phrase in phrases[30:]]
    texts = [*equal_length, *unequal_length, f"{'=' * 9}\n{'=' * 5000}"]
    assert dedup_lines(make_documents_df(spark, texts)).filter(
        "removed_lines = array(1)"
    ).count() == len(texts)


def test_high_recall_for_repetitive_lines_at_similarity_threshold(spark):
    rng, texts = Random(4), []
    for i in range(1000):
        suffix_length = rng.randint(4, 20)
        phrase = "".join(rng.choices("abcdefghij", k=4 * suffix_length))
        line = phrase * 40
        suffix = "".join(rng.choices("klmnopqrst", k=suffix_length))
        texts.append(f"{line}\n{line[suffix_length:] if i % 2 else phrase * 3}{suffix}")
    assert (
        dedup_lines(make_documents_df(spark, texts))
        .filter("removed_lines = array(1)")
        .count()
        >= 985
    )


def test_band_hashing_does_not_build_shingle_arrays(spark, capsys):
    _compute_band_hashes(
        _extract_lines(make_documents_df(spark, ["a line of some words"])), LshConfig()
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "partial_min" in plan
        and "transform(" not in plan
        and "array_distinct" not in plan
    )


@pytest.mark.parametrize("shingles", [5, 10, 40, 500])
def test_short_and_long_pairs_at_threshold_share_an_lsh_bucket(spark, shingles):
    rng = Random(5)
    lines = ["".join(rng.choices("abcdefgé梦😀", k=7 + shingles)) for _ in range(4000)]
    rows = enumerate(text for line in lines for text in (line, line[shingles // 5 :]))
    band_hashes = index_by_key(
        _compute_band_hashes(
            make_df(spark, rows, "key bigint, line string"), LshConfig()
        ),
        "key",
    )
    buckets = [set(band_hashes[key]["buckets"]) for key in range(2 * len(lines))]
    assert sum(
        bool(original & truncated)
        for original, truncated in zip(buckets[::2], buckets[1::2])
    ) > 0.99 * len(lines)
    assert not any(
        original & unrelated for original, unrelated in zip(buckets[::2], buckets[2::2])
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_union_find_merges_long_paths_and_extends_existing_forest(spark):
    nodes = Random(2).sample(range(-30, 30), 60)
    schema = "a bigint, b bigint"
    with workspace(spark) as materialize:
        forest_df = union_edges(
            make_df(
                spark, [*zip(nodes, nodes[1:]), (70, 71), (80, 80), (90, 91)], schema
            ),
            materialize,
        )
        forest_df = union_edges(
            make_df(spark, [(71, 29)], schema), materialize, forest_df
        )
        assert dict(forest_df.collect()) == dict.fromkeys(
            [*range(-29, 30), 70, 71], -30
        ) | {91: 90}
