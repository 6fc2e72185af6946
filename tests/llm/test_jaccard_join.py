from fractions import Fraction
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmart.llm import equivalent_sql, jaccard_join, queries
from fleetmart.llm.partenum import PartEnum
from tests.comparing import assert_same_rows
from tests.llm.building import (
    make_documents_df,
    generate_text,
    perturb_text,
    make_dirty_documents_df,
)


def expected_duplicate_classes(table: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(equivalent_sql.NEAR_DUPLICATE_CLASSES).fetchall()


@pytest.mark.parametrize(
    ("threshold", "subparts", "omitted"),
    [("4/5", 3, 1), ("1/2", 4, 2), ("9/10", 1, 0), ("1", 3, 1)],
)
def test_sets_at_threshold_always_share_a_signature(threshold, subparts, omitted):
    rng = np.random.default_rng(0)
    scheme = PartEnum(Fraction(threshold), subparts, omitted)
    for num_shared in [*range(1, 140), 255, 256, 1000]:
        union = rng.integers(
            1 << 64, size=int(num_shared / Fraction(threshold)), dtype=np.uint64
        )
        for num_left_only in {
            0,
            (len(union) - num_shared) // 2,
            len(union) - num_shared,
        }:
            a, b = (
                scheme.signatures(shingles, shingles % 3 == 0)
                for shingles in (
                    union[: num_left_only + num_shared],
                    union[num_left_only:],
                )
            )
            assert np.intersect1d(a, b).size


def test_sets_that_share_only_boilerplate_share_no_signature():
    rng = np.random.default_rng(1)
    scheme = PartEnum(Fraction(4, 5))
    boilerplate, *unique_sets = rng.integers(1 << 64, size=(201, 100), dtype=np.uint64)
    signatures = np.concatenate(
        [
            scheme.signatures(np.append(boilerplate, shingles), np.arange(200) < 100)
            for shingles in unique_sets
        ]
    )
    assert len(np.unique(signatures)) == len(signatures)


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    expected = expected_duplicate_classes(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


@pytest.mark.parametrize("scouts", [0, 3])
def test_chains_dense_clusters_and_dirty_rows_match_sql_with_small_blocks(
    cluster_like, monkeypatch, scouts
):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 5)
    monkeypatch.setattr(jaccard_join, "SCOUTS", scouts)
    rng = Random(scouts)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(perturb_text(rng, chain[-1], 1))
    words = [f"w{n}" for n in range(30)]
    texts = [
        *chain,
        *(perturb_text(rng, base_text, rng.randint(1, 4)) for _ in range(150)),
        *["Same  words"] * 120,
    ]
    texts += [" ".join(words[:count]) for count in (8, 9, 11, 20, 24, 30)]
    texts += [
        long_text,
        perturb_text(rng, long_text, 100),
        None,
        "",
        "",
        " \t\n",
        "same\x0bWORDS",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    texts = dict(zip(rng.sample(range(-200, 200), len(texts)), texts))
    actual_df = jaccard_join.cluster_by_jaccard(
        make_dirty_documents_df(
            cluster_like, texts, "component_id", "n_shingles", "block", "leader"
        )
    )
    assert_same_rows(
        actual_df,
        expected_duplicate_classes(
            pa.table({"doc_id": list(texts), "text": list(texts.values())})
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.cluster_by_jaccard(make_documents_df(spark, [])).collect() == []
