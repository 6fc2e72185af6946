from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fleetmart.errors import ParameterError
from fleetmart.llm.fingerprints import OrderMinHash
from tests.comparing import to_records
from tests.llm.building import make_documents_df, generate_text, make_dirty_documents_df


def likeness(hasher: OrderMinHash, left: str, right: str) -> float:
    left_hashes, right_hashes = (
        np.frombuffer(bytes.fromhex(fingerprint), ">u4")
        for fingerprint in hasher.of_texts(pa.array([left, right]))
    )
    return (left_hashes == right_hashes).mean()


def pair_collision_probability(left: str, right: str, k: int) -> float:
    """Return the probability that the two lowest-hash (k-mer, occurrence) pairs are in both texts in the same order."""

    def get_kmer_positions(text: str) -> dict:
        content = text.encode()
        occurrences = Counter()
        positions = {}
        for start in range(len(content) - k + 1):
            occurrences[kmer := content[start : start + k]] += 1
            positions[kmer, occurrences[kmer]] = start
        return positions

    left_positions = get_kmer_positions(left)
    right_positions = get_kmer_positions(right)
    shared_positions = np.array(
        [right_positions[kmer] for kmer in left_positions if kmer in right_positions]
    )
    union_size = len(left_positions | right_positions)
    return np.triu(shared_positions[:, None] < shared_positions).sum() / (
        union_size * (union_size - 1) / 2
    )


A, B, C = (generate_text(Random(seed), 60) for seed in range(3))


@pytest.mark.parametrize("other", [A + B, B + A, A + C, A + B + A + B, C])
def test_similarity_approximates_exact_collision_probability(other):
    actual = likeness(OrderMinHash(tuples=4096), A + B, other)
    assert actual == pytest.approx(
        pair_collision_probability(A + B, other, 8), abs=0.04
    )


def test_detecting_reordered_passages_requires_tuple_size_above_one():
    assert likeness(OrderMinHash(tuple_size=1), A + B, B + A) > 0.9
    assert likeness(OrderMinHash(tuple_size=3), A + B, B + A) < 0.45


def test_dirty_rows_are_preserved_and_identical_texts_share_fingerprint(cluster_like):
    hasher = OrderMinHash()
    long_text = generate_text(Random(5), 100_000)
    texts = {
        0: A,
        1: None,
        2: "",
        3: "abc",
        4: "abd",
        5: long_text,
        6: "a" * 50,
        7: "a" * 500,
        8: A,
        9: long_text[:300_000],
    }
    fingerprints_df = make_dirty_documents_df(
        cluster_like, texts, "fingerprint"
    ).withColumn("fingerprint", hasher.fingerprint("text"))
    reference_fingerprint = next(hasher.of_texts(pa.array([A])))
    actual = to_records(
        fingerprints_df.withColumn(
            "near", hasher.likeness(col("fingerprint"), lit(reference_fingerprint))
        )
    )
    assert len(actual) == len(texts) + 3
    assert len({(row["text"] or "", row["fingerprint"]) for row in actual}) == 8
    assert len({row["fingerprint"] for row in actual}) == 8
    assert all(row["near"] == (row["text"] == A) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents_df(spark, [])
        .select(OrderMinHash().fingerprint("text"))
        .collect()
        == []
    )


def test_rejects_non_power_of_two_tuple_count():
    with pytest.raises(ParameterError):
        OrderMinHash(tuples=48)
