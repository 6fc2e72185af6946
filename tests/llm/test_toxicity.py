import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetmart.llm import queries, text_cnn
from fleetmart.llm.corpus import read_table
from fleetmart.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    classify_toxicity,
    train,
)
from tests.comparing import index_by_key, to_records
from tests.llm.building import (
    make_documents_df,
    make_df,
    generate_text,
    make_dirty_documents_df,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for insults.
TOXIC_WORDS = ("grobnik", "snarfle", "wuzzock")


def generate_toxic_text(rng: Random) -> str:
    words = generate_words(rng, 40) + rng.choices(TOXIC_WORDS, k=4)
    rng.shuffle(words)
    return " ".join(words)


def generate_examples(count: int) -> dict[int, str]:
    rng = Random(0)
    return {
        n: (
            generate_toxic_text(rng)
            if n % 4 == 0
            else generate_text(rng, rng.randint(1, 200))
        )
        for n in range(count)
    }


def test_gradients_match_finite_differences():
    texts = pa.array(generate_examples(12).values())
    labels = (np.arange(12) % 4 == 0).astype(float)
    features = [text_cnn.extract_word_features(texts[n : n + 1])[0] for n in range(12)]
    model = text_cnn.fit(
        features, labels, text_cnn.TrainingConfig(buckets=1 << 10, steps=3)
    )
    model = text_cnn.TextCnn(
        model.owners,
        model.embeddings.astype(float),
        [filter_bank.astype(float) for filter_bank in model.filters],
        *(weights.astype(float) for weights in model.dense_weights[-3:]),
    )

    def compute_loss() -> float:
        scores = model.probabilities(texts)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    dense_grads, sparse_grads = model.gradients(
        [model.rows_of(doc_features) for doc_features in features], labels
    )
    embedding_grad = np.zeros_like(model.embeddings)
    for row_indices, grad in sparse_grads:
        np.add.at(embedding_grad, row_indices, grad)
    for weights, grad in zip(
        [*model.dense_weights, model.embeddings], [*dense_grads, embedding_grad]
    ):
        perturbation = 1e-7 * np.random.default_rng(0).standard_normal(weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (grad * perturbation).sum(), rel=0.02
        )
        weights -= perturbation


def test_classifier_separates_toxic_from_clean_on_holdout_set(spark):
    # Only the largest sample has enough held-out toxic documents to be robust to a few mislabeled rows.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    holdout_rows = to_records(scored_df.filter("held_out"))
    toxic_scores, clean_scores = (
        np.array([row["score"] for row in holdout_rows if row["toxic"] == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.95
    assert (toxic_scores >= 0.7).mean() > 0.9 and (clean_scores >= 0.7).mean() < 0.02
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in holdout_rows)


def test_handles_dirty_rows_and_detects_toxicity_at_end_of_long_text(cluster_like):
    rng = Random(1)
    long_text = "ka lo mi " * 30_000
    texts = generate_examples(120) | {
        200: None,
        201: "",
        202: long_text,
        203: long_text + " ".join(TOXIC_WORDS * 2),
        204: generate_toxic_text(rng),
    }
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    docs_df = make_dirty_documents_df(
        cluster_like, texts, "score", "toxic", "threshold", "size"
    )
    actual = index_by_key(
        classify_toxicity(docs_df, make_df(cluster_like, labels, LABELS_SCHEMA)),
        "doc_id",
    )
    assert actual.keys() == texts.keys()
    assert {doc_id for doc_id, row in actual.items() if row["rejected"]} == {
        *range(0, 120, 4),
        203,
        204,
    }
    assert 0 <= actual[200]["score"] == pytest.approx(actual[201]["score"])


def test_calibrates_threshold_per_language(spark):
    scores = {"en": (0.1, 0.95), "de": (0.2, 0.405), "fr": (0.855, 0.97)}
    rows = [
        (lang, score, toxic)
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 10
    thresholds_df = calibrate_thresholds(
        make_df(spark, [*rows, ("es", 0.05, 1)], "lang string, score double, toxic int")
    )
    assert dict(thresholds_df.collect()) == {
        "en": 0.7,
        "de": 0.4,
        "fr": 0.86,
        "es": 0.7,
    }


def test_training_respects_sample_limits(spark):
    texts = generate_examples(200)
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts], LABELS_SCHEMA
    )
    _, training_ids = train(
        make_documents_df(spark, texts),
        labels_df,
        SampleLimits(texts=10, text_bytes=4000),
    )
    assert sum(doc_id % 4 == 0 for doc_id in training_ids) == 10
    assert (
        0
        < sum(len(texts[doc_id].encode()) for doc_id in training_ids if doc_id % 4)
        <= 4000
    )


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    empty_labels_df = make_df(spark, [], LABELS_SCHEMA)
    assert classify_toxicity(
        make_documents_df(spark, ["grobnik"]), empty_labels_df
    ).collect() == [(0, 0.5, 0.7, False)]
    assert (
        classify_toxicity(make_documents_df(spark, []), empty_labels_df).collect() == []
    )


def test_training_memory_is_released_to_os(spark, monkeypatch):
    original_fit = text_cnn.fit
    retained_arrays = []
    rss_peaks = []

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def fit_with_fragmented_heap(texts, labels):
        # Simulate a full sample with 128 MiB of small arrays. Retaining a few keeps the heap from shrinking.
        arrays = [np.ones(4096) for _ in range(4096)]
        retained_arrays.extend(arrays[::-64])
        rss_peaks.append(get_rss_bytes())
        return original_fit(texts, labels)

    monkeypatch.setattr(text_cnn, "fit", fit_with_fragmented_heap)
    classify_toxicity(
        make_documents_df(spark, ["one", "two"]), make_df(spark, [], LABELS_SCHEMA)
    )
    assert get_rss_bytes() < rss_peaks[0] - (64 << 20)
