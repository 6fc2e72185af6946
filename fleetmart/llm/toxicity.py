"""Toxicity filtering with a convolutional classifier and a calibrated threshold for each language."""

import ctypes
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.llm import text_cnn
from fleetmart.llm.arrays import chunk_texts
from fleetmart.llm.corpus import TEXT_BYTES, deduplicate_by_doc_id, sample_texts
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import materialize, workspace

DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100
# Moving a threshold by 0.1 from the default costs as much as half a misclassification.
THRESHOLD_SHIFT_PENALTY = 5
# One fold of the distinct texts is held out from training, so even a small labelled set leaves calibration data.
CALIBRATION_FOLDS = 8


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of distinct texts and bytes collected per class for training."""

    texts: int = 2000
    text_bytes: int = 5 << 20


def _clean_labels(labels: DataFrame) -> DataFrame:
    return aggregate(
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="max(toxic)",
    )


def train(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> tuple[text_cnn.TextCnn, list[int]]:
    """Train on a bounded sample of the labelled documents, and return the model and the sampled document ids."""
    labelled = project(
        docs, "doc_id", size=f"length({TEXT_BYTES})", text_key=f"xxhash64({TEXT_BYTES})"
    )
    labelled = labelled.join(_clean_labels(labels), "doc_id").filter(
        f"pmod(text_key, {CALIBRATION_FOLDS}) > 0"
    )
    with workspace(docs.sparkSession) as checkpoint:
        deduped = checkpoint(
            aggregate(labelled, ["text_key", "size", "toxic"], doc_id="min(doc_id)")
        )
        samples = [
            sample_texts(
                docs, deduped.filter(f"toxic = {y}"), limits.texts, limits.text_bytes
            )
            for y in (0, 1)
        ]
    ids, texts = (column.combine_chunks() for column in pa.concat_tables(samples))
    features = [
        text_cnn.extract_word_features(texts[row : row + 1])[0]
        for row in range(len(texts))
    ]
    return (
        text_cnn.fit(features, np.repeat([0, 1], [len(sample) for sample in samples])),
        ids.to_pylist(),
    )


def _release_freed_memory() -> None:
    """Return memory freed after training to the OS; the Arrow and libc (NumPy) allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def score(spark: SparkSession, model: text_cnn.TextCnn, text: Column | str) -> Column:
    """Return the probability that a text is toxic, using the full text as the only input."""
    broadcast_weights = spark.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        classifier = text_cnn.TextCnn(**broadcast_weights.value)
        return pa.array(
            np.concatenate(
                [classifier.probabilities(texts[span]) for span in chunk_texts(texts)]
            )
        )

    return toxicity(text)


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `threshold` that minimizes misclassifications per language, given `lang`, `score` and `toxic`.

    A small penalty for deviating from the default breaks ties and regularizes languages with few labels.
    """
    binned = (
        add_columns(scored, step=f"floor(score * {THRESHOLD_STEPS})")
        .groupBy("lang", "step", "toxic")
        .count()
    )
    histograms = aggregate(
        binned, ["lang"], bins="collect_list(struct(step, toxic, count))"
    )
    errors = "aggregate(bins, 0L, (sum, bin) -> sum + IF((bin.step >= cut) = (bin.toxic = 1), 0, bin.count))"
    cost = f"{errors} + {THRESHOLD_SHIFT_PENALTY} * abs(cut / {THRESHOLD_STEPS} - {DEFAULT_THRESHOLD})"
    best = f"array_min(transform(sequence(1, {THRESHOLD_STEPS - 1}), cut -> struct({cost} AS cost, cut AS cut)))"
    return project(histograms, "lang", threshold=f"{best}.cut / {THRESHOLD_STEPS}")


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return each document's `doc_id`, `score`, the `threshold` for its `lang`, and `rejected` (score >= threshold).

    `labels` has `doc_id` and `toxic`. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1.
    Thresholds are calibrated on all labelled documents not used for training. A null language is its own group, and
    languages without calibration data use the default threshold. A null or empty text is scored as having no words.
    With no labels, every score is 0.5 and nothing is rejected.
    """
    docs = deduplicate_by_doc_id(docs.select("doc_id", "text", "lang"))
    model, train_ids = train(docs, labels, limits)
    _release_freed_memory()
    scores = docs.withColumn("score", score(docs.sparkSession, model, "text"))
    scores = materialize(project(scores, "doc_id", "score", lang="coalesce(lang, '')"))
    held_out = _clean_labels(labels).filter(
        f"doc_id NOT IN ({', '.join(map(str, train_ids))})" if train_ids else "true"
    )
    with_thresholds = lookup_join(
        scores, calibrate_thresholds(scores.join(held_out, "doc_id")), "lang", "left"
    )
    with_thresholds = with_thresholds.fillna({"threshold": DEFAULT_THRESHOLD})
    return project(
        with_thresholds, "doc_id", "score", "threshold", rejected="score >= threshold"
    )
