"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional neural networks for sentence
classification" (2014): hashed word embeddings, filters of several widths, max pooling and a logistic output.

The model uses k-max pooling (Kalchbrenner, Grefenstette and Blunsom, 2014) and passes the text length to the
output layer, so it can distinguish an isolated word in a long text from repeated abuse.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetmart.llm.arrays import lengths_to_offsets, run_start_mask
from fleetmart.llm.words import split_alphanumeric_words

STEM_LENGTHS = (4, 6)
FEATURES_PER_WORD = 1 + len(STEM_LENGTHS)
POOLING_TOP_K = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.004
    embedding_rate: float = 1.0
    word_dropout: float = 0.25
    seed: int = 0


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word and stem hashes per word, and the text offsets. Inflected forms share stem hashes."""
    words = split_alphanumeric_words(texts)
    stems = (
        words.stem_hashes(stem_length) + stem_length for stem_length in STEM_LENGTHS
    )
    return np.column_stack([words.hashes(), *stems]).astype(np.uint32), words.offsets


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class TextCnn:
    """The model and its weights. A word vector is the sum of the `embeddings` rows of the word's features.

    With max pooling, a single hash collision could determine a text's score, so each bucket is reserved for the
    feature recorded in `owners`. All other features map to row 0, which stays zero and is also used for padding.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features, offsets = extract_word_features(texts)
        indices, bounds = self._padded(self.rows_of(features), np.diff(offsets))
        responses = self._convolve(self._embed(indices))
        top_k = np.array(
            [
                np.sort(responses[:, start:end])[:, -POOLING_TOP_K:]
                for start, end in pairwise(bounds)
            ]
        )
        return _sigmoid(
            self._summary(top_k, bounds).astype(float) @ self.output + self.output_bias
        )

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        buckets = features & (len(self.owners) - 1)
        return (buckets * (self.owners[buckets] == features)).astype(np.int32)

    @property
    def dense_weights(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.output, self.output_bias]

    @property
    def _margin(self) -> int:
        return max(POOLING_TOP_K, *map(len, self.filters))

    def _padded(
        self, indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices with padding around each text, and the bounds of each text's filter positions."""
        padding = self._margin
        bounds = lengths_to_offsets(lengths + padding)
        padded = np.zeros((FEATURES_PER_WORD, bounds[-1] + padding), np.intp)
        padded[
            :,
            np.arange(len(indices))
            + padding * np.repeat(np.arange(1, len(lengths) + 1), lengths),
        ] = indices.T
        return padded, bounds

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return self.embeddings.take(indices, axis=0).sum(axis=0)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the filter responses with shape (filters, positions)."""
        positions = len(vectors) - self._margin
        return np.concatenate(
            [
                sum(
                    tap @ vectors[shift : shift + positions].T
                    for shift, tap in enumerate(bank)
                )
                for bank in self.filters
            ]
        )

    def _summary(self, top_k: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Build the output layer's input for each text: its pooled ReLU activations, then its log padded length."""
        activations = np.maximum(top_k + self.filter_bias[:, None], 0).reshape(
            len(top_k), -1
        )
        return np.column_stack([activations, np.log(np.diff(bounds), dtype=np.float32)])

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], list[tuple]]:
        """Return mean log loss gradients for the dense weights, and (indices, gradients) pairs for the embeddings."""
        indices, bounds = self._padded(
            np.concatenate(texts), np.array([len(text) for text in texts])
        )
        vectors = self._embed(indices)
        responses = self._convolve(vectors)
        top_k_pos = np.array(
            [
                a + responses[:, a:b].argsort()[:, -POOLING_TOP_K:]
                for a, b in pairwise(bounds)
            ]
        )
        pooled = self._summary(
            responses[np.arange(len(responses))[:, None], top_k_pos], bounds
        )
        d_logits = (_sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )
        d_top_k = (np.outer(d_logits, self.output) * (pooled > 0))[:, :-1].reshape(
            top_k_pos.shape
        )

        d_filters, d_embeddings = [], []
        num_banks = len(self.filters)
        for bank, starts, grad in zip(
            self.filters, np.hsplit(top_k_pos, num_banks), np.hsplit(d_top_k, num_banks)
        ):
            windows = starts + np.arange(len(bank))[:, None, None, None]
            d_filters.append(np.einsum("tfk,wtfkd->wfd", grad, vectors[windows]))
            d_embeddings.append(
                (indices[:, windows], np.einsum("tfk,wfd->wtfkd", grad, bank))
            )
        return [
            *d_filters,
            d_top_k.sum(axis=(0, 2)),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ], d_embeddings


def _compute_document_frequencies(
    texts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and the number of texts containing each."""
    sorted_texts = (np.sort(text, axis=None) for text in texts)
    distinct = np.concatenate(
        [
            np.zeros(0, np.uint32),
            *(values[run_start_mask(values)] for values in sorted_texts),
        ]
    )
    return np.unique(distinct, return_counts=True)


def _init_model(
    texts: list[np.ndarray], training: TrainingConfig, rng: np.random.Generator
) -> TextCnn:
    """Initialize a model, assigning each bucket to its most frequent feature that occurs in at least two texts."""
    features, counts = _compute_document_frequencies(texts)
    ranked_features = features[counts > 1][
        np.argsort(-counts[counts > 1], kind="stable")
    ]
    buckets, first_indices = np.unique(
        ranked_features & (training.buckets - 1), return_index=True
    )
    owners = np.zeros(training.buckets, np.uint32)
    owners[buckets] = ranked_features[first_indices]

    def randn(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    embeddings = np.zeros((training.buckets, training.dimensions), np.float32)
    embeddings[buckets] = randn(0.02, len(buckets), training.dimensions)
    filters = [
        randn(0.2, width, training.filters_per_width, training.dimensions)
        for width in training.widths
    ]
    units = len(filters) * training.filters_per_width
    return TextCnn(
        owners,
        embeddings,
        filters,
        randn(0, units),
        randn(0.05, units * POOLING_TOP_K + 1),
        randn(0, 1),
    )


def _compute_bucket_lift(
    texts: list[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Return each bucket's normalized lift over the base rate, using a lower confidence bound on its positive rate."""
    class_counts = np.zeros((2, buckets))
    for label in (0, 1):
        indices, counts = _compute_document_frequencies(
            [text for text, y in zip(texts, labels) if y == label]
        )
        class_counts[label, indices] = counts
    prior = labels.mean()
    total = class_counts.sum(axis=0) + 2
    positive_rate = (class_counts[1] + 2 * prior) / total
    return np.maximum(
        positive_rate - np.sqrt(positive_rate * (1 - positive_rate) / total) - prior, 0
    ) / (1 - prior)


def fit(
    texts: list[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train on features from `extract_word_features`, using class-balanced batches.

    One embedding channel is initialized with the bucket lift, so a few dozen examples are enough for the filters to
    find predictive words. Dense weights use Adam; embeddings use plain SGD, which keeps updates to rare words small.
    If either class is missing, training is skipped and the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(training.seed)
    model = _init_model(texts, training, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.output[:] = 0
        model.output_bias[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    texts = [model.rows_of(text) for text in texts]
    model.embeddings[:, 0] = _compute_bucket_lift(texts, labels, training.buckets)
    model.embeddings[0] = 0
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in model.dense_weights
    ]
    for step in range(1, training.steps + 1):
        batch = np.concatenate(
            [rng.choice(members, training.batch_size // 2) for members in class_indices]
        )
        masked_texts = [
            texts[i] * (rng.random((len(texts[i]), 1)) >= training.word_dropout)
            for i in batch
        ]
        dense_grads, sparse_grads = model.gradients(
            masked_texts, labels[batch].astype(np.float32)
        )
        for weights, grad, (m, v) in zip(model.dense_weights, dense_grads, moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                training.learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
        for indices, grad in sparse_grads:
            np.subtract.at(model.embeddings, indices, training.embedding_rate * grad)
        model.embeddings[0] = 0
    return model
