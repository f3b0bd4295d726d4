"""A bag-of-subwords text classifier (Joulin et al., 2016; Bojanowski et al., 2017).

Each character n-gram of each word is hashed to an embedding. A text is represented by the mean of
its embeddings, which a linear softmax layer maps to probabilities. A misspelt word keeps most of
its n-grams, so it scores much like the word seen in training.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from reelbase.llm.words import HASH_MULTIPLIER

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 21

# Zero vectors added to every bag, so a single n-gram cannot dominate a very short text's score.
PADDING = 500

_SPACE = ord(" ")
_WORD_BATCH_SIZE = 4096


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash bucket of each n-gram of the lowercased words, including word boundaries.

    Consecutive duplicate words count once, so a repeated word cannot dominate the score.
    """
    words = [word for word, _ in groupby(text.lower().split())]
    starts = range(0, len(words) + 1, _WORD_BATCH_SIZE)
    return np.concatenate(
        [_hash_ngrams(words[start : start + _WORD_BATCH_SIZE]) for start in starts]
    )


def _hash_ngrams(words: list[str]) -> np.ndarray:
    padded = f" {' '.join(words)} "
    characters = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    state = characters * HASH_MULTIPLIER
    within_word = np.ones(len(characters), bool)
    hashes = []
    for size in range(2, NGRAM_SIZES.stop):
        state = (state[:-1] ^ characters[size - 1 :]) * HASH_MULTIPLIER
        within_word = within_word[:-1]
        if size in NGRAM_SIZES:
            hashes.append(state[within_word])
        within_word = within_word & (characters[size - 1 :] != _SPACE)
    return (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class SubwordModel:
    """Trained model parameters. Any bucket not in ``buckets`` has a zero embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Return each text's probability of label 1. Texts with no words use only the bias."""
        # A two-class softmax depends only on the logit difference, which is linear.
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        bags = (margins[hash_subwords(text)] for text in texts)
        means = np.array([bag.sum(dtype=float) / (len(bag) + PADDING) for bag in bags])
        return 0.5 + 0.5 * np.tanh((means + self.bias[1] - self.bias[0]) / 2)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        dimensions: embedding dimension.
        max_subwords: maximum number of buckets with an embedding, which bounds the model size.
        min_evidence: minimum G statistic for a bucket that is more frequent under label 1 to get
            an embedding; the default corresponds to p < 0.01. Other buckets would only overfit
            rare words, or let harmless words offset offensive ones.
        steps: number of full-batch Adam steps.
        learning_rate: initial learning rate.
        decay: L2 regularisation strength.
    """

    dimensions: int = 8
    max_subwords: int = 1024
    min_evidence: float = 6.63
    steps: int = 300
    learning_rate: float = 0.05
    decay: float = 5e-3
    seed: int = 0


def fit(
    texts: Sequence[str], labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer on texts labelled 0 or 1.

    The classes are weighted equally, regardless of imbalance. With only one class, every text
    scores close to that label. With no examples, every text scores 0.5.
    """
    buckets = _select_predictive_buckets(texts, labels, config)
    rows, columns, freqs = _build_feature_matrix(texts, buckets)
    # Relative subword frequencies are tiny. Scaling them to around 1 balances the gradients.
    scale = 1 / np.median(freqs) if len(freqs) else 1.0
    freqs = freqs * scale
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]

    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.zeros(2)
    optimiser = _Adam(embeddings, weights, bias)
    for step in range(config.steps):
        margins = embeddings @ (weights[:, 1] - weights[:, 0])
        logits = (
            np.bincount(rows, freqs * margins[columns], len(texts)) + bias[1] - bias[0]
        )
        errors = (0.5 + 0.5 * np.tanh(logits / 2) - labels) * sample_weights
        bucket_grads = np.outer(
            np.bincount(columns, freqs * errors[rows], len(buckets)), (-1, 1)
        )
        optimiser.step(
            config.learning_rate * (1 - step / config.steps),
            bucket_grads @ weights.T + config.decay * embeddings,
            embeddings.T @ bucket_grads + config.decay * weights,
            errors.sum() * np.array((-1, 1)),
        )
    return SubwordModel(buckets, embeddings * scale, weights, bias)


def _select_predictive_buckets(
    texts: Sequence[str], labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets most associated with label 1, using a G-test on document frequency."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels):
        doc_freqs[label, hash_subwords(text)] += 1
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    buckets = np.flatnonzero(doc_freqs[1] > 1)
    buckets = buckets[
        doc_freqs[1, buckets] * class_sizes[0] > doc_freqs[0, buckets] * class_sizes[1]
    ]
    g_stats = np.zeros(len(buckets))
    for observed in (doc_freqs[:, buckets], class_sizes - doc_freqs[:, buckets]):
        expected = observed.sum(axis=0) * class_sizes / max(len(labels), 1)
        ratios = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_stats += 2 * (observed * np.log(ratios)).sum(axis=0)
    top_indices = np.argsort(-g_stats, kind="stable")[: config.max_subwords]
    return np.sort(buckets[top_indices[g_stats[top_indices] >= config.min_evidence]])


def _build_feature_matrix(
    texts: Sequence[str], buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix of the relative frequency of each of ``buckets`` in each text."""
    bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    entries = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for row, text in enumerate(texts):
        bag = bucket_to_column[hash_subwords(text)]
        columns, counts = np.unique(bag[bag >= 0], return_counts=True)
        entries.append(
            (np.full(len(columns), row), columns, counts / (len(bag) + PADDING))
        )
    return tuple(map(np.concatenate, zip(*entries)))


class _Adam:
    """The Adam optimiser (Kingma and Ba). Updates parameters in place."""

    def __init__(self, *parameters: np.ndarray):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
