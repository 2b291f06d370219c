"""A fastText-style text classifier on averaged subword embeddings (Joulin et al., 2016), implemented in NumPy.

Words, word bigrams and character n-grams are hashed into one embedding table. A text is represented by the average of
its embeddings, with each feature type weighted equally, and a softmax layer converts that into class probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import GOLDEN_GAMMA, pair_names, row_sums
from spokeline.llm.words import Words

# Character n-grams are computed over UTF-8 bytes, so a 4-gram fits in one 32-bit integer.
_GRAM_LENGTHS = (2, 3, 4)
_NUM_FEATURE_TYPES = 2 + len(_GRAM_LENGTHS)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training 2**`bucket_bits` embeddings of size `dimensions`.

    Training runs for at least `epochs` epochs and at least `steps` steps.
    """

    bucket_bits: int = 19
    dimensions: int = 8
    epochs: int = 3
    steps: int = 3000
    rate: float = 0.2
    seed: int = 0


def features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one ragged array (buckets, offsets) per feature type, with the hash bucket of every occurrence."""
    words = Words(texts)
    word_hashes = words.names()
    yield (word_hashes >> (64 - bucket_bits)).view(np.int64), words.bounds

    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
    # All repeated-word bigrams share one embedding, so keyword stuffing detection generalizes to unseen words.
    bigram_hashes = np.where(
        prev_hashes == word_hashes, GOLDEN_GAMMA, pair_names(prev_hashes, word_hashes)
    )
    yield (bigram_hashes >> (64 - bucket_bits)).view(np.int64), words.bounds

    ngrams = byte_values = words.data.astype(np.uint32)
    for _ in _GRAM_LENGTHS:
        prefixes = np.roll(ngrams, 1)
        prefixes[words.text_bounds[:-1]] = ord(" ")
        ngrams = (prefixes << 8) | byte_values
        yield (ngrams * np.uint32(GOLDEN_GAMMA >> 32)) >> (
            32 - bucket_bits
        ), words.text_bounds


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. Averaging and the output layer are linear, so it stores per-class `logits` for each bucket.

    `bias` holds the log class priors, so a text with only unseen features falls back to the prior distribution.
    """

    logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities with shape (classes, texts)."""
        logit_sums = np.zeros((len(self.logits), len(texts)))
        for buckets, offsets in features(texts, self.logits.shape[1].bit_length() - 1):
            buckets, feature_counts = buckets.astype(np.intp), np.maximum(
                np.diff(offsets), 1
            )
            logit_sums += [
                row_sums(class_logits.take(buckets), offsets, np.float64)
                / feature_counts
                for class_logits in self.logits
            ]
        return _softmax(logit_sums / _NUM_FEATURE_TYPES + self.bias[:, None])

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        num_classes: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> SubwordModel:
        """Minimize cross-entropy with SGD, one text per step, using a linearly decaying learning rate."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
        output_weights = rng.normal(
            0, config.dimensions**-0.5, (num_classes, config.dimensions)
        ).astype(np.float32)
        bias = np.log(
            (np.bincount(labels, minlength=num_classes) + 1)
            / (len(labels) + num_classes),
            dtype=np.float32,
        )
        examples = [
            _compute_bucket_weights(texts.slice(row, 1), config.bucket_bits)
            for row in range(len(texts))
        ]
        epochs = max(config.epochs, -(-config.steps // max(len(examples), 1)))
        example_order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(epochs)]
        )

        for row, learning_rate in zip(
            example_order,
            np.linspace(config.rate, 0, len(example_order), endpoint=False).tolist(),
        ):
            buckets, weights = examples[row]
            active_embeddings = embeddings.take(buckets, axis=0)
            hidden = weights @ active_embeddings
            error = _softmax(output_weights @ hidden + bias)
            error[labels[row]] -= 1
            # Scale the update so that the change in the text's average embedding is independent of its feature count.
            embeddings[buckets] = active_embeddings - np.outer(
                weights / (weights @ weights), learning_rate * error @ output_weights
            )
            output_weights -= (
                learning_rate * np.outer(error, hidden) / (1 + hidden @ hidden)
            )
        return cls(output_weights @ embeddings.T, bias)


def _compute_bucket_weights(
    text: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's distinct buckets and their weights in its average embedding."""
    buckets_by_type = [
        buckets.astype(np.int32)
        for buckets, _ in features(text, bucket_bits)
        if len(buckets)
    ]
    buckets, inverse_indices = np.unique(
        np.concatenate(buckets_by_type), return_inverse=True
    )
    weights = np.concatenate(
        [
            np.full(len(type_buckets), 1 / (_NUM_FEATURE_TYPES * len(type_buckets)))
            for type_buckets in buckets_by_type
        ]
    )
    return buckets, np.bincount(inverse_indices, weights).astype(np.float32)
