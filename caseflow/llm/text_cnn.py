"""A NumPy convolutional text classifier with hashed word embeddings, based on Kim (2014).

A word's embedding is the sum of the embedding table rows that the word and its prefixes hash to, so no vocabulary is
stored and an unseen inflection resembles its stem. Filters of several widths are convolved over the full text,
followed by k-max pooling (Kalchbrenner et al., 2014) and a logistic output layer that produces the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseflow.llm.arrays import (
    hash_strings,
    sizes_to_offsets,
    encode_normalized_words,
    splitmix64,
)

TABLE_ROWS = 1 << 19
DIMENSIONS = 8
STEM_LENGTHS = (3, 4, 5)

# The width in words of each filter.
WIDTHS = np.repeat([1, 2, 3], 4)
WIDEST = int(WIDTHS.max())

# Filters share one matrix sized for the widest window; this mask zeroes the weights beyond each filter's width.
REACH = np.arange(WIDEST * DIMENSIONS) // DIMENSIONS < WIDTHS[:, None]

# The k in k-max pooling. With k = 1, a single toxic word would be indistinguishable from repeated insults.
PEAKS = 2

# Chunk size, in word positions, for convolving long texts.
POSITIONS_AT_ONCE = 1 << 16


@dataclass
class TextCnn:
    """Text CNN weights, with methods for inference and training."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        vocabulary, word_ids, word_counts = encode_normalized_words(texts)
        embeddings = self.table.take(_embedding_indices(vocabulary), axis=0).sum(axis=0)
        pooled = np.full((len(texts), len(WIDTHS), PEAKS), -np.inf, np.float32)
        for text_pooled, text_word_ids in zip(
            pooled, np.split(word_ids, sizes_to_offsets(word_counts)[1:-1])
        ):
            for start in range(0, len(text_word_ids), POSITIONS_AT_ONCE):
                chunk = embeddings.take(
                    text_word_ids[start : start + POSITIONS_AT_ONCE + WIDEST], axis=0
                )
                feature_maps = (
                    self.filters @ _sliding_windows(chunk)[:POSITIONS_AT_ONCE].T
                )
                text_pooled[:] = _k_max_pool(
                    np.concatenate([text_pooled, feature_maps], axis=1)
                )[1]
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return _sigmoid(
            (hidden * self.output).sum(axis=(1, 2), dtype=np.float64) + self.output_bias
        )

    def learn(
        self,
        rows: np.ndarray,
        leave_one_out_offset: np.ndarray,
        label: int,
        learning_rate: float,
    ) -> None:
        """Run one SGD step on the log loss of a text, given as the embedding indices of its words.

        ``leave_one_out_offset`` is the text's own contribution to the first embedding dimension of each word. It is
        subtracted to avoid target leakage, so that the model trains on words as they would appear in unseen text.
        """
        embeddings = self.table.take(rows, axis=0).sum(axis=0)
        embeddings[:, 0] -= leave_one_out_offset
        windows = _sliding_windows(embeddings)
        top_indices, pooled = _k_max_pool(self.filters @ windows.T)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logit_delta = learning_rate * (
            label - _sigmoid((hidden * self.output).sum() + self.output_bias)
        )

        # Max pooling backpropagates the gradient only to each filter's top-k windows.
        pooled_delta = (logit_delta * self.output * (hidden > 0))[..., None]
        positions = top_indices[..., None] + np.arange(WIDEST)
        in_bounds = positions < len(windows)
        embedding_delta = (pooled_delta * self.filters[:, None]).reshape(
            *positions.shape, DIMENSIONS
        )[in_bounds]
        np.add.at(self.table, rows[:, positions[in_bounds]], embedding_delta[None])
        self.filters += (pooled_delta * windows[top_indices]).sum(axis=1) * REACH
        self.filter_bias += pooled_delta[..., 0]
        self.output += logit_delta * hidden
        self.output_bias += float(logit_delta)


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> TextCnn:
    """Train the model with stochastic gradient descent, alternating between negative and positive examples.

    If either class has no text containing a word, return a constant model that predicts the positive rate of
    ``labels``, smoothed with one extra negative example.
    """
    examples: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    vocabulary, word_ids, word_counts = encode_normalized_words(texts)
    embedding_indices = _embedding_indices(vocabulary)
    seen_hashes = set()
    for label, text_word_ids in zip(
        labels, np.split(word_ids, sizes_to_offsets(word_counts)[1:-1])
    ):
        if len(text_word_ids) and seen_hashes.isdisjoint(
            signature := {(label, h) for h in _min_hashes(text_word_ids)}
        ):
            seen_hashes |= signature
            examples[label].append(embedding_indices[:, text_word_ids])

    rng = np.random.default_rng(seed)
    model = TextCnn(
        table=np.zeros((TABLE_ROWS, DIMENSIONS), np.float32),
        filters=(rng.normal(0, 0.1, REACH.shape) * REACH).astype(np.float32),
        filter_bias=np.zeros((len(WIDTHS), PEAKS), np.float32),
        output=np.zeros((len(WIDTHS), PEAKS), np.float32),
        output_bias=0.0,
    )
    if not all(examples):
        model.output_bias = float(
            np.log(max(labels.sum(), 1e-9) / (len(labels) - labels.sum() + 1))
        )
        return model

    # Initialize from log odds: a few words decide a long text's label, and with random initialization pooling would
    # rarely pass them a gradient.
    negative, positive = (
        np.bincount(
            np.concatenate([np.unique(rows) for rows in group]), minlength=TABLE_ROWS
        )
        for group in examples
    )
    log_odds_fn = partial(_smoothed_log_odds, odds=positive.sum() / negative.sum())
    model.table[:, 0] = log_odds = log_odds_fn(negative, positive)
    leave_one_out = log_odds_fn(negative - (negative > 0), positive), log_odds_fn(
        negative, positive - (positive > 0)
    )
    leave_one_out_offsets = log_odds - np.stack(leave_one_out)
    model.filters[:, 0] += 0.5
    for step in range(steps):
        label = step % 2
        rows = examples[label][rng.integers(len(examples[label]))]
        model.learn(
            rows,
            leave_one_out_offsets[label][rows].sum(axis=0),
            label,
            learning_rate * (1 - step / steps),
        )
    return model


def _embedding_indices(vocabulary: pa.Array) -> np.ndarray:
    """Return the indices of the table rows that sum to each word's embedding, one column per word."""
    word_forms = [
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS),
    ]
    indices = []
    for salt, form in enumerate(word_forms):
        encoded = form.dictionary_encode()
        hashes = splitmix64(hash_strings(encoded.dictionary) + np.uint64(salt))
        indices.append(
            (hashes % np.uint64(TABLE_ROWS)).astype(np.int32)[
                encoded.indices.to_numpy()
            ]
        )
    return np.stack(indices)


def _sliding_windows(embeddings: np.ndarray) -> np.ndarray:
    """Concatenate each word's embedding with the following ones in its window, zero-padding the end of the text."""
    padded = np.concatenate(
        [embeddings, np.zeros((WIDEST, DIMENSIONS), embeddings.dtype)]
    )
    return np.concatenate(
        [padded[shift : shift + len(embeddings)] for shift in range(WIDEST)], axis=1
    )


def _k_max_pool(feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each filter's top-k activations, in descending order of value.

    The selected entries of ``feature_maps`` are set to ``-inf`` in place. Texts shorter than k are padded with ``-inf``.
    """
    filter_indices = np.arange(len(feature_maps))
    top_indices = []
    top_values = []
    for _ in range(PEAKS):
        top_indices.append(feature_maps.argmax(axis=1))
        top_values.append(feature_maps[filter_indices, top_indices[-1]])
        feature_maps[filter_indices, top_indices[-1]] = -np.inf
    return np.transpose(top_indices), np.transpose(top_values)


def _min_hashes(words: np.ndarray) -> list[int]:
    """Return a MinHash signature of a text's word trigrams. Texts that share a hash are treated as near-duplicates.

    Training keeps only the first of them. Otherwise every rare word in a heavily duplicated text would appear to
    predict its label.
    """
    hashes = splitmix64(
        splitmix64(splitmix64(words + 1) ^ splitmix64(np.roll(words, 1)))
        + splitmix64(np.roll(words, 2))
    )
    return np.unique(hashes)[:2].tolist()


def _smoothed_log_odds(
    negative: np.ndarray, positive: np.ndarray, odds: float
) -> np.ndarray:
    """Return each table row's log odds ratio against the prior ``odds``, from per-class document frequencies.

    The result is clipped at 0. Counts are adjusted conservatively by one standard error, so a row seen once scores 0.
    """
    expected = (negative + np.sqrt(negative) + 1) * odds
    return np.log(np.maximum((positive - np.sqrt(positive)) / expected, 1)) / (
        1 + len(STEM_LENGTHS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
