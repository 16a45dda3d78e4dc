"""Vectorised Arrow and numpy helpers that run on executors."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Punctuation to strip from the start and end of a word.
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``limit`` by at most the last item's size."""
    batch_ids = sizes_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_segment(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the sizes of contiguous segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment of integer ``values``. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(texts)
    words = token_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), run_sums(
        is_non_empty, token_lists.value_lengths().to_numpy()
    )


def encode_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the words in ``texts`` after lowercasing them and stripping surrounding punctuation.

    Returns the vocabulary, the vocabulary index of every word, and the word count of each text.
    A word that contains only punctuation is normalised to the empty string.
    """
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(encoded.dictionary), PUNCTUATION
    ).dictionary_encode()
    return (
        normalized.dictionary,
        normalized.indices.to_numpy()[encoded.indices.to_numpy()],
        word_counts,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash from 64-bit integers to unsigned 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair with union-find. Each set is labelled by its smallest element."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels
