"""Quality filtering: label each line as content or boilerplate, and keep documents that are mostly content.

Two base rules apply first: a minimum word count and a maximum share of words in repeated n-grams.
Words are split on ASCII whitespace and lines on line feeds.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    positions_in_segment,
    run_sums,
    splitmix64,
    split_words,
    batch_slices,
)
from caseflow.llm.corpus import (
    CHUNK_BYTES,
    resolve_binary_labels,
    map_texts,
    sanitize_text,
    sample_texts,
)
from caseflow.llm.line_crf import LineCrf, train_crf

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?…。！？]["'”’»)]*\s*$"""

# Initial weights of the line features. Each feature ranges from 0 to 1, and positive weights favour content.
PRIOR_WEIGHTS = {
    "constant": 2.0,
    "shortness": -1.5,
    "ends_sentence": 1.0,
    "duplicate": -4.0,
    "words_in_repeats": -2.0,
    "stuttered_words": -6.0,
    "symbols_per_word": -6.0,
    "exclamations_per_word": -3.0,
    "capitals": -5.0,
    "digits": -4.0,
}
DEFAULT_LINE_MODEL = LineCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

# Lines per synthetic training page, and the mean length of the runs of consecutive sampled lines that fill it.
PAGE_LINES = 16
RUN_LINES = 3

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, line_labels string"
)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_good_rows: int = 2400,
    max_poor_rows: int = 600,
    bytes_per_label: int = 16 << 20,
) -> LineCrf:
    """Train the line classifier on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (poor).

    Lines inherit their document's label, and short runs of lines are shuffled into synthetic pages so that the model
    sees transitions between content and boilerplate. The training sample holds whole texts and is limited by
    ``max_good_rows``, ``max_poor_rows`` and ``bytes_per_label``. Returns :data:`DEFAULT_LINE_MODEL` unless the sample
    has lines of both classes.
    """
    sample = sample_texts(
        documents,
        resolve_binary_labels(labels, "quality"),
        {0: max_poor_rows, 1: max_good_rows},
        bytes_per_label,
    )
    texts = sample["text"].combine_chunks()
    batch_metrics = [
        _compute_line_metrics(texts[batch])
        for batch in batch_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    ]
    if not batch_metrics:
        return DEFAULT_LINE_MODEL
    metrics = _LineMetrics(*map(np.concatenate, zip(*batch_metrics)))
    has_words = metrics.words > 0
    features = metrics.features[has_words]
    is_content = np.repeat(sample["label"].to_numpy(), metrics.per_text)[has_words]
    if len(np.unique(is_content)) < 2:
        return DEFAULT_LINE_MODEL

    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(is_content)) < 1 / RUN_LINES)
    shuffled_indices = np.argsort(
        rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable"
    )
    page_indices = np.resize(
        shuffled_indices, (-(-len(shuffled_indices) // PAGE_LINES), PAGE_LINES)
    )
    return train_crf(
        features[page_indices], is_content[page_indices], DEFAULT_LINE_MODEL
    )


def quality_verdict(
    text: Column | str, model: LineCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> Column:
    """Return a struct of quality metrics for a whole text. Null is treated as empty and fails the base rules.

    ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words, and :data:`SYMBOLS` characters.
    ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: number of words covered by any occurrence of a repeated 8-gram.
    ``base_failed``: whether the text has fewer than 20 words, or over 30% of its words are in repeated 8-grams.
    ``line_labels``: one character per line: ``C`` for content, ``B`` for boilerplate and ``-`` for blank.
    ``content_share``: fraction of words in content lines; 0 if there are no words.
    ``kept``: whether the text passes the base rules and ``content_share`` is at least ``min_content_share``.
    """
    return map_texts(
        text,
        partial(_evaluate_texts, model=model, min_content_share=min_content_share),
        VERDICT_SCHEMA,
    )


def evaluate_quality(
    documents: DataFrame, model: LineCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return ``doc_id`` and the :func:`quality_verdict` fields for each row. Requires no shuffle."""
    verdict = quality_verdict("text", model, min_content_share).alias("verdict")
    return documents.select("doc_id", verdict).select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame, model: LineCrf, min_content_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Return the rows that pass :func:`quality_verdict`, unchanged."""
    return documents.filter(quality_verdict("text", model, min_content_share)["kept"])


def strip_boilerplate(text: Column | str, line_labels: Column | str) -> Column:
    """Remove the lines of ``text`` that ``line_labels`` marks as boilerplate."""
    retained_lines = F.zip_with(
        F.split(sanitize_text(text), "\n"),
        F.split(line_labels, ""),
        lambda line, label: F.when(label != "B", line),
    )
    return F.array_join(retained_lines, "\n")


class _LineMetrics(NamedTuple):
    """Line counts per text (``per_text``) and per-line metrics (all other fields)."""

    per_text: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    duplicate: np.ndarray
    repeat_words: np.ndarray
    features: np.ndarray


def _evaluate_texts(
    texts: pa.Array, model: LineCrf, min_content_share: float
) -> pa.Array:
    metrics = _compute_line_metrics(texts)
    sum_per_text = partial(run_sums, sizes=metrics.per_text)
    has_words = metrics.words > 0
    is_content = np.zeros(len(has_words), bool)
    is_content[has_words] = model.decode(
        metrics.features[has_words], sum_per_text(has_words)
    )

    n_words = sum_per_text(metrics.words)
    n_repeat_words = sum_per_text(metrics.repeat_words)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = sum_per_text(metrics.words * is_content) / np.maximum(n_words, 1)
    line_labels = pa.array(["-", "B", "C"]).take(has_words.astype(np.int8) + is_content)
    fields = {
        "n_words": n_words,
        "word_chars": sum_per_text(metrics.word_chars),
        "n_symbols": sum_per_text(metrics.symbols),
        "n_dup_lines": sum_per_text(metrics.duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "line_labels": pc.binary_join(
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(metrics.per_text), line_labels
            ),
            "",
        ),
    }
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def _compute_line_metrics(texts: pa.Array) -> _LineMetrics:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    lines_per_text = line_lists.value_lengths().to_numpy()
    words, n_words = split_words(lines)
    word_ids = words.dictionary_encode().indices.to_numpy()
    sum_per_line = partial(run_sums, sizes=n_words)

    dedup_keys = (
        segment_ids(lines_per_text) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = n_words > 0
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    word_chars = sum_per_line(pc.utf8_length(words).to_numpy())
    repeat_words = sum_per_line(
        _in_repeated_windows(word_ids, run_sums(n_words, lines_per_text))
    )
    consecutive_repeats = sum_per_line(
        (word_ids == np.roll(word_ids, 1)) & (positions_in_segment(n_words) > 0)
    )
    symbols, exclamations, capitals, digits = _count_ascii(
        lines, SYMBOLS, "!?", string.ascii_uppercase, string.digits
    )

    safe_n_words = np.maximum(n_words, 1)
    safe_n_chars = np.maximum(word_chars, 1)
    features = {
        "constant": np.ones(len(lines)),
        "shortness": 1 / np.sqrt(safe_n_words),
        "ends_sentence": pc.match_substring_regex(lines, SENTENCE_END).to_numpy(
            zero_copy_only=False
        ),
        "duplicate": is_duplicate,
        "words_in_repeats": repeat_words / safe_n_words,
        "stuttered_words": consecutive_repeats / safe_n_words,
        "symbols_per_word": np.minimum(symbols / safe_n_words, 1),
        "exclamations_per_word": np.minimum(exclamations / safe_n_words, 1),
        "capitals": capitals / safe_n_chars,
        "digits": digits / safe_n_chars,
    }
    feature_matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
    return _LineMetrics(
        lines_per_text,
        n_words,
        word_chars,
        symbols,
        is_duplicate,
        repeat_words,
        feature_matrix,
    )


def _count_ascii(lines: pa.Array, *char_classes: str) -> list[np.ndarray]:
    """Return per-line character counts for each ASCII character class."""
    class_lookup = bytearray(256)
    for class_id, characters in enumerate(char_classes, 1):
        for code in characters.encode():
            class_lookup[code] = class_id
    encoded = b"".join(lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    class_ids = np.frombuffer(encoded.translate(class_lookup), np.uint8)
    offsets = sizes_to_offsets(pc.binary_length(lines).to_numpy())
    return [
        np.diff(np.searchsorted(np.flatnonzero(class_ids == index + 1), offsets))
        for index in range(len(char_classes))
    ]


def _in_repeated_windows(
    word_ids: np.ndarray, words_per_text: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    Sorting by hash makes equal n-grams adjacent. Adjacent pairs are compared word by word to rule out hash collisions.
    """
    text_ids = segment_ids(words_per_text)
    hashes = splitmix64(text_ids)
    word_hashes = splitmix64(word_ids + 1)
    for shift in range(REPEAT_WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.roll(word_hashes, -shift)
    end_text_ids = text_ids[REPEAT_WINDOW - 1 :]
    starts = np.flatnonzero(end_text_ids == text_ids[: len(end_text_ids)])
    starts = starts[np.argsort(hashes[starts])]
    hash_matches = np.flatnonzero(np.diff(hashes[starts]) == 0)
    left_starts = starts[hash_matches]
    right_starts = starts[hash_matches + 1]
    is_match = text_ids[left_starts] == text_ids[right_starts]
    for shift in range(REPEAT_WINDOW):
        is_match &= word_ids[left_starts + shift] == word_ids[right_starts + shift]

    is_repeated = np.zeros(len(word_ids), bool)
    repeat_starts = np.concatenate([left_starts[is_match], right_starts[is_match]])
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return is_repeated
