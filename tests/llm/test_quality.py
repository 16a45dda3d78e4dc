"""Test quality metrics and the CRF against reference implementations, and predictions on held-out documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import quality
from caseflow.llm.corpus import read_corpus
from caseflow.llm.line_crf import LineCrf, train_crf
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts, make_documents, generate_text
from tests.support import values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def score_label_sequences(
    model: LineCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    label_sequences = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = model.transitions[
        label_sequences[:, :-1], label_sequences[:, 1:]
    ].sum(axis=1)
    return (
        label_sequences,
        label_sequences @ (features @ model.weights) + transition_scores,
    )


def test_metrics_match_python_reference(spark):
    rng = Random(2)
    fragments = ["a ", "a ", "a ", "a ", "é| ", "\n", "\t"]
    rows = EDGE_CASE_ROWS + [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(70))))
        for doc_id in range(300)
    ]
    quality_df = quality.evaluate_quality(
        make_documents(spark, rows), quality.DEFAULT_LINE_MODEL
    )
    assert row_counts(quality_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (row[0], *expected_metrics(row[1] or "")) for row in rows
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(length, 3)) for length in (1, 4, 7)]
    best_paths = [
        label_sequences[scores.argmax()]
        for label_sequences, scores in (
            score_label_sequences(model, seq) for seq in sequences
        )
    ]
    assert (
        model.decode(np.concatenate(sequences), np.array([1, 0, 4, 7])).tolist()
        == np.concatenate(best_paths).tolist()
    )

    label_sequences, scores = score_label_sequences(model, sequences[2])
    probabilities = np.exp(scores) / np.exp(scores).sum()
    content_marginals, transition_counts = model.expectations(sequences[2][None])
    assert content_marginals[0] == pytest.approx(probabilities @ label_sequences)
    assert transition_counts[0, 1] == pytest.approx(
        probabilities @ (np.diff(label_sequences) == 1).sum(axis=1)
    )


def test_training_overrides_incorrect_prior():
    features = np.random.default_rng(0).normal(size=(200, 8, 2))
    model = train_crf(
        features,
        (features[..., 0] > 0).astype(int),
        LineCrf(np.array([-1.0, 1.0]), np.eye(2)),
    )
    assert model.weights[0] > 3 and abs(model.weights[1]) < 0.5


def test_labels_ambiguous_lines_from_context_and_filters_by_content_share(spark):
    menus = [
        "Home | About | Shop | Cart | Help | Jobs |",
        "Terms | Privacy | Press | Blog | Login | Map |",
    ]
    article = [generate_text(1, 25), "Summary", generate_text(2, 25)]
    pages = [
        (1, "\n".join([menus[0], *article, "", menus[1]])),
        (2, "\n".join([menus[0], "Summary", menus[1]])),
    ]
    documents_df = make_documents(spark, [*pages, (3, None)])
    quality_df = quality.evaluate_quality(documents_df, quality.DEFAULT_LINE_MODEL)
    assert set(
        row_counts(
            quality_df, "doc_id", "line_labels", "content_share", "base_failed", "kept"
        )
    ) == {
        (1, "BCCC-B", 51 / 75, False, True),
        (2, "BBB", 0, False, False),
        (3, "-", 0, True, False),
    }
    filtered_df = quality.drop_low_quality(documents_df, quality.DEFAULT_LINE_MODEL)
    assert filtered_df.columns == documents_df.columns
    assert row_counts(
        filtered_df.select(quality.strip_boilerplate("text", F.lit("BCCC-B")))
    ) == {("\n".join(article) + "\n",): 1}


@pytest.mark.parametrize("labels", [[], [(907, 1), (900, 0), (None, 0), (903, None)]])
def test_falls_back_to_default_model_without_lines_from_both_classes(spark, labels):
    labels_df = values(spark, "doc_id long, quality int", *labels)
    assert (
        quality.fit_line_model(make_documents(spark, EDGE_CASE_ROWS), labels_df)
        is quality.DEFAULT_LINE_MODEL
    )


def test_predictions_match_labels_for_held_out_documents_passing_base_rules(
    spark, test_data
):
    documents_df, labels_df = (
        read_corpus(spark, str(test_data / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    quality_df = quality.evaluate_quality(
        documents_df,
        quality.fit_line_model(documents_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out_df = quality_df.filter("NOT base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion = row_counts(held_out_df, "quality", "kept")
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False] > 0
    )
