"""Test the toxicity classifier on held-out texts, and threshold calibration. The insults are made-up words."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import queries, text_cnn, toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts, make_documents, generate_text
from tests.support import rows_of, values

LABEL_SCHEMA = "doc_id long, toxic int"


def make_text_with_phrase(seed: int, phrase: str, words: int = 80) -> str:
    tokens = generate_text(seed, words).split(" ")
    tokens.insert(Random(seed).randrange(len(tokens)), phrase)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model() -> text_cnn.TextCnn:
    texts = [
        make_text_with_phrase(seed, f"grox{seed % 7}" if seed % 2 else "fine")
        for seed in range(120)
    ]
    return text_cnn.train_cnn(pa.array(texts), np.arange(120) % 2, steps=2000)


def test_detects_unseen_word_variant_anywhere_in_long_text(model):
    clean_text = " ".join(["ba"] * (text_cnn.POSITIONS_AT_ONCE - 1))
    scores = model.scores(
        pa.array(
            [
                f"GROXED! {clean_text}",
                f"{clean_text} grox1 ba",
                f"{clean_text} {clean_text} grox2",
                clean_text,
                "",
            ]
        )
    )
    assert (scores >= 0.7).tolist() == [True, True, True, False, False]


def test_scores_are_independent_of_batching_and_chunk_boundaries(model, monkeypatch):
    texts = pa.array(
        [
            make_text_with_phrase(seed, "grox1" if seed % 2 else "")
            for seed in range(500, 510)
        ]
    )
    batch_scores = model.scores(texts)
    monkeypatch.setattr(text_cnn, "POSITIONS_AT_ONCE", 7)
    assert [model.scores(texts[i : i + 1])[0] for i in range(10)] == pytest.approx(
        batch_scores, abs=1e-5
    )


def test_wide_filters_learn_word_order():
    texts = pa.array(
        [
            make_text_with_phrase(seed, "you grox" if seed % 2 else "grox you", words=4)
            for seed in range(500)
        ]
    )
    labels = np.arange(500) % 2
    cnn = text_cnn.train_cnn(texts[:400], labels[:400], steps=12_000)
    assert ((cnn.scores(texts[400:]) > 0.5) == labels[400:]).mean() >= 0.9


def test_distinguishes_single_occurrence_from_two_distant_occurrences():
    phrases = [
        ("fine", "fine"),
        ("grox", "grox"),
        ("grox", "fine"),
        ("grox", "grox"),
    ] * 75
    text_pairs = (
        (make_text_with_phrase(seed, first), make_text_with_phrase(seed + 300, second))
        for seed, (first, second) in enumerate(phrases)
    )
    texts = pa.array(map(" ".join, text_pairs))
    labels = np.arange(300) % 2
    cnn = text_cnn.train_cnn(texts[:200], labels[:200], steps=6000)
    assert ((cnn.scores(texts[200:]) > 0.5) == labels[200:]).mean() >= 0.9


def test_trains_and_scores_texts_shorter_than_top_k_pooling_size():
    texts = pa.array(
        [f"grox{seed}" if seed % 2 else f"fine{seed}" for seed in range(40)]
    )
    cnn = text_cnn.train_cnn(texts, np.arange(40) % 2, steps=1000)
    assert (cnn.scores(pa.array(["groxed", "finest"])) > 0.5).tolist() == [True, False]


def test_calibrates_midpoint_thresholds_per_language(spark):
    rows = (
        [("en", 0.1, 0)] * 2 + [("en", 0.9, 1)] * 2 + [("fr", 0.1, 0), ("fr", 0.9, 1)]
    )
    rows += [
        (None, 0.1, 0),
        (None, 0.2, 0),
        (None, 0.4, 1),
        (None, 0.5, 0),
        (None, 0.6, 1),
        (None, 1.0, 1),
    ]
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    labelled_df = values(
        spark, "doc_id long, lang string, score double, toxic int", *rows_with_ids
    )
    thresholds_df = toxicity.calibrate_thresholds(
        labelled_df.drop("toxic"), labelled_df, min_examples=2
    )
    assert rows_of(thresholds_df) == [(None, 0.3005), ("en", 0.5005)]


def test_scores_every_edge_case_row(spark, model):
    labels_df = values(spark, LABEL_SCHEMA, (907, 1), (907, 0), (None, 1), (903, None))
    scored_rows = toxicity.flag_toxic(
        make_documents(spark, EDGE_CASE_ROWS), model, labels_df
    ).collect()
    expected = model.scores(pa.array([text or "" for _, text, *_ in EDGE_CASE_ROWS]))
    assert sorted(row.score for row in scored_rows) == pytest.approx(sorted(expected))
    assert {(row.threshold, row.flagged) for row in scored_rows} == {
        (toxicity.DEFAULT_THRESHOLD, False)
    }


def test_scores_are_near_zero_without_toxic_training_examples(spark):
    clean_only_model = toxicity.fit_toxicity(
        make_documents(spark, EDGE_CASE_ROWS),
        values(spark, LABEL_SCHEMA, (907, 0), (900, 0)),
    )
    assert clean_only_model.scores(pa.array(["anything", ""])).max() < 0.01


def test_meets_minimum_f1_score_on_held_out_documents(spark, test_data):
    corpus_dir = test_data / "sf0.1"
    scored_df = queries.toxicity_scores(spark, str(corpus_dir)).filter("held_out")
    confusion = row_counts(
        scored_df.join(spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.93
    )
