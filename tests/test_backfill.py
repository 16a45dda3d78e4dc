"""Tests for the ``predcd`` classification model, including evaluation on a holdout set."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseflow.plans.backfill import (
    CLASSES,
    BackfillRun,
    ClassModel,
    evaluate_holdout_accuracy,
)
from caseflow.queries.quality import predcd_backfill_model
from caseflow.sources.tables import read_table
from tests.support import assert_same_rows, frame, rows_of


@pytest.mark.parametrize(("scale", "margin"), [("sf0.01", 0.1), ("sf0.1", 0.2)])
def test_model_beats_majority_class_baseline_on_holdout_set(
    spark, test_data, scale, margin
):
    predictions = predcd_backfill_model(spark, str(test_data / scale)).collect()
    assert all(
        row.predicted in CLASSES and 0 <= row.confidence <= 1 for row in predictions
    )
    holdout = [row for row in predictions if row.split == "test"]
    majority_count = max(Counter(row.known_predcd for row in holdout).values())
    assert sum(
        row.predicted == row.known_predcd for row in holdout
    ) - majority_count > margin * len(holdout)


def test_model_learns_separable_classes_despite_edge_case_rows(spark):
    amounts = {"A": Decimal(900_000), "B": Decimal(9_000), "C": Decimal(90)}
    separable_rows = [
        {"predcd": label, "totassd": amount + step}
        for step in range(40)
        for label, amount in amounts.items()
    ]
    edge_cases = [
        {},
        {"predcd": "B", "totassd": Decimal(-5)},
        {"predcd": " ", "agi_amt": Decimal(0), "ageind": "é"},
    ]
    entities_df = frame(
        spark,
        "ent",
        *(
            {"tinsid": tinsid, **row}
            for tinsid, row in enumerate(separable_rows + edge_cases)
        ),
    )
    predictions_df = ClassModel.train(entities_df).score(entities_df)
    assert rows_of(evaluate_holdout_accuracy(predictions_df)) == [(24, 1.0, 1 / 3)]
    assert predictions_df.dropna(subset=["predicted", "confidence"]).count() == len(
        separable_rows + edge_cases
    )


def test_saved_model_reproduces_predictions_and_holdout_labels_do_not_leak(
    spark, sample_folder, tmp_path
):
    entities_df = read_table(spark, sample_folder, "ent")
    backfill = BackfillRun(spark, str(tmp_path))
    backfill.run(entities_df)
    proposals_df = backfill.proposals.read()
    assert_same_rows(
        ClassModel.load(backfill.model_path).score(entities_df), proposals_df
    )

    holdout = rows_of(
        proposals_df.filter(F.col("split") == "test"), "predicted", "known_predcd"
    )
    accuracy = sum(predicted == label for predicted, label in holdout) / len(holdout)
    assert rows_of(backfill.accuracy.read(), "test_rows", "accuracy") == [
        (len(holdout), accuracy)
    ]

    relabelled_df = entities_df.withColumn(
        "predcd", F.when(F.col("tinsid") % 5 == 0, "A").otherwise(F.col("predcd"))
    )
    columns = ("tinsid", "predicted", "confidence")
    assert_same_rows(
        ClassModel.train(relabelled_df).score(relabelled_df).select(*columns),
        proposals_df.select(*columns),
    )


def test_predictions_are_null_without_training_rows(spark):
    entities_df = frame(
        spark, "ent", {"tinsid": 5, "predcd": "A"}, {"tinsid": 6, "predcd": "a"}
    )
    assert rows_of(ClassModel.train(entities_df).score(entities_df)) == [
        (5, "test", "A", None, None),
        (6, "unlabelled", None, None, None),
    ]


@pytest.mark.parametrize("known", ["A", "C", "BBC"])
def test_small_training_set_with_null_features_still_yields_predictions(spark, known):
    labelled_rows = (
        {"tinsid": tinsid, "predcd": label} for tinsid, label in enumerate(known, 1)
    )
    entities_df = frame(spark, "ent", *labelled_rows, {"tinsid": 9, "risk": 101})
    predictions = ClassModel.train(entities_df).score(entities_df).collect()
    assert all(
        row.predicted == known[0] and 0 < row.confidence <= 1 for row in predictions
    )
