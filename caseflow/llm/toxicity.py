"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.corpus import (
    broadcast_if_small,
    resolve_binary_labels,
    map_texts,
    sample_texts,
)
from caseflow.llm.text_cnn import TextCnn, train_cnn
from caseflow.operators.joins import join_lookup
from caseflow.session import materialize

DEFAULT_THRESHOLD = 0.7

# Number of equal-width score bins used for threshold calibration.
SCORE_STEPS = 1000


def fit_toxicity(
    documents_df: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 16 << 20,
    steps: int = 12_000,
) -> TextCnn:
    """Train the classifier on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The training sample consists of distinct, untruncated texts, capped at ``rows_per_label`` rows and
    ``bytes_per_label`` bytes per label. The document text is the only feature.
    """
    row_limits = {0: rows_per_label, 1: rows_per_label}
    sample = sample_texts(
        documents_df,
        resolve_binary_labels(labels, "toxic"),
        row_limits,
        bytes_per_label,
    )
    return train_cnn(sample["text"].combine_chunks(), sample["label"].to_numpy(), steps)


def score_toxicity(documents_df: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a toxicity ``score`` from 0 to 1 for the full text of each row.

    Null and empty texts get the baseline score of a text that activates no filter. The model has a fixed size of
    16 MB and is broadcast; no shuffle is needed.
    """
    broadcast_weights = documents_df.sparkSession.sparkContext.broadcast(vars(model))
    score = map_texts(
        "text",
        lambda texts: pa.array(TextCnn(**broadcast_weights.value).scores(texts)),
        "double",
    )
    return documents_df.select("doc_id", "lang", score.alias("score"))


def calibrate_thresholds(
    scores_df: DataFrame, labels: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 over all labelled rows of each ``lang``.

    The threshold is the midpoint between the scores it separates, and ties go to the higher threshold. A null
    ``lang`` forms its own group. Languages with fewer than ``min_examples`` of either label are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)
    ).alias("step")
    histogram_df = (
        scores_df.join(resolve_binary_labels(labels, "toxic"), "doc_id")
        .groupBy("lang", score_bin)
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    num_toxic = F.sum("toxic")
    num_rows = F.sum("rows")
    next_lower_bin = F.coalesce(F.lead("step").over(desc_window), F.lit(-1))
    candidates_df = histogram_df.select(
        "lang",
        (
            2
            * num_toxic.over(desc_window)
            / (num_rows.over(desc_window) + num_toxic.over(lang_window))
        ).alias("f1"),
        ((F.col("step") + next_lower_bin + 1) / (2 * SCORE_STEPS)).alias("threshold"),
        F.least(
            num_toxic.over(lang_window),
            num_rows.over(lang_window) - num_toxic.over(lang_window),
        ).alias("examples"),
    )
    best_threshold = F.max(F.struct("f1", "threshold"))["threshold"].alias("threshold")
    return (
        candidates_df.filter(F.col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold)
    )


def flag_toxic(documents_df: DataFrame, model: TextCnn, labels: DataFrame) -> DataFrame:
    """Run :func:`score_toxicity` and add the per-language ``threshold`` and a boolean ``flagged`` column.

    Thresholds are calibrated on ``labels``. Languages with too few labels fall back to :data:`DEFAULT_THRESHOLD`.
    """
    scores_df = materialize(score_toxicity(documents_df, model), "toxicity-scores")
    thresholds_df = broadcast_if_small(
        materialize(calibrate_thresholds(scores_df, labels), "toxicity-thresholds")
    )
    joined_df = join_lookup(
        scores_df, thresholds_df, ["lang"], nulls_match=True
    ).fillna({"threshold": DEFAULT_THRESHOLD})
    return joined_df.withColumn("flagged", F.col("score") >= F.col("threshold"))
