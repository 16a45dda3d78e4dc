"""Test source targets, the knapsack solver against brute force, and the mixed output against its plan."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import mixing
from caseflow.llm.queries import plan_standard_mix
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts, make_documents
from tests.support import rows_of, settings, values

SIZE = "source string, size long"
WEIGHT = "source string, weight double"


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes_df = values(
        spark, SIZE, ("B", 500), ("a", 10), ("é", 140), (None, 350), ("😀", 0)
    )
    weights_df = mixing.assign_cyclic_weights(sizes_df, (1, 2, 3))
    assert rows_of(weights_df) == [(None, 2), ("B", 1), ("a", 2), ("é", 3), ("😀", 1)]
    targets = dict(
        rows_of(mixing.compute_source_targets(sizes_df, weights_df), "source", "target")
    )
    assert targets == pytest.approx(
        {"a": 30, "😀": 0, "é": 420, "B": 550 / 3, None: 1100 / 3}
    )


def test_caps_targets_when_weighted_sources_cannot_fill_budget(spark):
    sizes_df = values(spark, SIZE, ("a", 10), ("b", 20), ("c", 1000))
    weights_df = values(
        spark, WEIGHT, ("a", 1.0), ("b", 0.001), ("c", None), ("absent", 5.0)
    )
    assert rows_of(
        mixing.compute_source_targets(sizes_df, weights_df), "source", "target"
    ) == [("a", 30), ("b", 60), ("c", 0)]


@pytest.mark.parametrize("seed", range(30))
def test_knapsack_finds_sum_closest_to_budget(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(60, 4, replace=False)
    counts = rng.integers(1, 6, 4)
    budget = rng.random() * (sizes @ counts)
    selected_counts = mixing.fit_counts_to_budget(sizes, counts, budget)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(sizes @ selected_counts - budget) == min_error
        and (selected_counts >= 0).all()
        and (selected_counts <= counts).all()
    )


def test_large_budget_is_met_exactly_without_size_bias():
    sizes = np.arange(1, 2000)
    counts = np.full(1999, 10**6)
    selected_counts = mixing.fit_counts_to_budget(sizes, counts, 777_777_777_777)
    assert (
        sizes @ selected_counts == 777_777_777_777
        and selected_counts.max() < 1.01 * selected_counts.min()
    )


def test_sampling_is_deterministic_per_seed_and_avoids_partition_skew(spark):
    sizes_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS text_hash", "'a' AS source", "7L AS size"
    )
    targets_df = values(
        spark,
        "source string, source_size long, target double",
        ("a", 21_000, 21_000 + 7 * 1234.4),
    )

    def get_upsampled_partition_ids(df, seed: int) -> dict[int, int]:
        upsampled_df = mixing.plan_mix(df, targets_df, seed).filter("copies = 2")
        return dict(upsampled_df.select("doc_id", F.spark_partition_id()).collect())

    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf):
        baseline = get_upsampled_partition_ids(sizes_df, 0)
        repartitioned = get_upsampled_partition_ids(sizes_df.repartition(3), 0)
        reseeded = get_upsampled_partition_ids(sizes_df, 1)
    assert (
        len(baseline) == len(reseeded) == 1234
        and baseline.keys() == repartitioned.keys() != reseeded.keys()
    )
    assert max(Counter(baseline.values()).values()) < 1234 / 3


def test_mixed_output_matches_plan(spark):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 905]
    rows += [
        (doc_id, "w " * (doc_id % 23), "en", "aaab"[doc_id % 4])
        for doc_id in range(200)
    ]
    documents_df = make_documents(spark, rows)
    plan_df = plan_standard_mix(documents_df)
    plan_rows = plan_df.collect()
    word_counts = Counter()
    copy_counts = Counter()
    assert Counter(row.size for row in plan_rows) == Counter(
        len((row[1] or "").encode().split()) for row in rows
    )
    for row in plan_rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        word_counts[row.source, row.target] += row.taken
        copy_counts[row.doc_id, row.source] += row.copies
    assert all(
        abs(num_words - target) <= 0.5 for (_, target), num_words in word_counts.items()
    )

    mixed_df = mixing.apply_mix(documents_df, plan_df)
    assert (
        mixed_df.dtypes == documents_df.dtypes
        and row_counts(mixed_df, "doc_id", "source") == +copy_counts
    )
