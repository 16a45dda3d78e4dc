"""Tests for table reconciliation, using hand-computed results or a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product
from random import Random

from pyspark.sql import functions as F

from caseflow.operators import reconcile
from caseflow.operators.drift import MAX_PAIRED_ROWS, column_drift
from tests.support import (
    random_text_column,
    rows_of,
    settings,
    measure_shuffle_bytes,
    values,
)

SCHEMA = "key int, value string"


def test_table_minus_treats_sentinel_but_not_other_defaults_as_null(spark):
    left = values(
        spark, SCHEMA, (1, None), (2, None), (3, "a"), (3, "a"), (4, "b"), (4, "b")
    )
    right = values(spark, SCHEMA, (1, "X"), (2, " "), (3, "a"), (5, "c"))
    assert rows_of(
        reconcile.table_minus(left, right, left.columns, {"value": "X"})
    ) == [(2, "X"), (4, "b")]
    defaults = reconcile.infer_defaults(left.schema, {"value": "X"})
    assert (
        rows_of(
            reconcile.diff_ignoring_defaults(left, right, ["key"], ["value"], defaults)
        )
        == [(4, "missing")] * 2
    )


def test_key_comparison_is_null_safe_and_duplicates_only_affect_counts(spark):
    left = values(spark, "key int", (None,), (1,), (1,), (2,))
    right = values(spark, "key int", (None,), (1,), (3,), (3,))
    assert rows_of(reconcile.count_parity(left, right)) == [(4, 4, True)]
    assert rows_of(reconcile.key_diff(left, right, ["key"])) == [
        (2, "left"),
        (3, "right"),
    ]
    assert rows_of(reconcile.key_count_diff(left, right, ["key"])) == [
        (1, 2, 1, "count_differs"),
        (2, 1, 0, "only_left"),
        (3, 0, 2, "only_right"),
    ]


def test_value_diff_treats_nulls_as_equal_unless_both_null_differs_is_set(spark):
    df = values(spark, SCHEMA, (1, None), (2, "a"), (None, None))
    assert reconcile.value_diff(df, df, ["key"], ["value"]).isEmpty()
    strict_diff = reconcile.value_diff(
        df, df, ["key"], ["value"], both_null_differs=True
    )
    assert rows_of(strict_diff) == [("left", 1, None), ("right", 1, None)]


def test_value_diff_returns_every_mismatched_pair_for_duplicate_keys(spark):
    left = values(spark, SCHEMA, *[(1, "a")] * 150)
    right = values(spark, SCHEMA, *[(1, "b")] * 141, (1, "a"))
    diff_counts = (
        reconcile.value_diff(left, right, ["key"], ["value"])
        .groupBy("src", "value")
        .count()
    )
    assert rows_of(diff_counts) == [("left", "a", 150 * 141), ("right", "b", 150 * 141)]


def test_changed_columns_avoids_join_explosion_on_hot_key_with_equal_values(spark):
    unchanged_df = spark.range(60_000).selectExpr(
        "id", "int(id * 0) AS key", "'same' AS value"
    )
    changed_df = values(spark, SCHEMA, *[(0, "other")] * 2)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        pairs = reconcile.changed_columns(
            unchanged_df, unchanged_df.drop("id").union(changed_df), ["key"], ["value"]
        )
        partition_sizes = rows_of(
            pairs.withColumn("task", F.spark_partition_id()).groupBy("task").count(),
            "count",
        )
    assert (
        sum(count for (count,) in partition_sizes) == 120_000
        and partition_sizes[-1][0] < 40_000
    )


def test_column_drift_matches_brute_force_on_skewed_keys(spark):
    rng = Random(3)
    defaults = {"text": (" ",), "number": (0,)}
    keys = [*[1] * (MAX_PAIRED_ROWS * 3), 2, 2, 3, None]
    left, right = (
        [
            (key, rng.choice([None, " ", "a", "b"]), rng.choice([None, 0, 1]))
            for key in keys
        ]
        for _ in range(2)
    )

    def compute_expected_drift(index: int, column: str) -> tuple:
        counts = Counter()
        for left_row, right_row in product(left, right):
            if left_row[0] is not None and left_row[0] == right_row[0]:
                pair = {left_row[index], right_row[index]}
                counts[
                    (
                        0
                        if len(pair) == 1
                        else (
                            3
                            if None not in pair
                            else 1 if pair & set(defaults[column]) else 2
                        )
                    )
                ] += 1
        return column, counts.total(), *(counts[category] for category in range(4))

    input_dfs = (
        values(spark, "key int, text string, number int", *rows)
        for rows in (left, right)
    )
    drift = column_drift(*input_dfs, ["key"], ["text", "number"], defaults)
    assert rows_of(drift) == [
        compute_expected_drift(2, "number"),
        compute_expected_drift(1, "text"),
    ]


def test_detect_changes_does_not_shuffle_wide_rows(spark):
    old_df = spark.range(1000).withColumn("text", random_text_column("id", 1000))
    new_df = old_df.withColumn(
        "text",
        F.when(F.col("id") == 7, F.concat("text", F.lit("."))).otherwise(F.col("text")),
    )
    changes = reconcile.detect_changes(old_df, new_df, ["id"])
    assert measure_shuffle_bytes(changes) < 300 * 1000
    assert rows_of(changes) == [(7, "updated")]


def test_detect_changes_flags_minimal_differences_and_ignores_equal_values(spark):
    # This time falls in the daylight saving gap of the session time zone.
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    changed_pairs = [
        ({"a": "x"}, {"b": "x"}),
        ({"a": "xy", "b": "z"}, {"a": "x", "b": "yz"}),
        ({"a": ""}, {}),
        ({"count": 0}, {}),
        (
            {"amount": Decimal("9999999999999.98")},
            {"amount": Decimal("9999999999999.99")},
        ),
        ({"at": dst_gap_time}, {"at": dst_gap_time.replace(microsecond=1)}),
        ({"at": dst_gap_time}, {"at": dst_gap_time.replace(hour=3)}),
        ({"share": 0.5}, {"share": 0.25}),
        # Synthetic invalid UTF-8.
        ({"raw": b"\xfe"}, {"raw": b"\xff"}),
    ]
    equal_pairs = [
        ({}, {}),
        ({"share": 0.0}, {"share": -0.0}),
        *((row, row) for row, _ in changed_pairs),
    ]
    schema = "key int, a string, b string, count long, amount decimal(15,2), at timestamp_ntz, share double, raw binary"
    columns = ("a", "b", "count", "amount", "at", "share", "raw")

    def make_table(rows: tuple[dict, ...]):
        keyed_df = values(
            spark,
            schema,
            *((key, *map(row.get, columns)) for key, row in enumerate(rows)),
        )
        return keyed_df.withColumn("raw", F.col("raw").cast("string"))

    changes = reconcile.detect_changes(
        *map(make_table, zip(*changed_pairs, *equal_pairs)), ["key"]
    )
    assert rows_of(changes) == [(key, "updated") for key in range(len(changed_pairs))]
