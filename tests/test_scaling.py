"""Tests that skew handling spreads hot keys across tasks without changing results, and that filters are pushed down."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators import matching, ordered, rules
from caseflow.operators.history import attach_latest_trail
from caseflow.operators.joins import join_lookup, range_join
from caseflow.plans.activity_view import ActivityView, filter_view_by_scope
from caseflow.plans.snapshots import TableLayout
from caseflow.queries import activities, cases, history, modules
from caseflow.queries.standard import BALANCE_CUTOFF, NOW, SCOPE
from caseflow.sources.tables import Tables, stream_table
from caseflow.streaming.job import StreamJob
from tests.support import (
    assert_same_rows,
    get_final_plan,
    at_minute,
    random_text_column,
    rows_of,
    settings,
    measure_shuffle_bytes,
    values,
)

NUM_ROWS = 60_000

# Lower the size thresholds so a small table is treated as large, without forcing AQE skew join optimization.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ordered.SLICE_ROWS_SETTING: "500",
}


@pytest.fixture
def hot(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, LARGE_DATA_SETTINGS):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
        yield spark.range(0, NUM_ROWS, 1, 16).select(
            "id", key.alias("key"), F.hash("id").alias("value")
        )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_join_lookup_splits_hot_key_that_skews_plain_join(hot):
    lookup = hot.groupBy("key").agg(F.max("value").alias("greatest"))
    baseline_df = hot.join(lookup, "key", "left")
    result_df = join_lookup(hot, lookup, ["key"])
    assert max_partition_share(baseline_df) > 1 / 3
    assert max_partition_share(result_df) < 0.1
    assert_same_rows(result_df, baseline_df.select(*result_df.columns))


def test_table_layout_spreads_hot_cluster_key_across_partitions(hot):
    assert (
        max_partition_share(
            TableLayout(cluster_by=["key"], sort_by=["id"]).arrange(hot)
        )
        < 0.1
    )


@pytest.mark.parametrize("node_bits", [ordered.NODE_BITS, 2])
def test_sliced_running_aggregates_match_plain_window(hot, monkeypatch, node_bits):
    monkeypatch.setattr(ordered, "NODE_BITS", node_bits)
    sparse_value = F.when(F.col("id") % 5001 == 0, F.col("value"))
    df = hot.withColumns(
        {"key": F.nullif("key", F.lit(0)), "tie": F.nullif(F.col("id") % 2, F.lit(0))}
    )
    keys, order_by = ["key"], ["tie", "id"]
    aggregates = {
        "total": ordered.sum_before(F.col("value")),
        "least": ordered.min_before(sparse_value),
    }
    sliced_df = ordered.slice_large_groups(df, keys, order_by)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumns(
        {
            "total": F.zeroifnull(F.sum("value").over(window)),
            "least": F.min(sparse_value).over(window),
        }
    )
    for name, aggregate in aggregates.items():
        result_df = ordered.running(sliced_df, keys, order_by, **{name: aggregate})
        assert_same_rows(result_df.select("id", name), expected_df.select("id", name))
    assert max_partition_share(result_df) < 0.15
    assert "Broadcast" not in get_final_plan(result_df)


def test_rank_trails_matches_plain_window_without_shuffling_join_output(
    spark, sample_folder, monkeypatch
):
    monkeypatch.setattr(matching, "BLOCK_ROWS", 7)
    assignee = F.nullif(F.least(F.col("row_id") % 7, F.lit(3)), F.lit(0))
    trail = (
        Tables.in_folder(spark, sample_folder)
        .read("trantrail")
        .withColumn("roid", assignee)
    )
    probes = trail.select(
        "tinsid",
        F.explode(F.lit([None, 1, 3, 9]).cast("array<long>")).alias("probe_roid"),
    )
    order_by = (
        "roid_rank",
        "status_rank",
        F.desc("assnro"),
        "closedt",
        F.asc_nulls_last("extrdt"),
        "row_id",
    )
    preference = (
        F.row_number()
        .over(Window.partitionBy("tinsid", "probe_roid").orderBy(*order_by))
        .cast("long")
    )
    expected_df = matching.trail_candidates(trail, probes).withColumn(
        "preference", preference
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            ordered.SLICE_ROWS_SETTING: "20",
        },
    ):
        ranked_df = matching.rank_trails(trail, probes)
        assert_same_rows(ranked_df, expected_df.select(*ranked_df.columns))
        above_last_join, last_join = get_final_plan(ranked_df).split("Join")[:2]
    assert (
        not re.search("Exchange|Window", above_last_join)
        and "_block" in last_join.splitlines()[0]
    )


@pytest.mark.parametrize(("limit", "thinned_scans"), [(1_000_000, 5), (0, 0)])
def test_narrow_scope_prefilters_tables_with_semi_joins_without_losing_rows(
    spark, sample_folder, monkeypatch, limit, thinned_scans
):
    monkeypatch.setattr("caseflow.sources.tables.MAX_BROADCAST_ENTITIES", limit)
    columns = (
        "tinsid",
        "roid",
        "actdt",
        "status",
        "assnro",
        "tdacnt",
        "bal_941",
        "selcode",
        "b_org",
    )
    view = ActivityView(Tables.in_folder(spark, sample_folder), columns, BALANCE_CUTOFF)
    scoped_df = view.snapshot_query(SCOPE, NOW)
    assert (
        len(re.findall(r"BroadcastHashJoin .*LeftSemi", get_final_plan(scoped_df)))
        == thinned_scans
    )
    assert_same_rows(scoped_df, filter_view_by_scope(view.all_orgs(), SCOPE, NOW))


def test_range_join_matches_brute_force_for_any_interval_length(spark):
    rng = Random(5)
    timestamps = [
        at_minute(rng.choice([-1, 1]) * 10 ** rng.uniform(-7, 8)) for _ in range(60)
    ]
    points = [(key, ts) for key in (1, 2, None) for ts in timestamps]
    intervals = [
        (rng.choice([1, 3, None]), *rng.choices(timestamps, k=2)) for _ in range(200)
    ] + [(1, *timestamps[:1] * 2)]
    joined_df = range_join(
        values(spark, "key int, at timestamp_ntz", *points),
        values(spark, "key int, first timestamp_ntz, last timestamp_ntz", *intervals),
        "key",
        at="at",
        start="first",
        end="last",
    )
    expected = [
        (1, ts, start, end)
        for key, start, end in intervals
        for ts in timestamps
        if key == 1 and start <= ts <= end
    ]
    assert rows_of(joined_df) == sorted(expected)


@pytest.mark.parametrize(
    "report", [history.latest_trail_fields, cases.group_risk_worklist]
)
def test_top_n_windows_apply_group_limit_before_shuffle(spark, sample_folder, report):
    plan = get_final_plan(report(spark, sample_folder))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


def test_stream_jobs_keep_aqe_enabled_for_joins(spark, sample_folder, tmp_path):
    plans = []

    class PlanCaptureJob(StreamJob):
        def process(self, batch: DataFrame, label: str) -> None:
            plans.append(get_final_plan(batch.groupBy("roid").count()))

    PlanCaptureJob(spark, str(tmp_path)).catch_up(
        stream_table(spark, sample_folder, "entact")
    )
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]


def test_full_view_without_broadcast_limits_shuffles_and_never_shuffles_full_rows(
    spark, sample_folder
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        plan = get_final_plan(activities.activity_view_full(spark, sample_folder))
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|Broadcast", plan)
    assert len(re.findall(r"FileScan .*trantrail", plan)) == 2
    assert plan.count("- Exchange ") <= 26
    above_last_join, last_join = re.split(r"Join", plan)[:2]
    assert "Exchange" not in above_last_join and "Inner" in last_join.splitlines()[0]


def test_rule_input_columns_are_pruned_before_lookup_join(spark, sample_folder):
    base_tables = Tables.in_folder(spark, sample_folder)
    text_length = 2000
    entities = base_tables.stored("ent").withColumn(
        "city", random_text_column("tinsid", text_length)
    )
    long_city_tables = Tables(
        lambda name: entities if name == "ent" else base_tables.stored(name)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        base_bytes, long_city_bytes = (
            measure_shuffle_bytes(
                ActivityView(
                    tables, ("tinsid", "b_org", "qpickind", "assnque", "pickdt")
                ).all_orgs()
            )
            for tables in (base_tables, long_city_tables)
        )
    assert long_city_bytes - base_bytes < 1.5 * text_length * entities.count()


def test_pruning_rule_inputs_preserves_results_with_nulls_and_duplicates(
    spark, odd_folder
):
    tables = Tables.in_folder(spark, odd_folder)
    input_columns = (*rules.RULE_INPUTS, "b_zipcde")
    cases_df = attach_latest_trail(
        tables.read("ent").select("tinsid", *rules.RULE_INPUTS),
        tables.read("trantrail"),
    )
    for df in (cases_df.union(cases_df), cases_df.limit(0)):
        pruned_df = rules.add_queue_columns(
            df, rules.load_rule_provider(tables), without=input_columns
        )
        assert_same_rows(
            pruned_df,
            rules.add_queue_columns(df, rules.load_rule_provider(tables)).drop(
                *input_columns
            ),
        )


@pytest.mark.parametrize(
    ("report", "patterns"),
    [
        (
            activities.activity_snapshot_slice,
            [
                r"PartitionFilters: [^\]]*b_org#\d+ = CF",
                r"GreaterThanOrEqual\(roid,21000000\)",
                r"OrEqual\(actdt,",
            ],
        ),
        (
            activities.activity_live_query,
            [r"EqualTo\(org,CF\)", r"struct<tinsid:bigint,totassd:[^:]*,grade:int>"],
        ),
        (modules.module_rollup, [r"EqualTo\(mft,1\)", "partial_sum"]),
        (cases.queue_pick, [r"EqualTo\(fn,intlqpick\)", r"EqualTo\(fn,assnqpick\)"]),
    ],
)
def test_filters_and_projections_are_pushed_down(
    spark, sample_folder, report, patterns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(report(spark, sample_folder))
    assert [pattern for pattern in patterns if not re.search(pattern, plan)] == []
