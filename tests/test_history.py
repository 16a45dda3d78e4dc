"""Tests for latest-record selection, status tie-breaking and history matching, using hand-computed results."""

from __future__ import annotations

from pyspark.sql import functions as F

from caseflow.functions.dates import SENTINEL_DATE, timestamp_ntz_literal
from caseflow.operators import history, matching
from tests.support import (
    CODE,
    EARLIER,
    LATER,
    OTHER_CODE,
    collect_column,
    frame,
    random_text_column,
    rows_of,
    settings,
    measure_shuffle_bytes,
    values,
)


def make_trail(spark, *rows: dict):
    """Build trail rows with IDs starting at 1, defaulting to the same entity, assignee and org."""
    defaults = {"tinsid": 1, "roid": CODE, "org": "CF", "segind": "A", "status": "O"}
    return frame(
        spark,
        "trantrail",
        *({"row_id": row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)),
    )


def make_activity(spark, mft: int | None = 1, aroid: int | None = None):
    return values(
        spark, "tinsid long, roid long, aroid long, mft int", (1, CODE, aroid, mft)
    )


def test_latest_trail_ranks_null_dates_first_and_breaks_ties_by_highest_row_id(spark):
    dated_rows = [{"extrdt": LATER}, {"extrdt": LATER}, {"extrdt": EARLIER}]
    assert collect_column(
        history.latest_trail(make_trail(spark, *dated_rows)), "row_id"
    ) == [2]
    assert collect_column(
        history.latest_trail(make_trail(spark, {}, *dated_rows)), "row_id"
    ) == [1]


def test_date_tie_can_resolve_status_from_other_segment_class(spark):
    trail = make_trail(
        spark, {"segind": "B", "extrdt": LATER, "status": "C"}, {"extrdt": LATER}
    )
    assert collect_column(
        history.resolve_status(make_activity(spark), trail), "status"
    ) == ["C"]
    assert rows_of(history.count_cross_class_ties(trail)) == [(2, 1)]
    assert rows_of(
        history.tie_rule_impact(trail), "seg_match", "legacy_status", "simple_status"
    ) == [(1, "C", "O")]


def test_status_defaults_to_pending_without_matching_segment_class(spark):
    other_class_row = {"segind": "B", "extrdt": SENTINEL_DATE, "status": "C"}
    assert collect_column(
        history.resolve_status(
            make_activity(spark), make_trail(spark, other_class_row)
        ),
        "status",
    ) == ["P"]


def test_segment_class_with_null_dates_uses_status_of_sentinel_date_row(spark):
    trail = make_trail(
        spark, {}, {"segind": "B", "extrdt": SENTINEL_DATE, "status": "C"}
    )
    assert collect_column(
        history.resolve_status(make_activity(spark), trail), "status"
    ) == ["C"]
    assert rows_of(history.count_cross_class_ties(trail)) == [(0, 0)]


def test_latest_segment_status_keeps_null_status_and_ignores_duplicates_and_null_keys(
    spark,
):
    trail = make_trail(
        spark,
        {"extrdt": EARLIER, "status": "C", "assnro": LATER},
        {"extrdt": LATER, "status": None},
        {"extrdt": LATER, "assnro": EARLIER},
        {"segind": None},
        {"tinsid": None, "extrdt": LATER},
        {"roid": None, "extrdt": LATER},
    )
    assert rows_of(history.latest_segment_status(trail.union(trail))) == [
        (1, CODE, 0, SENTINEL_DATE, None, None, None),
        (1, CODE, 1, LATER, LATER, 2, None),
    ]
    assert rows_of(history.segment_statuses(make_trail(spark))) == []


def test_segment_statuses_does_not_shuffle_rows_dropped_by_tie_break(spark):
    num_entities, text_length = 100, 1000
    trail = spark.range(0, 2 * num_entities, 1, 2).selectExpr(
        "id AS row_id",
        "id div 2 AS tinsid",
        f"{CODE} AS roid",
        "if(id % 2 = 0, 'A', 'B') AS segind",
    )
    trail = trail.withColumns(
        {
            "extrdt": timestamp_ntz_literal(LATER),
            "assnro": timestamp_ntz_literal(EARLIER),
        }
    )
    statuses = history.segment_statuses(
        trail.withColumn("status", random_text_column("row_id", text_length))
    )
    # The selected status is shuffled once for its extract date and once per segment class.
    assert (
        num_entities * text_length
        < measure_shuffle_bytes(statuses)
        < 3.5 * num_entities * text_length
    )


def test_latest_assignment_matches_either_assignee_within_segment_class(spark):
    trail = make_trail(
        spark, {"assnro": EARLIER}, {"roid": OTHER_CODE, "org": "SI", "assnro": LATER}
    )
    activities = (
        make_activity(spark)
        .union(make_activity(spark, None, OTHER_CODE))
        .union(make_activity(spark, 0, OTHER_CODE))
    )
    assert rows_of(
        history.resolve_latest_assignment(activities, trail), "mft", "assnro"
    ) == [
        (None, LATER),
        (0, None),
        (1, EARLIER),
    ]


def test_rank_trails_prioritizes_assignee_match_over_status(spark):
    trail = make_trail(
        spark, {"roid": OTHER_CODE}, {"status": "R"}, {"status": "X"}, {"org": "SI"}
    )
    probes = values(
        spark, "tinsid long, probe_roid long", (1, CODE), (1, CODE), (1, None)
    )
    assert rows_of(
        matching.rank_trails(trail, probes), "probe_roid", "preference", "row_id"
    ) == [
        (None, 1, 1),
        (None, 2, 2),
        (CODE, 1, 2),
        (CODE, 2, 1),
    ]


def test_best_trail_must_be_assigned_on_or_before_probe_date(spark):
    trail = make_trail(
        spark,
        {"assnro": LATER, "assnfld": LATER},
        {"roid": OTHER_CODE, "assnro": LATER, "assnfld": EARLIER},
    )
    dates = [None, SENTINEL_DATE, EARLIER, LATER]
    probes = values(
        spark,
        "tinsid long, probe_roid long, day timestamp_ntz",
        *((1, CODE, day) for day in dates),
    )
    assert rows_of(
        matching.select_best_trail(trail, probes, "day"), "day", "row_id"
    ) == list(zip(dates, [None, None, 2, 1]))
    assert rows_of(matching.select_best_trail(trail, probes)) == [
        (1, CODE, 1, CODE, "O")
    ]


def test_cohort_trails_returns_no_duplicates(spark):
    trail = make_trail(spark, {}, {"status": "E"}, {"tinsid": 2})
    cohort_row = {"emodsid": 1, "status": "0", "roid": CODE}
    modules = frame(
        spark,
        "entmod",
        cohort_row,
        cohort_row,
        {**cohort_row, "emodsid": 2, "status": "O"},
    )
    assert collect_column(
        matching.cohort_trails(trail, modules, "0", (CODE, OTHER_CODE)), "row_id"
    ) == [1]


def test_activities_without_second_assignee_are_shuffled_once(spark):
    assignments = [
        (1, CODE, EARLIER),
        (1, OTHER_CODE, LATER),
        (2, CODE, EARLIER),
        (3, CODE, EARLIER),
        (4, CODE, LATER),
    ]
    trail = frame(
        spark,
        "trantrail",
        *(dict(zip(("tinsid", "roid", "assnro"), row)) for row in assignments),
    )
    entity_id = F.col("id")
    activities = spark.range(1000).select(
        entity_id.alias("tinsid"),
        F.when(entity_id != 4, CODE).cast("long").alias("roid"),
        F.when(entity_id == 1, OTHER_CODE)
        .when(entity_id % 2 == 0, CODE)
        .cast("long")
        .alias("aroid"),
        F.lit(1).alias("mft"),
        random_text_column("id", 1000).alias("text"),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = history.resolve_latest_assignment(
            activities, trail.withColumn("segind", F.lit("A"))
        )
        assert measure_shuffle_bytes(result_df) < 1500 * 1000
    expected_dates = {1: LATER, 2: EARLIER, 3: EARLIER, 4: LATER}
    assert rows_of(result_df, "tinsid", "assnro") == [
        (tinsid, expected_dates.get(tinsid)) for tinsid in range(1000)
    ]
