"""Tests for database session analysis, using hand-computed results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from caseflow.functions.dates import timestamp_ntz_literal
from caseflow.operators import sessions
from caseflow.operators.blocking import blocking_chains, head_blockers
from caseflow.queries.sessions import failed_run_sessions
from tests.odd_tables import write_tables
from tests.support import frame, at_minute, rows_of


def make_snapshot(spark, rows_by_sid: dict[int, dict]):
    """Build a snapshot with one session per SID and every row duplicated."""
    rows = [
        {"inst_id": 1, "snap_time": at_minute(0), "sid": sid, "serial": 1, **row}
        for sid, row in rows_by_sid.items()
    ]
    return frame(spark, "session_snaps", *rows, *rows)


def test_session_lookup_filters_by_sql_id_or_sid_and_defaults_to_most_common_sql_id(
    spark,
):
    snapshot = make_snapshot(
        spark,
        {
            1: {"sql_id": "b"},
            2: {"sql_id": "b", "logon_time": at_minute(-1)},
            3: {"sql_id": "a", "logon_time": at_minute(-2)},
        },
    )
    assert rows_of(sessions.session_lookup(snapshot), "logon_rank", "sid") == [
        (1, 2),
        (2, 1),
    ]
    assert rows_of(
        sessions.session_lookup(snapshot, sql_id="a"), "logon_rank", "sid"
    ) == [(1, 3)]
    assert rows_of(
        sessions.session_lookup(snapshot, sids=[1, 3]), "logon_rank", "sid"
    ) == [(1, 3), (2, 1)]


def test_one_minute_burst_window_has_inclusive_bounds(spark):
    logon_offsets = {
        "burst": [50, 80, 110, 500, None],
        "gradual": [50, 80, 110.000001, 500],
        "unknown": [None] * 4,
    }
    logons = [
        (sql_id, offset)
        for sql_id, offsets in logon_offsets.items()
        for offset in offsets
    ]
    rows = {
        sid: {
            "sql_id": sql_id,
            "logon_time": offset and at_minute(-60) + timedelta(seconds=offset),
        }
        for sid, (sql_id, offset) in enumerate(logons)
    }
    result_df = sessions.classify_burst_or_leak(
        make_snapshot(spark, rows), min_sessions=4
    )
    assert rows_of(result_df, "sql_id", "sessions", "peak_logons", "pattern") == [
        ("burst", 5, 3, "burst"),
        ("gradual", 4, 2, "gradual"),
        ("unknown", 4, 0, "gradual"),
    ]


def test_failed_run_sessions_joins_on_exact_pod_and_inclusive_time_range(
    spark, tmp_path
):
    # Synthetic log lines for a failed run.
    lines_by_minute = {
        0: "Clean File",
        5: "dailyLogger - error",
        10: "dailyLogger - FINISHED LOADING ON",
    }
    log_rows = [
        {"seq": minute, "ts": at_minute(minute), "pod": "", "raw": line}
        for minute, line in lines_by_minute.items()
    ]
    session_rows = [
        ("", -1, 1, None),
        ("", 0, 2, None),
        ("", 10, 2, 9),
        ("", 10, 3, None),
        (None, 5, 4, 9),
        ("", 11, 5, 9),
    ]
    snapshots = [
        {
            "machine": machine,
            "snap_time": at_minute(minute),
            "sid": sid,
            "last_call_et": sid,
            "blocking_session": blocker,
        }
        for machine, minute, sid, blocker in session_rows
    ]
    write_tables(tmp_path, {"batch_logs": log_rows, "session_snaps": snapshots})
    assert rows_of(failed_run_sessions(spark, str(tmp_path))) == [
        (0, "", at_minute(0), at_minute(10), 2, 1, 3)
    ]


def test_blocking_chains_resolves_roots_at_any_depth_and_flags_cycles_as_deadlocks(
    spark,
):
    # The first chain has consecutive SIDs; the second has widely spaced SIDs.
    dense_chain = range(100, 3100)
    sparse_chain = range(10**6, 301 * 10**6, 10**6)
    cycle = [10**12, 2 * 10**12, 3 * 10**12]
    blocker_by_sid = {
        **{
            sid: blocker
            for chain in (dense_chain, sparse_chain)
            for blocker, sid in zip(chain, chain[1:])
        },
        **dict(zip(cycle, [*cycle[1:], cycle[0]])),
        **{1: 1, 2: 3, 3: 2, 4: 3, 5: cycle[0], 5 * 10**12: 4},
    }
    rows = {
        dense_chain[0]: {"sql_id": "root"},
        **{
            sid: {"blocking_session": blocker}
            for sid, blocker in blocker_by_sid.items()
        },
    }
    expected = dict.fromkeys(blocker_by_sid, (None, None, None, True))
    for chain, root_sql_id in ((dense_chain, "root"), (sparse_chain, None)):
        expected.update(
            {
                sid: (chain[0], depth, root_sql_id, False)
                for depth, sid in enumerate(chain[1:], 1)
            }
        )
    actual = rows_of(
        blocking_chains(make_snapshot(spark, rows)),
        "sid",
        "root_sid",
        "depth",
        "root_sql_id",
        "deadlocked",
    )
    assert actual == [(sid, *expected[sid]) for sid in sorted(expected)]


def test_head_blockers_counts_waiting_sessions_across_many_full_sid_blocks(spark):
    root_df = make_snapshot(spark, {0: {"sql_id": "root"}})
    waiting_df = spark.range(1, 40_000).select(
        F.lit(1).alias("inst_id"),
        timestamp_ntz_literal(at_minute(0)).alias("snap_time"),
        F.col("id").alias("sid"),
        F.when(F.col("id") % 2 == 0, F.col("id") + 1)
        .otherwise(0)
        .alias("blocking_session"),
    )
    blockers_df = head_blockers(
        root_df.unionByName(waiting_df, allowMissingColumns=True)
    )
    assert rows_of(
        blockers_df, "sid", "sql_id", "waiting_sessions", "longest_chain"
    ) == [(0, "root", 39_999, 2)]
