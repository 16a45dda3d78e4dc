"""Analyze database session snapshots to find the sources of session floods.

A snapshot is keyed by ``inst_id`` and ``snap_time``. ``sid`` values are reused, so a session is
keyed by ``inst_id``, ``sid`` and ``serial``. All operators count duplicate rows once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.dates import from_micros, to_micros
from caseflow.operators.joins import join_lookup, range_join
from caseflow.operators.ordered import (
    top_n_per_group,
    add_row_numbers,
    slice_large_groups,
)

SNAPSHOT_KEY = ("inst_id", "snap_time")
SESSION_KEY = ("inst_id", "sid", "serial")
FLOOD_KEY = ("inst_id", "window_start", "sql_id")

# Minimum number of sessions on one statement that counts as a flood.
FLOOD_MIN_SESSIONS = 28

# Time since the last call at which a session is considered stuck.
STUCK_THRESHOLD = timedelta(seconds=300)

_MICROSECOND = timedelta(microseconds=1)


def _is_idle() -> Column:
    return F.col("wait_class").eqNullSafe("Idle")


def _period_start(micros: Column, period_micros: int) -> Column:
    return micros - F.pmod(micros, F.lit(period_micros))


def find_busiest_statements(snapshots: DataFrame) -> DataFrame:
    """Return the ``sql_id`` with the most sessions in each snapshot, breaking ties by lowest ``sql_id``."""
    with_sql_id = snapshots.filter(F.col("sql_id").isNotNull())
    session_counts = with_sql_id.groupBy(*SNAPSHOT_KEY, "sql_id").agg(
        F.count_distinct("sid").alias("sessions")
    )
    return top_n_per_group(
        session_counts, SNAPSHOT_KEY, [F.desc("sessions"), "sql_id"], 1, "place"
    ).select(*SNAPSHOT_KEY, "sql_id")


def session_lookup(
    snapshots: DataFrame, sql_id: str | None = None, sids: Sequence[int] | None = None
) -> DataFrame:
    """Filter sessions by ``sql_id`` and/or ``sids``, defaulting to each snapshot's busiest statement.

    ``logon_rank`` numbers the matching sessions by logon time within each snapshot.
    """
    if sql_id is not None:
        snapshots = snapshots.filter(F.col("sql_id") == sql_id)
    if sids is not None:
        snapshots = snapshots.filter(F.col("sid").isin(*sids))
    order = ["_no_logon", "logon_time", "sid"]
    sessions = slice_large_groups(
        snapshots.withColumn("_no_logon", F.col("logon_time").isNull()),
        SNAPSHOT_KEY,
        order,
    )
    if sql_id is None and sids is None:
        sessions = join_lookup(
            sessions,
            find_busiest_statements(snapshots),
            [*SNAPSHOT_KEY, "sql_id"],
            "left_semi",
        )
    ranked = add_row_numbers(sessions.distinct(), SNAPSHOT_KEY, order, "logon_rank")
    return ranked.withColumn("logon_rank", F.col("logon_rank").cast("int")).drop(
        "_no_logon"
    )


def session_fanout(snapshots: DataFrame) -> DataFrame:
    """Count total, ever-idle and never-tagged sessions per statement and client, with first and last logon times."""
    client_key = ("sql_id", "username", "machine", "program")
    sessions = snapshots.groupBy(*client_key, *SESSION_KEY).agg(
        F.bool_or(_is_idle()).alias("idle"),
        F.bool_and(F.col("client_identifier").isNull()).alias("untagged"),
        F.min("logon_time").alias("first_logon"),
        F.max("logon_time").alias("last_logon"),
    )
    return sessions.groupBy(*client_key).agg(
        F.count("*").alias("sessions"),
        F.count_if("idle").alias("idle_sessions"),
        F.count_if("untagged").alias("untagged_sessions"),
        F.min("first_logon").alias("first_logon"),
        F.max("last_logon").alias("last_logon"),
    )


def detect_stuck_sessions(
    snapshots: DataFrame, threshold: timedelta = STUCK_THRESHOLD
) -> DataFrame:
    """Return each session's row with the highest ``last_call_et``, flagged ``stuck`` if it reaches ``threshold``.

    ``session_state`` distinguishes a session that is ``running`` a statement from one that is only
    ``holding`` a connection. The result also includes the session's snapshot count for each state.
    """
    state = F.when(F.col("status") == "ACTIVE", "running").when(
        F.col("status") == "INACTIVE", "holding"
    )
    detail_columns = (
        "session_state",
        "snap_time",
        "last_call_et",
        "event",
        "wait_class",
        "blocking_session",
    )
    detail_columns += ("sql_id", "username", "machine", "program")
    observations = (
        snapshots.withColumn("session_state", state.otherwise("other"))
        .select(*SESSION_KEY, *detail_columns)
        .distinct()
    )
    state_conditions = {
        f"{name}_snaps": F.col("session_state") == name
        for name in ("running", "holding", "other")
    }
    sessions = observations.groupBy(*SESSION_KEY).agg(
        F.max_by(
            F.struct(*detail_columns), F.struct("last_call_et", "snap_time")
        ).alias("worst"),
        *(
            F.count_if(in_state).alias(name)
            for name, in_state in state_conditions.items()
        ),
    )
    is_stuck = (F.col("worst.last_call_et") >= threshold.total_seconds()).eqNullSafe(
        True
    )
    return sessions.select(
        *SESSION_KEY, is_stuck.alias("stuck"), "worst.*", *state_conditions
    )


def classify_burst_or_leak(
    snapshots: DataFrame,
    min_sessions: int = FLOOD_MIN_SESSIONS,
    span: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Classify each flooded statement in a snapshot by its peak logon count in a sliding window of ``span``.

    If the peak exceeds half of its sessions, the pattern is ``burst``, suggesting one caller opened
    them together. Otherwise it is ``gradual``, as with a connection pool leak.
    """
    statement_key = [*SNAPSHOT_KEY, "sql_id"]
    span_micros = span // _MICROSECOND
    sessions = snapshots.filter(F.col("sql_id").isNotNull()).select(
        *statement_key, "sid", "machine", "logon_time"
    )
    sessions = sessions.distinct().withColumn("at", to_micros(F.col("logon_time")))
    logon_micros, null = F.col("at"), F.lit(None)
    period = _period_start(logon_micros, span_micros)

    def make_event(
        period_start: Column, event_time: Column, delta: int, machine: Column = null
    ) -> Column:
        fields = {
            "period": period_start,
            "when": event_time,
            "machine": machine,
            "change": F.lit(delta),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # Sweep line: each logon counts from its timestamp until one span later. Time is bucketed into periods of
    # one span. A logon emits +1 in its own period and both +1 and -1 in the next, so periods are independent.
    # Deltas are pre-aggregated by timestamp, so a window partition has at most one row per distinct timestamp.
    # An extra event with a null period counts the session by machine in the same pass.
    session_event = make_event(null, null, 1, F.col("machine"))
    sweep_events = (
        make_event(period, logon_micros, 1),
        make_event(period + span_micros, logon_micros, 1),
        make_event(period + span_micros, logon_micros + span_micros + 1, -1),
    )
    events = F.when(logon_micros.isNull(), F.array(session_event)).otherwise(
        F.array(session_event, *sweep_events)
    )
    partition_key = [*statement_key, "period", "machine"]
    by_timestamp = sessions.select(*statement_key, F.inline(events)).groupBy(
        *partition_key, "when"
    )
    running_total = F.sum(F.sum("change")).over(
        Window.partitionBy(*partition_key).orderBy("when")
    )
    is_session_event = F.col("period").isNull()
    by_statement = by_timestamp.agg(running_total.alias("level")).groupBy(
        *statement_key
    )
    session_counts = by_statement.agg(
        F.sum(F.when(is_session_event, F.col("level"))).alias("sessions"),
        F.count("machine").alias("machines"),
        F.max(F.when(is_session_event, 0).otherwise(F.col("level"))).alias(
            "peak_logons"
        ),
    )
    pattern = F.when(F.col("peak_logons") * 2 > F.col("sessions"), "burst").otherwise(
        "gradual"
    )
    return session_counts.filter(F.col("sessions") >= min_sessions).withColumn(
        "pattern", pattern
    )


def add_run_session_metrics(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the session count, blocked session count and longest wait for each run's pod during the run.

    ``runs`` is read three times, so it should be materialized or cheap to compute.
    """
    observations = snapshots.select(
        F.col("machine").alias("pod"),
        "snap_time",
        *SESSION_KEY,
        "blocking_session",
        "last_call_et",
    )
    run_intervals = runs.select("start_seq", "pod", "start_ts", "end_ts")
    run_observations = range_join(
        observations,
        run_intervals,
        "pod",
        at="snap_time",
        start="start_ts",
        end="end_ts",
    )
    sessions = run_observations.groupBy("start_seq", *SESSION_KEY).agg(
        F.bool_or(F.col("blocking_session").isNotNull()).alias("blocked"),
        F.max("last_call_et").alias("wait"),
    )
    run_metrics = sessions.groupBy("start_seq").agg(
        F.count("*").alias("sessions"),
        F.count_if("blocked").alias("blocked_sessions"),
        F.max("wait").alias("max_last_call_et"),
    )
    return runs.join(run_metrics, "start_seq", "left").fillna(
        0, ["sessions", "blocked_sessions"]
    )


def extract_statement_observations(
    snapshots: DataFrame, window: timedelta
) -> DataFrame:
    """Return one row per tumbling window, statement, session and machine, flagged if it was ever idle."""
    window_start = from_micros(
        _period_start(to_micros(F.col("snap_time")), window // _MICROSECOND)
    )
    observations = snapshots.filter(F.col("sql_id").isNotNull()).withColumn(
        "window_start", window_start
    )
    return observations.groupBy(*FLOOD_KEY, "sid", "serial", "machine").agg(
        F.bool_or(_is_idle()).alias("idle")
    )


def detect_statement_floods(
    observations: DataFrame, min_sessions: int = FLOOD_MIN_SESSIONS
) -> DataFrame:
    """Return statements with at least ``min_sessions`` sessions in one window, ignoring duplicate observations."""
    session_id = F.struct("sid", "serial")
    session_counts = observations.groupBy(*FLOOD_KEY).agg(
        F.count_distinct(session_id).alias("sessions"),
        F.count_distinct(F.when(F.col("idle"), session_id)).alias("idle_sessions"),
        F.count_distinct("machine").alias("machines"),
    )
    return session_counts.filter(F.col("sessions") >= min_sessions)
