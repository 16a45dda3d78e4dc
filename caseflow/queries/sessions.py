"""Reports and alerts for database sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import runs, sessions
from caseflow.operators.blocking import blocking_chains, head_blockers
from caseflow.session import materialize, new_work_dir
from caseflow.sources.tables import Tables, read_table, stream_table
from caseflow.streaming.sessions import FloodWatch


def session_statement_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions on the SQL statement with the most sessions in each snapshot, ranked by logon time."""
    snapshots_df = read_table(spark, folder, "session_snaps").drop(
        "wait_class", "blocking_session"
    )
    key_columns = (*sessions.SNAPSHOT_KEY, "sid", "serial")
    return sessions.session_lookup(snapshots_df).select(
        *key_columns, "logon_rank", *snapshots_df.drop(*key_columns).columns
    )


def session_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Count connections per client and SQL statement, with the first and last logon times."""
    return sessions.session_fanout(read_table(spark, folder, "session_snaps"))


def session_stuck_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Report each session's state (running or holding an idle connection), stuck flag and wait event."""
    return sessions.detect_stuck_sessions(read_table(spark, folder, "session_snaps"))


def session_burst_or_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each SQL statement's connection flood as a burst or a gradual leak."""
    return sessions.classify_burst_or_leak(read_table(spark, folder, "session_snaps"))


def session_blocking_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each blocked session to its head blocker, or flag it as deadlocked."""
    return blocking_chains(read_table(spark, folder, "session_snaps"))


def session_head_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each head blocker with the number of sessions it blocks, directly or transitively."""
    return head_blockers(read_table(spark, folder, "session_snaps"))


def failed_run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the database session activity of each failed load run."""
    failed_runs_df = runs.failed_runs(
        runs.summarize_closed_runs(read_table(spark, folder, "batch_logs"))
    ).drop("clean_output")
    # The machine column is joined to the uncleaned pod column, so read it without cleaning too.
    snapshots_df = Tables.in_folder(spark, folder).stored("session_snaps")
    return sessions.add_run_session_metrics(
        materialize(failed_runs_df, "failed-runs"), snapshots_df
    )


def session_flood_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process the snapshot stream and return alerts for statements with 28+ sessions in a five-minute window."""
    job = FloodWatch(spark, new_work_dir(spark, "session-floods"))
    job.catch_up(stream_table(spark, folder, "session_snaps"))
    return job.alerts.read()
