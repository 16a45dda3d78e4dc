"""Reports and alerts on the loader logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import logs, runs
from caseflow.queries.standard import DAILY_LOADER, NOW
from caseflow.session import new_work_dir
from caseflow.sources.tables import read_table, stream_table
from caseflow.streaming.runs import FailureAlerts, RunStream, RunMonitor, StallAlerts

_TODAY, _SINCE_YESTERDAY = 0, 1


def _summarize_daily_runs(
    spark: SparkSession, folder: str, days_back: int
) -> DataFrame:
    events_df = logs.filter_recent_events(
        read_table(spark, folder, "batch_logs"), DAILY_LOADER, NOW, days_back
    )
    return runs.summarize_closed_runs(events_df)


def _run_stream_to_completion(job: RunMonitor, folder: str) -> DataFrame:
    job.catch_up(stream_table(job.spark, folder, "batch_logs"))
    job.finish()
    return job.findings.read()


def log_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily loader's log events since yesterday."""
    return logs.search_logs(
        read_table(spark, folder, "batch_logs"), DAILY_LOADER, NOW, _SINCE_YESTERDAY
    )


def log_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every completed run with its full log text."""
    return runs.log_runs(read_table(spark, folder, "batch_logs"))


def log_run_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily logger's messages for every completed run, with their positions in the run."""
    return runs.run_messages(read_table(spark, folder, "batch_logs"))


def log_run_tails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last two messages of each of today's daily runs."""
    return runs.run_tail(_summarize_daily_runs(spark, folder, _TODAY))


def log_run_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last message of each of today's daily runs, plus the preceding message if it is an error."""
    return runs.run_summary(_summarize_daily_runs(spark, folder, _TODAY))


def log_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily runs since yesterday that logged an error just before finishing."""
    return runs.failed_runs(_summarize_daily_runs(spark, folder, _SINCE_YESTERDAY))


def log_runs_with_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily runs since yesterday with an error in any message."""
    return runs.runs_with_error(_summarize_daily_runs(spark, folder, _SINCE_YESTERDAY))


def log_unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that started but never finished."""
    return runs.find_unfinished_runs(read_table(spark, folder, "batch_logs"))


def log_daily_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate completed run counts, failure counts and durations per day and loader job."""
    return runs.summarize_run_health(
        runs.summarize_closed_runs(read_table(spark, folder, "batch_logs"))
    )


def log_error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Group the daily logger's errors by normalized message text."""
    return logs.error_signatures(read_table(spark, folder, "batch_logs"))


def log_runs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the event stream into runs and return those that completed within three hours."""
    return _run_stream_to_completion(
        RunStream(spark, new_work_dir(spark, "log-runs")), folder
    )


def log_failure_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process the event stream and return one alert per failed daily run."""
    job = FailureAlerts(
        spark, new_work_dir(spark, "failure-alerts"), search=DAILY_LOADER
    )
    return _run_stream_to_completion(job, folder).select(
        "start_seq", "pod", "clean_output"
    )


def log_stalled_runs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process the event stream and return one alert per run that did not finish within an hour."""
    return _run_stream_to_completion(
        StallAlerts(spark, new_work_dir(spark, "stall-alerts")), folder
    )
