"""Tests for the streaming jobs across multiple micro-batches, including crash recovery and restarts.

All log lines and extract records are synthetic.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.plans.activity_view import ActivityView
from caseflow.plans.cutover import CUTOVER_COLUMNS
from caseflow.queries.catalog import REPORTS
from caseflow.queries.standard import BALANCE_CUTOFF, DAILY_LOADER
from caseflow.sources.tables import Tables, read_table, stream_text_files, stream_table
from caseflow.streaming.cases import (
    ActivityViewStream,
    LatestTrailStream,
    ModuleRollupStream,
)
from caseflow.streaming.extracts import DumpIngest
from caseflow.streaming.job import StreamJob
from caseflow.streaming.roles import RekeyStream
from caseflow.streaming.runs import FailureAlerts, RunStream, RunMonitor, StallAlerts
from caseflow.streaming.sessions import FloodWatch
from tests.support import (
    assert_same_rows,
    append_input_file,
    get_reference_sql,
    frame,
    at_minute,
    random_text_column,
    rows_of,
    run_duckdb_sql,
    settings,
    measure_shuffle_bytes,
)


class ReplayCase(NamedTuple):
    """A streaming job with its arguments, source table, input sort column and output table attribute."""

    job: Callable[..., StreamJob]
    arguments: dict
    table: str
    order: str | None
    result: str


REPLAY_CASES = {
    "latest_trail_stream": ReplayCase(
        LatestTrailStream, {}, "trantrail", None, "latest"
    ),
    "module_rollup_stream": ReplayCase(
        ModuleRollupStream, {"cutoff": BALANCE_CUTOFF}, "dialmod", None, "rollup"
    ),
    "extract_ingest_stream": ReplayCase(
        DumpIngest, {}, "trail_extract", None, "tallies"
    ),
    "session_flood_stream": ReplayCase(FloodWatch, {}, "session_snaps", None, "alerts"),
    "role_rekey_stream": ReplayCase(
        RekeyStream, {}, "role_changes", "change_id", "roles"
    ),
    "log_runs_stream": ReplayCase(
        RunStream, {}, "batch_logs", "indexed_at", "findings"
    ),
    "log_failure_alerts_stream": ReplayCase(
        FailureAlerts, {"search": DAILY_LOADER}, "batch_logs", "indexed_at", "findings"
    ),
    "log_stalled_runs_stream": ReplayCase(
        StallAlerts, {}, "batch_logs", "indexed_at", "findings"
    ),
}


def split_into_three_batches(
    folder: str, table_name: str, order: str | None = None
) -> list:
    rows = pq.read_table(f"{folder}/{table_name}.parquet")
    rows, batch_size = rows.sort_by(order) if order else rows, len(rows) // 3 + 1
    return [rows.slice(start, batch_size) for start in range(0, len(rows), batch_size)]


def drop_last_checkpoint_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    commits_dir = job_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc*"),
    ):
        file.unlink()


def replay_with_interruptions(
    spark, source: str, folder: Path, replay: ReplayCase
) -> DataFrame:
    """Run a job over three micro-batches, crashing just before the second commits and redelivering it after recovery."""
    first_batch, second_batch, third_batch = split_into_three_batches(
        source, replay.table, replay.order
    )

    def create_job() -> StreamJob:
        job = replay.job(spark, str(folder / "job"), **replay.arguments)
        if isinstance(job, RekeyStream):
            job.start_from(read_table(spark, source, "entemp"))
        return job

    def process_available(job: StreamJob) -> StreamJob:
        job.catch_up(stream_table(spark, str(folder), replay.table, files_per_batch=1))
        return job

    failing_job = create_job()
    storage = getattr(
        failing_job, "pending" if isinstance(failing_job, RunMonitor) else replay.result
    )._files

    def create_or_crash(
        file: str, text: str = "", original_create=storage.create
    ) -> None:
        if "batch-1" in text:
            raise OSError("the job stops here")
        original_create(file, text)

    storage.create = create_or_crash
    for batch in (first_batch, second_batch):
        append_input_file(folder, replay.table, batch)
    with pytest.raises(StreamingQueryException, match="the job stops here"):
        process_available(failing_job)
    process_available(create_job())
    drop_last_checkpoint_commit(folder / "job")
    append_input_file(folder, replay.table, third_batch)
    job = process_available(create_job())
    if isinstance(job, RunMonitor):
        job.finish()
        job.finish()
    return getattr(job, replay.result).read()


@pytest.fixture(scope="module")
def replayed(spark, odd_folder, tmp_path_factory) -> dict[str, Future]:
    """Return a future for each replay case. Cases run concurrently because each spends most of its time waiting."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                replay_with_interruptions,
                spark,
                odd_folder,
                tmp_path_factory.mktemp(name),
                replay,
            )
            for name, replay in REPLAY_CASES.items()
        }


@pytest.mark.parametrize("name", REPLAY_CASES)
def test_stream_matches_reference_sql_after_crash_and_batch_redelivery(
    replayed, odd_folder, name
):
    expected = run_duckdb_sql(odd_folder, get_reference_sql(REPORTS[name]))
    assert_same_rows(replayed[name].result().select(*expected.column_names), expected)


def test_open_runs_are_retained_without_shuffling_expired_events(spark, tmp_path):
    start_marker = "Clean File"
    end_marker = "FINISHED LOADING ON"
    expired_event_count = 200
    payload_length = 1000
    events = [
        ("just in time", 120, start_marker),
        ("just in time", 130, None),
        ("too old", 119.9, start_marker),
        ("too old", 130, ""),
        ("closed", 125, start_marker),
        ("closed", 126, end_marker),
        (None, 130, start_marker),
        *[("just in time", 0, start_marker)] * expired_event_count,
    ]
    rows = [
        {"seq": seq, "pod": pod, "ts": at_minute(minute), "raw": raw}
        for seq, (pod, minute, raw) in enumerate(events)
    ]
    finalized_df = frame(spark, "batch_logs", *rows, rows[0]).withColumn(
        "raw", F.concat("raw", random_text_column("seq", payload_length))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        retained_df = RunStream(spark, str(tmp_path))._awaited(
            finalized_df, at_minute(300)
        )
        assert rows_of(retained_df, "seq") == [(0,), (0,), (1,)]
        assert (
            measure_shuffle_bytes(retained_df)
            < 0.1 * expired_event_count * payload_length
        )


def test_activity_view_stream_matches_full_refresh(spark, odd_folder, tmp_path):
    view = ActivityView(
        Tables.in_folder(spark, odd_folder), (*CUTOVER_COLUMNS, "pickdt")
    )
    for batch in split_into_three_batches(odd_folder, "entact"):
        append_input_file(tmp_path, "entact", batch)
        job = ActivityViewStream(spark, str(tmp_path / "job"), view)
        job.catch_up(stream_table(spark, str(tmp_path), "entact"))
        drop_last_checkpoint_commit(tmp_path / "job")
    assert_same_rows(job.rows.read(), view.all_orgs())
    assert sum(folder.endswith("/b_org=CF") for folder in job.rows.folders()) == 3


def test_running_query_processes_new_files(spark, tmp_path):
    missing_return = {"modsid": 1, "mft": 1, "rectype": 0}
    append_input_file(tmp_path, "dialmod", [missing_return])
    job = ModuleRollupStream(spark, str(tmp_path / "job"), BALANCE_CUTOFF)
    query = job.start(stream_table(spark, str(tmp_path), "dialmod"), every="1 second")
    try:
        query.processAllAvailable()
        assert rows_of(job.rollup.read(), "cnt_rt0") == [(1,)]
        append_input_file(tmp_path, "dialmod", [missing_return] * 2)
        # The first call may return after a directory listing that started before the new file arrived.
        for _ in range(2):
            query.processAllAvailable()
        assert rows_of(job.rollup.read(), "cnt_rt0") == [(3,)]
    finally:
        query.stop()


def test_each_extract_in_landing_dir_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    extracts = {
        "a+b 100%.csv": "TINSID,ROID\r\n1,,O,,,,,CF\r\n\r\nx,,,,,,,\r\n",
        "headers.csv": "TINSID\n",
    }
    for name, text in extracts.items():
        (landing_dir / name).write_text(text, newline="")
        job = DumpIngest(spark, str(tmp_path / "job"))
        job.catch_up(stream_text_files(spark, str(landing_dir)))
    assert rows_of(job.tallies.read()) == [
        ("a+b 100%.csv", 1, 1, 1, 1, 0),
        ("headers.csv", 1, 0, 0, 0, 0),
    ]
    assert rows_of(job.typed.read(), "tinsid", "org") == [(1, "CF")]
    assert rows_of(job.quarantine.read(), "line", "verdict") == [
        ("", "field_count"),
        ("x,,,,,,,", "bad_number"),
    ]


def test_rekey_can_restore_original_id_and_records_rejection_reasons(spark, tmp_path):
    original_roid, other_roid = 85906201, 85906202
    job = RekeyStream(spark, str(tmp_path / "job"))
    job.start_from(
        frame(spark, "entemp", {"seid": "u", "roid": original_roid, "title": "kept"})
    )
    changes = enumerate(
        [
            (original_roid, other_roid),
            (original_roid, other_roid),
            (other_roid, original_roid),
            (original_roid, None),
        ]
    )
    requests = [
        {"change_id": change_id, "seid": "u", "old_roid": old, "new_roid": new}
        for change_id, (old, new) in changes
    ]
    append_input_file(tmp_path, "role_changes", requests)
    job.catch_up(stream_table(spark, str(tmp_path), "role_changes"))
    assert rows_of(job.roles.read(), "roid", "original_roid", "moves", "title") == [
        (original_roid, original_roid, 2, "kept")
    ]
    assert rows_of(job.rejected(), "change_id", "verdict") == [
        (1, "no_role"),
        (3, "no_move"),
    ]


def process_log_events(
    job: RunMonitor, folder: Path, *events: tuple[str, int, int, str]
) -> DataFrame:
    """Process (pod, event minute, indexed minute, message) tuples and return the job's cumulative findings."""
    rows = [
        {
            "seq": event_minute,
            "pod": pod,
            "ts": at_minute(event_minute),
            "indexed_at": at_minute(indexed_minute),
            "raw": message,
        }
        for pod, event_minute, indexed_minute, message in events
    ]
    append_input_file(folder, "batch_logs", rows)
    job.catch_up(stream_table(job.spark, str(folder), "batch_logs"))
    return job.findings.read()


def test_run_with_out_of_order_events_is_emitted_after_watermark_passes(
    spark, tmp_path
):
    job = RunStream(spark, str(tmp_path / "job"))
    first_batch = [("stuck", 0, 0, "Clean File"), ("p", 30, 30, "FINISHED LOADING ON")]
    assert process_log_events(job, tmp_path, *first_batch).isEmpty()
    second_batch = [
        ("p", 10, 70, "Clean File"),
        ("p", 20, 81, "too late"),
        ("other", 300, 300, "time passes"),
    ]
    assert rows_of(
        process_log_events(job, tmp_path, *second_batch), "start_seq", "event_count"
    ) == [(10, 2)]
    assert rows_of(job.late.read(), "raw") == [("too late",)]
    assert rows_of(job.pending.read(), "raw") == [("time passes",)]


def test_far_future_timestamp_fails_job_instead_of_silently_dropping_events(
    spark, tmp_path
):
    job = RunStream(spark, str(tmp_path / "job"))
    process_log_events(job, tmp_path, (None, 0, 10**8, "indexed by a wrong clock"))
    with pytest.raises(StreamingQueryException, match="before the watermark"):
        process_log_events(
            job,
            tmp_path,
            ("p", 10, 10, "Clean File"),
            ("p", 20, 20, "FINISHED LOADING ON"),
        )
    job.rewind(at_minute(0))
    assert rows_of(
        process_log_events(job, tmp_path, ("other", 300, 300, "time passes")),
        "start_seq",
    ) == [(10,)]
    assert job.late.read().isEmpty()


def test_stall_alert_fires_without_further_events_from_pod(spark, tmp_path):
    job = StallAlerts(spark, str(tmp_path / "job"))
    assert process_log_events(
        job, tmp_path, ("p", 0, 0, "Clean File"), ("other", 120, 120, "time passes")
    ).isEmpty()
    alerts_df = process_log_events(job, tmp_path, ("other", 121, 121, "time passes"))
    assert rows_of(alerts_df) == [(0, "p", at_minute(0), at_minute(60))]
