"""Tests for parsing load runs from logs, using hand-computed results. All log lines are synthetic."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import functions as F

from caseflow.operators import runs
from caseflow.operators.logs import LogSearch, search_logs
from caseflow.operators.ordered import SLICE_ROWS_SETTING
from tests.support import (
    collect_column,
    frame,
    at_minute,
    random_text_column,
    rows_of,
    settings,
    measure_shuffle_bytes,
)

SHORT_RUN_FORMAT = runs.RunFormat(start="<", end=">", logger="log")


def make_log_events(spark, *lines: str):
    """Build log events for one pod with identical timestamps, so only ``seq`` determines their order."""
    return frame(
        spark,
        "batch_logs",
        *(
            {"seq": seq, "ts": at_minute(0), "pod": "p", "raw": raw}
            for seq, raw in enumerate(lines)
        ),
    )


def test_run_spans_last_start_marker_to_first_end_marker(spark):
    log_df = make_log_events(spark, *"x<a<b>c>", "<>", *"<d")
    assert rows_of(
        runs.log_runs(log_df.union(log_df), SHORT_RUN_FORMAT),
        "start_seq",
        "event_count",
        "run_text",
    ) == [
        (3, 3, "<\nb\n>"),
        (8, 1, "<>"),
    ]
    assert rows_of(
        runs.find_unfinished_runs(log_df, SHORT_RUN_FORMAT),
        "start_seq",
        "reason",
        "event_count",
        "last_raw",
    ) == [
        (1, "restarted", 2, "a"),
        (9, "open", 2, "d"),
    ]


def test_run_fails_only_when_error_immediately_precedes_end_marker(spark):
    messages = ["<", "error 1", ">", "<", "ERROR 2", "fine", ">", "<error>"]
    summary_df = runs.summarize_closed_runs(
        make_log_events(spark, *(f"log - {message}" for message in messages)),
        SHORT_RUN_FORMAT,
    )

    def collect_output(report):
        return rows_of(report(summary_df), "start_seq", "clean_output")

    assert collect_output(runs.run_tail) == [
        (0, "error 1\n>"),
        (3, "fine\n>"),
        (7, None),
    ]
    assert collect_output(runs.run_summary) == [(0, "error 1\n>"), (3, ">"), (7, None)]
    assert collect_output(runs.failed_runs) == [(0, "error 1\n>")]
    assert collect_output(runs.runs_with_error) == collect_output(runs.run_tail)


def test_run_is_reassembled_across_slices_and_chunks(spark):
    body = (
        line
        for step in range(6000)
        for line in (f"log - step {step}", "log", " - ", f"continued {step}")
    )
    lines = ["<", *body, "log - error", *["no message"] * 9000, "log - >"]
    messages = re.findall(r"log\s*-\s*([^\r\n]+)", "\n".join(lines))
    with settings(spark, {SLICE_ROWS_SETTING: "4000"}):
        log_df = make_log_events(spark, *lines)
        slice_chunk_ids = set(
            rows_of(
                runs.assign_events_to_runs(log_df, SHORT_RUN_FORMAT), "_slice", "_piece"
            )
        )
        assert all(max(ids) > 0 for ids in zip(*slice_chunk_ids))
        assert collect_column(runs.log_runs(log_df, SHORT_RUN_FORMAT), "run_text") == [
            "\n".join(lines)
        ]
        assert rows_of(
            runs.run_messages(log_df, SHORT_RUN_FORMAT), "position", "message"
        ) == list(enumerate(messages, 1))
        assert collect_column(
            runs.failed_runs(runs.summarize_closed_runs(log_df, SHORT_RUN_FORMAT)),
            "clean_output",
        ) == ["error\n>"]


def test_sliced_log_is_assembled_once_and_only_multi_chunk_runs_are_shuffled(spark):
    num_events = 3000
    text_length = 200
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    log_df = make_log_events(spark, *"<x>" * (num_events // 3)).withColumn(
        "raw", F.concat("raw", random_text_column("seq", text_length))
    )
    with settings(spark, {SLICE_ROWS_SETTING: "300"}):
        closed_runs = runs.log_runs(
            log_df.mapInArrow(count_rows, log_df.schema), SHORT_RUN_FORMAT
        )
        assert measure_shuffle_bytes(closed_runs) < 0.1 * num_events * text_length
        assert collect_column(closed_runs, "event_count") == [3] * (num_events // 3)
    # Three scans: find the slice boundaries, find the last marker before each boundary, and assemble the runs.
    assert rows_read.value == 3 * num_events


def test_slicing_preserves_runs_with_nulls_duplicates_and_empty_strings(spark):
    rng = Random(3)
    events = [
        {
            "seq": seq,
            "ts": rng.choice([None, at_minute(0), at_minute(1)]),
            "pod": rng.choice([None, "", *"pppp"]),
            "raw": rng.choice(
                [None, "", "<", ">", "<>", f"log - {seq}", f"log - {seq}"]
            ),
        }
        for seq in range(400)
    ]
    for log_df in (
        frame(spark, "batch_logs", *events, *events[::3]),
        make_log_events(spark),
    ):
        for report in (runs.log_runs, runs.run_messages):
            unsliced_rows = rows_of(report(log_df, SHORT_RUN_FORMAT))
            with settings(spark, {SLICE_ROWS_SETTING: "3"}):
                assert rows_of(report(log_df, SHORT_RUN_FORMAT)) == unsliced_rows


def test_search_logs_ignores_only_ascii_case_and_starts_at_midnight(spark):
    defaults = {
        "ts": at_minute(0),
        "index_name": "kube",
        "pod": "Loader-1",
        "raw": "a.B",
    }
    variations = [
        {},
        {"index_name": "KUBE"},
        {"index_name": "\N{KELVIN SIGN}ube"},
        {"index_name": "kube "},
        {"pod": "my-loader"},
        {"raw": "axb"},
        {"ts": at_minute(-0.01)},
    ]
    log_df = frame(
        spark,
        "batch_logs",
        *(
            {"seq": seq, **defaults, **overrides}
            for seq, overrides in enumerate(variations)
        ),
    )
    search = LogSearch({"index_name": "kube"}, pod_prefix="loader", term="A.b")
    assert rows_of(
        search_logs(log_df.union(log_df), search, at_minute(600), days_back=0), "seq"
    ) == [(0,), (1,)]
