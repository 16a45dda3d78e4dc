"""Sessionize logs into load runs: a pod's events from a start marker to the next end marker.

Events are deduplicated and ordered by ``ts``, then ``seq``. A start marker discards any run that
is still open, and an event containing both markers forms a single-event run.

Neither a pod nor a run has to fit in one task. Each pod's log is split into slices, and each run
is processed in chunks of a few thousand events, so only the chunk summaries need to be merged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.codes import integer_divide
from caseflow.functions.dates import seconds_between
from caseflow.functions.text import ascii_lower, contains_ignore_case
from caseflow.operators.logs import (
    DAILY_LOGGER,
    is_error,
    may_have_split_message,
    extract_messages,
)
from caseflow.operators.ordered import (
    LAST_SLICE,
    SLICE,
    collect_sorted,
    has_split_groups,
    join_slice_summary,
    max_before,
    running,
    slice_large_groups,
)
from caseflow.session import materialize

EVENT_COLUMNS = ("pod", "ts", "seq", "raw")
RUN_KEY = ("start_seq", "pod", "start_ts")

_EVENT_ORDER = ("ts", "seq")
_EVENTS_PER_CHUNK = 4096


@dataclass(frozen=True)
class RunFormat:
    """A loader's log format: its start and end markers (ASCII case-insensitive) and logger name."""

    start: str = "Clean File"
    end: str = "FINISHED LOADING ON"
    logger: str = DAILY_LOGGER

    def opens(self) -> Column:
        """Return whether an event contains the start marker."""
        return contains_ignore_case(F.col("raw"), self.start)

    def closes(self) -> Column:
        """Return whether an event contains the end marker."""
        return contains_ignore_case(F.col("raw"), self.end)

    def marker(self) -> Column:
        """Return a marker event's sort key and whether a run is open after it, or null for other events."""
        leaves_open = F.when(self.closes(), False).when(self.opens(), True)
        return F.when(
            leaves_open.isNotNull(),
            F.struct(*_EVENT_ORDER, leaves_open.alias("leaves_open")),
        )


DAILY_LOAD_FORMAT = RunFormat()


def assign_events_to_runs(
    logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT
) -> DataFrame:
    """Return the events that belong to a run, finished or not, with the run's ``start_seq`` and ``start_ts``.

    The ``closes`` column flags each run's closing event.
    """
    events = logs.filter(F.col("pod").isNotNull()).select(*EVENT_COLUMNS)
    # A message can span two consecutive events, so slice and chunk boundaries must not separate them.
    is_complete = ~may_have_split_message(F.col("raw"), run_format.logger)
    events = slice_large_groups(
        events, ["pod"], _EVENT_ORDER, may_end_slice=is_complete
    ).distinct()
    events = events.withColumns(
        {"_marker": run_format.marker(), "_is_complete": is_complete}
    )
    events = running(
        events, ["pod"], _EVENT_ORDER, _previous=max_before(F.col("_marker"))
    )

    slice_window = Window.partitionBy("pod", SLICE).orderBy(*_EVENT_ORDER)
    prior_complete_count = F.count_if("_is_complete").over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_marker = F.col("_marker").isNotNull()
    start_marker = F.when(is_marker & run_format.opens(), F.col("_marker"))
    start_marker = start_marker.when(F.col("_previous.leaves_open"), F.col("_previous"))
    assigned_events = events.select(
        *EVENT_COLUMNS,
        SLICE,
        LAST_SLICE,
        integer_divide(prior_complete_count, _EVENTS_PER_CHUNK).alias("_piece"),
        start_marker.alias("_opener"),
        (is_marker & ~F.col("_marker.leaves_open")).alias("closes"),
    )
    start_columns = {"start_seq": F.col("_opener.seq"), "start_ts": F.col("_opener.ts")}
    return (
        assigned_events.filter(F.col("_opener").isNotNull())
        .withColumns(start_columns)
        .drop("_opener")
    )


def _pieces(logs: DataFrame, run_format: RunFormat) -> DataFrame:
    """Aggregate the text and messages of each run chunk, reusing the existing partitioning by slice."""
    by_chunk = assign_events_to_runs(logs, run_format).groupBy(
        *RUN_KEY, SLICE, LAST_SLICE, "_piece"
    )
    chunks = by_chunk.agg(
        F.array_join(collect_sorted("raw", _EVENT_ORDER), "\n").alias("text"),
        F.count("*").alias("event_count"),
        F.bool_or(F.col("seq") == F.col("start_seq")).alias("opens"),
        F.max(F.when(F.col("closes"), F.col("ts"))).alias("end_ts"),
    )
    return chunks.withColumn(
        "messages", extract_messages(F.col("text"), run_format.logger)
    )


def _add_offset_and_end_ts(parts: DataFrame, whole: list[str], order: str) -> DataFrame:
    """Add the max ``end_ts`` per ``whole`` key, and ``offset``, the total ``size`` of the preceding rows."""
    running_window = Window.partitionBy(*whole).orderBy(order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("size").over(running_window) - F.col("size")
    return parts.withColumns(
        {"offset": offset, "end_ts": F.max("end_ts").over(full_window)}
    )


def _get_closed_run_chunks(chunks: DataFrame, size: Column) -> DataFrame:
    """Return the chunks of closed runs with the run's ``end_ts`` and ``offset``, the total ``size`` of prior chunks.

    ``closes`` flags each run's last chunk. No text is shuffled, and unclosed runs are never assembled.
    """
    run_slice_key = ["start_seq", "pod", SLICE]
    chunks = chunks.withColumns({"size": size, "closes": F.col("end_ts").isNotNull()})
    chunks = _add_offset_and_end_ts(chunks, run_slice_key, "_piece")
    if has_split_groups(chunks):
        # Cross-slice runs are also derived from the chunks, so materialize them to avoid recomputation.
        chunks = materialize(chunks, "run-pieces")
    # Only one run can span a slice boundary, so this has at most two rows per boundary.
    cross_slice_runs = (
        chunks.filter(F.col(LAST_SLICE).isNotNull())
        .groupBy(*run_slice_key)
        .agg(
            F.sum("size").alias("size"),
            F.bool_or("opens").alias("opens"),
            F.max("end_ts").alias("end_ts"),
        )
        .filter(~F.col("opens") | F.col("end_ts").isNull())
        .transform(_add_offset_and_end_ts, ["start_seq"], SLICE)
        .dropna(subset="end_ts")
        .select(*run_slice_key, F.struct("end_ts", "offset").alias("across"))
    )
    joined = join_slice_summary(chunks, cross_slice_runs, run_slice_key)
    end_ts = F.coalesce("end_ts", "across.end_ts")
    offset = F.zeroifnull("across.offset") + F.col("offset")
    return joined.withColumns({"end_ts": end_ts, "offset": offset}).dropna(
        subset="end_ts"
    )


def log_runs(logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT) -> DataFrame:
    """Return one row per closed run, with its ``end_ts``, ``event_count`` and full ``run_text``.

    The text must fit in a single value. For longer runs, use :func:`assign_events_to_runs` or :func:`run_messages`.
    """

    def concat_chunks(chunks: DataFrame) -> DataFrame:
        text = F.array_join(collect_sorted("text", [SLICE, "_piece"]), "\n")
        return chunks.groupBy(*RUN_KEY, "end_ts").agg(
            F.sum("event_count").alias("event_count"), text.alias("run_text")
        )

    chunks = _get_closed_run_chunks(
        _pieces(logs, run_format).drop("messages"), F.col("event_count")
    )
    if not has_split_groups(chunks):
        return concat_chunks(chunks)
    # Once a pod is split into slices, concatenation requires a shuffle, which single-chunk runs can skip.
    is_single_chunk = F.col("closes") & (F.col("offset") == 0)
    single_chunk_runs = chunks.filter(is_single_chunk).select(
        *RUN_KEY, "end_ts", "event_count", F.col("text").alias("run_text")
    )
    return single_chunk_runs.unionByName(concat_chunks(chunks.filter(~is_single_chunk)))


def run_messages(
    logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT
) -> DataFrame:
    """Return one row per message of each closed run, with its 1-based ``position``."""
    chunks = _get_closed_run_chunks(
        _pieces(logs, run_format).drop("text"), F.size("messages")
    )
    messages = chunks.select("*", F.posexplode("messages").alias("index", "message"))
    position = (F.col("offset") + F.col("index") + 1).cast("int")
    return messages.select("start_seq", position.alias("position"), "pod", "message")


def summarize_closed_runs(
    logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT
) -> DataFrame:
    """Return one row per closed run, with its ``end_ts``, ``last_messages`` (up to two) and ``has_error``."""

    def take_last_two(messages: Column) -> Column:
        return F.slice(messages, F.greatest(F.size(messages) - 1, F.lit(1)), 2).alias(
            "last_messages"
        )

    def merge_summaries(parts: DataFrame, keys: list[str], order: str) -> DataFrame:
        return parts.groupBy(*keys).agg(
            F.max("end_ts").alias("end_ts"),
            take_last_two(F.flatten(collect_sorted("last_messages", [order]))),
            F.bool_or("has_error").alias("has_error"),
        )

    messages = F.col("messages")
    has_error = is_error(F.array_join(messages, "\n")).alias("has_error")
    chunks = _pieces(logs, run_format).select(
        *RUN_KEY, SLICE, "_piece", "end_ts", take_last_two(messages), has_error
    )
    return merge_summaries(
        merge_summaries(chunks, [*RUN_KEY, SLICE], "_piece"), [*RUN_KEY], SLICE
    ).dropna(subset="end_ts")


def has_failed() -> Column:
    """Return whether the second-to-last message of a :func:`summarize_closed_runs` row is an error."""
    return is_error(F.try_element_at("last_messages", F.lit(-2)))


def _with_clean_output(endings: DataFrame, messages: Column) -> DataFrame:
    output = F.when(F.size("last_messages") == 2, F.array_join(messages, "\n"))
    return endings.select(*RUN_KEY, "end_ts", output.alias("clean_output"))


def run_tail(endings: DataFrame) -> DataFrame:
    """Return the last two messages of each run as ``clean_output``, or null if it has fewer than two."""
    return _with_clean_output(endings, F.col("last_messages"))


def run_summary(endings: DataFrame) -> DataFrame:
    """Like :func:`run_tail`, but include only the last message unless the run failed."""
    return _with_clean_output(
        endings, F.slice("last_messages", F.when(has_failed(), 1).otherwise(2), 2)
    )


def failed_runs(endings: DataFrame) -> DataFrame:
    """Return the log tail of each run whose second-to-last message is an error."""
    return run_tail(endings.filter(has_failed()))


def runs_with_error(endings: DataFrame) -> DataFrame:
    """Return the log tail of each run with an error in any message, even one outside the tail."""
    return run_tail(endings.filter("has_error"))


def summarize_run_health(endings: DataFrame) -> DataFrame:
    """Aggregate finished, failed and error run counts and run durations by job and day.

    The job name is parsed from the pod name, which has the form ``<job>-<suffix>``.
    """
    job = ascii_lower(F.regexp_replace("pod", r"-[^-]*\z", ""))
    duration_seconds = seconds_between(F.col("start_ts"), F.col("end_ts"))
    return endings.groupBy(
        job.alias("job"), F.col("start_ts").cast("date").alias("run_day")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(has_failed()).alias("failed_runs"),
        F.count_if("has_error").alias("error_runs"),
        (F.sum(duration_seconds).cast("double") / F.count("*")).alias("mean_seconds"),
        F.max(duration_seconds).cast("double").alias("max_seconds"),
    )


def find_open_runs(
    logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT
) -> DataFrame:
    """Return each pod's run that is still open at the end of ``logs``, if any."""
    markers = logs.select("pod", run_format.marker().alias("marker")).dropna()
    open_markers = (
        markers.groupBy("pod")
        .agg(F.max("marker").alias("marker"))
        .filter("marker.leaves_open")
    )
    return open_markers.select(
        F.col("marker.seq").alias("start_seq"),
        "pod",
        F.col("marker.ts").alias("start_ts"),
    )


def classify_run_outcomes(
    logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT
) -> DataFrame:
    """Return every started run with its last event and its ``outcome``: closed, restarted or open."""
    by_run = assign_events_to_runs(logs, run_format).groupBy(*RUN_KEY)
    runs = by_run.agg(
        F.count("*").alias("event_count"),
        F.max(F.struct(*_EVENT_ORDER, "raw", "closes")).alias("last"),
    )
    open_runs = find_open_runs(logs, run_format).select(
        "start_seq", F.lit(True).alias("is_open")
    )
    outcome = (
        F.when(F.col("last.closes"), "closed")
        .when(F.col("is_open"), "open")
        .otherwise("restarted")
    )
    return runs.join(open_runs, "start_seq", "left").select(
        *RUN_KEY,
        outcome.alias("outcome"),
        "event_count",
        F.col("last.ts").alias("last_ts"),
        F.col("last.raw").alias("last_raw"),
    )


def find_unfinished_runs(
    logs: DataFrame, run_format: RunFormat = DAILY_LOAD_FORMAT
) -> DataFrame:
    """Return the runs that never closed, with the ``reason``. Failed-run queries do not detect these."""
    unfinished = classify_run_outcomes(logs, run_format).filter(
        F.col("outcome") != "closed"
    )
    return unfinished.withColumnRenamed("outcome", "reason")
