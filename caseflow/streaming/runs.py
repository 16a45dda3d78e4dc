"""Streaming jobs that reconstruct load runs from log events and alert on failed or stalled runs.

Events arrive in ``indexed_at`` order, and any event delayed by more than ``lateness`` is routed to a
separate table. Once an event indexed at time T has been seen, the log is therefore complete before the
watermark, T - ``lateness``. Runs are evaluated only up to the watermark, so results do not depend on
batch boundaries or on the arrival order of events within a run.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import timestamp_ntz_literal
from caseflow.operators import runs
from caseflow.operators.joins import join_lookup
from caseflow.operators.logs import LogSearch
from caseflow.operators.runs import DAILY_LOAD_FORMAT, EVENT_COLUMNS, RunFormat
from caseflow.session import cached
from caseflow.sources.stored import StoredTable
from caseflow.streaming.job import StreamJob


class RunMonitor(StreamJob):
    """Base monitor that appends each result to ``findings`` exactly once and routes late events to ``late``.

    ``pending`` holds the job's state: events at or after the watermark, plus the events of open runs
    that have not exceeded the run timeout, ``patience``. It is rewritten on every batch, so use a
    trigger interval of minutes rather than seconds.

    A single far-future timestamp would make all subsequent events late and suppress all output. The job
    therefore fails if an entire batch is behind the watermark. Call :meth:`rewind` to recover.
    """

    patience = timedelta(hours=3)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        *,
        search: LogSearch = LogSearch(),
        run_format: RunFormat = DAILY_LOAD_FORMAT,
        lateness: timedelta = timedelta(hours=1),
        patience: timedelta | None = None,
    ) -> None:
        super().__init__(spark, target)
        self.search = search
        self.run_format = run_format
        self.lateness = lateness
        self.patience = self.patience if patience is None else patience
        self.findings = StoredTable(spark, f"{target}/findings")
        self.late = StoredTable(spark, f"{target}/late")
        self.pending = StoredTable(spark, f"{target}/pending")

    @abstractmethod
    def decide(self, events: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return the findings for a log that is complete before ``watermark``. ``None`` means the log has ended."""

    def is_needed(self) -> Column:
        """Return a predicate selecting the events that :meth:`decide` requires."""
        return F.lit(True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Flag the monitored events. Other events are kept because they still advance the watermark."""
        is_monitored = F.coalesce(
            F.col("pod").isNotNull() & self.search.matches(), F.lit(False)
        )
        return stream_df.select(
            *EVENT_COLUMNS, "indexed_at", is_monitored.alias("watched")
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Advance the watermark, append the finalized findings and save unresolved events as pending state."""
        if label != self.pending.last_label():
            with cached(batch_df):
                self._advance(batch_df, label)

    def _advance(self, batch_df: DataFrame, label: str) -> None:
        prev_watermark = self._watermark()
        max_indexed_at = batch_df.agg(F.max("indexed_at")).first()[0]
        if max_indexed_at is not None and max_indexed_at < prev_watermark:
            raise ValueError(
                f"all events of {label} were indexed by {max_indexed_at}, before the watermark {prev_watermark}; "
                "if an event with a wrong time moved it there, rewind it"
            )
        watermark = (
            prev_watermark
            if max_indexed_at is None
            else max(prev_watermark, max_indexed_at - self.lateness)
        )

        monitored_events = batch_df.filter("watched").drop("watched")
        is_late = (F.col("indexed_at") - F.col("ts") > F.lit(self.lateness)) | (
            F.col("ts") < timestamp_ntz_literal(prev_watermark)
        )
        self.late.append(monitored_events.filter(is_late), label)

        events = monitored_events.filter(~is_late & self.is_needed()).select(
            *EVENT_COLUMNS
        )
        if self.pending.exists():
            events = events.union(self.pending.read())
        is_finalized = F.col("ts") < timestamp_ntz_literal(watermark)
        finalized_events = events.filter(is_finalized)
        self.findings.append(self.decide(finalized_events, watermark), label)
        self._keep_pending(
            events.filter(~is_finalized).union(
                self._awaited(finalized_events, watermark)
            ),
            label,
            watermark,
        )

    def finish(self) -> None:
        """Finalize all pending runs at the end of the log. The streaming query must already be stopped."""
        if not self.pending.exists():
            return
        last_label = self.pending.last_label()
        if not last_label.endswith("-end"):
            events = self.pending.read()
            self.findings.append(self.decide(events, None), f"{last_label}-end")
            self._keep_pending(events.limit(0), f"{last_label}-end", self._watermark())

    def rewind(self, watermark: datetime) -> None:
        """Reset the watermark after a bad timestamp advanced it. Runs already evicted from state are not recovered."""
        self._keep_pending(self.pending.read(), self.pending.last_label(), watermark)

    def _watermark(self) -> datetime:
        return (
            datetime.fromisoformat(self.pending.notes()["watermark"])
            if self.pending.exists()
            else datetime.min
        )

    def _keep_pending(self, events: DataFrame, label: str, watermark: datetime) -> None:
        self.pending.replace(events, label, {"watermark": watermark.isoformat()})
        self.pending.discard_own_superseded()

    def _deadline(self) -> Column:
        return F.col("start_ts") + F.lit(self.patience)

    def _awaited(self, finalized_events: DataFrame, watermark: datetime) -> DataFrame:
        """Return the events of runs that are open at the watermark and have not timed out."""
        # These runs started within the timeout, so older events cannot belong to them or affect whether they are open.
        recent_events = finalized_events.filter(
            F.col("ts") >= timestamp_ntz_literal(watermark) - F.lit(self.patience)
        )
        open_runs = runs.find_open_runs(recent_events, self.run_format)
        run_start = F.struct(
            F.col("start_ts").alias("ts"), F.col("start_seq").alias("seq")
        )
        events = join_lookup(recent_events, open_runs, ["pod"], "inner").filter(
            F.struct("ts", "seq") >= run_start
        )
        return events.select(*EVENT_COLUMNS)


class RunStream(RunMonitor):
    """Emits every run that closes within the ``patience`` timeout, with its full log text."""

    def decide(self, events: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return the runs that closed by their deadline."""
        return runs.log_runs(events, self.run_format).filter(
            F.col("end_ts") <= self._deadline()
        )


class FailureAlerts(RunMonitor):
    """Alerts on runs that close within the ``patience`` timeout and log an error just before closing."""

    def decide(self, events: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return the failed runs that closed by their deadline."""
        closed_runs = runs.summarize_closed_runs(events, self.run_format)
        return runs.failed_runs(closed_runs.filter(F.col("end_ts") <= self._deadline()))


class StallAlerts(RunMonitor):
    """Alerts on runs that do not close within the ``patience`` timeout, even if the pod never logs again."""

    patience = timedelta(hours=1)

    def is_needed(self) -> Column:
        """Select only marker events, which are enough to determine whether a run closed."""
        return self.run_format.marker().isNotNull()

    def decide(self, events: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return the runs that closed late, were restarted, or are still open past their deadline."""
        outcome = F.col("outcome")
        deadline = self._deadline()
        is_stalled = (
            F.when(outcome == "closed", F.col("last_ts") > deadline)
            .when(
                outcome == "open",
                (
                    F.lit(True)
                    if watermark is None
                    else deadline < timestamp_ntz_literal(watermark)
                ),
            )
            .otherwise(True)
        )
        stalled_runs = runs.classify_run_outcomes(events, self.run_format).filter(
            is_stalled
        )
        return stalled_runs.select(*runs.RUN_KEY, deadline.alias("deadline"))
