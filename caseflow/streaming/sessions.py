"""Streaming alerts on SQL statements that flood the database, based on session snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.joins import join_lookup
from caseflow.operators.sessions import (
    FLOOD_KEY,
    FLOOD_MIN_SESSIONS,
    detect_statement_floods,
    extract_statement_observations,
)
from caseflow.session import cached
from caseflow.sources.stored import KeyedTable
from caseflow.streaming.job import StreamJob


def _latest_counts(alerts: DataFrame) -> DataFrame:
    """Return the latest counts per alert key. Distinct counts never decrease, so the maximum is the latest."""
    max_counts = (
        F.max(name).alias(name) for name in alerts.columns if name not in FLOOD_KEY
    )
    return alerts.groupBy(*FLOOD_KEY).agg(*max_counts)


class FloodWatch(StreamJob):
    """Maintains one row in ``alerts`` per instance, time window and statement run by at least ``min_sessions`` sessions.

    Counts are exact and late data is never dropped: the underlying observations are stored in ``sightings``,
    and each batch recomputes only the windows it affects. Only the corresponding hourly ``sightings``
    partitions and daily ``alerts`` partitions are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        min_sessions: int = FLOOD_MIN_SESSIONS,
        window: timedelta = timedelta(minutes=5),
    ) -> None:
        super().__init__(spark, target)
        self.min_sessions = min_sessions
        self.window = window
        day = F.col("window_start").cast("date")
        hour = F.concat_ws("h", day, F.hour("window_start"))
        self.sightings = KeyedTable(
            spark, f"{target}/sightings", lambda df: df.distinct(), part_by=hour
        )
        self.alerts = KeyedTable(spark, f"{target}/alerts", _latest_counts, part_by=day)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the columns required for the counts."""
        return stream_df.select(
            "inst_id", "snap_time", "sql_id", "sid", "serial", "machine", "wait_class"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the batch's observations and recompute alerts for the affected windows."""
        with cached(
            extract_statement_observations(batch_df, self.window)
        ) as observations:
            self.sightings.upsert(observations, label)
            affected_keys = observations.select(*FLOOD_KEY).distinct()
            affected_observations = join_lookup(
                self.sightings.read_near(observations),
                affected_keys,
                FLOOD_KEY,
                "left_semi",
            )
            self.alerts.upsert(
                detect_statement_floods(affected_observations, self.min_sessions), label
            )
