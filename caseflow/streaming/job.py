"""Base class for streaming jobs, covering triggers and a single directory for tables and checkpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A ``foreachBatch`` job that runs each micro-batch through the batch operators, which can split skewed keys.

    All state lives in stored tables under ``target``, so a new job on the same directory resumes
    where the last one stopped. After a restart, Spark replays the last batch with the same label,
    which the tables use to skip duplicate writes.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self.target = target

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level preprocessing. Only filters and projections applied here are pushed down to the scan."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Must be idempotent, including when retried after a partial failure."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.target}/progress"
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df, f"batch-{batch_id}")
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input and block until done."""
        self.start(stream_df).awaitTermination()
