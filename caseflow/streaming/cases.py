"""Streaming jobs that update case data between batch refreshes. None of them drops late data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.history import latest_trail
from caseflow.operators.joins import join_lookup
from caseflow.operators.rollups import add_up_rollups, compute_row_measures
from caseflow.plans.activity_view import ActivityView, LookupTables
from caseflow.session import cached, new_work_dir
from caseflow.sources.stored import KeyedTable, StoredTable
from caseflow.streaming.job import StreamJob


class LatestTrailStream(StreamJob):
    """Maintains the ``latest`` trail row per entity and org. An older version never overwrites a newer one."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.latest = KeyedTable(
            spark, f"{target}/latest", latest_trail, part_by="tinsid"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Drop rows with a null entity ID."""
        return stream_df.filter(F.col("tinsid").isNotNull())

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the batch's latest rows."""
        self.latest.upsert(batch_df, label)


class ModuleRollupStream(StreamJob):
    """Incrementally maintains each entity's module ``rollup`` from a stream of balance rows."""

    def __init__(self, spark: SparkSession, target: str, cutoff: date) -> None:
        super().__init__(spark, target)
        self.cutoff = cutoff
        self.rollup = KeyedTable(
            spark, f"{target}/rollup", add_up_rollups, part_by="modsid"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute each balance row's contribution to its entity's measures."""
        return compute_row_measures(stream_df, self.cutoff).filter(
            F.col("modsid").isNotNull()
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Merge the batch into the running totals."""
        self.rollup.upsert(batch_df, label)


class ActivityViewStream(StreamJob):
    """Appends the view ``rows`` for incoming activities to a table partitioned by org.

    The lookup tables are static. They are reduced and stored, bucketed by entity, once at job start,
    so each batch reads only the partitions and shuffles only the rows for its own entities.
    """

    def __init__(self, spark: SparkSession, target: str, view: ActivityView) -> None:
        super().__init__(spark, target)
        self.view = view
        self.rows = StoredTable(spark, f"{target}/view", partition_by="b_org")
        self._lookups: list[KeyedTable | None] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Materialize the view's lookup tables and return the stream unchanged."""
        self._lookups = [
            None if df is None else self._stored(df) for df in self.view.lookups()
        ]
        return stream_df

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Join the activities to their entities' lookup rows and append the result."""
        with cached(
            batch_df.select(F.col("actsid").alias("tinsid")).distinct()
        ) as entity_ids:
            lookups = (
                table
                and join_lookup(
                    table.read_near(entity_ids), entity_ids, ["tinsid"], "left_semi"
                )
                for table in self._lookups
            )
            self.rows.append(self.view.rows_of(batch_df, LookupTables(*lookups)), label)

    def _stored(self, lookup_df: DataFrame) -> KeyedTable:
        table = KeyedTable(
            self.spark,
            new_work_dir(self.spark, "view-lookup"),
            lambda df: df,
            part_by="tinsid",
        )
        table.upsert(lookup_df)
        return table
