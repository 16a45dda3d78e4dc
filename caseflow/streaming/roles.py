"""Streaming job that applies role moves sequentially, validating each against the result of earlier moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.history import latest_per_key
from caseflow.operators.role_changes import (
    ACCEPTED,
    REQUEST_COLUMNS,
    validate_moves_sequentially,
    reject_non_moves,
)
from caseflow.sources.stored import KeyedTable, StoredTable
from caseflow.streaming.job import StreamJob


def _latest_roles(roles: DataFrame) -> DataFrame:
    return latest_per_key(roles, ["seid", "original_roid"], "moves", [])


class RekeyStream(StreamJob):
    """Maintains ``roles``, each with its ``original_roid`` and ``moves`` count, and records every request's verdict.

    Requests must arrive in ``change_id`` order. All moves in a batch are committed atomically.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.roles = KeyedTable(spark, f"{target}/roles", _latest_roles, part_by="seid")
        self.verdicts = StoredTable(spark, f"{target}/verdicts")

    def rejected(self) -> DataFrame:
        """Return the rejected requests, with the rejection reason in ``verdict``."""
        return self.verdicts.read().filter(F.col("verdict") != ACCEPTED).drop("role")

    def start_from(self, roles: DataFrame) -> None:
        """Seed the roles table with its state before the first request. Does nothing if the table exists."""
        if not self.roles.exists():
            initial_columns = {
                "original_roid": F.col("roid"),
                "moves": F.lit(0).cast("long"),
            }
            self.roles.upsert(roles.withColumns(initial_columns))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the move request columns."""
        return stream_df.select(*REQUEST_COLUMNS)

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Validate the requests against their users' stored roles and upsert the roles that moved."""
        if label == self.roles.last_label():
            return
        roles = self.roles.read_near(batch_df)
        verdicts = validate_moves_sequentially(roles, batch_df).unionByName(
            reject_non_moves(batch_df), allowMissingColumns=True
        )
        self.verdicts.append(verdicts, label)
        accepted = self.verdicts.read_last_appended().filter(
            F.col("verdict") == ACCEPTED
        )
        move_summary = accepted.groupBy("seid", F.col("role").alias("roid")).agg(
            F.max_by("new_roid", "change_id").alias("last_roid"),
            F.count("*").alias("steps"),
        )
        updated_roles = roles.join(move_summary, ["seid", "roid"])
        updated_roles = updated_roles.withColumns(
            {"roid": F.col("last_roid"), "moves": F.col("moves") + F.col("steps")}
        )
        self.roles.upsert(updated_roles.select(*roles.columns), label)
