"""Idempotent jobs that load CSV dumps of the trail into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.extracts import (
    DUMP_FIELDS,
    OK,
    get_quarantined_lines,
    get_valid_records,
    parse_dump_lines,
)
from caseflow.operators.history import latest_per_key
from caseflow.sources.stored import KeyedTable, StoredTable


def _append_new_lines(table: StoredTable, lines: DataFrame) -> None:
    if table.exists():
        lines = lines.join(table.read().select("line_id"), "line_id", "left_anti")
    table.append(lines)


class TypedExtract:
    """Stores all loaded dump lines: valid ones in ``typed`` and invalid ones in ``quarantine``."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.typed = StoredTable(spark, f"{target}/typed")
        self.quarantine = StoredTable(spark, f"{target}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Append the lines whose ``line_id`` is new. Rerunning completes an interrupted load."""
        parsed = parse_dump_lines(lines)
        _append_new_lines(self.quarantine, get_quarantined_lines(parsed))
        _append_new_lines(self.typed, get_valid_records(parsed))

    def verdicts(self) -> DataFrame:
        """Return every loaded line with its validation result and, if valid, its parsed fields."""
        valid_lines = self.typed.read().withColumn("verdict", F.lit(OK))
        all_lines = valid_lines.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select("line_id", "verdict", *DUMP_FIELDS)


def _to_history_versions(df: DataFrame, source: str, source_id_col: str) -> DataFrame:
    value_cols = (name for name in DUMP_FIELDS if name not in ("tinsid", "org"))
    lineage_cols = F.lit(source).alias("source"), F.col(source_id_col).alias(
        "source_id"
    )
    return df.filter(F.col("tinsid").isNotNull()).select(
        "tinsid", "org", *value_cols, *lineage_cols
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per entity and org, preferring dump lines over trail rows on extract date ties."""
    return latest_per_key(
        versions,
        ["tinsid", "org"],
        "extrdt",
        [F.col("source") == "extract", "source_id"],
    )


class LatestHistory:
    """Maintains the ``latest`` history row per entity and org, seeded from the trail and updated from dumps."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.latest = KeyedTable(
            spark, f"{target}/latest", _get_latest_versions, part_by="tinsid"
        )
        self.quarantine = StoredTable(spark, f"{target}/quarantine")

    def start_from(self, trail: DataFrame) -> None:
        """Initialize the table from the trail, unless it already exists."""
        if not self.latest.exists():
            self.latest.upsert(_to_history_versions(trail, "trail", "row_id"))

    def upsert(self, lines: DataFrame) -> None:
        """Upsert valid lines and quarantine invalid ones. An older version never replaces a newer one."""
        parsed = parse_dump_lines(lines)
        _append_new_lines(self.quarantine, get_quarantined_lines(parsed))
        self.latest.upsert(
            _to_history_versions(get_valid_records(parsed), "extract", "line_id")
        )
