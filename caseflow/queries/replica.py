"""Reconciliation reports that compare the entity table with its legacy replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import reconcile
from caseflow.operators.drift import column_drift
from caseflow.queries.standard import REPLICA_SENTINELS
from caseflow.sources import tables
from caseflow.sources.schemas import BUSINESS_KEY, ENT_REPLICA

COMPARED_COLUMNS = tuple(name for name in ENT_REPLICA.names if name not in BUSINESS_KEY)

_DEFAULTS = reconcile.infer_defaults(ENT_REPLICA, REPLICA_SENTINELS)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the replica for all comparisons, applying its declared schema and converting empty strings to null."""
    return tables.scan_table(spark, f"{folder}/ent_replica.parquet", ENT_REPLICA)


def _read_source_and_replica(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read_table(spark, folder, "ent"), scan_table(spark, folder)


def count_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of both tables and whether they match."""
    return reconcile.count_parity(*_read_source_and_replica(spark, folder)).toDF(
        "current_rows", "replica_rows", "counts_match"
    )


def replica_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find business keys that are missing from either table or have mismatched row counts."""
    return reconcile.key_count_diff(
        *_read_source_and_replica(spark, folder), BUSINESS_KEY, ("current", "replica")
    )


def table_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct rows missing from the replica, comparing all 77 columns with sentinels for null predictions."""
    return reconcile.table_minus(
        *_read_source_and_replica(spark, folder), ENT_REPLICA.names, REPLICA_SENTINELS
    )


def replica_value_diff(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that differ between each entity and each of its matching replica rows."""
    diff_df = reconcile.changed_columns(
        *_read_source_and_replica(spark, folder), BUSINESS_KEY, COMPARED_COLUMNS
    )
    replica_extract_date = F.col("right_extrdt").alias("replica_extrdt")
    return diff_df.select(
        "tinsid",
        *BUSINESS_KEY,
        replica_extract_date,
        "changed_count",
        "changed_columns",
    )


def replica_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift per column, counting null-versus-default mismatches separately."""
    return column_drift(
        *_read_source_and_replica(spark, folder),
        BUSINESS_KEY,
        COMPARED_COLUMNS,
        _DEFAULTS,
    )


def replica_real_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find entities that differ from the replica, treating nulls and default values as equal."""
    diff_df = reconcile.diff_ignoring_defaults(
        *_read_source_and_replica(spark, folder),
        BUSINESS_KEY,
        COMPARED_COLUMNS,
        _DEFAULTS,
    )
    return diff_df.select("tinsid", *BUSINESS_KEY, "reason")
