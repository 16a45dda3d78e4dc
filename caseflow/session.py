"""SparkSession configuration and helpers for checkpointing and caching intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The activity view alone generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the calls needed to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance tuning only; these settings do not affect results.
SQL_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to handle hot keys by splitting skewed shuffle partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Avoid sorting wide rows by using a shuffled hash join when the measured build side fits in task memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows compress well, so even a shuffle that is small in bytes is worth parallelizing across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # AQE stage IDs depend on completion order. Omitting them from class names allows codegen cache hits.
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, which generated code for 80 columns can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_default_sql_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` without overriding values already set on the session."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("caseflow").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_default_sql_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. On a cluster a machine's own temporary folder would
    be invisible to the other machines and lost with its executor.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caseflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/caseflow/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    work_dir = new_work_dir(spark, prefix)
    rows.write.parquet(work_dir)
    return spark.read.schema(rows.schema).parquet(work_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
