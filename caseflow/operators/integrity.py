"""Integrity checks for rows that a join or comparison would silently duplicate or drop."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return duplicate keys with their total row count, distinct row count and ``date_col`` range."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min(date_col).alias(f"first_{date_col}"),
        F.max(date_col).alias(f"last_{date_col}"),
    )
    return counts.filter(F.col("row_count") > 1)


def find_orphan_references(
    parent_df: DataFrame, key: str, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Count foreign keys with no matching ``key`` in ``parent_df``, per table and value. Nulls count as orphans.

    ``references`` maps each table name to a single-column DataFrame of its foreign key values.
    """
    labeled_dfs = (
        df.toDF(key).withColumn("table_name", F.lit(name))
        for name, df in references.items()
    )
    counts = (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("table_name", key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.join(parent_df.select(key), key, "left_anti").select(
        "table_name", key, "row_count"
    )
