"""Register stored tables in the session catalog for SQL access and Spark's cost-based optimizer."""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.text import quoted
from caseflow.sources.stored import StoredTable


def publish_table(
    table: StoredTable, table_name: str, *, time_statistics: bool = True
) -> None:
    """Register a table as ``table_name`` right after a full overwrite, with its partitions and fresh statistics.

    The entry is built under a staging name, so the existing one stays available until the new one is ready.
    The table is external, so replacing it deletes no files. Raises ``ValueError`` if a managed table has the name.

    With ``spark.sql.cbo.enabled``, Spark 4.1 fails to plan a join above a range predicate on a
    ``timestamp_ntz`` column that has statistics. Disable ``time_statistics`` for such sessions.
    """
    spark = table.spark
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} is not an external table, so replacing it would delete its data"
        )
    target_table, staging_table = (
        _quote_identifier(name)
        for name in (table_name, f"{table_name}_{uuid.uuid4().hex[:12]}")
    )
    column_types = {
        quoted(column): data_type for column, data_type in table.read().dtypes
    }
    schema_ddl = ", ".join(map(" ".join, column_types.items()))
    stats_columns = ", ".join(
        column
        for column in column_types
        if time_statistics or column_types[column] != "timestamp_ntz"
    )
    partition_clause = (
        f"PARTITIONED BY ({quoted(table.partition_by)})" if table.partition_by else ""
    )
    location = table.last_written().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {staging_table} ({schema_ddl}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    try:
        if table.partition_by:
            spark.catalog.recoverPartitions(staging_table)
        spark.sql(
            f"ANALYZE TABLE {staging_table} COMPUTE STATISTICS FOR COLUMNS {stats_columns}"
        )
        spark.sql(f"DROP TABLE IF EXISTS {target_table}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")


def get_catalog_statistics(spark: SparkSession, table_name: str) -> DataFrame:
    """Return the catalog's ``row_count``, ``null_count`` and ``distinct_estimate`` for each column of a table."""
    table_metadata = json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {_quote_identifier(table_name)} AS JSON"
        ).first()[0]
    )

    def get_column_stats(column: str) -> dict:
        column_metadata = dict(
            spark.sql(
                f"DESCRIBE TABLE EXTENDED {_quote_identifier(table_name)} {quoted(column)}"
            ).collect()
        )
        return {
            "column_name": column,
            "row_count": table_metadata["statistics"]["num_rows"],
            "null_count": int(column_metadata["num_nulls"]),
            "distinct_estimate": int(column_metadata["distinct_count"]),
        }

    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(map(get_column_stats, spark.table(table_name).columns))
        )
    )


def _quote_identifier(identifier: str) -> str:
    return ".".join(map(quoted, identifier.split(".")))
