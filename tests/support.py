"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.queries.catalog import Report
from caseflow.sources.schemas import SCHEMAS
from caseflow.sources.tables import Tables

CODE, OTHER_CODE = 21011000, 21011001
EARLIER = datetime(2024, 1, 10)
LATER = datetime(2024, 2, 20)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight on a fixed test date."""
    return datetime(2025, 6, 30) + timedelta(minutes=minutes)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    assert set().union(*rows) <= set(schema.names)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(SCHEMAS[table], list(rows)), SCHEMAS[table]
    )


def values(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def make_tables(spark: SparkSession, **rows_by_table: list[dict]) -> Tables:
    """Create a loader for the given in-memory tables. Reading any other table fails."""
    return Tables(lambda name: frame(spark, name, *rows_by_table[name]))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [row[column] for row in df.collect()]


def get_reference_sql(report: Report) -> str | None:
    """Return a report's reference SQL from its companion ``_sql`` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{report.__module__}_sql"),
        f"{report.__name__.upper()}_SQL",
        None,
    )


def run_duckdb_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _row_counts(table: pa.Table) -> Counter:
    def normalize(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        zip(
            *(
                [normalize(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def random_text_column(seed: str, length: int) -> Column:
    """Return hard-to-compress pseudorandom text derived from the column named by ``seed``."""
    blocks = F.transform(
        F.lit(list(range(length // 128 + 1))),
        lambda i: F.sha2(F.concat_ws("-", seed, i), 512),
    )
    return F.substring(F.array_join(blocks, ""), 1, length)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_input_file(folder: Path, table: str, rows: pa.Table | list[dict]) -> None:
    """Atomically add a Parquet file to an input table, with a later modification time than its existing files."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_file = folder / "in-transit"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[table], rows),
        staging_file,
    )
    os.utime(staging_file, (1_700_000_000 + file_index,) * 2)
    staging_file.rename(table_dir / f"{file_index}.parquet")
