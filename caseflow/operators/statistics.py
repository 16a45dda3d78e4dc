"""Column statistics for any table: exact ones, and estimates from sketches of a fixed size.

Each reads its table once. The estimates shuffle only sketches, and merge them in two steps so
that no task receives a sketch from every input task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from caseflow.functions.dates import from_micros, to_micros
from caseflow.functions.text import quoted

# The types in which values of columns of different types are reported side by side.
CATEGORY_TYPES = {"number": "decimal(38,2)", "time": "timestamp_ntz", "text": "string"}

# Sketch sizes. They give a standard error of 0.8% for distinct counts and about 0.1% for ranks.
_DISTINCT_PRECISION = 14
_QUANTILE_SKETCH_SIZE = 4096

_MERGE_BUCKETS = 256


def _get_type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return (
        "time"
        if isinstance(data_type, (TimestampNTZType, TimestampType, DateType))
        else "text"
    )


def _fields(rows: DataFrame, columns: Sequence[str] | None) -> list[StructField]:
    return (
        list(rows.schema)
        if columns is None
        else [rows.schema[name] for name in columns]
    )


def _aggregate_by_column(
    partials: DataFrame, fields: Sequence[StructField], *measures: Column
) -> DataFrame:
    """Aggregate by ``position``, giving one named row per column even if the table is empty."""
    every_column = partials.sparkSession.range(0, len(fields), 1, 1).toDF("position")
    merged = (
        partials.unionByName(every_column, allowMissingColumns=True)
        .groupBy("position")
        .agg(*measures)
    )
    name = F.lit([field.name for field in fields])[F.col("position")]
    return merged.select(name.alias("column_name"), "*").drop("position")


def _aggregate_by_bucket(
    rows: DataFrame,
    fields: Sequence[StructField],
    aggregates: Callable[[StructField], dict[str, str]],
) -> DataFrame:
    """One row of SQL ``aggregates`` per column and lane, where a lane is a set of input tasks."""
    summaries = (
        ", ".join(
            [
                f"{position} AS position",
                *(f"{sql} AS {name}" for name, sql in aggregates(field).items()),
            ]
        )
        for position, field in enumerate(fields)
    )
    all_columns = F.expr(
        f"array({', '.join(f'struct({summary})' for summary in summaries)})"
    )
    lanes = rows.groupBy((F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane"))
    return lanes.agg(all_columns.alias("_summaries")).select(F.inline("_summaries"))


def profile_columns(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact row, null and distinct counts, and the least and greatest value, of each column."""
    fields = _fields(rows, columns)
    # A cell has one slot per type in the table, so that no value is converted before it is counted.
    types = list(dict.fromkeys(field.dataType for field in fields))
    slots = [f"_value_{index}" for index in range(len(types))]

    def cell(position: int, field: StructField) -> str:
        values = (
            quoted(field.name) if field.dataType == each else "NULL" for each in types
        )
        return ", ".join([str(position), *values])

    stacked = (
        f"stack({len(fields)}, {', '.join(cell(*each) for each in enumerate(fields))})"
    )
    cells = rows.selectExpr(f"{stacked} AS (position, {', '.join(slots)})")
    values = cells.groupBy("position", *slots).agg(F.count("*").alias("rows"))
    has_value = F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots))

    def bound(extreme: Callable[[str], Column], kind: str) -> Column:
        of_kind = (
            extreme(slot)
            for slot, each in zip(slots, types)
            if _get_type_category(each) == kind
        )
        return F.coalesce(
            *(value.try_cast(CATEGORY_TYPES[kind]) for value in (*of_kind, F.lit(None)))
        )

    return _aggregate_by_column(
        values,
        fields,
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum(F.when(~has_value, F.col("rows")))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        *(
            bound(each, kind).alias(f"{each.__name__}_{kind}")
            for kind in CATEGORY_TYPES
            for each in (F.min, F.max)
        ),
    )


def estimate_column_stats(
    rows: DataFrame, columns: Sequence[str] | None = None, *, bounds: bool = True
) -> DataFrame:
    """Exact row and null counts and estimated distinct values; with ``bounds``, the range of numbers and times."""
    fields = _fields(rows, columns)
    extremes = [
        (extreme, kind)
        for kind in ("number", "time")
        for extreme in ("min", "max")
        if bounds
    ]
    hash_of = {field.name: f"_hash_{position}" for position, field in enumerate(fields)}
    # Hashing in a projection of its own runs as generated code, whereas a sketch would interpret it.
    hashes = (
        f"nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL) AS {slot}"
        for name, slot in hash_of.items()
    )

    def aggregates(field: StructField) -> dict[str, str]:
        hashed = hash_of[field.name]
        summary = {
            "rows": "count(*)",
            "filled": f"count({hashed})",
            "sketch": f"hll_sketch_agg({hashed}, {_DISTINCT_PRECISION})",
        }
        for extreme, kind in extremes:
            value = (
                f"{extreme}({quoted(field.name)})"
                if kind == _get_type_category(field.dataType)
                else "NULL"
            )
            summary[f"{extreme}_{kind}"] = (
                f"try_cast({value} AS {CATEGORY_TYPES[kind]})"
            )
        return summary

    row_count = F.zeroifnull(F.sum("rows"))
    filled = F.zeroifnull(F.sum("filled"))
    return _aggregate_by_column(
        _aggregate_by_bucket(rows.selectExpr("*", *hashes), fields, aggregates),
        fields,
        row_count.alias("row_count"),
        (row_count - filled).alias("null_count"),
        F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)), filled).alias(
            "distinct_estimate"
        ),
        *(
            F.expr(f"{extreme}({extreme}_{kind}) AS {extreme}_{kind}")
            for extreme, kind in extremes
        ),
    )


def estimate_histograms(
    rows: DataFrame, columns: Sequence[str], buckets: int = 100
) -> DataFrame:
    """Estimate the upper ends of ``buckets`` buckets of equal height for whole numbers, amounts and times.

    Values are sketched as exact integers, so every endpoint is a value that occurs, and the last
    is the maximum. A column without values gives no rows.
    """
    fields = _fields(rows, columns)
    is_time = [_get_type_category(field.dataType) == "time" for field in fields]
    units = [10 ** getattr(field.dataType, "scale", 0) for field in fields]
    for field, timed in zip(fields, is_time):
        if not timed and not isinstance(field.dataType, (IntegralType, DecimalType)):
            raise TypeError(
                f"no histogram for {field.name} of type {field.dataType.simpleString()}"
            )
    integers = rows.select(
        *(
            (
                to_micros(F.col(name)) if timed else (F.col(name) * unit).cast("long")
            ).alias(name)
            for name, timed, unit in zip(columns, is_time, units)
        )
    )

    def aggregates(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        sketch = f"kll_sketch_agg_bigint({name}, {_QUANTILE_SKETCH_SIZE})"
        return {
            "filled": f"count({name})",
            "greatest": f"max({name})",
            "sketch": sketch,
        }

    ranks = F.expr(
        f"array({', '.join(f'{bucket / buckets}D' for bucket in range(1, buckets + 1))})"
    )
    by_column = (
        _aggregate_by_bucket(integers, fields, aggregates)
        .filter(F.col("filled") > 0)
        .groupBy("position")
    )
    merged = by_column.agg(
        F.sum("filled").alias("value_count"),
        F.max("greatest").alias("greatest"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("sketch"), ranks).alias(
            "endpoints"
        ),
    )
    position = F.col("position")
    bucket = F.col("index") + 1
    endpoint = F.when(bucket == buckets, F.col("greatest")).otherwise(F.col("endpoint"))
    timed = F.lit(is_time)[position]
    number = (endpoint.cast("decimal(19,0)") / F.lit(units)[position]).cast(
        CATEGORY_TYPES["number"]
    )
    return merged.select(
        "*", F.posexplode("endpoints").alias("index", "endpoint")
    ).select(
        F.lit(list(columns))[position].alias("column_name"),
        bucket.alias("bucket"),
        "value_count",
        F.when(~timed, number).alias("endpoint_number"),
        F.when(timed, from_micros(endpoint)).alias("endpoint_time"),
    )


def estimate_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Estimate the values that hold at least ``share`` of a column's non-null rows, for columns of one type.

    Every such value appears, and none that holds less than half of that share.
    """
    fields = _fields(rows, columns)
    # The sketch's counts are off by less than 4 / tracked of all values, a tenth of the share.
    tracked = math.ceil(40 / share)
    most_reported = math.ceil(2 / share) + 1

    def aggregates(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        return {
            "filled": f"count({name})",
            "sketch": f"approx_top_k_accumulate({name}, {tracked})",
        }

    top = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most_reported})"
    )
    by_column = _aggregate_by_bucket(rows, fields, aggregates).groupBy("position")
    merged = by_column.agg(F.sum("filled").alias("value_count"), top.alias("top"))
    candidates = merged.select(
        "position",
        "value_count",
        F.inline("top").alias("frequent_value", "rows_estimate"),
    )
    is_frequent = F.col("rows_estimate") >= F.col("value_count") * (0.75 * share)
    return candidates.filter(F.col("frequent_value").isNotNull() & is_frequent).select(
        F.lit(list(columns))[F.col("position")].alias("column_name"),
        "frequent_value",
        "value_count",
        "rows_estimate",
    )
