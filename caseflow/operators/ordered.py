"""Skew-tolerant window operations: top N per group, running aggregates and row numbers.

A plain window sorts each group in a single task. Here, large groups are first range-partitioned into
slices. Each slice is a separate window partition, combined with the aggregate of the preceding slices,
so the result is identical to the plain window regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.joins import join_lookup
from caseflow.session import materialize

# Columns for a row's 0-based slice ID and its group's last slice ID (null if the group is not split).
SLICE = "_slice"
LAST_SLICE = "_last_slice"

# Spark config key for the average number of rows per slice.
SLICE_ROWS_SETTING = "spark.caseflow.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# A group's slice boundaries form a search tree with fewer than 2**NODE_BITS boundaries per node.
NODE_BITS = 12


class RunningAggregate(NamedTuple):
    """A running aggregate's input column, aggregate function and function for merging partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` over the group's preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum of ``value`` over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value`` over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1,000, Spark applies the limit in each input task before the shuffle, so a skewed
    group shuffles only ``count`` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= count)


def _sample_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    may_end_slice: Column | None,
) -> DataFrame:
    """Return each ``_position`` after which a large group is split, with its 1-based ``_number`` in the group.

    Boundaries are sampled by hashing the group and sort keys, so groups are split in proportion to their
    size, regardless of value distribution. A group with only one boundary is too small to need splitting.
    """
    slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    is_boundary = F.pmod(F.xxhash64(*keys, *order), F.lit(slice_rows)) == 0
    group_window = Window.partitionBy(*keys).orderBy("_position")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rows.filter(
            is_boundary if may_end_slice is None else is_boundary & may_end_slice
        )
        .select(*keys, F.struct(*order).alias("_position"))
        .distinct()
        .withColumns(
            {
                "_number": F.row_number().over(group_window),
                LAST_SLICE: F.count("*").over(full_window).cast("int"),
            }
        )
        .filter(F.col(LAST_SLICE) > 1)
    )


def slice_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    may_end_slice: Column | None = None,
) -> DataFrame:
    """Split each large group into contiguous slices for :func:`running`, preserving all rows.

    ``order`` lists columns that sort ascending with nulls first; tied rows share a slice. As with a
    global sort, a sampling job runs first to find the boundaries. They are materialized as a table of
    any size, and rows are assigned to slices with one join per level of the search tree. One level
    supports groups of up to 200 million rows, and two levels up to 800 billion.
    """
    boundaries = materialize(
        _sample_slice_boundaries(rows, keys, order, may_end_slice), "cuts"
    )
    num_bits = boundaries.agg(F.zeroifnull(F.max("_number"))).first()[0].bit_length()
    null_last_slice = (
        F.lit(None).cast("int").alias(LAST_SLICE, metadata={"uncut": num_bits == 0})
    )
    rows = rows.select(
        "*", null_last_slice, F.lit(0).alias(SLICE), F.struct(*order).alias("_position")
    )
    for lowest_bit in reversed(range(0, num_bits, NODE_BITS)):
        rows = _refine_slice_ids(
            rows, boundaries, keys, 2**lowest_bit, min(NODE_BITS, num_bits - lowest_bit)
        )
    return rows.drop("_position")


def _refine_slice_ids(
    rows: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    stride: int,
    num_bits: int,
) -> DataFrame:
    """Resolve the next ``num_bits`` of each row's slice ID from every ``stride``-th boundary in its remaining range."""
    node_offset = F.col("_number") % (stride << num_bits)
    nodes = (
        boundaries.filter((F.col("_number") % stride == 0) & (node_offset > 0))
        .groupBy(*keys, (F.col("_number") - node_offset).alias(SLICE))
        .agg(
            F.sort_array(F.collect_list("_position")).alias("_cuts"),
            F.max(LAST_SLICE).alias("_last"),
        )
    )
    rows = join_lookup(rows, nodes, [*keys, SLICE], nulls_match=True)
    rows = rows.withColumns(
        {LAST_SLICE: F.coalesce(LAST_SLICE, "_last"), "_passed": F.lit(0)}
    )
    # Binary search for the number of boundaries before the row. Using one projection per step keeps it
    # in whole-stage codegen, which avoids copying the boundary array for each row.
    for bit in reversed(range(num_bits)):
        increment_sql = (
            f"if(get(_cuts, _passed + {2**bit - 1}) < _position, {2**bit}, 0)"
        )
        rows = rows.withColumn("_passed", F.expr(f"_passed + {increment_sql}"))
    # The generator keeps the optimizer from inlining the steps into one exponentially large expression.
    slice_id = F.explode(F.array(F.col(SLICE) + F.col("_passed") * stride))
    return rows.withColumn(SLICE, slice_id).drop("_cuts", "_last", "_passed")


def has_split_groups(sliced: DataFrame) -> bool:
    """Check whether :func:`slice_large_groups` split any group when producing ``sliced``."""
    return not sliced.schema[LAST_SLICE].metadata.get("uncut")


def join_slice_summary(
    sliced: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a ``summary`` of ``sliced`` that has a few rows per boundary, and is empty if no group was split.

    The summary is materialized first so that Spark knows its size and, if it is small, avoids shuffling ``sliced``.
    """
    if has_split_groups(sliced):
        summary = materialize(summary, "across-cuts")
    return join_lookup(sliced, summary, keys, nulls_match=True)


def running(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``sliced`` must come from :func:`slice_large_groups` with the same keys and order, but may have been
    filtered or deduplicated since. The result keeps the slice columns and is partitioned by slice.
    """
    preceding_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = sliced.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in columns.items()
        }
    )
    carry_aggs = {f"_carried_{name}": agg for name, agg in columns.items()}
    rows = join_slice_summary(
        rows, _compute_slice_carry(sliced, keys, carry_aggs), [*keys, SLICE]
    )
    totals = {
        name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in columns.items()
    }
    return rows.withColumns(totals).drop(*carry_aggs)


def _compute_slice_carry(
    sliced: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate all preceding slices for each slice after the first, returning at most one row per boundary."""
    has_value = reduce(or_, (agg.value.isNotNull() for agg in columns.values()))
    slice_totals = (
        sliced.filter((F.col(SLICE) < F.col(LAST_SLICE)) & has_value)
        .groupBy(*keys, SLICE, LAST_SLICE)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in columns.items()))
    )
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    cumulative = slice_totals.withColumns(
        {
            **{
                name: agg.aggregate(F.col(name)).over(slice_window)
                for name, agg in columns.items()
            },
            "_holds_until": F.coalesce(F.lead(SLICE).over(slice_window), LAST_SLICE),
        }
    )
    return cumulative.select(
        *keys,
        F.explode(F.sequence(F.col(SLICE) + 1, "_holds_until")).alias(SLICE),
        *columns,
    )


def add_row_numbers(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each sliced group."""
    numbered = running(sliced, keys, order, **{name: sum_before(F.lit(1))})
    return numbered.withColumn(name, F.col(name) + 1).drop(SLICE, LAST_SLICE)


def collect_sorted(value: Column | str, order: Sequence[Column | str]) -> Column:
    """Aggregate a group's values into an array sorted by ``order``. Use only on groups of bounded size."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(*order, value.alias("_value"))))[
        "_value"
    ]
