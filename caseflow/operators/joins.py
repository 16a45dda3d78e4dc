"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import to_micros


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key.

    ``keys`` is either a list of shared column names or a mapping from each ``lookup`` key to an
    expression over ``df``. The result has the columns of ``df`` and the non-key columns of ``lookup``.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly from
    a shuffle. With plain equality, a lookup that was just grouped by the join key would keep that
    partitioning and leave the hot key in one task. Null-safe equality partitions differently, which
    reshuffles the aggregated lookup and lets AQE split the hot key. Spark still broadcasts the
    lookup if it is small enough.
    """
    key_exprs = keys if isinstance(keys, Mapping) else {key: F.col(key) for key in keys}
    if not nulls_match:
        lookup = lookup.filter(
            reduce(and_, (F.col(key).isNotNull() for key in key_exprs))
        )
    key_aliases = {key: f"_lookup_{key}" for key in key_exprs}
    join_conditions = [
        expr.eqNullSafe(F.col(key_aliases[key])) for key, expr in key_exprs.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, join_conditions), how
    )
    return joined.drop(*key_aliases.values())


def shared(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that branches of one plan share the upstream scan and shuffle of ``df``.

    Spark reuses an exchange only when the subplans below it are identical. Per-branch predicate
    pushdown and column pruning would make them differ, and this generator blocks both.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def range_join(
    points: DataFrame, intervals: DataFrame, key: str, *, at: str, start: str, end: str
) -> DataFrame:
    """Join each point in time to the intervals with the same key that contain it, bounds inclusive.

    Joining on the key alone would compare every point of a hot key with all of its intervals.
    Instead, each interval is binned into a time grid with cells up to 16 times its length, so it
    overlaps at most two cells, and each point is looked up in one cell of every grid used by its key.
    If a key's intervals do not overlap, a cell holds at most 18 of them, regardless of their length.
    ``intervals`` is read twice.
    """
    start_micros = to_micros(F.col(start))
    end_micros = to_micros(F.col(end))
    grid_level = F.when(
        end_micros > start_micros, F.length(F.hex(end_micros - start_micros))
    ).otherwise(0)

    def to_cell_id(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_grid") * 4)

    intervals = intervals.filter(F.col(start) <= F.col(end)).withColumn(
        "_grid", grid_level
    )
    binned = intervals.withColumn(
        "_cell", F.explode(F.sequence(to_cell_id(start_micros), to_cell_id(end_micros)))
    )
    points_per_grid = join_lookup(
        points, intervals.select(key, "_grid").distinct(), [key], "inner"
    )
    join_keys = {
        key: F.col(key),
        "_grid": F.col("_grid"),
        "_cell": to_cell_id(to_micros(F.col(at))),
    }
    joined = join_lookup(points_per_grid, binned, join_keys, "inner")
    return joined.filter(F.col(at).between(F.col(start), F.col(end))).drop("_grid")
