"""Per-column drift between a source table and its copy, measured over all row pairs with the same join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.joins import join_lookup
from caseflow.operators.reconcile import (
    Defaults,
    all_not_null,
    key_counts,
    side_counts,
    union_sides,
)
from caseflow.session import materialize

# The ways in which two values can differ.
DIFFERENCE_TYPES = ("null_vs_default", "null_vs_value", "value_vs_value")

# A key with more rows than this on both sides is a hot key: its pairs are counted without joining the rows.
MAX_PAIRED_ROWS = 16


def column_drift(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    defaults: Defaults,
) -> DataFrame:
    """Return one row per column with ``pairs``, ``equal_pairs`` and a count for each difference type.

    Duplicate keys are paired many-to-many. The counts are exact, but the cost is linear in the number of rows.
    """
    left_df, right_df = (
        df.filter(all_not_null(keys)).select(*keys, *columns)
        for df in (left_df, right_df)
    )
    hot_keys_df = key_counts(left_df, right_df, keys).filter(
        F.least("left_rows", "right_rows") > MAX_PAIRED_ROWS
    )
    hot_keys_df = materialize(hot_keys_df.select(*keys), "crowded-keys")
    regular_dfs = (
        join_lookup(df, hot_keys_df, keys, "left_anti") for df in (left_df, right_df)
    )
    hot_dfs = (
        join_lookup(df, hot_keys_df, keys, "left_semi") for df in (left_df, right_df)
    )
    counts_df = _count_by_row_pairs(*regular_dfs, keys, columns, defaults).unionByName(
        _count_by_value_frequency(*hot_dfs, keys, columns, defaults)
    )

    positions_df = left_df.sparkSession.range(0, len(columns), 1, 1).toDF("position")
    by_column = counts_df.unionByName(positions_df, allowMissingColumns=True).groupBy(
        "position"
    )
    totals_df = by_column.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("pairs", *DIFFERENCE_TYPES)
        )
    )
    return totals_df.select(
        F.lit(list(columns))[F.col("position")].alias("column_name"),
        "pairs",
        (F.col("pairs") - sum(map(F.col, DIFFERENCE_TYPES))).alias("equal_pairs"),
        *DIFFERENCE_TYPES,
    )


def _is_default(value: Column, column_name: str, defaults: Defaults) -> Column:
    return value.isin(*defaults.get(column_name, ()))


def _count_by_row_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    defaults: Defaults,
) -> DataFrame:
    """Count differences by joining on the keys. Pairs are aggregated by difference pattern before exploding by column."""

    def classify_difference(name: str) -> Column:
        left_col = F.col(name)
        right_col = F.col(f"right_{name}")
        return (
            F.when(F.equal_null(left_col, right_col), -1)
            .when(
                F.isnotnull(left_col) & F.isnotnull(right_col),
                DIFFERENCE_TYPES.index("value_vs_value"),
            )
            .when(
                _is_default(F.coalesce(left_col, right_col), name, defaults),
                DIFFERENCE_TYPES.index("null_vs_default"),
            )
            .otherwise(DIFFERENCE_TYPES.index("null_vs_value"))
        )

    pairs_df = left_df.join(
        right_df.toDF(*keys, *(f"right_{name}" for name in columns)), list(keys)
    )
    pattern = (
        F.array(*map(classify_difference, columns))
        .cast("array<tinyint>")
        .alias("pattern")
    )
    pattern_counts_df = pairs_df.groupBy(pattern).agg(F.count("*").alias("pairs"))
    exploded_df = pattern_counts_df.select(
        "pairs", F.posexplode("pattern").alias("position", "kind")
    )
    count_cols = (
        F.when(F.col("kind") == kind, F.col("pairs")).alias(name)
        for kind, name in enumerate(DIFFERENCE_TYPES)
    )
    return exploded_df.select("position", "pairs", *count_cols)


def _count_by_value_frequency(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    defaults: Defaults,
) -> DataFrame:
    """Count differences without a join, by multiplying the left and right value frequencies of each key."""
    value_structs = (
        F.struct(
            F.lit(position).alias("position"),
            F.col(name).cast("string").alias("value"),
            _is_default(F.col(name), name, defaults).alias("is_default"),
        )
        for position, name in enumerate(columns)
    )
    values_df = union_sides(left_df, right_df, [*keys, *columns]).select(
        *keys, "is_left", F.inline(F.array(*value_structs))
    )
    values_df = values_df.groupBy(*keys, "position", "value", "is_default").agg(
        *side_counts()
    )

    def count_pairs(left_condition: Column, right_condition: Column) -> Column:
        return F.sum(F.when(left_condition, F.col("left_rows")).otherwise(0)) * F.sum(
            F.when(right_condition, F.col("right_rows")).otherwise(0)
        )

    is_null = F.col("value").isNull()
    is_default = F.col("is_default")
    is_non_default = ~is_null & ~is_default
    equal_value_pairs = F.sum(
        F.when(~is_null, F.col("left_rows") * F.col("right_rows")).otherwise(0)
    )
    counts_df = values_df.groupBy(*keys, "position").agg(
        (F.sum("left_rows") * F.sum("right_rows")).alias("pairs"),
        (count_pairs(is_null, is_default) + count_pairs(is_default, is_null)).alias(
            "null_vs_default"
        ),
        (
            count_pairs(is_null, is_non_default) + count_pairs(is_non_default, is_null)
        ).alias("null_vs_value"),
        (count_pairs(~is_null, ~is_null) - equal_value_pairs).alias("value_vs_value"),
    )
    return counts_df.drop(*keys)
