"""Reconcile two versions of a table by row count, key, full row and column.

All comparisons take column names as arguments and work on any pair of tables. Set comparisons treat
nulls as equal. Comparisons that match rows by key never match a key that contains a null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from caseflow.functions.codes import integer_divide
from caseflow.functions.dates import to_micros
from caseflow.functions.text import quoted
from caseflow.operators.joins import join_lookup
from caseflow.session import materialize

# Maps each column to the values a replica may contain where the source is null.
Defaults = Mapping[str, Sequence[str | int]]

# Default values that replication commonly writes in place of null.
TEXT_DEFAULTS = (" ", "0", "N")
NUMBER_DEFAULTS = (0,)

_COPIES_PER_BLOCK = 10_000

# Join keys that produce more row pairs than this are salted to mitigate skew.
HOT_KEY_PAIR_THRESHOLD = 1_000_000


def infer_defaults(schema: StructType, sentinels: Mapping[str, str | int]) -> Defaults:
    """Return the standard defaults for each string and numeric column, plus its sentinel value, if any."""
    type_defaults = {
        field.name: (
            TEXT_DEFAULTS if isinstance(field.dataType, StringType) else NUMBER_DEFAULTS
        )
        for field in schema
        if isinstance(field.dataType, (StringType, NumericType))
    }
    return {
        name: (*values, sentinels[name]) if name in sentinels else values
        for name, values in type_defaults.items()
    }


def union_sides(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union both tables with an ``is_left`` flag so they can be compared in a single aggregation."""
    return left.select(*columns, F.lit(True).alias("is_left")).union(
        right.select(*columns, F.lit(False))
    )


def side_counts() -> list[Column]:
    """Return the ``left_rows`` and ``right_rows`` aggregates for the output of :func:`union_sides`."""
    return [
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    ]


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def count_parity(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a single row with both row counts and whether they match."""
    counts = union_sides(left, right, []).agg(*side_counts())
    return counts.withColumn("counts_match", F.col("left_rows") == F.col("right_rows"))


def key_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each key in either table."""
    return union_sides(left, right, keys).groupBy(*keys).agg(*side_counts())


def key_diff(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the distinct keys found in only one table, with that table's label in ``only_in``."""
    only_in = F.when(F.col("right_rows") == 0, labels[0]).when(
        F.col("left_rows") == 0, labels[1]
    )
    return (
        key_counts(left, right, keys)
        .select(*keys, only_in.alias("only_in"))
        .dropna(subset="only_in")
    )


def key_count_diff(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the keys whose row counts differ, with both counts and a ``finding``."""
    finding = (
        F.when(F.col("right_rows") == 0, f"only_{labels[0]}")
        .when(F.col("left_rows") == 0, f"only_{labels[1]}")
        .otherwise("count_differs")
    )
    mismatches = key_counts(left, right, keys).filter(
        F.col("left_rows") != F.col("right_rows")
    )
    return mismatches.select(
        *keys,
        F.col("left_rows").alias(f"{labels[0]}_rows"),
        F.col("right_rows").alias(f"{labels[1]}_rows"),
        finding.alias("finding"),
    )


def table_minus(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    null_defaults: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Return the distinct rows of ``left`` not in ``right``, after filling both with ``null_defaults``.

    Uses a single aggregation so that rows are deduplicated map-side before the only shuffle.
    """
    combined = union_sides(left, right, columns).fillna(dict(null_defaults or {}))
    return (
        combined.groupBy(*columns)
        .agg(F.bool_and("is_left").alias("is_left"))
        .filter("is_left")
        .drop("is_left")
    )


def value_diff(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    labels: tuple[str, str] = ("left", "right"),
    *,
    both_null_differs: bool = False,
) -> DataFrame:
    """Return both rows of each pair that matches on key but differs in ``columns``, sorted by key and ``src``.

    Duplicate keys fan out. Identical rows are aggregated to counts before the join and expanded again
    only if they differ, so a key with many duplicates on both sides is cheap as long as its values match.
    """

    def count_distinct_rows(df: DataFrame, side: str) -> DataFrame:
        counts = (
            df.filter(all_not_null(keys))
            .groupBy(*keys, *columns)
            .agg(F.count("*").alias(f"{side}_rows"))
        )
        return counts.select(*keys, F.struct(*columns).alias(side), f"{side}_rows")

    values_differ = F.col("left") != F.col("right")
    if both_null_differs:
        values_differ = reduce(
            or_, (F.col("left")[name].isNull() for name in columns), values_differ
        )
    labeled_structs = (
        F.struct(F.lit(label).alias("src"), F.col(side).alias("_values"))
        for label, side in zip(labels, ("left", "right"))
    )
    return (
        join_lookup(
            count_distinct_rows(left, "left"),
            count_distinct_rows(right, "right"),
            keys,
            "inner",
        )
        .filter(values_differ)
        .select(
            *keys,
            (F.col("left_rows") * F.col("right_rows")).alias("_pairs"),
            F.inline(F.array(*labeled_structs)),
        )
        # Explode each block into rows only after the sort, which distributes the blocks across tasks.
        .withColumn("_block", _explode_copy_blocks("_pairs"))
        .orderBy(*map(F.asc_nulls_last, keys), "src", "_block")
        .withColumn("_copy", _explode_copies_in_block("_pairs"))
        .select("src", *keys, "_values.*")
    )


def _explode_copy_blocks(count_column: str) -> Column:
    """Explode a row into blocks, so :func:`_explode_copies_in_block` can replicate it without one huge array."""
    return F.explode(
        F.sequence(F.lit(0), integer_divide(F.col(count_column) - 1, _COPIES_PER_BLOCK))
    )


def _explode_copies_in_block(count_column: str) -> Column:
    remaining = F.col(count_column) - F.col("_block") * _COPIES_PER_BLOCK
    return F.explode(F.sequence(F.lit(1), F.least(remaining, F.lit(_COPIES_PER_BLOCK))))


def changed_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per differing pair with the same key, with the names and count of the changed ``columns``.

    The result has the columns of ``left``, plus the compared columns of ``right`` as ``right_<name>``.

    ``right`` is deduplicated before the join, so each ``left`` row joins at most one row that produces
    no output. A key can be small in bytes yet produce a huge number of pairs, a skew that adaptive query
    execution would miss. Such keys are salted: their ``left`` rows are hashed into salt buckets, and
    their distinct ``right`` rows are replicated to every bucket.
    """
    pair_count = F.col("left_rows").cast("double") * F.col("right_rows")
    hot_keys = key_counts(left, right, keys).filter(pair_count > HOT_KEY_PAIR_THRESHOLD)
    hot_key_buckets = F.least(
        F.ceil(F.sqrt(pair_count / HOT_KEY_PAIR_THRESHOLD)), "left_rows"
    )
    hot_keys = materialize(
        hot_keys.select(*keys, hot_key_buckets.alias("_lanes")), "crowded-keys"
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))
    right_columns = [f"right_{name}" for name in columns]

    right_counts = (
        right.groupBy(*keys, *columns).count().toDF(*keys, *right_columns, "_copies")
    )
    right_counts = join_lookup(right_counts, hot_keys, keys).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_left = join_lookup(left, hot_keys, keys).withColumn(
        "_lane", F.pmod(F.xxhash64(*left.columns), num_buckets)
    )
    changed_names = (
        F.when(~F.equal_null(name, f"right_{name}"), name) for name in sorted(columns)
    )
    return (
        salted_left.drop("_lanes")
        .join(right_counts.drop("_lanes"), [*keys, "_lane"])
        .filter(
            F.struct(*columns)
            != F.struct(
                *(
                    F.col(right_name).alias(name)
                    for right_name, name in zip(right_columns, columns)
                )
            )
        )
        .withColumn("changed_columns", F.concat_ws(",", *changed_names))
        .withColumn("changed_count", F.size(F.split("changed_columns", ",")))
        .withColumn("_block", _explode_copy_blocks("_copies"))
        .withColumn("_copy", _explode_copies_in_block("_copies"))
        .drop("_lane", "_copies", "_block", "_copy")
    )


def diff_ignoring_defaults(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    defaults: Defaults,
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, even after normalizing ``defaults`` to null.

    The result drops the compared ``columns`` and adds a ``reason``: ``changed`` if the row's key
    exists in ``right``, otherwise ``missing``.
    """
    normalized_columns = {
        name: F.when(~F.col(name).isin(*defaults[name]), F.col(name))
        for name in columns
        if defaults.get(name)
    }
    distinct_right = (
        right.select(*keys, *columns).withColumns(normalized_columns).distinct()
    )
    unmatched = join_lookup(
        left.withColumns(normalized_columns),
        distinct_right,
        distinct_right.columns,
        "left_anti",
        nulls_match=True,
    )
    right_keys = right.select(*keys).distinct().withColumn("reason", F.lit("changed"))
    with_reason = join_lookup(
        unmatched.drop(*columns), right_keys, keys, nulls_match=True
    )
    return with_reason.fillna({"reason": "missing"})


def reconcile_report(
    left: DataFrame,
    right: DataFrame,
    checks: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Compare counts, keys and values for multiple checks at once, returning pass or fail for each.

    ``checks`` lists the checks; those with no rows are still reported. Both tables must include its
    columns, which identify the check that each row belongs to.
    """
    check_columns = checks.columns
    values = F.struct(*columns)
    by_key = union_sides(left, right, [*check_columns, *keys, *columns]).groupBy(
        *check_columns, *keys
    )
    key_stats = by_key.agg(
        *side_counts(), (F.min(values) != F.max(values)).alias("varies")
    )
    in_left = F.col("left_rows") > 0
    in_right = F.col("right_rows") > 0
    metrics = {
        "left_rows": F.sum("left_rows"),
        "right_rows": F.sum("right_rows"),
        "keys_only_left": F.count_if(~in_right),
        "keys_only_right": F.count_if(~in_left),
        "keys_differing": F.count_if(
            in_left & in_right & all_not_null(keys) & F.col("varies")
        ),
    }
    by_check = key_stats.unionByName(checks, allowMissingColumns=True).groupBy(
        *check_columns
    )
    report = by_check.agg(
        *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items())
    )
    mismatch_count = (
        F.col("keys_only_left") + F.col("keys_only_right") + F.col("keys_differing")
    )
    return report.withColumn(
        "passed", (F.col("left_rows") == F.col("right_rows")) & (mismatch_count == 0)
    )


def diagnose_key_mismatches(
    left: DataFrame,
    right: DataFrame,
    check_columns: Sequence[str],
    keys: Sequence[str],
    columns: Sequence[str],
    labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the keys that failed :func:`reconcile_report`, with a ``finding`` and each side's row count and values.

    The finding is the first applicable of ``only_<side>``, ``values_differ`` and ``count_differs``.
    If a key has differing rows within one side, the minimum row is reported.
    """
    values = F.struct(*columns)
    is_left = F.col("is_left")
    key_stats = (
        union_sides(left, right, [*check_columns, *keys, *columns])
        .groupBy(*check_columns, *keys)
        .agg(
            *side_counts(),
            F.min(F.when(is_left, values)).alias("left"),
            F.min(F.when(~is_left, values)).alias("right"),
            F.max(values).alias("greatest"),
        )
    )
    finding = (
        F.when(F.col("right_rows") == 0, f"only_{labels[0]}")
        .when(F.col("left_rows") == 0, f"only_{labels[1]}")
        .when(
            all_not_null(keys) & (F.least("left", "right") != F.col("greatest")),
            "values_differ",
        )
        .when(F.col("left_rows") != F.col("right_rows"), "count_differs")
    )
    side_labels = dict(zip(("left", "right"), labels))
    return key_stats.select(
        *check_columns,
        *keys,
        finding.alias("finding"),
        *(
            F.col(f"{side}_rows").alias(f"{label}_rows")
            for side, label in side_labels.items()
        ),
        *(
            F.col(side)[column].alias(f"{label}_{column}")
            for column in columns
            for side, label in side_labels.items()
        ),
    ).dropna(subset="finding")


def _with_row_digest(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Replace string, exact numeric and timestamp columns not in ``exclude`` with a ``_digest`` hash.

    The digest is SHA-256 truncated to 128 bits. Values are serialized as JSON, with strings as bytes and
    timestamps as microseconds, so that no difference is lost. Columns of other types are left unchanged
    because their serialized form does not determine equality.
    """
    hash_inputs = {}
    for field in df.drop(*exclude).schema:
        value = F.col(quoted(field.name))
        if field.dataType == StringType():
            hash_inputs[field.name] = value.cast("binary")
        elif isinstance(field.dataType, TimestampNTZType):
            hash_inputs[field.name] = to_micros(value)
        elif isinstance(field.dataType, (IntegralType, DecimalType)):
            hash_inputs[field.name] = value
    if not hash_inputs:
        return df
    serialized = F.to_json(
        F.struct(
            *(
                value.alias(str(index))
                for index, value in enumerate(hash_inputs.values())
            )
        )
    )
    return df.withColumn(
        "_digest", F.unhex(F.substring(F.sha2(serialized, 256), 1, 32))
    ).drop(*hash_inputs)


def detect_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, counting duplicates, with an ``action`` of inserted, updated or deleted.

    All columns of ``source`` are compared. Rows are hashed map-side to avoid shuffling wide rows.
    """
    hashed = _with_row_digest(
        union_sides(target, source, source.columns), [*keys, "is_left"]
    )
    changed_keys = (
        hashed.groupBy(*hashed.drop("is_left").columns)
        .agg(*side_counts())
        .groupBy(*keys)
        .agg(
            F.bool_or(F.col("left_rows") != F.col("right_rows")).alias("_changed"),
            F.bool_or(F.col("left_rows") > 0).alias("_was_there"),
            F.bool_or(F.col("right_rows") > 0).alias("_is_there"),
        )
        .filter("_changed")
    )
    action = (
        F.when(~F.col("_was_there"), "inserted")
        .when(F.col("_is_there"), "updated")
        .otherwise("deleted")
    )
    return changed_keys.select(*keys, action.alias("action"))


def apply_changes(
    target: DataFrame, source: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge using :func:`detect_changes` output: ``target`` rows for unchanged keys, ``source`` rows for the rest."""
    unchanged = join_lookup(
        target.select(*source.columns), changes, keys, "left_anti", nulls_match=True
    )
    upserts = join_lookup(source, changes, keys, "inner", nulls_match=True)
    return unchanged.withColumn("action", F.lit("unchanged")).unionByName(upserts)
