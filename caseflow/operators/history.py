"""Aggregations of the assignment history (the trail table) and their joins to entities and activities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import segment_class, expected_segment_class
from caseflow.functions.dates import (
    SENTINEL_DATE,
    timestamp_ntz_literal,
    fill_null_date,
)
from caseflow.operators.joins import join_lookup
from caseflow.operators.ordered import top_n_per_group

# Default status for a case that has no status in the history.
PENDING = "P"

SEGMENT_KEY = ("tinsid", "roid", "seg_match")

_SEGMENT_CLASSES = (0, 1)


def fill_null_status(status: Column | str) -> Column:
    """Replace a null ``status`` with :data:`PENDING`."""
    return F.coalesce(status, F.lit(PENDING))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, breaking ties by descending ``tiebreakers``.

    A null version ranks highest, matching the database's null ordering.
    """
    newest_first = [F.desc_nulls_first(version_col), *map(F.desc, tiebreakers)]
    return top_n_per_group(df, keys, newest_first, 1, "_place").drop("_place")


def latest_trail(trail: DataFrame) -> DataFrame:
    """Return the latest trail row for each entity and org."""
    return latest_per_key(trail, ["tinsid", "org"], "extrdt", ["row_id"])


def with_trail_prefix(trail: DataFrame) -> DataFrame:
    """Prefix all columns with ``b_`` to avoid name collisions with entity and activity columns."""
    return trail.toDF(*(f"b_{name}" for name in trail.columns))


def attach_latest_trail(
    entities: DataFrame, trail: DataFrame, orgs: Sequence[str] | None = None
) -> DataFrame:
    """Build cases by left-joining each entity to its latest trail row (``b_*``) per org.

    Without ``orgs``, an entity gets one row per org in its trail, or a single row with null trail
    columns if it has no history. With ``orgs``, it gets exactly one row per requested org, stored in
    ``scope_org``, whether or not it has history there.
    """
    trail = trail.filter(F.col("tinsid").isNotNull())
    join_condition = F.col("tinsid") == F.col("b_tinsid")
    if orgs is not None:
        trail = trail.filter(F.col("org").isin(*orgs))
        entities = entities.withColumn("scope_org", F.explode(F.lit(sorted(set(orgs)))))
        join_condition &= F.col("scope_org") == F.col("b_org")
    return entities.join(
        with_trail_prefix(latest_trail(trail)), join_condition, "left"
    ).drop("b_tinsid")


def _latest_extract_per_class(trail: DataFrame) -> DataFrame:
    """Summarize the latest extract for each entity, assignee and segment class.

    ``status_row_id`` and ``status`` come from the extract's first row in either class, ``own_status`` comes
    from its first row in this class, and ``other_rows`` counts its rows in the other class. Using two
    aggregations avoids a self-join, and both partially aggregate skewed entities before the shuffle.
    Each value is a separate aggregate so that Spark can prune unused ones from the shuffle.
    """
    in_class = [
        segment_class(F.col("segind")) == seg_class for seg_class in _SEGMENT_CLASSES
    ]
    status_struct = F.struct("row_id", "status")
    extracts = (
        trail.filter(F.col("tinsid").isNotNull() & F.col("roid").isNotNull())
        .groupBy("tinsid", "roid", "extrdt")
        .agg(
            F.min(status_struct).alias("first"),
            *(
                F.count(F.when(in_class[i], 1)).alias(f"rows_{i}")
                for i in _SEGMENT_CLASSES
            ),
            *(
                F.min(F.when(in_class[i], status_struct)).alias(f"first_{i}")
                for i in _SEGMENT_CLASSES
            ),
            *(
                F.max(F.when(in_class[i], F.col("assnro"))).alias(f"assnro_{i}")
                for i in _SEGMENT_CLASSES
            ),
        )
    )

    def select_by_class(class_0_col: str, class_1_col: str) -> Column:
        return F.when(F.col("seg_match") == 0, F.col(class_0_col)).otherwise(
            F.col(class_1_col)
        )

    class_date = F.when(F.col("present"), F.col("extrdt"))
    is_sentinel_date = F.col("extrdt") == timestamp_ntz_literal(SENTINEL_DATE)
    # A class with only null dates defaults to SENTINEL_DATE, which may match rows of the other class.
    recency_key = F.when(F.col("extrdt").isNotNull(), F.struct("present", "extrdt"))
    return (
        extracts.withColumn("seg_match", F.explode(F.lit(list(_SEGMENT_CLASSES))))
        .withColumn("present", select_by_class("rows_0", "rows_1") > 0)
        .filter(F.col("present") | is_sentinel_date)
        .groupBy("tinsid", "roid", "seg_match")
        .agg(
            F.bool_or("present").alias("present"),
            F.max(class_date).alias("latest_date"),
            F.max(select_by_class("assnro_0", "assnro_1")).alias("max_assnro"),
            F.max_by("first.row_id", recency_key).alias("status_row_id"),
            F.max_by("first.status", recency_key).alias("status"),
            F.max_by(
                select_by_class("first_0.status", "first_1.status"), recency_key
            ).alias("own_status"),
            F.max_by(select_by_class("rows_1", "rows_0"), recency_key).alias(
                "other_rows"
            ),
        )
        .filter("present")
        .withColumn("max_extrdt", fill_null_date("latest_date"))
    )


def latest_segment_dates(trail: DataFrame) -> DataFrame:
    """Return the latest extract and assignment dates for each entity, assignee and segment class."""
    return (
        trail.filter(F.col("tinsid").isNotNull() & F.col("roid").isNotNull())
        .groupBy("tinsid", "roid", segment_class(F.col("segind")).alias("seg_match"))
        .agg(
            fill_null_date(F.max("extrdt")).alias("max_extrdt"),
            F.max("assnro").alias("max_assnro"),
        )
    )


def latest_segment_status(trail: DataFrame) -> DataFrame:
    """Return :func:`latest_segment_dates` plus the status chosen by the legacy tie-breaking rule.

    The status comes from the lowest ``row_id`` on the class's latest date, even if that row
    belongs to the other class.
    """
    return _latest_extract_per_class(trail).select(
        *SEGMENT_KEY, "max_extrdt", "max_assnro", "status_row_id", "status"
    )


def count_cross_class_ties(trail: DataFrame) -> DataFrame:
    """Count the trail rows, and their distinct keys, that tie with the other class's latest extract date."""
    ties = _latest_extract_per_class(trail).filter(
        F.col("latest_date").isNotNull() & (F.col("other_rows") > 0)
    )
    return ties.agg(
        F.zeroifnull(F.sum("other_rows")).alias("edge_case_rows"),
        F.count_distinct("tinsid", "roid").alias("edge_case_keys"),
    )


def tie_rule_impact(trail: DataFrame) -> DataFrame:
    """Return the keys whose status would change if tie-breaking only considered rows of the same class."""
    statuses = _latest_extract_per_class(trail).select(
        "tinsid",
        "roid",
        "seg_match",
        "max_extrdt",
        fill_null_status("status").alias("legacy_status"),
        fill_null_status("own_status").alias("simple_status"),
    )
    return statuses.filter(F.col("legacy_status") != F.col("simple_status"))


def _segment_key_columns(assignee_col: str) -> dict[str, Column]:
    return {
        "tinsid": F.col("tinsid"),
        "roid": F.col(assignee_col),
        "seg_match": expected_segment_class(F.col("mft")),
    }


def assignee_segments(activities: DataFrame) -> DataFrame:
    """Return the distinct :func:`segment_statuses` join keys for the activities' primary assignees."""
    return activities.select(
        *(expr.alias(name) for name, expr in _segment_key_columns("roid").items())
    ).distinct()


def segment_statuses(trail: DataFrame) -> DataFrame:
    """Build the trail lookup for activities: ``status`` and ``max_assnro`` per entity, assignee and class."""
    return latest_segment_status(trail).drop("max_extrdt", "status_row_id")


def with_assignment(
    activities: DataFrame, roid_lookup: DataFrame, aroid_lookup: DataFrame
) -> DataFrame:
    """Add ``assnro``, the later ``max_assnro`` of the two assignees, and the other ``roid_lookup`` columns.

    Two equi-joins replace a single OR join, which would produce a cross product per entity. The
    trail has no segment for a null assignee, but ``roid_lookup`` may hold other values for one.
    Both lookups must agree on ``max_assnro``, because only activities with a distinct secondary
    assignee are shuffled for the ``aroid_lookup`` join.
    """
    secondary_lookup = aroid_lookup.select(
        *SEGMENT_KEY, F.col("max_assnro").alias("_other")
    )
    has_secondary = F.col("aroid").isNotNull() & ~F.equal_null("aroid", "roid")
    joined = join_lookup(
        activities.filter(has_secondary),
        secondary_lookup,
        _segment_key_columns("aroid"),
    )
    joined = joined.unionByName(
        activities.filter(~has_secondary), allowMissingColumns=True
    )
    joined = join_lookup(
        joined, roid_lookup, _segment_key_columns("roid"), nulls_match=True
    )
    return joined.withColumn("assnro", F.greatest("max_assnro", "_other")).drop(
        "max_assnro", "_other"
    )


def resolve_status(activities: DataFrame, trail: DataFrame) -> DataFrame:
    """Add ``status``: the legacy status for the activity's entity, assignee and expected segment class."""
    joined = join_lookup(
        activities,
        segment_statuses(trail).drop("max_assnro"),
        _segment_key_columns("roid"),
    )
    return joined.withColumn("status", fill_null_status("status"))


def resolve_latest_assignment(activities: DataFrame, trail: DataFrame) -> DataFrame:
    """Add ``assnro``: the latest assignment date in the expected segment class across both assignees."""
    latest_dates = latest_segment_dates(trail).drop("max_extrdt")
    return with_assignment(activities, latest_dates, latest_dates)


def status_version_diff(
    activities: DataFrame, trail: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` whose status differs between the view's original rule and :func:`resolve_status`.

    When the expected class has no rows, the rewritten rule defaults to :data:`PENDING`. The original rule
    fell back to the status of a row with the sentinel date, even though that row is in the other class.
    """
    seg_match = segment_class(F.col("segind"))
    sentinel_row = F.when(
        F.col("extrdt") == timestamp_ntz_literal(SENTINEL_DATE),
        F.struct("row_id", "status"),
    )
    fallbacks = (
        trail.groupBy("tinsid", "roid")
        .agg(
            F.min(seg_match).alias("low"),
            F.max(seg_match).alias("high"),
            F.min(sentinel_row).alias("first"),
        )
        .filter((F.col("low") == F.col("high")) & (F.col("first.status") != PENDING))
        .select(
            "tinsid",
            "roid",
            (1 - F.col("low")).alias("seg_match"),
            F.col("first.status").alias("original_status"),
            F.lit(PENDING).alias("rewritten_status"),
            F.col("first.row_id").alias("original_row_id"),
        )
    )
    mismatches = join_lookup(
        activities.select(*keys), fallbacks, _segment_key_columns("roid"), "inner"
    )
    return mismatches.groupBy(*mismatches.columns).agg(F.count("*").alias("activities"))
