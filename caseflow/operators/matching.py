"""Batch matching of probes to the history rows of their entities.

A probe is a (``tinsid``, ``probe_roid``) lookup key: an entity, and the assignee for whom
its history is searched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import (
    SENTINEL_DATE,
    timestamp_ntz_literal,
    fill_null_date,
)
from caseflow.operators.joins import join_lookup
from caseflow.operators.ordered import (
    max_before,
    min_before,
    add_row_numbers,
    running,
    slice_large_groups,
    sum_before,
)
from caseflow.session import materialize

# The orgs whose history is searched, and the statuses that mark a row as inactive.
MATCH_ORGS = ("CF", "CP", "AD")
RETIRED_STATUSES = ("E", "X")

# Trail columns required for matching.
MATCH_COLUMNS = (
    "row_id",
    "tinsid",
    "roid",
    "org",
    "status",
    "assnro",
    "assnfld",
    "closedt",
    "extrdt",
)

# Status priority; lower ranks are preferred.
STATUS_RANKS = {"O": 1, "C": 2, "T": 2, "R": 3}
OTHER_STATUS_RANK = 4

# Ascending sort columns that rank rows with the same roid_rank.
_PREFERENCE = (
    "status_rank",
    "_assignment_age",
    "closedt",
    "_undated",
    "extrdt",
    "row_id",
)

# Block size for joining an entity's ranked rows to its probes, which spreads a long history across tasks.
BLOCK_ROWS = 256


def filter_active_trail(
    trail: DataFrame, orgs: Sequence[str] = MATCH_ORGS
) -> DataFrame:
    """Return the trail rows in ``orgs`` whose status is neither null nor retired."""
    return trail.filter(
        F.col("org").isin(*orgs) & ~F.col("status").isin(*RETIRED_STATUSES)
    )


def _prepare_candidates(trail: DataFrame) -> DataFrame:
    rank_exprs = (
        F.when(F.col("status") == status, rank) for status, rank in STATUS_RANKS.items()
    )
    filled_dates = {
        name: fill_null_date(name) for name in ("assnfld", "assnro", "closedt")
    }
    return trail.withColumns(
        {
            "status_rank": F.coalesce(*rank_exprs, F.lit(OTHER_STATUS_RANK)),
            **filled_dates,
        }
    )


def _with_preference_columns(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns(
        {
            "_assignment_age": timestamp_ntz_literal(SENTINEL_DATE) - F.col("assnro"),
            "_undated": F.col("extrdt").isNull(),
        }
    )


def trail_candidates(
    trail: DataFrame,
    probes: DataFrame,
    orgs: Sequence[str] = MATCH_ORGS,
    *,
    same_status: bool = False,
) -> DataFrame:
    """Join each distinct probe to its entity's active trail rows, adding ``roid_rank`` and ``status_rank``.

    With ``same_status``, probes also have a ``status`` column and match rows with that status, active or not.
    """
    keys = ["tinsid", "status"] if same_status else ["tinsid"]
    eligible = (
        trail.filter(F.col("org").isin(*orgs))
        if same_status
        else filter_active_trail(trail, orgs)
    )
    matched = join_lookup(
        _prepare_candidates(eligible),
        probes.select(*keys, "probe_roid").distinct(),
        keys,
        "inner",
    )
    return matched.withColumn(
        "roid_rank", F.when(F.col("roid") == F.col("probe_roid"), 1).otherwise(2)
    )


def rank_trails(
    trail: DataFrame, probes: DataFrame, orgs: Sequence[str] = MATCH_ORGS
) -> DataFrame:
    """Return :func:`trail_candidates` with a 1-based ``preference`` rank per probe.

    Rows matching the probe's assignee rank first, followed by best status rank, latest assignment,
    earliest close date, earliest extract date and lowest ``row_id``.

    The joined pairs are never sorted or shuffled. Each entity's rows are ranked once and materialized,
    and each probe's ranking is derived by moving its assignee's rows to the front.
    """
    df = _with_preference_columns(
        _prepare_candidates(filter_active_trail(trail, orgs))
    ).filter(F.col("tinsid").isNotNull())
    df = add_row_numbers(
        slice_large_groups(df, ["tinsid"], _PREFERENCE),
        ["tinsid"],
        _PREFERENCE,
        "_place",
    )
    ranked = materialize(df.drop("_assignment_age", "_undated"), "ranked-trail")

    def to_block_id(rank_col: str) -> Column:
        return F.expr(f"{rank_col} div {BLOCK_ROWS}")

    binned = _build_rank_ranges(ranked, probes).withColumn(
        "_block", F.explode(F.sequence(to_block_id("_from"), to_block_id("_to")))
    )
    pairs = join_lookup(
        ranked,
        binned,
        {"tinsid": F.col("tinsid"), "_block": to_block_id("_place")},
        "inner",
    )
    rank = F.col("_place")
    prior_matches = F.col("_own_before")
    is_assignee_match = rank == F.col("_to")
    return pairs.filter(rank.between(F.col("_from"), F.col("_to"))).select(
        *ranked.drop("_place").columns,
        "probe_roid",
        F.when(is_assignee_match, 1).otherwise(2).alias("roid_rank"),
        F.when(is_assignee_match, prior_matches + 1)
        .otherwise(rank - prior_matches + F.col("_own"))
        .alias("preference"),
    )


def _build_rank_ranges(ranked: DataFrame, probes: DataFrame) -> DataFrame:
    """For each distinct probe, split its entity's ranks into ranges after each row that matches its assignee.

    A range starts at ``_from`` and ends at ``_to``, which is either a matching row or one past the entity's last
    rank. ``_own_before`` counts the matching rows before the range, and ``_own`` is the probe's total.
    """
    probe_keys = ["tinsid", "probe_roid"]
    probes = probes.select(*probe_keys).distinct()
    assignee_ranks = ranked.select(
        "tinsid", F.col("roid").alias("probe_roid"), F.col("_place").alias("_to")
    )
    upper_bounds = ranked.groupBy("tinsid").agg((F.count("*") + 1).alias("_to"))
    range_ends = join_lookup(assignee_ranks, probes, probe_keys, "semi").unionByName(
        join_lookup(probes, upper_bounds, ["tinsid"], "inner")
    )
    running_aggs = {
        "_own_before": sum_before(F.lit(1)),
        "_after": max_before(F.col("_to")),
    }
    ranges = running(
        slice_large_groups(range_ends, probe_keys, ["_to"]),
        probe_keys,
        ["_to"],
        **running_aggs,
    )
    return join_lookup(
        ranges, assignee_ranks.groupBy(*probe_keys).count(), probe_keys
    ).select(
        *probe_keys,
        (F.zeroifnull("_after") + 1).alias("_from"),
        "_to",
        "_own_before",
        F.zeroifnull("count").alias("_own"),
    )


def select_best_trail(
    trail: DataFrame,
    probes: DataFrame,
    date: str | None = None,
    orgs: Sequence[str] = MATCH_ORGS,
) -> DataFrame:
    """Return each distinct probe with the ``row_id``, ``trail_roid`` and ``trail_status`` of its best match.

    If ``date`` names a probe column, only rows assigned to a person or to the field as of that
    date can match. All three columns are null for unmatched probes.

    This is an as-of lookup that avoids joining probes to candidates. Both are unioned into timelines,
    one per entity and one per entity and assignee, and each probe takes the best preceding candidate.
    """
    probe_keys = ["tinsid", "probe_roid", *([date] if date else [])]
    timeline_keys = ["tinsid", "roid_rank", "_assignee"]
    order = ["_at", "_is_probe", "probe_roid"]

    def explode_timeline_keys(assignee_col: str) -> Column:
        assignee_key = F.struct(
            F.lit(1).alias("roid_rank"), F.col(assignee_col).alias("_assignee")
        )
        entity_key = F.struct(
            F.lit(2).alias("roid_rank"), F.lit(0).cast("long").alias("_assignee")
        )
        return F.inline(
            F.when(F.col(assignee_col).isNull(), F.array(entity_key)).otherwise(
                F.array(assignee_key, entity_key)
            )
        )

    candidate_events = (
        _with_preference_columns(_prepare_candidates(filter_active_trail(trail, orgs)))
        .filter(F.col("tinsid").isNotNull())
        .select(
            "tinsid",
            explode_timeline_keys("roid"),
            (
                F.least("assnro", "assnfld")
                if date
                else timestamp_ntz_literal(SENTINEL_DATE)
            ).alias("_at"),
            F.struct(*_PREFERENCE, "roid", "status").alias("_offer"),
        )
        .withColumn("_is_probe", F.lit(False))
    )
    probe_events = probes.select(
        "tinsid",
        "probe_roid",
        explode_timeline_keys("probe_roid"),
        (F.col(date) if date else timestamp_ntz_literal(SENTINEL_DATE)).alias("_at"),
        F.lit(True).alias("_is_probe"),
    )
    events = slice_large_groups(
        candidate_events.unionByName(probe_events, allowMissingColumns=True),
        timeline_keys,
        order,
    )
    events = events.groupBy(*events.drop("_offer").columns).agg(
        F.min("_offer").alias("_offer")
    )
    matches = running(
        events, timeline_keys, order, _best=min_before(F.col("_offer"))
    ).filter("_is_probe")
    matches = matches.withColumnRenamed("_at", date) if date else matches
    best = F.min_by("_best", F.when(F.col("_best").isNotNull(), F.col("roid_rank")))
    return matches.groupBy(*probe_keys).agg(
        best["row_id"].alias("row_id"),
        best["roid"].alias("trail_roid"),
        best["status"].alias("trail_status"),
    )


def cohort_trails(
    trail: DataFrame,
    modules: DataFrame,
    status: str,
    roid_range: tuple[int, int],
    orgs: Sequence[str] = MATCH_ORGS,
) -> DataFrame:
    """Return the active trail rows of entities that have a module with ``status`` and a ``roid`` in ``roid_range``."""
    cohort = modules.filter(
        (F.col("status") == status) & F.col("roid").between(*roid_range)
    )
    entities = cohort.select(F.col("emodsid").alias("tinsid")).distinct()
    return join_lookup(
        filter_active_trail(trail, orgs), entities, ["tinsid"], "left_semi"
    )
