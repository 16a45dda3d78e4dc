"""Checks to run before the application switches from the live (legacy) query to the stored snapshot."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import (
    truncate_to_midnight,
    timestamp_ntz_literal,
    seconds_between,
)
from caseflow.operators.filters import Scope, filter_recent
from caseflow.operators.reconcile import (
    detect_changes,
    diagnose_key_mismatches,
    reconcile_report,
)
from caseflow.plans.activity_view import ActivityView
from caseflow.sources.schemas import ACTIVITY_KEY
from caseflow.sources.tables import Tables

# History-derived columns whose values are compared during reconciliation.
CHECKED_COLUMNS = ("status", "assnro", "tdacnt", "tdicnt", "naicscd")

# All snapshot columns that the cutover checks read.
CUTOVER_COLUMNS = (*ACTIVITY_KEY, "actdt", *CHECKED_COLUMNS, "b_org")


def _explode_by_scope(
    df: DataFrame,
    org_col: str,
    scopes: Mapping[int, Scope],
    now: datetime,
    *,
    from_midnight: bool,
) -> DataFrame:
    """Explode each row into one row per matching scope, identified by ``param_id``, in a single scan."""
    predicates = {
        scope_id: scope.covers(now, from_midnight=from_midnight)
        for scope_id, scope in scopes.items()
    }
    ids = (
        F.when((F.col(org_col) == scope.org) & predicates[scope_id], scope_id)
        for scope_id, scope in scopes.items()
    )
    # This coarser filter does not change the result, but it can be pushed down to the scan.
    prefilter = F.col(org_col).isin(*(scope.org for scope in scopes.values())) & reduce(
        or_, predicates.values()
    )
    return (
        df.filter(prefilter)
        .withColumn("param_id", F.explode(F.array(*ids)))
        .dropna(subset="param_id")
    )


def _query_live_and_snapshot(
    tables: Tables, snapshot: DataFrame, scopes: Mapping[int, Scope], now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the live query results and the snapshot results for each scope."""
    if not scopes:
        raise ValueError("a cutover check needs at least one parameter set")
    in_any_scope = reduce(
        or_, (scope.covers(now, from_midnight=False) for scope in scopes.values())
    )
    view = ActivityView(tables, CUTOVER_COLUMNS).of_activities(in_any_scope)
    legacy = view.per_org([scope.org for scope in scopes.values()])
    return (
        _explode_by_scope(legacy, "scope_org", scopes, now, from_midnight=False),
        _explode_by_scope(snapshot, "b_org", scopes, now, from_midnight=True),
    )


def validate_cutover(
    tables: Tables, snapshot: DataFrame, scopes: Mapping[int, Scope], now: datetime
) -> DataFrame:
    """Report whether ``snapshot`` matches the live query on row counts, keys and values for each scope."""
    results = _query_live_and_snapshot(tables, snapshot, scopes, now)
    scope_ids = snapshot.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(scopes))).alias("param_id")
    )
    report = reconcile_report(*results, scope_ids, ACTIVITY_KEY, CHECKED_COLUMNS)
    return report.toDF(
        *(
            name.replace("left", "legacy").replace("right", "snapshot")
            for name in report.columns
        )
    )


def cutover_findings(
    tables: Tables, snapshot: DataFrame, scopes: Mapping[int, Scope], now: datetime
) -> DataFrame:
    """Return the keys that fail :func:`validate_cutover` in each scope, with the rows and values of both sides."""
    results = _query_live_and_snapshot(tables, snapshot, scopes, now)
    return diagnose_key_mismatches(
        *results, ["param_id"], ACTIVITY_KEY, CHECKED_COLUMNS, ("legacy", "snapshot")
    )


def measure_staleness(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Count, per org, the natural keys a refresh would insert, update or delete, and their distinct entities.

    These are the changes users miss while ``snapshot`` is served instead of the ``current`` view.
    Every column of ``current`` is compared.
    """
    changes_by_org = detect_changes(
        snapshot, current, ["b_org", *ACTIVITY_KEY]
    ).groupBy("b_org")
    actions = ("inserted", "updated", "deleted")
    counts = (
        F.count_if(F.col("action") == action).alias(f"{action}_keys")
        for action in actions
    )
    return changes_by_org.agg(*counts, F.count_distinct("tinsid").alias("entities"))


def compute_age_histogram(
    view: DataFrame, org: str, now: datetime, days: int
) -> DataFrame:
    """Count one org's recent rows by age in days, measured at midnight so the result is stable all day."""
    recent = filter_recent(
        view.filter(F.col("b_org") == org), now, days, from_midnight=True
    )
    age_seconds = seconds_between(
        F.col("actdt"), timestamp_ntz_literal(truncate_to_midnight(now))
    ).cast("double")
    counts = recent.groupBy("actdt").agg(F.count("*").alias("row_count"))
    day_bucket = (age_seconds / timedelta(days=1).total_seconds()).alias("day_bucket")
    return counts.select("actdt", day_bucket, "row_count").orderBy("day_bucket")
