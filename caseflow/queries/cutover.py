"""Reports that reconcile the live query with the snapshot and aggregate totals by hierarchy level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import reconcile
from caseflow.plans import cutover, levels
from caseflow.plans.activity_view import ActivityView
from caseflow.plans.cutover import CHECKED_COLUMNS, CUTOVER_COLUMNS
from caseflow.plans.snapshots import ACTIVITY_LAYOUT, overwrite_snapshot
from caseflow.queries.standard import (
    BALANCE_CUTOFF,
    CUTOVER_SCOPES,
    LATEST_EXTRACT,
    NOW,
    REPORTING_ORGS,
    SCOPE,
)
from caseflow.session import new_work_dir
from caseflow.sources.exports import export_report
from caseflow.sources.schemas import ACTIVITY_KEY
from caseflow.sources.tables import Tables


def _build_minimal_view(spark: SparkSession, folder: str) -> ActivityView:
    return ActivityView(
        Tables.in_folder(spark, folder), (*ACTIVITY_KEY, "actdt", "amount", "b_org")
    )


def _build_full_view(tables: Tables) -> DataFrame:
    return ActivityView(tables, balance_cutoff=BALANCE_CUTOFF).all_orgs()


def _store_previous_snapshot(spark: SparkSession, tables: Tables) -> DataFrame:
    previous_df = _build_full_view(tables.extracted_before(LATEST_EXTRACT))
    return overwrite_snapshot(
        previous_df, new_work_dir(spark, "activity-snapshot"), ACTIVITY_LAYOUT
    ).read()


def cutover_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot as of the previous extract and validate it against the live query for seven scopes."""
    tables = Tables.in_folder(spark, folder)
    return cutover.validate_cutover(
        tables, _store_previous_snapshot(spark, tables), CUTOVER_SCOPES, NOW
    )


def cutover_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Export the key and value mismatches between the previous extract's snapshot and the live query, per scope."""
    tables = Tables.in_folder(spark, folder)
    findings_df = cutover.cutover_findings(
        tables, _store_previous_snapshot(spark, tables), CUTOVER_SCOPES, NOW
    )
    return export_report(
        findings_df, new_work_dir(spark, "cutover-findings"), "parquet"
    ).rows


def cutover_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the natural keys found only in the live query or only in a fresh snapshot."""
    view = _build_minimal_view(spark, folder)
    legacy_df = view.live_query(SCOPE, NOW)
    snapshot_df = view.snapshot_query(SCOPE, NOW)
    return reconcile.key_diff(
        legacy_df, snapshot_df, ACTIVITY_KEY, ("legacy", "snapshot")
    )


def cutover_value_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return both rows for each key whose values differ between the live query and the previous extract's snapshot."""
    tables = Tables.in_folder(spark, folder)
    legacy_df = ActivityView(tables, CUTOVER_COLUMNS).live_query(SCOPE, NOW)
    snapshot_df = ActivityView(
        tables.extracted_before(LATEST_EXTRACT), CUTOVER_COLUMNS
    ).snapshot_query(SCOPE, NOW)
    return reconcile.value_diff(
        legacy_df, snapshot_df, ACTIVITY_KEY, CHECKED_COLUMNS, ("LEG", "MV")
    )


def snapshot_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the keys and entities per org that are stale or missing in the previous extract's snapshot."""
    tables = Tables.in_folder(spark, folder)
    return cutover.measure_staleness(
        _build_full_view(tables.extracted_before(LATEST_EXTRACT)),
        _build_full_view(tables),
    )


def activity_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count one org's view rows by age; the counts must not change between two refreshes."""
    return cutover.compute_age_histogram(
        _build_minimal_view(spark, folder).all_orgs(), SCOPE.org, NOW, SCOPE.days
    )


def hierarchy_count_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare live query and snapshot row counts per org and hierarchy node over the last 365 days."""
    return levels.compare_level_counts(
        _build_minimal_view(spark, folder).per_org(REPORTING_ORGS), NOW, days=365
    )


def hierarchy_level_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the view's totals per org at every hierarchy level."""
    return levels.compute_level_totals(_build_minimal_view(spark, folder).all_orgs())


def role_scope_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate one org's last 90 days of activity within each current role's scope."""
    view = _build_minimal_view(spark, folder)
    return levels.role_scope_totals(
        view.tables.read("entemp"), view.all_orgs(), SCOPE.org, NOW, days=90
    )
