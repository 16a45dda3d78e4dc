"""Reports for the activity view, the application's queries against it, and its activity-level columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.codes import is_valid_code
from caseflow.operators import filters, history, rollups, rules
from caseflow.plans import activity_view
from caseflow.plans.activity_view import (
    ActivityView,
    filter_view_by_scope,
    read_activities,
)
from caseflow.plans.snapshots import (
    ACTIVITY_LAYOUT,
    SINGLE_ORG_LAYOUT,
    merge_snapshot,
    refresh_org_partitions,
    publish_activity_snapshot,
    refresh_activity_snapshot,
    overwrite_snapshot,
)
from caseflow.queries.standard import (
    BALANCE_CUTOFF,
    LATEST_EXTRACT,
    NOW,
    SCOPE,
    VIEW_NAME,
)
from caseflow.session import materialize, new_work_dir
from caseflow.sources.catalog import get_catalog_statistics
from caseflow.sources.exports import export_report
from caseflow.sources.schemas import ACTIVITY_KEY
from caseflow.sources.tables import Tables, stream_table
from caseflow.streaming.cases import ActivityViewStream

_ACTIVITY = (*ACTIVITY_KEY, "actdt")
_FROM_TRAIL = ("tdacnt", "tdicnt", "naicscd")
_APPLICATION = (
    *_ACTIVITY,
    "amount",
    "casecode",
    "casegrade",
    "totassd",
    *_FROM_TRAIL,
    "b_org",
)
_REPORT = ("tinsid", "roid", "actdt", "amount", "tp", "street", "street2")


def _read_activities_with_entity(tables: Tables) -> DataFrame:
    activities = read_activities(tables).select(*_ACTIVITY)
    return activity_view.join_activities_to_entities(
        activities, tables.read("ent").select("tinsid")
    )


def activity_view_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full 100-column activity view for all orgs."""
    return ActivityView(
        Tables.in_folder(spark, folder), balance_cutoff=BALANCE_CUTOFF
    ).all_orgs()


def activity_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the snapshot and its statistics, and read back the columns compared during cutover."""
    view = ActivityView(Tables.in_folder(spark, folder), balance_cutoff=BALANCE_CUTOFF)
    snapshot = refresh_activity_snapshot(
        view, new_work_dir(spark, "activity-snapshot")
    ).read()
    return snapshot.select(
        *_ACTIVITY, "amount", "status", "assnro", *_FROM_TRAIL, "b_org"
    )


def activity_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the refreshed view as a catalog table for SQL access, and return its catalog statistics."""
    view = ActivityView(Tables.in_folder(spark, folder), balance_cutoff=BALANCE_CUTOFF)
    publish_activity_snapshot(view, new_work_dir(spark, "activity-snapshot"), VIEW_NAME)
    return get_catalog_statistics(spark, VIEW_NAME)


def activity_snapshot_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot of all orgs and run the application's query against it."""
    view = ActivityView(Tables.in_folder(spark, folder), _APPLICATION)
    snapshot = overwrite_snapshot(
        view.all_orgs(), new_work_dir(spark, "activity-snapshot"), ACTIVITY_LAYOUT
    )
    return filter_view_by_scope(snapshot.read(), SCOPE, NOW)


def activity_live_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the application's query against the base tables, keeping activities with no history in the org."""
    return ActivityView(Tables.in_folder(spark, folder), _APPLICATION).live_query(
        SCOPE, NOW
    )


def activity_org_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load orgs CP and SI as of the previous extract, then reload only CP with the latest one."""
    tables = Tables.in_folder(spark, folder)
    target = new_work_dir(spark, "activity-by-org")
    previous_view = ActivityView(
        tables.extracted_before(LATEST_EXTRACT), balance_cutoff=BALANCE_CUTOFF
    )
    refresh_org_partitions(previous_view, target, ["CP", "SI"])
    table = refresh_org_partitions(
        ActivityView(tables, balance_cutoff=BALANCE_CUTOFF), target, ["CP"]
    )
    return table.read().select("scope_org", *_ACTIVITY, "amount", *_FROM_TRAIL, "b_org")


def activity_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store one org's activities as of the previous extract, then merge in the latest by natural key."""
    tables = Tables.in_folder(spark, folder)
    target = new_work_dir(spark, "activity-merge")
    for loader in (tables.extracted_before(LATEST_EXTRACT), tables):
        df = ActivityView(loader, (*_ACTIVITY, "amount", *_FROM_TRAIL)).per_org(
            [SCOPE.org]
        )
        table = merge_snapshot(
            df.drop("scope_org"), target, ACTIVITY_KEY, SINGLE_ORG_LAYOUT
        )
    return table.read()


def activity_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the application's report as CSV and JSON, and return the rows read back from both."""
    view = ActivityView(Tables.in_folder(spark, folder), (*_REPORT, "b_org"))
    target = new_work_dir(spark, "activity-export")
    report = materialize(
        filter_view_by_scope(view.all_orgs(), SCOPE, NOW).select(*_REPORT),
        "activity-report",
    )
    csv_df, json_df = (
        export_report(report, f"{target}/{fmt}", fmt).rows.select(
            F.lit(fmt).alias("format"), "*"
        )
        for fmt in ("csv", "json")
    )
    return csv_df.union(json_df)


def activity_view_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream activities into stored view rows, as happens between snapshot refreshes."""
    view = ActivityView(Tables.in_folder(spark, folder), _APPLICATION)
    job = ActivityViewStream(spark, new_work_dir(spark, "activity-stream"), view)
    job.catch_up(stream_table(spark, folder, "entact"))
    return job.rows.read()


def activity_code_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return activities with a valid assignee code, with a validity flag for each of their two codes."""
    flags = (
        is_valid_code(F.col(code)).eqNullSafe(True).alias(f"{code}_valid")
        for code in ("roid", "aroid")
    )
    return filters.filter_valid_codes(
        read_activities(Tables.in_folder(spark, folder))
    ).select(*_ACTIVITY, *flags)


def activity_status(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each activity's status from its assignee's history, using the legacy tie-breaking rule."""
    tables = Tables.in_folder(spark, folder)
    return history.resolve_status(
        _read_activities_with_entity(tables), tables.read("trantrail")
    )


def status_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activity keys whose status differs between the view's original and rewritten rules."""
    tables = Tables.in_folder(spark, folder)
    activities = filters.filter_valid_codes(read_activities(tables))
    mismatches = history.status_version_diff(
        activities, tables.read("trantrail"), ACTIVITY_KEY
    )
    return activity_view.join_activities_to_entities(
        mismatches, tables.read("ent").select("tinsid")
    )


def activity_latest_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity's latest assignment date under either of its assignees."""
    tables = Tables.in_folder(spark, folder)
    return history.resolve_latest_assignment(
        _read_activities_with_entity(tables), tables.read("trantrail")
    )


def activity_module_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity with its entity's module counts, balances and indicator."""
    tables = Tables.in_folder(spark, folder)
    entities = rules.add_entity_indicators(
        tables.read("ent").select("tinsid", "tinfs"), rules.load_rule_provider(tables)
    )
    entities = rollups.attach_module_rollup(
        entities, tables.read("dialmod"), BALANCE_CUTOFF
    )
    activities = activity_view.join_activities_to_entities(
        read_activities(tables).select(*_ACTIVITY), entities
    )
    return activities.select(
        *_ACTIVITY, *rollups.MEASURES.values(), "ind_941", "formatted_ind_941"
    )


def entity_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Join each activity to its entity's name, state and assessment, dropping activities with no entity."""
    tables = Tables.in_folder(spark, folder)
    entities = tables.read("ent").select("tinsid", "tp", "state", "totassd")
    return activity_view.join_activities_to_entities(
        read_activities(tables).select(*_ACTIVITY, "amount"), entities
    )


def hierarchy_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return activities whose assignee is under the application's hierarchy node, regardless of age or org."""
    activities = read_activities(Tables.in_folder(spark, folder))
    return filters.filter_by_hierarchy(
        activities, SCOPE.elevel, SCOPE.level_value
    ).select(*_ACTIVITY, "amount")


def recency_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return activities in the snapshot's lookback window, flagging those also in the live query's stricter one."""
    activities = read_activities(Tables.in_folder(spark, folder))
    in_live_query = filters.is_recent(NOW, SCOPE.days, from_midnight=False).alias(
        "in_live_query"
    )
    return filters.filter_recent(
        activities, NOW, SCOPE.days, from_midnight=True
    ).select(*_ACTIVITY, in_live_query)
