"""Reports for the view's entity-level and case-level columns. A case is an entity within one org."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import fields, rollups, rules
from caseflow.operators.history import attach_latest_trail
from caseflow.plans import levels
from caseflow.plans.activity_view import join_activities_to_entities, read_activities
from caseflow.plans.snapshots import refresh_entity_snapshot
from caseflow.queries.standard import BALANCE_CUTOFF
from caseflow.session import new_work_dir
from caseflow.sources.tables import Tables, read_table

_CASE = ("tinsid", "b_org")


def _read_cases(tables: Tables, *entity_columns: str) -> DataFrame:
    return attach_latest_trail(
        tables.read("ent").select("tinsid", *entity_columns), tables.read("trantrail")
    )


def entity_display_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's name, address, postal code and date of death, formatted as in the view."""
    entities = fields.normalize_zip(
        fields.clean_identity(read_table(spark, folder, "ent"))
    )
    return entities.select(
        "tinsid",
        "tpctrl",
        "tp",
        "tp2",
        "street",
        "street2",
        "city",
        "state",
        "zipcde",
        "dt_dod",
    )


def entity_indicator_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's numeric indicators and risk rank."""
    entities = fields.risk_rank_key(
        fields.indicator_columns(read_table(spark, folder, "ent"))
    )
    return entities.select("tinsid", "cauind", "lfiind", "arank")


def effort_and_segment_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's hours, contacts and segment flags."""
    output_cols = ("tothrs", "tottouch", *fields.SEGMENT_FLAG_DEFAULTS)
    cases = _read_cases(
        Tables.in_folder(spark, folder), *output_cols, "ccphrs", "ccptouch"
    )
    return fields.segment_flags(fields.effort_totals(cases)).select(
        *_CASE, *output_cols
    )


def late_due_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each case is open and has a module due more than 150 days after its assignment."""
    tables = Tables.in_folder(spark, folder)
    cases = rollups.attach_module_summary(
        _read_cases(tables, "casecode", "totassd"), tables.read("entmod")
    )
    return rollups.late_due_flag(cases).select(*_CASE, "pyrent")


def gated_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status indicator, queue date and pick date for each case and assignee with an activity on it."""
    tables = Tables.in_folder(spark, folder)
    provider = rules.load_rule_provider(tables)
    base_cases = _read_cases(tables, *rules.RULE_INPUTS)
    cases = rules.status_indicator(
        rules.add_entity_indicators(
            rules.add_queue_columns(base_cases, provider, pick=False), provider
        )
    )
    assignees = read_activities(tables).select("tinsid", "roid").distinct()
    picks = rules.picks(
        assignees, base_cases.select(*_CASE, rules.pick_key()), provider
    )
    by_assignee = assignees.unionByName(picks, allowMissingColumns=True).groupBy(
        *assignees.columns
    )
    joined = join_activities_to_entities(
        by_assignee.agg(rules.choices("pick").alias("picks")), cases
    )
    return joined.select(
        "tinsid",
        "roid",
        "b_org",
        "statind",
        "assnque",
        rules.pick_date("picks").alias("pickdt"),
    )


def queue_pick(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's domestic or international assignee and that assignee's queue."""
    tables = Tables.in_folder(spark, folder)
    cases = rules.add_queue_columns(
        _read_cases(tables, *rules.RULE_INPUTS),
        rules.load_rule_provider(tables),
        date=False,
    )
    return cases.select(*_CASE, "assignee", "qpickind")


def entity_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nightly entity snapshot, including the module rollup, and read it back."""
    target = new_work_dir(spark, "entity-snapshot")
    return refresh_entity_snapshot(
        Tables.in_folder(spark, folder), BALANCE_CUTOFF, target
    ).read()


def group_risk_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten open cases by risk rank for each org and group."""
    return levels.build_risk_worklist(
        read_table(spark, folder, "ent"), read_table(spark, folder, "trantrail")
    )


def open_cases_without_active_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return open cases whose assignee code has no active user role."""
    return levels.find_cases_without_active_role(
        read_table(spark, folder, "trantrail"), read_table(spark, folder, "entemp")
    )
