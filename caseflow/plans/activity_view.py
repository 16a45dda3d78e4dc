"""The activity view: activities enriched with their entity, history, modules and rule values.

Columns that depend only on the entity and org are computed first, once per case. Activities,
which can be heavily skewed by entity, are then joined only to pre-aggregated lookup tables. The
wide case table is joined last, so full view rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import SENTINEL_DATE, timestamp_ntz_literal
from caseflow.operators import fields, history, rollups, rules
from caseflow.operators.filters import Scope, filter_valid_codes
from caseflow.operators.joins import join_lookup, shared
from caseflow.sources.schemas import ENTACT
from caseflow.sources.tables import Tables

# Output columns, in the order that downstream consumers expect.
VIEW_COLUMNS = tuple("""roid tin tintt tinfs tinsid tpctrl tp tp2 street city
    state zipcde actdt casecode subcode status ldind risk mft period
    m_type aroid assnro assncff bodcd amount rtnsec dispcd grpind form809
    rptcd cc tc extrdt typeid tsactcd totassd bal_941_14 casegrade caseind
    naicscd prgname1 prgname2 ccnipselectcd cnt_941_14 cnt_941 tdi_cnt_941 tdacnt tdicnt modcnt
    statind assnfld assnque closedt dt_dod xxdt initdt dt_oa dt_poa pickdt
    dvictcd qpickind fldhrs emphrs hrs tothrs ind_941 formatted_ind_941 hinfind ageind
    cauind pyrent pyrind fatcaind fedconind fedempind irsempind l903 lfiind llcind
    rptind theftind inspcind oicaccyr arank tot_irp_inc emptouch lsttouch tottouch street2
    proid tot_inc_delq_yr prior_yr_ret_agi_amt txper_txpyr_amt prior_assgmnt_num agi_amt
    prior_assgmnt_act_dt bal_941 selcode b_org""".split())

# Legacy columns that consumers still read but are no longer populated. They hold 0 or the sentinel date.
RETIRED_NUMERIC_COLUMNS = (
    "tot_irp_inc",
    "tot_inc_delq_yr",
    "prior_yr_ret_agi_amt",
    "txper_txpyr_amt",
    "prior_assgmnt_num",
)
RETIRED_DATE_COLUMN = "prior_assgmnt_act_dt"

# Maps source activity column names to view column names.
ACTIVITY_COLUMN_RENAMES = {
    "actsid": "tinsid",
    "code": "casecode",
    "typcd": "m_type",
    "dispcode": "dispcd",
}

# Columns that depend on the history or rules of an activity's own assignees.
_ASSIGNEE_COLUMNS = ("status", "assnro", "pickdt")

# When activity and entity column names collide, the activity's column takes precedence.
_ACTIVITY_COLUMNS = tuple(
    ACTIVITY_COLUMN_RENAMES.get(name, name) for name in ENTACT.names
)
_INDICATOR_COLUMNS = ("ind_941", "formatted_ind_941", "statind")
_QUEUE_COLUMNS = ("assnque", "pickdt", "qpickind")
_MODULE_COLUMNS = ("selcode", "pyrent")

# Trail columns that neither the rules nor the view need once the latest row has been selected.
_UNUSED_TRAIL_COLUMNS = ("b_row_id", "b_extrdt", "b_roid", "b_cc")

# Columns shared by all activities of a case.
CASE_COLUMNS = tuple(
    name
    for name in VIEW_COLUMNS
    if name not in (*_ACTIVITY_COLUMNS, *_ASSIGNEE_COLUMNS)
)

# Entity-level and case-level display rules, each mapped to its output columns.
_ENTITY_RULES = {
    fields.clean_identity: ("tpctrl", "tp", "tp2", "street", "street2", "dt_dod"),
    fields.normalize_zip: ("zipcde",),
    fields.indicator_columns: ("cauind", "lfiind"),
    fields.risk_rank_key: ("arank",),
}
_CASE_RULES = {
    fields.trail_defaults: fields.TRAIL_FIELDS,
    fields.closure_dates: ("closedt",),
    fields.effort_totals: ("tothrs", "tottouch"),
    fields.segment_flags: tuple(fields.SEGMENT_FLAG_DEFAULTS),
    rollups.late_due_flag: ("pyrent",),
    rules.status_indicator: ("statind",),
}


def read_activities(tables: Tables) -> DataFrame:
    """Read all activities and rename their columns to match the view."""
    return tables.read("entact").withColumnsRenamed(ACTIVITY_COLUMN_RENAMES)


def join_activities_to_entities(
    activities: DataFrame, entities: DataFrame
) -> DataFrame:
    """Join each activity to its entity, or to each of its entity's cases. Unmatched activities are dropped."""
    return join_lookup(activities, entities, ["tinsid"], "inner")


class LookupTables(NamedTuple):
    """Pre-aggregated tables that activities are joined to. A table is ``None`` if no selected column needs it."""

    # Columns that depend only on the entity and org, with one row per case.
    cases: DataFrame
    # Status and latest assignment per entity, assignee and class.
    statuses: DataFrame | None
    # Case-level arguments of the pick date rule.
    pick_keys: DataFrame | None


@dataclass(frozen=True)
class ActivityView:
    """Builds the activity view over ``tables``, optionally projected to a subset of ``columns``.

    The query plan includes only the tables and steps that those columns need. ``balance_cutoff`` is
    the last day of the periods that do not count as recent, and is required only for balance columns.
    With ``by_entity``, an entity's rows are contiguous within each partition.
    """

    tables: Tables
    columns: Sequence[str] = VIEW_COLUMNS
    balance_cutoff: date | None = None
    by_entity: bool = False

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.columns).difference(VIEW_COLUMNS)):
            raise ValueError(f"the activity view has no columns {unknown}")
        if self.balance_cutoff is None and self._shows(*rollups.MEASURES.values()):
            raise ValueError("the balance columns need a balance_cutoff")

    def of_activities(self, condition: Column) -> ActivityView:
        """Restrict the view to ``entact`` rows matching ``condition``. A selective filter also prunes the lookups."""
        return replace(self, tables=self.tables.for_activities(condition))

    def all_orgs(self) -> DataFrame:
        """Return one row per activity and org in its entity's history, or one with a null ``b_org`` if it has none."""
        return self.rows_of(self.tables.read("entact"), self.lookups())

    def per_org(self, orgs: Sequence[str]) -> DataFrame:
        """Return one row per activity and org in ``orgs`` (``scope_org``), with defaults where history is missing."""
        return self.rows_of(self.tables.read("entact"), self.lookups(orgs))

    def live_query(self, scope: Scope, now: datetime) -> DataFrame:
        """Run the application's query against the base tables.

        Unlike :func:`filter_view_by_scope`, this keeps activities without history in the org and
        measures age from ``now`` rather than from midnight.
        """
        return (
            self.of_activities(scope.covers(now, from_midnight=False))
            .per_org([scope.org])
            .drop("scope_org")
        )

    def snapshot_query(self, scope: Scope, now: datetime) -> DataFrame:
        """Return the result of :func:`filter_view_by_scope` on a snapshot, without building the full snapshot."""
        return filter_view_by_scope(
            self.of_activities(scope.covers(now, from_midnight=True)).all_orgs(),
            scope,
            now,
        )

    def rows_of(self, activities: DataFrame, lookups: LookupTables) -> DataFrame:
        """Build the view rows for the given ``entact`` rows. The :meth:`lookups` must cover all their entities."""
        df = filter_valid_codes(activities.withColumnsRenamed(ACTIVITY_COLUMN_RENAMES))
        derived_columns = {
            **dict.fromkeys(RETIRED_NUMERIC_COLUMNS, F.lit(0)),
            RETIRED_DATE_COLUMN: timestamp_ntz_literal(SENTINEL_DATE),
        }
        if lookups.statuses is not None:
            assignee_lookup = lookups.statuses
            if lookups.pick_keys is not None:
                # Compute pick dates for the few distinct assignees, then join them to activities with the status.
                picks = rules.picks(
                    history.assignee_segments(df),
                    lookups.pick_keys,
                    rules.load_rule_provider(self.tables),
                )
                by_segment = assignee_lookup.unionByName(
                    picks, allowMissingColumns=True
                ).groupBy(*history.SEGMENT_KEY)
                trail_aggregates = (
                    F.max(name).alias(name) for name in ("status", "max_assnro")
                )
                assignee_lookup = by_segment.agg(
                    *trail_aggregates, rules.choices("pick").alias("picks")
                )
                derived_columns["pickdt"] = rules.pick_date("picks")
            df = history.with_assignment(df, assignee_lookup, lookups.statuses)
            derived_columns["status"] = history.fill_null_status("status")
        cases = lookups.cases.hint("merge") if self.by_entity else lookups.cases
        df = join_activities_to_entities(df, cases).withColumns(derived_columns)
        return df.selectExpr(
            *(["scope_org"] if "scope_org" in lookups.cases.columns else []),
            *self.columns,
        )

    def lookups(self, orgs: Sequence[str] | None = None) -> LookupTables:
        """Build the lookup tables from all sources except activities, for ``orgs`` or by default all orgs."""
        trail = self.tables.read(
            "trantrail", where=None if orgs is None else F.col("org").isin(*orgs)
        )
        statuses = pick_keys = None
        if self._shows(*_ASSIGNEE_COLUMNS):
            statuses = shared(history.segment_statuses(self.tables.read("trantrail")))
        if self._shows(*_QUEUE_COLUMNS):
            # These rules shuffle on their own arguments, so join the many other entity columns afterwards.
            cases = self.tables.read("ent").select("tinsid", *rules.RULE_INPUTS)
            cases = history.attach_latest_trail(cases, trail, orgs).drop(
                *_UNUSED_TRAIL_COLUMNS
            )
            if self._shows("pickdt"):
                cases = shared(cases)
                pick_keys = cases.select("tinsid", "b_org", rules.pick_key())
            cases = rules.add_queue_columns(
                cases,
                rules.load_rule_provider(self.tables),
                date=self._shows("assnque"),
                pick=self._shows("qpickind"),
                without=(*rules.RULE_INPUTS, "b_zipcde"),
            )
            cases = cases.join(self._entities().drop(*_QUEUE_COLUMNS), "tinsid")
        else:
            cases = history.attach_latest_trail(self._entities(), trail, orgs)
        cases = self._display(cases, _CASE_RULES)
        required_columns = {*self.columns, "scope_org", "b_org"}.difference(
            _ACTIVITY_COLUMNS, _ASSIGNEE_COLUMNS
        )
        cases = cases.selectExpr(
            "tinsid", *(name for name in cases.columns if name in required_columns)
        )
        return LookupTables(cases, statuses, pick_keys)

    def _entities(self) -> DataFrame:
        entities = self._display(
            self.tables.read("ent").withColumnRenamed("grade", "casegrade"),
            _ENTITY_RULES,
        )
        if self._shows(*rollups.MEASURES.values()):
            entities = rollups.attach_module_rollup(
                entities, self.tables.read("dialmod"), self.balance_cutoff
            )
        if self._shows(*_MODULE_COLUMNS):
            entities = rollups.attach_module_summary(
                entities, self.tables.read("entmod")
            )
        if self._shows(*_INDICATOR_COLUMNS):
            entities = rules.add_entity_indicators(
                entities, rules.load_rule_provider(self.tables)
            )
        return entities

    def _display(
        self, df: DataFrame, display_rules: Mapping[Callable, Sequence[str]]
    ) -> DataFrame:
        for rule, columns in display_rules.items():
            if self._shows(*columns):
                df = rule(df)
        return df

    def _shows(self, *columns: str) -> bool:
        return not set(columns).isdisjoint(self.columns)


def filter_view_by_scope(view: DataFrame, scope: Scope, now: datetime) -> DataFrame:
    """Filter the all-orgs view to ``scope``. Age is measured from midnight, so results are stable within a day."""
    return view.filter(
        (F.col("b_org") == scope.org) & scope.covers(now, from_midnight=True)
    )
