"""Reports that cover all hierarchy nodes at once, instead of running one level query per node or user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import (
    CODE_DIGITS,
    GROUP_LEVEL,
    HIERARCHY_LEVELS,
    is_valid_code,
    ancestor_node,
)
from caseflow.operators import roles
from caseflow.operators.fields import risk_rank_key
from caseflow.operators.filters import is_recent, filter_recent
from caseflow.operators.history import latest_trail
from caseflow.operators.joins import join_lookup
from caseflow.operators.ordered import top_n_per_group

_NODE_KEY = ("elevel", "level_value")


def _explode_by_level(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode each row that has an assignee into one row per level, with its ancestor node at that level."""
    code = F.col("roid")
    nodes = (
        F.struct(
            F.lit(level).alias("elevel"),
            ancestor_node(code, level).alias("level_value"),
        )
        for level in levels
    )
    return df.filter(code.isNotNull()).select("*", F.inline(F.array(*nodes)))


def compute_level_totals(
    view: DataFrame, levels: Sequence[int] = HIERARCHY_LEVELS
) -> DataFrame:
    """Aggregate activity count, distinct entities, total amount and latest date per org and node of ``levels``.

    Rows are pre-aggregated by entity and assignee before they are exploded by level.
    """
    assignment_totals = view.groupBy("b_org", "tinsid", "roid").agg(
        F.count("*").alias("activities"),
        F.sum("amount").alias("amount"),
        F.max("actdt").alias("actdt"),
    )
    by_node = _explode_by_level(assignment_totals, levels).groupBy("b_org", *_NODE_KEY)
    return by_node.agg(
        F.sum("activities").alias("activities"),
        F.count_distinct("tinsid").alias("entities"),
        F.zeroifnull(F.sum("amount")).cast("decimal(38,2)").alias("total_amount"),
        F.max("actdt").alias("last_actdt"),
    )


def compare_level_counts(per_org: DataFrame, now: datetime, days: int) -> DataFrame:
    """Compare the row counts of the live query and the snapshot for every org and node.

    ``per_org`` comes from :meth:`ActivityView.per_org`. Its rows with a non-null ``b_org`` make up the snapshot.
    """
    in_legacy = is_recent(now, days, from_midnight=False)
    in_snapshot = F.col("b_org").isNotNull()
    assignees = filter_recent(per_org, now, days, from_midnight=True).filter(
        in_legacy | in_snapshot
    )
    assignees = assignees.groupBy(F.col("scope_org").alias("org"), "roid").agg(
        F.count_if(in_legacy).alias("legacy_rows"),
        F.count_if(in_snapshot).alias("snapshot_rows"),
    )
    by_node = _explode_by_level(assignees, HIERARCHY_LEVELS).groupBy("org", *_NODE_KEY)
    counts = by_node.agg(
        *(F.sum(name).alias(name) for name in ("legacy_rows", "snapshot_rows"))
    )
    return counts.withColumn(
        "counts_match", F.col("legacy_rows") == F.col("snapshot_rows")
    )


def role_scope_totals(
    assignments: DataFrame, view: DataFrame, org: str, now: datetime, days: int
) -> DataFrame:
    """Return the totals of one org's recent activities at each current role's hierarchy node."""
    current_roles = roles.filter_current_roles(assignments).filter(
        F.col("elevel").between(0, CODE_DIGITS)
    )
    node = ancestor_node(F.col("roid"), F.col("elevel")).alias("level_value")
    recent = filter_recent(
        view.filter(F.col("b_org") == org), now, days, from_midnight=True
    )
    measures = ("activities", "entities", "total_amount")
    totals = compute_level_totals(recent, range(CODE_DIGITS + 1)).select(
        *_NODE_KEY, *measures
    )
    role_totals = join_lookup(
        current_roles.select("seid", "roid", "elevel", node), totals, _NODE_KEY
    )
    return role_totals.withColumns({name: F.zeroifnull(name) for name in measures})


def find_open_cases(trail: DataFrame) -> DataFrame:
    """Return the latest trail row per entity and org, if that row is open and has a valid assignee."""
    latest = latest_trail(trail.filter(F.col("tinsid").isNotNull()))
    return latest.filter((F.col("status") == "O") & is_valid_code(F.col("roid")))


def build_risk_worklist(
    entities: DataFrame, trail: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` open cases per org and group, by risk rank and then descending assessed amount."""
    group_code = ancestor_node(F.col("roid"), GROUP_LEVEL).alias("group_code")
    cases = find_open_cases(trail.filter(F.col("org").isNotNull())).select(
        "org", group_code, "tinsid", "roid"
    )
    ranked = cases.join(
        risk_rank_key(entities).select("tinsid", "arank", "totassd"), "tinsid"
    )
    order_by = ["arank", F.desc_nulls_last("totassd"), "tinsid"]
    top_cases = top_n_per_group(ranked, ["org", "group_code"], order_by, size, "place")
    return top_cases.select(
        "org", "group_code", "place", "tinsid", "roid", "arank", "totassd"
    )


def find_cases_without_active_role(
    trail: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return open cases whose assignee code has no active user role, with the code's user count in ``holders``."""
    by_code = roles.filter_user_roles(assignments).groupBy("roid")
    counts = by_code.agg(
        F.count_distinct("seid").alias("holders"),
        F.count_if(roles.is_active()).alias("active"),
    )
    cases = find_open_cases(trail).select("row_id", "tinsid", "org", "roid", "assnro")
    orphaned = join_lookup(cases, counts, ["roid"]).filter(F.zeroifnull("active") == 0)
    reason = F.when(F.col("holders").isNull(), "unstaffed").otherwise("inactive")
    return orphaned.select(
        *cases.columns, F.zeroifnull("holders").alias("holders"), reason.alias("reason")
    )
