"""DuckDB SQL fragments shared by the reference queries of several reports.

The reference queries define each report's expected output. They favor clarity over performance and share
no logic with the Spark code. Each input table must be registered as a view with the same name.
"""

from __future__ import annotations

from pyspark.sql.types import StringType

from caseflow.sources.schemas import SCHEMAS

SENTINEL_DATE = "TIMESTAMP '1900-01-01'"
NOW = "TIMESTAMP '2025-06-30 12:00:00'"
MIDNIGHT = "TIMESTAMP '2025-06-30'"
BEFORE_LATEST_EXTRACT = f"extrdt IS NULL OR extrdt < {MIDNIGHT}"
ACTIVITY_KEY_COLUMNS = "tinsid, roid, aroid, mft, period"


def cleaned_table(table: str, where: str = "TRUE") -> str:
    """Return a subquery that reads a table with empty strings converted to null."""
    string_columns = (
        field.name for field in SCHEMAS[table] if isinstance(field.dataType, StringType)
    )
    replacements = ", ".join(f"nullif({name}, '') AS {name}" for name in string_columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table} WHERE {where})"


def is_valid_code(code: str) -> str:
    """Return a predicate checking that a code has eight digits with its leading pairs in range; false for null."""
    digits = f"CAST({code} AS VARCHAR)"
    return f"""coalesce(length({digits}) = 8 AND {digits}[1:2] BETWEEN '21' AND '35'
        AND {digits}[3:4] BETWEEN '01' AND '16' AND {digits}[5:6] BETWEEN '10' AND '58', FALSE)"""


def is_class_one(segment: str) -> str:
    """Return a predicate checking that a segment belongs to class 1; false for null."""
    return f"coalesce({segment} IN ('A', 'C', 'I'), FALSE)"


def node(code: str, level: str) -> str:
    """Return an expression for a code's ancestor node at the given hierarchy level."""
    return f"({code} // CAST(10 ** (8 - {level}) AS BIGINT))"


def latest_trail(where: str = "TRUE") -> str:
    """Return a subquery for the latest trail row per entity and org."""
    return f"""(SELECT DISTINCT ON (tinsid, org) * FROM {cleaned_table("trantrail", where)}
        ORDER BY tinsid, org, extrdt DESC NULLS FIRST, row_id DESC)"""


def activities(where: str = "TRUE") -> str:
    """Return a subquery for activities that have a matching entity and a valid ``roid`` or ``aroid``."""
    return f"""(SELECT actsid AS tinsid, * FROM {cleaned_table("entact", where)}
        WHERE actsid IN (SELECT tinsid FROM ent) AND ({is_valid_code("roid")} OR {is_valid_code("aroid")}))"""


def has_history_in(org: str) -> str:
    """Return a predicate checking that the entity of activity ``a`` has a trail row in the given org."""
    return f"EXISTS (FROM trantrail h WHERE h.tinsid = a.tinsid AND h.org = {org})"


def activity_status_expr(where: str = "TRUE") -> str:
    """Return an expression for the status of activity ``a``."""
    history = f"{cleaned_table('trantrail', where)} h WHERE h.tinsid = a.tinsid AND h.roid = a.roid"
    return f"""coalesce((
        SELECT first(h.status ORDER BY h.row_id) FROM {history} AND h.extrdt = (
            SELECT coalesce(max(h.extrdt), CASE WHEN count(*) > 0 THEN {SENTINEL_DATE} END)
            FROM {history} AND {is_class_one("h.segind")} = (a.mft IS DISTINCT FROM 0))), 'P')"""


def assignment_date_expr(where: str = "TRUE") -> str:
    """Return an expression for the latest assignment date of activity ``a``."""
    return f"""(SELECT max(h.assnro) FROM {cleaned_table("trantrail", where)} h
        WHERE h.tinsid = a.tinsid AND h.roid IN (a.roid, a.aroid)
          AND {is_class_one("h.segind")} = (a.mft IS DISTINCT FROM 0))"""


def view_rows(org: str | None = None, where: str = "TRUE") -> str:
    """Return a subquery for the view's entity, activity and latest trail columns, for one org or all orgs."""
    return f"""(
        SELECT a.tinsid, a.roid, a.aroid, a.mft, a.period, a.actdt, a.amount, a.code AS casecode,
               e.grade AS casegrade, e.totassd, coalesce(t.tdacnt, 0) AS tdacnt,
               coalesce(t.tdicnt, 0) AS tdicnt, coalesce(t.naicscd, ' ') AS naicscd, t.org AS b_org
        FROM {activities(where)} a
        JOIN ent e ON e.tinsid = a.tinsid
        LEFT JOIN {latest_trail(where)} t ON t.tinsid = a.tinsid {f"AND t.org = '{org}'" if org else ""})"""


def view_rows_with_status(org: str | None = None, where: str = "TRUE") -> str:
    """Return :func:`view_rows` with the status and assignment date columns added."""
    return f"""(SELECT *, {activity_status_expr(where)} AS status, {assignment_date_expr(where)} AS assnro
        FROM {view_rows(org, where)} a)"""


def rule(name: str, value: str, **arguments: str) -> str:
    """Return a scalar subquery that looks up a rule's stored value, using null-safe equality on its arguments."""
    predicate = " AND ".join(
        f"r.{column} IS NOT DISTINCT FROM ({expr})"
        for column, expr in arguments.items()
    )
    return f"(SELECT max(r.{value}) FROM {cleaned_table('rule_lookups')} r WHERE r.fn = '{name}' AND {predicate})"


# Entities (e) left-joined to their latest trail row (t) in each org.
CASES = f"{cleaned_table('ent')} e LEFT JOIN {latest_trail()} t ON t.tinsid = e.tinsid"

# Module rollup per entity, as exposed by the views.
ENTITY_ROLLUPS = """(
    SELECT e.tinsid,
           count(*) FILTER (m.rectype = 5) AS cnt_941,
           coalesce(sum(round(m.baldue)) FILTER (m.rectype = 5), 0) AS bal_941,
           count(*) FILTER (m.rectype = 5 AND m.dtper >= '2024-04-01') AS cnt_941_14,
           coalesce(sum(round(m.baldue)) FILTER (m.rectype = 5 AND m.dtper >= '2024-04-01'), 0) AS bal_941_14,
           count(*) FILTER (m.rectype = 0) AS tdi_cnt_941
    FROM ent e LEFT JOIN dialmod m ON m.modsid = e.tinsid AND m.mft = 1
    GROUP BY e.tinsid)"""
