"""DuckDB reference queries for the reports in :mod:`caseflow.queries.activities`."""

from caseflow.plans.activity_view import VIEW_COLUMNS
from caseflow.queries import cases_sql
from caseflow.queries.common_sql import (
    BEFORE_LATEST_EXTRACT,
    CASES,
    ENTITY_ROLLUPS,
    ACTIVITY_KEY_COLUMNS,
    MIDNIGHT,
    SENTINEL_DATE,
    NOW,
    activities,
    assignment_date_expr,
    view_rows_with_status,
    is_class_one,
    cleaned_table,
    has_history_in,
    node,
    rule,
    activity_status_expr,
    is_valid_code,
    view_rows,
)

_ALL_ACTIVITIES = "(SELECT actsid AS tinsid, * FROM entact)"
_ACTIVITIES_WITH_ENTITY = f"(SELECT {ACTIVITY_KEY_COLUMNS}, actdt FROM {_ALL_ACTIVITIES} WHERE tinsid IN (SELECT tinsid FROM ent))"
_INDICATOR = rule("ind_941", "num_value", tinsid="e.tinsid", tinfs="e.tinfs")
_INDICATOR_FIELDS = (
    f"{_INDICATOR} AS ind_941, if({_INDICATOR} = 0, 'No', 'Yes') AS formatted_ind_941"
)
_STORED_COLUMNS = f"{ACTIVITY_KEY_COLUMNS}, actdt, amount, tdacnt, tdicnt, naicscd"

ACTIVITY_VIEW_FULL_SQL = f"""
SELECT {", ".join(VIEW_COLUMNS)}
FROM (
    SELECT a.* RENAME (code AS casecode, typcd AS m_type, dispcode AS dispcd),
           m.* EXCLUDE (tinsid), q.qpickind, t.org AS b_org, e.grade AS casegrade,
           e.ldind, e.risk, e.assncff, e.bodcd, e.totassd, e.caseind, e.prgname1, e.prgname2, e.ccnipselectcd,
           e.dt_oa, e.dt_poa, e.dvictcd, e.hinfind, e.fatcaind, e.fedconind, e.fedempind, e.irsempind, e.l903,
           e.llcind, e.theftind, e.inspcind, e.oicaccyr, e.agi_amt,
           0 AS tot_irp_inc, 0 AS tot_inc_delq_yr, 0 AS prior_yr_ret_agi_amt, 0 AS txper_txpyr_amt,
           0 AS prior_assgmnt_num, {SENTINEL_DATE} AS prior_assgmnt_act_dt,
           s.selcode, {activity_status_expr()} AS status, {assignment_date_expr()} AS assnro,
           {_INDICATOR_FIELDS},
           {cases_sql.DISPLAY_FIELDS},
           {cases_sql.INDICATOR_FIELDS},
           {cases_sql.TRAIL_FIELDS},
           {cases_sql.EFFORT_AND_SEGMENT_FIELDS},
           {cases_sql.LATE_DUE_FIELD},
           {cases_sql.CONDITIONAL_LOOKUP_FIELDS}
    FROM {CASES}
    JOIN {activities()} a ON a.tinsid = e.tinsid
    JOIN {ENTITY_ROLLUPS} m ON m.tinsid = e.tinsid
    JOIN ({cases_sql.QUEUE_PICK_SQL}) q ON q.tinsid = e.tinsid AND q.b_org IS NOT DISTINCT FROM t.org
    LEFT JOIN (SELECT emodsid, min(selcode) AS selcode FROM entmod GROUP BY ALL) s ON s.emodsid = e.tinsid
)
"""

ACTIVITY_SNAPSHOT_REFRESH_SQL = f"""
SELECT {ACTIVITY_KEY_COLUMNS}, actdt, amount, status, assnro, tdacnt, tdicnt, naicscd, b_org FROM {view_rows_with_status()}
"""

ACTIVITY_SNAPSHOT_SLICE_SQL = f"""
SELECT * FROM {view_rows()}
WHERE b_org = 'CF' AND {node("roid", "2")} = 21 AND actdt >= {MIDNIGHT} - INTERVAL 730 DAY
"""

ACTIVITY_LIVE_QUERY_SQL = f"""
SELECT * FROM {view_rows("CF")} WHERE {node("roid", "2")} = 21 AND actdt >= {NOW} - INTERVAL 730 DAY
"""

ACTIVITY_ORG_RELOAD_SQL = f"""
SELECT 'SI' AS scope_org, {_STORED_COLUMNS}, b_org FROM {view_rows("SI", BEFORE_LATEST_EXTRACT)}
UNION ALL
SELECT 'CP', {_STORED_COLUMNS}, b_org FROM {view_rows("CP")}
"""

ACTIVITY_TABLE_MERGE_SQL = f"""
WITH earlier AS (SELECT {_STORED_COLUMNS} FROM {view_rows("CF", BEFORE_LATEST_EXTRACT)}),
fresh AS (SELECT {_STORED_COLUMNS} FROM {view_rows("CF")}),
earlier_keys AS (SELECT ({ACTIVITY_KEY_COLUMNS}) AS key, list_sort(list(earlier)) AS content FROM earlier GROUP BY key),
fresh_keys AS (SELECT ({ACTIVITY_KEY_COLUMNS}) AS key, list_sort(list(fresh)) AS content FROM fresh GROUP BY key)
SELECT unnest(f.content, recursive := TRUE),
       CASE WHEN e.content IS NULL THEN 'inserted'
            WHEN e.content IS NOT DISTINCT FROM f.content THEN 'unchanged'
            ELSE 'updated' END AS action
FROM fresh_keys f LEFT JOIN earlier_keys e ON e.key IS NOT DISTINCT FROM f.key
"""

ACTIVITY_REPORT_EXPORT_SQL = f"""
SELECT unnest(['csv', 'json']) AS format, a.tinsid, a.roid, a.actdt, a.amount,
       e.tp[:35] AS tp, e.street[:35] AS street, coalesce(e.street2, ' ') AS street2
FROM {activities()} a JOIN {cleaned_table("ent")} e ON e.tinsid = a.tinsid
WHERE {has_history_in("'CF'")} AND a.roid BETWEEN 21000000 AND 21999999
  AND a.actdt >= {MIDNIGHT} - INTERVAL 730 DAY
"""

ACTIVITY_VIEW_STREAM_SQL = f"SELECT * FROM {view_rows()}"

ACTIVITY_CODE_VALIDATION_SQL = f"""
SELECT {ACTIVITY_KEY_COLUMNS}, actdt, {is_valid_code("roid")} AS roid_valid, {is_valid_code("aroid")} AS aroid_valid
FROM {_ALL_ACTIVITIES} WHERE roid_valid OR aroid_valid
"""

ACTIVITY_STATUS_SQL = (
    f"SELECT *, {activity_status_expr()} AS status FROM {_ACTIVITIES_WITH_ENTITY} a"
)

ACTIVITY_LATEST_ASSIGNMENT_SQL = (
    f"SELECT *, {assignment_date_expr()} AS assnro FROM {_ACTIVITIES_WITH_ENTITY} a"
)

ACTIVITY_MODULE_ROLLUP_SQL = f"""
SELECT a.*, m.* EXCLUDE (tinsid), {_INDICATOR_FIELDS}
FROM {_ACTIVITIES_WITH_ENTITY} a JOIN ent e ON e.tinsid = a.tinsid JOIN {ENTITY_ROLLUPS} m ON m.tinsid = a.tinsid
"""

ENTITY_ACTIVITY_SQL = f"""
SELECT {ACTIVITY_KEY_COLUMNS}, actdt, amount, tp, state, totassd FROM {_ALL_ACTIVITIES} a JOIN {cleaned_table("ent")} e USING (tinsid)
"""

HIERARCHY_FILTER_SQL = f"SELECT {ACTIVITY_KEY_COLUMNS}, actdt, amount FROM {_ALL_ACTIVITIES} WHERE {node('roid', '2')} = 21"

RECENCY_FILTER_SQL = f"""
SELECT {ACTIVITY_KEY_COLUMNS}, actdt, actdt >= {NOW} - INTERVAL 730 DAY AS in_live_query
FROM {_ALL_ACTIVITIES} WHERE actdt >= {MIDNIGHT} - INTERVAL 730 DAY
"""

STATUS_VERSION_DIFF_SQL = f"""
WITH history AS {cleaned_table("trantrail")},
judged AS (
    SELECT *, {activity_status_expr()} AS rewritten_status, (
        SELECT min(h.row_id) FROM history h WHERE h.tinsid = a.tinsid AND h.roid = a.roid AND h.extrdt = (
            SELECT coalesce(max(w.extrdt), {SENTINEL_DATE}) FROM history w
            WHERE w.tinsid = a.tinsid AND w.roid = a.roid AND {is_class_one("w.segind")} = (a.mft IS DISTINCT FROM 0))
    ) AS original_row_id
    FROM (SELECT {ACTIVITY_KEY_COLUMNS}, count(*) AS activities FROM {activities()} GROUP BY ALL) a)
SELECT {ACTIVITY_KEY_COLUMNS}, coalesce(status, 'P') AS original_status, rewritten_status, original_row_id, activities
FROM judged LEFT JOIN (SELECT row_id, status FROM history) ON row_id = original_row_id
WHERE original_status <> rewritten_status
"""
