"""Reference DuckDB SQL for the reports in :mod:`caseflow.queries.modules`."""

from caseflow.queries.common_sql import SENTINEL_DATE, cleaned_table
from caseflow.queries.history_sql import TRAIL_BEST_MATCH_SQL

_BALANCES = """(
    SELECT modsid, round(baldue) AS balance, coalesce(rectype = 5, FALSE) AS due,
           coalesce(due AND dtper >= '2024-04-01', FALSE) AS recent, coalesce(rectype = 0, FALSE) AS missing
    FROM dialmod WHERE mft = 1)"""

_MEASURES = """
    sum(due::INTEGER)::BIGINT AS cnt_rt5, sum(if(due, balance, 0)) AS bal_rt5,
    sum(recent::INTEGER)::BIGINT AS cnt_rt5_gt0, sum(if(recent, balance, 0)) AS bal_rt5_gt0,
    sum(missing::INTEGER)::BIGINT AS cnt_rt0"""

MODULE_ROLLUP_SQL = (
    f"SELECT modsid, {_MEASURES} FROM {_BALANCES} WHERE modsid IS NOT NULL GROUP BY ALL"
)

MODULE_ROLLUP_STREAM_SQL = MODULE_ROLLUP_SQL

MODULE_TOTALS_SQL = f"SELECT modsid IS NOT NULL AS has_entity, {_MEASURES} FROM {_BALANCES} GROUP BY ALL"

MODULE_SELCODE_AND_DUE_SQL = """
SELECT emodsid, min(selcode) AS min_selcode,
       max(duedt) FILTER (status = 'O' AND mft IN (1, 9, 11, 12, 13, 14, 16, 64)) AS max_due
FROM entmod WHERE emodsid IS NOT NULL GROUP BY ALL
"""

_MATCHED_DATES = ", ".join(
    f"if(t.row_id IS NULL, NULL, coalesce(t.{name}, {SENTINEL_DATE})) AS {name}"
    for name in ("assnro", "assnfld", "closedt")
)

MODULE_SNAPSHOT_REFRESH_SQL = f"""
SELECT e.tinsid, e.tin, e.tinfs, e.tintt, m.status AS m_status, m.roid AS m_roid, m.mft, m.period, m.duedt, m.selcode,
       m.assndt, t.row_id AS trail_row_id, t.org AS b_org, b.trail_roid, b.trail_status, {_MATCHED_DATES}
FROM {cleaned_table("entmod")} m
JOIN ent e ON e.tinsid = m.emodsid
JOIN ({TRAIL_BEST_MATCH_SQL}) b
  ON b.emodsid = m.emodsid AND b.roid IS NOT DISTINCT FROM m.roid AND b.assndt IS NOT DISTINCT FROM m.assndt
LEFT JOIN trantrail t ON t.row_id = b.row_id
"""
