"""Reference DuckDB SQL for the reports in :mod:`caseflow.queries.history`."""

from caseflow.queries.cases_sql import TRAIL_FIELDS
from caseflow.queries.common_sql import (
    SENTINEL_DATE,
    is_class_one,
    cleaned_table,
    latest_trail,
)

_SEGMENT_CLASS_CTES = f"""
classed AS (
    SELECT *, {is_class_one("segind")}::INTEGER AS seg_match
    FROM {cleaned_table("trantrail")} WHERE tinsid IS NOT NULL AND roid IS NOT NULL),
classes AS (
    SELECT tinsid, roid, seg_match, coalesce(max(extrdt), {SENTINEL_DATE}) AS max_extrdt, max(assnro) AS max_assnro
    FROM classed GROUP BY ALL)"""

_ROWS_AT_MAX_EXTRACT = """classes c
    LEFT JOIN classed h ON h.tinsid = c.tinsid AND h.roid = c.roid AND h.extrdt = c.max_extrdt"""

_CANDIDATE_TRAIL = f"""(
    SELECT * REPLACE (coalesce(assnfld, {SENTINEL_DATE}) AS assnfld, coalesce(assnro, {SENTINEL_DATE}) AS assnro,
                      coalesce(closedt, {SENTINEL_DATE}) AS closedt),
           CASE WHEN status = 'O' THEN 1 WHEN status IN ('C', 'T') THEN 2 WHEN status = 'R' THEN 3 ELSE 4 END
               AS status_rank
    FROM {cleaned_table("trantrail")} WHERE org IN ('CF', 'CP', 'AD'))"""

_LIVE_TRAIL = f"(FROM {_CANDIDATE_TRAIL} WHERE status NOT IN ('E', 'X'))"
_ROID_RANK = "if(t.roid = p.roid, 1, 2)"
_PREFERENCE_ORDER = f"{_ROID_RANK}, t.status_rank, t.assnro DESC, t.closedt, t.extrdt NULLS LAST, t.row_id"

LATEST_TRAIL_FIELDS_SQL = f"""
SELECT t.tinsid, t.org, t.row_id, t.roid, t.status, t.extrdt, {TRAIL_FIELDS} FROM {latest_trail()} t
"""

LATEST_TRAIL_STREAM_SQL = f"""
SELECT tinsid, org, row_id, roid, segind, status, extrdt, assnro, closedt
FROM {latest_trail()} WHERE tinsid IS NOT NULL
"""

SEGMENT_MAXIMA_STATUS_SQL = f"""
WITH {_SEGMENT_CLASS_CTES}
SELECT c.*, min(h.row_id) AS status_row_id, first(h.status ORDER BY h.row_id) AS status
FROM {_ROWS_AT_MAX_EXTRACT} GROUP BY ALL
"""

STATUS_TIE_INCIDENCE_SQL = f"""
WITH {_SEGMENT_CLASS_CTES}
SELECT count(*) AS edge_case_rows, count(DISTINCT (tinsid, roid)) AS edge_case_keys
FROM classed h
WHERE extrdt = (SELECT max(o.extrdt) FROM classed o
                WHERE o.tinsid = h.tinsid AND o.roid = h.roid AND o.seg_match = 1 - h.seg_match)
"""

STATUS_REWRITE_IMPACT_SQL = f"""
WITH {_SEGMENT_CLASS_CTES}
SELECT c.tinsid, c.roid, c.seg_match, c.max_extrdt,
       coalesce(first(h.status ORDER BY h.row_id), 'P') AS legacy_status,
       coalesce(first(h.status ORDER BY h.row_id) FILTER (h.seg_match = c.seg_match), 'P') AS simple_status
FROM {_ROWS_AT_MAX_EXTRACT} GROUP BY ALL HAVING legacy_status <> simple_status
"""

TRAIL_STATUS_CANDIDATES_SQL = f"""
SELECT p.roid AS probe_roid, t.row_id, t.tinsid, {_ROID_RANK} AS roid_rank, t.status_rank, t.status, t.roid,
       t.assnfld, t.assnro, t.closedt, t.extrdt
FROM (SELECT DISTINCT emodsid, roid, status FROM entmod) p
JOIN {_CANDIDATE_TRAIL} t ON t.tinsid = p.emodsid AND t.status = p.status
"""

TRAIL_RANKING_SQL = f"""
SELECT p.roid AS probe_roid, t.row_id, t.tinsid,
       row_number() OVER (PARTITION BY p.emodsid, p.roid ORDER BY {_PREFERENCE_ORDER}) AS preference,
       {_ROID_RANK} AS roid_rank, t.status_rank, t.assnro, t.closedt, t.extrdt
FROM (SELECT DISTINCT emodsid, roid FROM entmod) p JOIN {_LIVE_TRAIL} t ON t.tinsid = p.emodsid
"""

TRAIL_BEST_MATCH_SQL = f"""
SELECT p.*, t.row_id, t.roid AS trail_roid, t.status AS trail_status
FROM (SELECT DISTINCT emodsid, roid, assndt FROM entmod) p
LEFT JOIN {_LIVE_TRAIL} t ON t.tinsid = p.emodsid AND p.assndt >= least(t.assnro, t.assnfld)
QUALIFY row_number() OVER (PARTITION BY p.emodsid, p.roid, p.assndt ORDER BY {_PREFERENCE_ORDER}) = 1
"""

COHORT_TRAIL_DUMP_SQL = f"""
SELECT row_id, tinsid, roid, status, assnro, assnfld, closedt, extrdt, org
FROM {cleaned_table("trantrail")} t
SEMI JOIN entmod m ON m.emodsid = t.tinsid AND m.status = '0' AND m.roid // 100 = 261337
WHERE row_id IN (SELECT row_id FROM {_LIVE_TRAIL})
"""
