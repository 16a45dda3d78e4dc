"""Reference DuckDB SQL for the reports in :mod:`caseflow.queries.cutover`."""

from caseflow.queries.activities_sql import ACTIVITY_VIEW_FULL_SQL
from caseflow.queries.common_sql import (
    BEFORE_LATEST_EXTRACT,
    ACTIVITY_KEY_COLUMNS,
    MIDNIGHT,
    NOW,
    activities,
    view_rows_with_status,
    has_history_in,
    node,
    view_rows,
)

_CHECKED_COLUMNS = "status, assnro, tdacnt, tdicnt, naicscd"
_PAIR_DIFFERS = " OR ".join(
    f"l.{name} IS DISTINCT FROM s.{name}" for name in _CHECKED_COLUMNS.split(", ")
)
_LEGACY_FILTER = (
    f"roid BETWEEN 21000000 AND 21999999 AND actdt >= {NOW} - INTERVAL 730 DAY"
)
_SNAPSHOT_FILTER = f"b_org = 'CF' AND roid BETWEEN 21000000 AND 21999999 AND actdt >= {MIDNIGHT} - INTERVAL 730 DAY"
_LEVELS = "(SELECT unnest([0, 2, 4, 6, 8]) AS elevel)"
_ALL_ORG_ROWS = " UNION ALL ".join(
    f"SELECT '{org}' AS scope_org, * FROM {view_rows_with_status(org)}"
    for org in ("CF", "CP", "AD", "SI")
)

_COMPARISON_CTES = f"""
params(param_id, org, elevel, level_value, days) AS (
    VALUES (1, 'CF', 2, 21, 730), (2, 'CF', 0, 0, 90), (3, 'CP', 2, 22, 365), (4, 'CP', 4, 2613, 730),
           (5, 'AD', 0, 0, 30), (6, 'SI', 6, 261337, 730), (7, 'AD', 2, 19, 0)),
legacy AS (
    FROM params JOIN ({_ALL_ORG_ROWS}) ON scope_org = org
    WHERE {node("roid", "elevel")} = level_value AND actdt >= {NOW} - to_days(days)),
stored AS (
    FROM params JOIN {view_rows_with_status(None, BEFORE_LATEST_EXTRACT)} ON b_org = org
    WHERE {node("roid", "elevel")} = level_value AND actdt >= {MIDNIGHT} - to_days(days))"""

CUTOVER_VALIDATION_REPORT_SQL = f"""
WITH {_COMPARISON_CTES},
only_legacy AS (SELECT param_id, {ACTIVITY_KEY_COLUMNS} FROM legacy EXCEPT SELECT param_id, {ACTIVITY_KEY_COLUMNS} FROM stored),
only_stored AS (SELECT param_id, {ACTIVITY_KEY_COLUMNS} FROM stored EXCEPT SELECT param_id, {ACTIVITY_KEY_COLUMNS} FROM legacy),
differing AS (
    SELECT DISTINCT param_id, {ACTIVITY_KEY_COLUMNS} FROM legacy l JOIN stored s USING (param_id, {ACTIVITY_KEY_COLUMNS}) WHERE {_PAIR_DIFFERS}),
counts AS (
    SELECT param_id,
           (SELECT count(*) FROM legacy WHERE param_id = p.param_id) AS legacy_rows,
           (SELECT count(*) FROM stored WHERE param_id = p.param_id) AS snapshot_rows,
           (SELECT count(*) FROM only_legacy WHERE param_id = p.param_id) AS keys_only_legacy,
           (SELECT count(*) FROM only_stored WHERE param_id = p.param_id) AS keys_only_snapshot,
           (SELECT count(*) FROM differing WHERE param_id = p.param_id) AS keys_differing
    FROM params p)
SELECT *, legacy_rows = snapshot_rows AND keys_only_legacy + keys_only_snapshot + keys_differing = 0 AS passed
FROM counts
"""

_PAIRED_COLUMNS = ", ".join(
    f"l.{name} AS legacy_{name}, s.{name} AS snapshot_{name}"
    for name in _CHECKED_COLUMNS.split(", ")
)
_SELECT_PER_KEY = f"SELECT struct_pack(param_id, {ACTIVITY_KEY_COLUMNS}) AS key, {_CHECKED_COLUMNS}, count(*) AS copies"

CUTOVER_DRILLDOWN_SQL = f"""
WITH {_COMPARISON_CTES},
paired AS (
    SELECT unnest(coalesce(l.key, s.key)), {_PAIR_DIFFERS} AS differs,
           coalesce(l.copies, 0) AS legacy_rows, coalesce(s.copies, 0) AS snapshot_rows, {_PAIRED_COLUMNS}
    FROM ({_SELECT_PER_KEY} FROM legacy GROUP BY ALL) l
    FULL JOIN ({_SELECT_PER_KEY} FROM stored GROUP BY ALL) s ON l.key IS NOT DISTINCT FROM s.key)
SELECT param_id, {ACTIVITY_KEY_COLUMNS},
       CASE WHEN snapshot_rows = 0 THEN 'only_legacy' WHEN legacy_rows = 0 THEN 'only_snapshot'
            WHEN differs AND {ACTIVITY_KEY_COLUMNS.replace(",", " IS NOT NULL AND")} IS NOT NULL THEN 'values_differ'
            WHEN legacy_rows <> snapshot_rows THEN 'count_differs' END AS finding,
       * EXCLUDE (param_id, {ACTIVITY_KEY_COLUMNS}, differs)
FROM paired WHERE finding IS NOT NULL
"""

CUTOVER_KEY_DIFF_SQL = f"""
WITH legacy AS (SELECT {ACTIVITY_KEY_COLUMNS} FROM {activities()} WHERE {_LEGACY_FILTER}),
stored AS (SELECT {ACTIVITY_KEY_COLUMNS} FROM {view_rows()} WHERE {_SNAPSHOT_FILTER})
SELECT *, 'legacy' AS only_in FROM (FROM legacy EXCEPT FROM stored)
UNION ALL
SELECT *, 'snapshot' FROM (FROM stored EXCEPT FROM legacy)
"""

CUTOVER_VALUE_DIFF_SQL = f"""
WITH legacy AS (SELECT 'LEG' AS src, {ACTIVITY_KEY_COLUMNS}, {_CHECKED_COLUMNS} FROM {view_rows_with_status("CF")} WHERE {_LEGACY_FILTER}),
stored AS (
    SELECT 'MV' AS src, {ACTIVITY_KEY_COLUMNS}, {_CHECKED_COLUMNS} FROM {view_rows_with_status(None, BEFORE_LATEST_EXTRACT)} WHERE {_SNAPSHOT_FILTER})
SELECT * FROM (SELECT unnest([l, s], recursive := TRUE) FROM legacy l JOIN stored s USING ({ACTIVITY_KEY_COLUMNS})
               WHERE {_PAIR_DIFFERS})
ORDER BY {ACTIVITY_KEY_COLUMNS}, src
"""

_CONTENT_PER_KEY = f"""
SELECT struct_pack(b_org, {ACTIVITY_KEY_COLUMNS}) AS key, list_sort(list(to_json(v))) AS content
FROM ({ACTIVITY_VIEW_FULL_SQL}) v GROUP BY key"""

SNAPSHOT_STALENESS_SQL = f"""
WITH stored AS (
    WITH entact AS (FROM entact WHERE {BEFORE_LATEST_EXTRACT}),
    trantrail AS (FROM trantrail WHERE {BEFORE_LATEST_EXTRACT})
    {_CONTENT_PER_KEY}),
fresh AS ({_CONTENT_PER_KEY})
SELECT coalesce(s.key, f.key).b_org AS b_org, count(*) FILTER (s.content IS NULL) AS inserted_keys,
       count(*) FILTER (s.content <> f.content) AS updated_keys, count(*) FILTER (f.content IS NULL) AS deleted_keys,
       count(DISTINCT coalesce(s.key, f.key).tinsid) AS entities
FROM stored s FULL JOIN fresh f ON s.key IS NOT DISTINCT FROM f.key
WHERE s.content IS DISTINCT FROM f.content GROUP BY ALL
"""

ACTIVITY_AGE_HISTOGRAM_SQL = f"""
SELECT actdt, (epoch_us({MIDNIGHT}) - epoch_us(actdt)) / 86400e6 AS day_bucket, count(*) AS row_count
FROM {activities()} a WHERE {has_history_in("'CF'")} AND day_bucket <= 730
GROUP BY actdt ORDER BY day_bucket
"""

HIERARCHY_COUNT_PARITY_SQL = f"""
WITH scoped AS (
    SELECT a.roid, a.actdt, o.org, {has_history_in("o.org")} AS has_history
    FROM {activities()} a, (SELECT unnest(['CF', 'CP', 'AD', 'SI']) AS org) o)
SELECT org, elevel, {node("roid", "elevel")} AS level_value,
       count(*) FILTER (actdt >= {NOW} - INTERVAL 365 DAY) AS legacy_rows,
       count(*) FILTER (actdt >= {MIDNIGHT} - INTERVAL 365 DAY AND has_history) AS snapshot_rows,
       legacy_rows = snapshot_rows AS counts_match
FROM scoped, {_LEVELS} WHERE roid IS NOT NULL
GROUP BY org, elevel, level_value HAVING legacy_rows + snapshot_rows > 0
"""

HIERARCHY_LEVEL_TOTALS_SQL = f"""
SELECT b_org, elevel, {node("roid", "elevel")} AS level_value, count(*) AS activities,
       count(DISTINCT tinsid) AS entities, sum(coalesce(amount, 0)) AS total_amount, max(actdt) AS last_actdt
FROM {view_rows()}, {_LEVELS} WHERE roid IS NOT NULL GROUP BY ALL
"""

ROLE_SCOPE_TOTALS_SQL = f"""
WITH recent AS (
    FROM {activities()} a WHERE {has_history_in("'CF'")} AND actdt >= {MIDNIGHT} - INTERVAL 90 DAY),
viewers AS (
    SELECT seid, roid, elevel, {node("roid", "elevel")} AS level_value
    FROM entemp WHERE eactive = 'A' AND primary_roid = 'Y' AND elevel BETWEEN 0 AND 8)
SELECT v.*, count(a.tinsid) AS activities, count(DISTINCT a.tinsid) AS entities,
       sum(coalesce(a.amount, 0)) AS total_amount
FROM viewers v LEFT JOIN recent a ON {node("a.roid", "v.elevel")} = v.level_value
GROUP BY ALL
"""
