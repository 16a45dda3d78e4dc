"""Reference DuckDB SQL for the reports in :mod:`caseflow.queries.cases`."""

from caseflow.queries.common_sql import (
    CASES,
    ENTITY_ROLLUPS,
    SENTINEL_DATE,
    is_class_one,
    cleaned_table,
    latest_trail,
    rule,
    is_valid_code,
)

# Select lists over an entity (e), its latest trail row (t) and an activity (a).
DISPLAY_FIELDS = f"""
    if(e.tpctrl IN ('E3', 'E7'), ' ', e.tpctrl) AS tpctrl,
    e.tp[:35] AS tp, e.tp2[:35] AS tp2, e.street[:35] AS street, coalesce(e.street2, ' ') AS street2,
    e.city, e.state,
    CASE WHEN e.zipcde IS NULL THEN 0
         WHEN e.zipcde >= 1e12 THEN NULL
         WHEN e.zipcde >= 1e9 THEN e.zipcde // 10000000
         WHEN e.zipcde >= 1e5 THEN e.zipcde // 10000
         ELSE e.zipcde END AS zipcde,
    coalesce(e.dt_dod, {SENTINEL_DATE}) AS dt_dod"""

RISK_RANK = "lpad(concat(coalesce(e.risk, 399), coalesce(e.arisk, 'e'))[:4], 4, ' ')"

INDICATOR_FIELDS = f"""
    if(e.pdtind SIMILAR TO ' *[0-9]{{1,9}} *', TRY_CAST(e.pdtind AS INTEGER), NULL) AS cauind,
    CASE WHEN e.lfiind IS NULL THEN 0
         WHEN e.lfiind SIMILAR TO ' *[0-9]{{1,9}} *' THEN TRY_CAST(e.lfiind AS INTEGER) END AS lfiind,
    {RISK_RANK} AS arank"""

TRAIL_FIELDS = f"""
    coalesce(t.tdacnt, 0) AS tdacnt, coalesce(t.tdicnt, 0) AS tdicnt,
    coalesce(CAST(t.tdacnt AS BIGINT) + t.tdicnt, 0) AS modcnt,
    coalesce(t.fldhrs, 0) AS fldhrs, coalesce(t.emphrs, 0) AS emphrs, coalesce(t.hrs, 0) AS hrs,
    coalesce(t.proid, 0) AS proid, coalesce(t.naicscd, ' ') AS naicscd,
    coalesce(if(t.status IN ('C', 'X'), t.closedt, NULL), {SENTINEL_DATE}) AS closedt,
    t.assnfld, t.xxdt, t.initdt, t.emptouch, t.lsttouch"""

EFFORT_AND_SEGMENT_FIELDS = f"""
    if(t.org = 'CP', e.ccphrs, greatest(coalesce(e.tothrs, 0), coalesce(t.emphrs, 0))) AS tothrs,
    CASE WHEN t.org = 'CP' THEN e.ccptouch
         WHEN e.tottouch >= t.emptouch THEN e.tottouch
         WHEN e.tottouch < t.emptouch THEN t.emptouch END AS tottouch,
    if({is_class_one("t.segind")}, e.ageind, 'C') AS ageind,
    if({is_class_one("t.segind")}, e.pyrind, 0) AS pyrind,
    if({is_class_one("t.segind")}, e.rptind, 'F') AS rptind"""

LATE_DUE_FIELD = f"""
    if(t.status = 'O' AND {is_class_one("t.segind")}
       AND e.casecode IN ('201', '301', '401', '601') AND e.totassd >= 10000
       AND EXISTS (FROM entmod m
                   WHERE m.emodsid = e.tinsid AND m.duedt > t.assnro + INTERVAL 150 DAY
                     AND m.status = 'O' AND m.mft IN (1, 9, 11, 12, 13, 14, 16, 64)), 1, 0) AS pyrent"""

_ENTITY_RULE_ARGS = {"tin": "e.tin", "tinfs": "e.tinfs", "tintt": "e.tintt"}
_STATUS = "coalesce(t.status, 'P')"
_PROID = "coalesce(t.proid, 0)"

CONDITIONAL_LOOKUP_FIELDS = f"""
    if(t.status = 'O', {rule("statind", "num_value", tinsid="e.tinsid")}, 0) AS statind,
    if({is_class_one("t.segind")},
       {rule("getassnque", "date_value", **_ENTITY_RULE_ARGS, assncff="e.assncff", assnro="t.assnro")},
       t.assnro) AS assnque,
    {rule("assnpickdt", "date_value", **_ENTITY_RULE_ARGS, status=_STATUS, proid=_PROID, roid="a.roid")}
        ::DATE::TIMESTAMP AS pickdt"""

_ASSIGNEE = f"""if(t.zipcde IS NULL OR t.zipcde = 0 OR e.city IN ('APO', 'FPO'),
    {rule("intlqpick", "num_value", **_ENTITY_RULE_ARGS, status=_STATUS)}, {_PROID})"""

ENTITY_DISPLAY_FIELDS_SQL = (
    f"SELECT e.tinsid, {DISPLAY_FIELDS} FROM {cleaned_table('ent')} e"
)

ENTITY_INDICATOR_FIELDS_SQL = (
    f"SELECT e.tinsid, {INDICATOR_FIELDS} FROM {cleaned_table('ent')} e"
)

EFFORT_AND_SEGMENT_FIELDS_SQL = (
    f"SELECT e.tinsid, t.org AS b_org, {EFFORT_AND_SEGMENT_FIELDS} FROM {CASES}"
)

LATE_DUE_FLAG_SQL = f"SELECT e.tinsid, t.org AS b_org, {LATE_DUE_FIELD} FROM {CASES}"

GATED_LOOKUPS_SQL = f"""
SELECT e.tinsid, a.roid, t.org AS b_org, {CONDITIONAL_LOOKUP_FIELDS}
FROM {CASES} JOIN (SELECT DISTINCT actsid, roid FROM entact) a ON a.actsid = e.tinsid
"""

QUEUE_PICK_SQL = f"""
WITH routed AS (SELECT e.tinsid, e.tin, e.tinfs, e.tintt, t.org AS b_org, {_ASSIGNEE} AS assignee FROM {CASES}),
queued AS (SELECT *, {rule("assnqpick", "num_value", **_ENTITY_RULE_ARGS, roid="e.assignee")} AS queue FROM routed e)
SELECT tinsid, b_org, assignee,
       CASE WHEN queue IS NULL THEN '0' WHEN queue BETWEEN 0 AND 7 THEN queue::VARCHAR ELSE '?' END AS qpickind
FROM queued
"""

ENTITY_SNAPSHOT_REFRESH_SQL = f"""
SELECT e.tinsid, t.org AS b_org, t.roid, t.status, e.totassd, m.* EXCLUDE (tinsid)
FROM {CASES} JOIN {ENTITY_ROLLUPS} m ON m.tinsid = e.tinsid
"""

GROUP_RISK_WORKLIST_SQL = f"""
SELECT t.org, t.roid // 100 AS group_code,
       (row_number() OVER (PARTITION BY t.org, t.roid // 100
                           ORDER BY {RISK_RANK}, e.totassd DESC NULLS LAST, e.tinsid))::INTEGER AS place,
       e.tinsid, t.roid, {RISK_RANK} AS arank, e.totassd
FROM {CASES}
WHERE t.org IS NOT NULL AND t.status = 'O' AND {is_valid_code("t.roid")}
QUALIFY place <= 10
"""

OPEN_CASES_WITHOUT_ACTIVE_ROLE_SQL = f"""
WITH held AS (FROM entemp WHERE trim(seid, ' ') NOT IN ('', '88888', '99999'))
SELECT t.row_id, t.tinsid, t.org, t.roid, t.assnro,
       (SELECT count(DISTINCT trim(seid, ' ')) FROM held WHERE held.roid = t.roid) AS holders,
       if(t.roid IN (SELECT roid FROM held), 'inactive', 'unstaffed') AS reason
FROM {latest_trail()} t
WHERE t.tinsid IS NOT NULL AND t.status = 'O' AND {is_valid_code("t.roid")}
  AND t.roid NOT IN (SELECT roid FROM held WHERE elevel >= 0)
"""
