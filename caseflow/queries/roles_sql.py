"""DuckDB reference SQL for the reports in :mod:`caseflow.queries.roles`."""

_USER_ROLE_CTES = """
held AS (
    SELECT * REPLACE (trim(seid, ' ') AS seid) FROM entemp WHERE trim(seid, ' ') NOT IN ('', '88888', '99999')),
mixed AS (
    SELECT seid, count(*) AS total_roles, count(*) FILTER (elevel = -2) AS deactivated_count,
           count(*) FILTER (elevel >= 0) AS active_count
    FROM held GROUP BY seid HAVING deactivated_count > 0 AND active_count > 0)"""

_STAFF_ORGS = "(859062, 859162, 859362, 859462)"

CURRENT_ROLES_SQL = """
SELECT seid, roid, elevel, podcd, title FROM entemp WHERE eactive = 'A' AND primary_roid = 'Y' AND elevel > -2
"""

ROLE_STATES_SQL = """
SELECT seid, roid, elevel, eactive, primary_roid,
       CASE WHEN elevel = -2 AND eactive = 'Y' AND primary_roid = 'N' THEN 'deactivated'
            WHEN elevel >= 0 AND eactive = 'A' AND primary_roid = 'Y' THEN 'active'
            WHEN elevel = -2 AND (eactive = 'A' OR primary_roid = 'Y') THEN 'inconsistent'
            ELSE 'other' END AS role_state
FROM entemp
"""

ROLE_LOOKUP_SQL = """
SELECT seid, roid, elevel, eactive, primary_roid, podcd FROM entemp
WHERE nullif(trim(seid, ' '), '') IN (SELECT trim(seid, ' ') FROM role_changes)
ORDER BY trim(seid, ' '), elevel NULLS LAST, roid
"""

ROLE_CONFLICTS_SQL = f"""
WITH {_USER_ROLE_CTES}
SELECT seid, count(*) AS total_roles,
       count(*) FILTER (eactive = 'A' AND primary_roid = 'Y' AND elevel > -2) AS current_roles,
       count(*) FILTER (eactive = 'A' AND primary_roid = 'Y' AND elevel = -2) AS stale_roles,
       CASE WHEN stale_roles > 0 THEN 'stale_current' WHEN current_roles = 0 THEN 'no_current'
            ELSE 'several_current' END AS problem
FROM held GROUP BY seid HAVING current_roles <> 1 OR stale_roles > 0
"""

MIXED_ROLE_AUDIT_SQL = (
    f"WITH {_USER_ROLE_CTES} SELECT * FROM mixed ORDER BY total_roles DESC, seid"
)

STAFF_MIX_AUDIT_SQL = f"""
WITH {_USER_ROLE_CTES},
staff AS (SELECT seid, count(*) AS staff_count FROM held WHERE starts_with(roid::TEXT, '859062') GROUP BY seid)
SELECT *, total_roles - staff_count AS non_staff_count FROM mixed JOIN staff USING (seid)
WHERE non_staff_count > 0 ORDER BY total_roles DESC, seid
"""

MIXED_ROLE_DETAILS_SQL = f"""
WITH {_USER_ROLE_CTES},
items AS (
    SELECT *, concat(roid, ' (ELEVEL=', elevel, ', EACTIVE=', eactive, ', PRIMARY=', primary_roid, ')') AS item
    FROM held)
SELECT mixed.*, string_agg(item, '; ' ORDER BY elevel NULLS LAST, roid, item) AS role_details
FROM mixed JOIN items USING (seid) GROUP BY ALL ORDER BY total_roles DESC, seid
"""

MIXED_ROLE_DETAILS_BOUNDED_SQL = f"""
WITH {_USER_ROLE_CTES},
items AS (SELECT *, concat(roid, ' (E=', elevel, ',A=', eactive, ',P=', primary_roid, ')') AS item FROM held),
lists AS (SELECT seid, list(item ORDER BY elevel NULLS LAST, roid, item) AS items FROM items GROUP BY seid),
texts AS (
    SELECT seid, array_to_string(items, '; ') AS whole,
           [array_to_string(list_append(items[1:shown], concat('...(', len(items) - shown, ')')), '; ')
            FOR shown IN range(least(len(items), 4000))] AS shortened
    FROM lists)
SELECT mixed.*,
       if(strlen(whole) <= 4000, whole, [text FOR text IN shortened IF strlen(text) <= 4000][-1]) AS role_details
FROM mixed JOIN texts USING (seid)
"""

ROLE_REKEY_VERDICTS_SQL = f"""
WITH tested AS (
    SELECT change_id, seid, old_roid, new_roid,
           CASE WHEN NOT EXISTS (FROM entemp r WHERE r.seid = c.seid AND r.roid = c.old_roid) THEN 'no_role'
                WHEN old_roid // 100 NOT IN {_STAFF_ORGS} OR new_roid // 100 NOT IN {_STAFF_ORGS}
                    THEN 'unknown_org'
                WHEN old_roid // 100 <> new_roid // 100 THEN 'org_change'
                WHEN EXISTS (FROM entemp r WHERE r.seid = c.seid AND r.roid = c.new_roid) THEN 'taken'
           END AS fault
    FROM role_changes c WHERE new_roid IS NOT NULL)
SELECT change_id, seid, old_roid, new_roid,
       coalesce(fault, if(EXISTS (FROM tested o
                                  WHERE o.fault IS NULL AND o.change_id < c.change_id AND o.seid = c.seid
                                    AND (o.old_roid = c.old_roid OR o.new_roid = c.new_roid)),
                          'conflict', 'accepted')) AS verdict
FROM tested c
"""

ROLE_REKEY_SQL = f"""
SELECT r.* REPLACE (coalesce(v.new_roid, r.roid) AS roid), v.old_roid AS moved_from
FROM entemp r
LEFT JOIN ({ROLE_REKEY_VERDICTS_SQL}) v ON v.verdict = 'accepted' AND v.seid = r.seid AND v.old_roid = r.roid
"""

ROLE_LOGIN_UPDATE_SQL = """
SELECT r.* REPLACE (coalesce(c.new_unix_login, r.unix_login) AS unix_login), c.change_id
FROM entemp r LEFT JOIN role_changes c ON c.seid = r.seid AND c.old_roid = r.roid AND c.new_unix_login <> ''
QUALIFY row_number() OVER (PARTITION BY r.seid, r.roid ORDER BY c.change_id DESC) = 1
"""

ROLE_REKEY_STREAM_SQL = f"""
WITH RECURSIVE requests AS (
    SELECT seid, old_roid, new_roid, row_number() OVER (PARTITION BY seid ORDER BY change_id) AS turn
    FROM role_changes WHERE old_roid // 100 = new_roid // 100 AND old_roid // 100 IN {_STAFF_ORGS}),
states AS (
    SELECT seid, 0::BIGINT AS turn, list({{'original_roid': roid, 'code': roid, 'moves': 0::BIGINT}}) AS roles
    FROM entemp GROUP BY seid
    UNION ALL
    SELECT s.seid, q.turn,
           if(list_contains([r.code FOR r IN roles], new_roid), roles,
              [if(r.code = old_roid, {{'original_roid': r.original_roid, 'code': new_roid, 'moves': r.moves + 1}}, r)
               FOR r IN roles])
    FROM states s JOIN requests q ON q.seid = s.seid AND q.turn = s.turn + 1),
ends AS (SELECT seid, unnest(arg_max(roles, turn), recursive := TRUE) FROM states GROUP BY seid)
SELECT r.* REPLACE (ends.code AS roid), original_roid, moves
FROM entemp r JOIN ends ON ends.seid = r.seid AND ends.original_roid = r.roid
"""

MIXED_ROLE_CLASSES_SQL = f"""
WITH {_USER_ROLE_CTES}
SELECT seid, count(*) AS total_roles,
       count(*) FILTER (elevel = -2 AND eactive = 'Y' AND primary_roid = 'N') AS proper_deactivated,
       count(*) FILTER (elevel >= 0 AND eactive = 'A' AND primary_roid = 'Y') AS proper_active,
       count(*) FILTER (elevel = -2 AND (eactive = 'A' OR primary_roid = 'Y')) AS inconsistent_roles,
       CASE WHEN inconsistent_roles > 0 THEN 'messy'
            WHEN proper_deactivated > 0 AND proper_active > 0 THEN 'canonical' ELSE 'other' END AS user_class
FROM held SEMI JOIN mixed USING (seid) GROUP BY seid
"""
