"""DuckDB reference SQL for the reports in :mod:`caseflow.queries.sessions`."""

from caseflow.queries.common_sql import cleaned_table
from caseflow.queries.logs_sql import is_error, runs

_DISTINCT_SNAPSHOTS_CTE = (
    f"seen AS (SELECT DISTINCT * FROM {cleaned_table('session_snaps')})"
)

SESSION_STATEMENT_LOOKUP_SQL = f"""
WITH {_DISTINCT_SNAPSHOTS_CTE},
suspects AS (
    SELECT inst_id, snap_time, sql_id FROM seen WHERE sql_id IS NOT NULL GROUP BY inst_id, snap_time, sql_id
    QUALIFY row_number() OVER (PARTITION BY inst_id, snap_time ORDER BY count(*) DESC, sql_id) = 1)
SELECT inst_id, snap_time, sid, serial,
       (row_number() OVER (PARTITION BY inst_id, snap_time ORDER BY logon_time NULLS LAST, sid))::INTEGER
           AS logon_rank,
       seen.* EXCLUDE (inst_id, snap_time, sid, serial, wait_class, blocking_session)
FROM seen JOIN suspects USING (inst_id, snap_time, sql_id)
"""

SESSION_FANOUT_SQL = f"""
WITH {_DISTINCT_SNAPSHOTS_CTE}
SELECT sql_id, username, machine, program, count(DISTINCT (inst_id, sid, serial)) AS sessions,
       count(DISTINCT (inst_id, sid, serial)) FILTER (wait_class = 'Idle') AS idle_sessions,
       sessions - count(DISTINCT (inst_id, sid, serial)) FILTER (client_identifier IS NOT NULL)
           AS untagged_sessions,
       min(logon_time) AS first_logon, max(logon_time) AS last_logon
FROM seen GROUP BY sql_id, username, machine, program
"""

SESSION_BURST_OR_LEAK_SQL = f"""
WITH {_DISTINCT_SNAPSHOTS_CTE},
followed AS (
    SELECT *, count(logon_time) OVER (PARTITION BY inst_id, snap_time, sql_id ORDER BY logon_time
                                      RANGE BETWEEN CURRENT ROW AND INTERVAL 60 SECOND FOLLOWING) AS logons
    FROM seen WHERE sql_id IS NOT NULL)
SELECT inst_id, snap_time, sql_id, count(*) AS sessions, count(DISTINCT machine) AS machines,
       max(logons) AS peak_logons, if(peak_logons > sessions / 2, 'burst', 'gradual') AS pattern
FROM followed GROUP BY inst_id, snap_time, sql_id HAVING sessions >= 28
"""

SESSION_BLOCKING_CHAINS_SQL = f"""
WITH RECURSIVE {_DISTINCT_SNAPSHOTS_CTE},
blocked AS (FROM seen WHERE blocking_session IS NOT NULL),
queued AS (
    SELECT inst_id, snap_time, sid, blocking_session AS root_sid, 1 AS depth
    FROM blocked b
    ANTI JOIN blocked ahead
      ON ahead.inst_id = b.inst_id AND ahead.snap_time = b.snap_time AND ahead.sid = b.blocking_session
    UNION ALL
    SELECT b.inst_id, b.snap_time, b.sid, q.root_sid, q.depth + 1
    FROM queued q JOIN blocked b ON b.inst_id = q.inst_id AND b.snap_time = q.snap_time AND b.blocking_session = q.sid)
SELECT b.inst_id, b.snap_time, b.sid, b.serial, q.root_sid, q.depth, r.sql_id AS root_sql_id,
       q.depth IS NULL AS deadlocked
FROM blocked b
LEFT JOIN queued q USING (inst_id, snap_time, sid)
LEFT JOIN seen r ON r.inst_id = b.inst_id AND r.snap_time = b.snap_time AND r.sid = q.root_sid
"""

SESSION_HEAD_BLOCKERS_SQL = f"""
WITH {_DISTINCT_SNAPSHOTS_CTE},
queues AS (
    SELECT inst_id, snap_time, root_sid AS sid, count(*) AS waiting_sessions, max(depth) AS longest_chain
    FROM ({SESSION_BLOCKING_CHAINS_SQL}) WHERE NOT deadlocked GROUP BY inst_id, snap_time, root_sid)
SELECT queues.*, serial, username, machine, program, sql_id, last_call_et
FROM queues LEFT JOIN seen USING (inst_id, snap_time, sid)
"""

FAILED_RUN_SESSIONS_SQL = f"""
WITH {runs()},
failed AS (SELECT start_seq, pod, start_ts, end_ts FROM runs WHERE {is_error("messages[-2]")})
SELECT failed.*, count(DISTINCT (inst_id, sid, serial)) FILTER (sid IS NOT NULL) AS sessions,
       count(DISTINCT (inst_id, sid, serial)) FILTER (blocking_session IS NOT NULL) AS blocked_sessions,
       max(last_call_et) AS max_last_call_et
FROM failed LEFT JOIN session_snaps ON machine = pod AND snap_time BETWEEN start_ts AND end_ts
GROUP BY ALL
"""

SESSION_FLOOD_STREAM_SQL = f"""
WITH {_DISTINCT_SNAPSHOTS_CTE}
SELECT inst_id, time_bucket(INTERVAL 5 MINUTE, snap_time) AS window_start, sql_id,
       count(DISTINCT (sid, serial)) AS sessions,
       count(DISTINCT (sid, serial)) FILTER (wait_class = 'Idle') AS idle_sessions,
       count(DISTINCT machine) AS machines
FROM seen WHERE sql_id IS NOT NULL GROUP BY inst_id, window_start, sql_id HAVING sessions >= 28
"""

SESSION_STUCK_WAITS_SQL = f"""
WITH {_DISTINCT_SNAPSHOTS_CTE}
SELECT inst_id, sid, serial, coalesce(last_call_et >= 300, FALSE) AS stuck,
       CASE status WHEN 'ACTIVE' THEN 'running' WHEN 'INACTIVE' THEN 'holding' ELSE 'other' END AS session_state,
       snap_time, last_call_et, event, wait_class, blocking_session, sql_id, username, machine, program,
       count(*) FILTER (session_state = 'running') OVER whole AS running_snaps,
       count(*) FILTER (session_state = 'holding') OVER whole AS holding_snaps,
       count(*) FILTER (session_state = 'other') OVER whole AS other_snaps
FROM seen WINDOW whole AS (PARTITION BY inst_id, sid, serial)
QUALIFY row_number() OVER (PARTITION BY inst_id, sid, serial ORDER BY last_call_et DESC NULLS LAST, snap_time DESC) = 1
"""
