"""Reference DuckDB SQL for the reports in :mod:`caseflow.queries.logs`."""

from string import ascii_lowercase, ascii_uppercase

_MESSAGE_PATTERN = r"'dailyLogger[[:space:]]*-[[:space:]]*([^\r\n]+)'"
_ON_TIME = "indexed_at <= ts + INTERVAL 1 HOUR"
_WITHIN_THREE_HOURS = "end_ts <= start_ts + INTERVAL 3 HOUR"
_RUN_COLUMNS = "start_seq, pod, start_ts, end_ts"
_LAST_TWO_MESSAGES = "messages[-2] || chr(10) || messages[-1]"


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def is_error(message: str) -> str:
    """Return a predicate checking that a message contains "error", ignoring case."""
    return f"contains({_ascii_lower(message)}, 'error')"


_DAILY_FILTER = f"""{_ascii_lower("index_name")} = 'kube_test' AND {_ascii_lower("cluster_name")} = 'north'
    AND {_ascii_lower("namespace")} = 'cases' AND {_ascii_lower("container_name")} = 'loader'
    AND starts_with({_ascii_lower("pod")}, 'loader-daily') AND contains({_ascii_lower("raw")}, 'dailylogger')"""
_DAILY_TODAY_FILTER = f"{_DAILY_FILTER} AND ts >= '2025-06-30'"
_DAILY_SINCE_YESTERDAY_FILTER = f"{_DAILY_FILTER} AND ts >= '2025-06-29'"


def runs(where: str = "TRUE") -> str:
    """Return CTEs that sessionize the filtered events: ``opened`` holds all runs, ``runs`` only completed ones."""
    return f"""
    events AS (SELECT DISTINCT pod, ts, seq, raw FROM batch_logs WHERE pod IS NOT NULL AND {where}),
    numbered AS (
        SELECT *, contains({_ascii_lower("raw")}, 'finished loading on') AS closes,
               count(*) FILTER (contains({_ascii_lower("raw")}, 'clean file'))
                   OVER (PARTITION BY pod ORDER BY ts, seq) AS run
        FROM events),
    members AS (
        FROM numbered WHERE run > 0
        QUALIFY count(*) FILTER (closes) OVER (PARTITION BY pod, run ORDER BY ts, seq) = closes::INTEGER),
    opened AS (
        SELECT first(seq ORDER BY ts, seq) AS start_seq, pod, min(ts) AS start_ts,
               max(ts) FILTER (closes) AS end_ts, count(*) AS event_count,
               string_agg(raw, chr(10) ORDER BY ts, seq) AS run_text,
               max(ts) AS last_ts, last(raw ORDER BY ts, seq) AS last_raw,
               run < max(run) OVER (PARTITION BY pod) AS has_successor
        FROM members GROUP BY pod, run),
    runs AS (SELECT *, regexp_extract_all(run_text, {_MESSAGE_PATTERN}, 1) AS messages FROM opened WHERE end_ts IS NOT NULL)"""


LOG_SEARCH_SQL = f"SELECT DISTINCT seq, ts, pod, raw FROM batch_logs WHERE {_DAILY_SINCE_YESTERDAY_FILTER}"

LOG_RUNS_SQL = f"WITH {runs()} SELECT {_RUN_COLUMNS}, event_count, run_text FROM runs"

LOG_RUN_MESSAGES_SQL = f"""
WITH {runs()}
SELECT start_seq, generate_subscripts(messages, 1)::INTEGER AS position, pod, unnest(messages) AS message
FROM runs
"""

LOG_RUN_TAILS_SQL = f"WITH {runs(_DAILY_TODAY_FILTER)} SELECT {_RUN_COLUMNS}, {_LAST_TWO_MESSAGES} AS clean_output FROM runs"

LOG_RUN_SUMMARIES_SQL = f"""
WITH {runs(_DAILY_TODAY_FILTER)}
SELECT {_RUN_COLUMNS},
       CASE WHEN {is_error("messages[-2]")} THEN {_LAST_TWO_MESSAGES} WHEN len(messages) > 1 THEN messages[-1] END
           AS clean_output
FROM runs
"""

LOG_FAILED_RUNS_SQL = f"""
WITH {runs(_DAILY_SINCE_YESTERDAY_FILTER)}
SELECT {_RUN_COLUMNS}, {_LAST_TWO_MESSAGES} AS clean_output FROM runs WHERE {is_error("messages[-2]")}
"""

LOG_RUNS_WITH_ERROR_SQL = f"""
WITH {runs(_DAILY_SINCE_YESTERDAY_FILTER)}
SELECT {_RUN_COLUMNS}, {_LAST_TWO_MESSAGES} AS clean_output FROM runs WHERE len([m FOR m IN messages IF {is_error("m")}]) > 0
"""

LOG_UNFINISHED_RUNS_SQL = f"""
WITH {runs()}
SELECT start_seq, pod, start_ts, if(has_successor, 'restarted', 'open') AS reason, event_count, last_ts, last_raw
FROM opened WHERE end_ts IS NULL
"""

LOG_DAILY_RUN_HEALTH_SQL = f"""
WITH {runs()},
timed AS (
    SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS micros,
           if(contains(pod, '-'), array_to_string(string_split(pod, '-')[:-2], '-'), pod) AS stem
    FROM runs)
SELECT {_ascii_lower("stem")} AS job, start_ts::DATE AS run_day, count(*) AS runs,
       count(*) FILTER ({is_error("messages[-2]")}) AS failed_runs,
       count(*) FILTER (len([m FOR m IN messages IF {is_error("m")}]) > 0) AS error_runs,
       sum(micros) / 1e6 / count(*) AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM timed GROUP BY job, run_day
"""

LOG_ERROR_SIGNATURES_SQL = f"""
WITH messages AS (
    SELECT pod, ts, unnest(regexp_extract_all(raw, {_MESSAGE_PATTERN}, 1)) AS message
    FROM (SELECT DISTINCT * FROM batch_logs))
SELECT trim(regexp_replace(message, '[0-9]+', '#', 'g'), ' ') AS signature, count(*) AS occurrences,
       count(DISTINCT pod) AS pods, min(ts) AS first_ts, max(ts) AS last_ts
FROM messages WHERE {is_error("message")} GROUP BY signature
"""

LOG_RUNS_STREAM_SQL = f"""
WITH {runs(_ON_TIME)} SELECT {_RUN_COLUMNS}, event_count, run_text FROM runs WHERE {_WITHIN_THREE_HOURS}
"""

LOG_FAILURE_ALERTS_STREAM_SQL = f"""
WITH {runs(f"{_ON_TIME} AND {_DAILY_FILTER}")}
SELECT start_seq, pod, {_LAST_TWO_MESSAGES} AS clean_output FROM runs WHERE {_WITHIN_THREE_HOURS} AND {is_error("messages[-2]")}
"""

LOG_STALLED_RUNS_STREAM_SQL = f"""
WITH {runs(_ON_TIME)}
SELECT start_seq, pod, start_ts, start_ts + INTERVAL 1 HOUR AS deadline
FROM opened WHERE end_ts IS NULL OR end_ts > deadline
"""
