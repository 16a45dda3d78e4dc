"""DuckDB reference SQL for the reports in :mod:`caseflow.queries.replica`."""

from pyspark.sql.types import NumericType, StringType

from caseflow.queries.common_sql import cleaned_table
from caseflow.sources.schemas import BUSINESS_KEY, ENT_REPLICA

_KEY_COLUMNS = ", ".join(BUSINESS_KEY)
_NON_KEY_COLUMNS = sorted(set(ENT_REPLICA.names).difference(BUSINESS_KEY))
_REPLICA_JOIN = f"{cleaned_table('ent')} e JOIN {cleaned_table('ent_replica')} r USING ({_KEY_COLUMNS})"
_KEY_JOIN_CONDITION = " AND ".join(
    f"e.{name} IS NOT DISTINCT FROM r.{name}" for name in BUSINESS_KEY
)


def _is_default(table_alias: str, name: str) -> str:
    data_type = ENT_REPLICA[name].dataType
    if isinstance(data_type, StringType):
        default_values = "' ', '0', 'N', 'X'" if name == "predcd" else "' ', '0', 'N'"
    elif isinstance(data_type, NumericType):
        default_values = "0, -1" if name == "pred_updt_cyc" else "0"
    else:
        return "FALSE"
    return f"coalesce({table_alias}.{name} IN ({default_values}), FALSE)"


def _null_if_default(table_alias: str, name: str) -> str:
    return f"if({_is_default(table_alias, name)}, NULL, {table_alias}.{name})"


def _drift_metrics(name: str) -> str:
    null_mismatch = f"(e.{name} IS NULL) <> (r.{name} IS NULL)"
    has_default = f"({_is_default('e', name)} OR {_is_default('r', name)})"
    return f"""{{
        'column_name': '{name}', 'pairs': count(*),
        'equal_pairs': count(*) FILTER (e.{name} IS NOT DISTINCT FROM r.{name}),
        'null_vs_default': count(*) FILTER ({null_mismatch} AND {has_default}),
        'null_vs_value': count(*) FILTER ({null_mismatch} AND NOT {has_default}),
        'value_vs_value': count(*) FILTER (e.{name} <> r.{name})}}"""


def _with_sentinels(table: str) -> str:
    return f"""SELECT * REPLACE (coalesce(predcd, 'X') AS predcd, coalesce(pred_updt_cyc, -1) AS pred_updt_cyc)
        FROM (SELECT {", ".join(ENT_REPLICA.names)} FROM {cleaned_table(table)})"""


SCAN_TABLE_SQL = f"SELECT * FROM {cleaned_table('ent_replica')}"

COUNT_PARITY_SQL = """
SELECT *, current_rows = replica_rows AS counts_match
FROM (SELECT (SELECT count(*) FROM ent) AS current_rows, (SELECT count(*) FROM ent_replica) AS replica_rows)
"""

REPLICA_KEY_DIFF_SQL = f"""
SELECT {", ".join(f"coalesce(e.{name}, r.{name}) AS {name}" for name in BUSINESS_KEY)},
       coalesce(e.n, 0) AS current_rows, coalesce(r.n, 0) AS replica_rows,
       CASE WHEN r.n IS NULL THEN 'only_current' WHEN e.n IS NULL THEN 'only_replica'
            ELSE 'count_differs' END AS finding
FROM (SELECT {_KEY_COLUMNS}, count(*) AS n FROM ent GROUP BY ALL) e
FULL JOIN (SELECT {_KEY_COLUMNS}, count(*) AS n FROM ent_replica GROUP BY ALL) r ON {_KEY_JOIN_CONDITION}
WHERE e.n IS DISTINCT FROM r.n
"""

TABLE_MINUS_SQL = f"{_with_sentinels('ent')} EXCEPT {_with_sentinels('ent_replica')}"

REPLICA_VALUE_DIFF_SQL = f"""
WITH compared AS (
    SELECT e.tinsid, {_KEY_COLUMNS}, r.extrdt AS replica_extrdt,
           flatten([{", ".join(f"if(e.{name} IS DISTINCT FROM r.{name}, ['{name}'], [])" for name in _NON_KEY_COLUMNS)}])
               AS changed
    FROM {_REPLICA_JOIN})
SELECT * EXCLUDE (changed), len(changed)::INTEGER AS changed_count,
       array_to_string(changed, ',') AS changed_columns
FROM compared WHERE len(changed) > 0
"""

REPLICA_COLUMN_DRIFT_SQL = f"""
SELECT unnest(drifts, recursive := TRUE) FROM (SELECT [{", ".join(map(_drift_metrics, _NON_KEY_COLUMNS))}] AS drifts FROM {_REPLICA_JOIN})
"""

REPLICA_REAL_DIFFERENCES_SQL = f"""
SELECT tinsid, {_KEY_COLUMNS}, if(EXISTS (FROM ent_replica r WHERE {_KEY_JOIN_CONDITION}), 'changed', 'missing') AS reason
FROM {cleaned_table("ent")} e
ANTI JOIN {cleaned_table("ent_replica")} r ON {_KEY_JOIN_CONDITION}
 AND {" AND ".join(f"{_null_if_default('e', name)} IS NOT DISTINCT FROM {_null_if_default('r', name)}" for name in _NON_KEY_COLUMNS)}
"""
