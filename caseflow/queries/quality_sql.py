"""What the exact reports in :mod:`caseflow.queries.quality` return, in DuckDB SQL."""

from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from caseflow.queries.common_sql import cleaned_table
from caseflow.sources.schemas import ENT

_TYPE_CATEGORIES = (
    ("number", NumericType, "DECIMAL(38,2)"),
    ("time", TimestampNTZType, "TIMESTAMP"),
    ("text", StringType, "TEXT"),
)


def _build_profile_query(field: StructField) -> str:
    bounds = (
        f"{extreme}({field.name if isinstance(field.dataType, types) else 'NULL'})::{shown} AS {extreme}_{kind}"
        for kind, types, shown in _TYPE_CATEGORIES
        for extreme in ("min", "max")
    )
    return f"""SELECT '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
        {", ".join(bounds)} FROM entities"""


ACTIVITY_KEY_DUPLICATES_SQL = f"""
SELECT actsid AS tinsid, roid, aroid, mft, period, count(*) AS row_count, count(DISTINCT a) AS distinct_rows,
       min(actdt) AS first_actdt, max(actdt) AS last_actdt
FROM {cleaned_table("entact")} a GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_REFERENCE_AUDIT_SQL = """
SELECT table_name, tinsid, count(*) AS row_count
FROM (SELECT 'entact' AS table_name, actsid AS tinsid FROM entact
      UNION ALL SELECT 'trantrail', tinsid FROM trantrail
      UNION ALL SELECT 'entmod', emodsid FROM entmod
      UNION ALL SELECT 'dialmod', modsid FROM dialmod)
WHERE tinsid IS NULL OR tinsid NOT IN (SELECT tinsid FROM ent)
GROUP BY ALL
"""

COLUMN_PROFILE_SQL = f"WITH entities AS MATERIALIZED {cleaned_table('ent')} {' UNION ALL '.join(map(_build_profile_query, ENT))}"
