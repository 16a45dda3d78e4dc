"""Reference DuckDB SQL for the reports in :mod:`caseflow.queries.extracts`."""

from caseflow.queries.common_sql import cleaned_table


def _parse_date(expr: str) -> str:
    return f"""if({expr} SIMILAR TO '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}' AND {expr} NOT LIKE '%/0000',
        try_strptime({expr}, '%m/%d/%Y'), NULL)"""


_SPLIT_CTE = """split AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line, ',')] AS f FROM trail_extract)"""

_VALIDATION_CTES = f"""{_SPLIT_CTE},
judged AS (
    SELECT *, CASE WHEN f[1] = 'TINSID' THEN 'header'
                   WHEN len(f) <> 8 THEN 'field_count'
                   WHEN f[1] IS NULL OR f[1] NOT SIMILAR TO '[0-9]{{1,18}}'
                        OR f[2] NOT SIMILAR TO '[0-9]{{1,18}}' THEN 'bad_number'
                   WHEN len([d FOR d IN f[4:7] IF d IS NOT NULL AND {_parse_date("d")} IS NULL]) > 0 THEN 'bad_date'
                   ELSE 'ok' END AS verdict
    FROM split),
typed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS tinsid, TRY_CAST(f[2] AS BIGINT) AS roid, f[3] AS status,
           {_parse_date("f[4]")} AS assnro, {_parse_date("f[5]")} AS assnfld, {_parse_date("f[6]")} AS closedt,
           {_parse_date("f[7]")} AS extrdt, f[8] AS org
    FROM judged WHERE verdict = 'ok')"""

EXTRACT_INVALID_DATES_SQL = f"""
WITH {_SPLIT_CTE},
dates AS (
    SELECT line_id, unnest(['assnro', 'assnfld', 'closedt', 'extrdt']) AS column_name, file_name,
           f[1] AS tinsid_text, unnest(f[4:7]) AS bad_value
    FROM split WHERE len(f) = 8 AND f[1] IS DISTINCT FROM 'TINSID')
SELECT * FROM dates WHERE bad_value IS NOT NULL AND {_parse_date("bad_value")} IS NULL
"""

EXTRACT_TYPED_LOAD_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT line_id, verdict, typed.* EXCLUDE (line_id) FROM judged LEFT JOIN typed USING (line_id)
WHERE verdict <> 'header'
"""

EXTRACT_TRAIL_UPSERT_SQL = f"""
WITH {_VALIDATION_CTES},
versions AS (
    SELECT tinsid, org, roid, status, assnro, assnfld, closedt, extrdt, 'trail' AS source, row_id AS source_id
    FROM {cleaned_table("trantrail")} WHERE tinsid IS NOT NULL
    UNION ALL
    SELECT tinsid, org, roid, status, assnro, assnfld, closedt, extrdt, 'extract', line_id FROM typed)
SELECT DISTINCT ON (tinsid, org) * FROM versions
ORDER BY tinsid, org, extrdt DESC NULLS FIRST, source, source_id DESC
"""

EXTRACT_INGEST_STREAM_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT file_name, count(*) FILTER (verdict = 'header') AS header_lines, count(*) FILTER (verdict = 'ok') AS loaded,
       count(*) FILTER (verdict = 'field_count') AS bad_field_count,
       count(*) FILTER (verdict = 'bad_number') AS bad_number, count(*) FILTER (verdict = 'bad_date') AS bad_date
FROM judged GROUP BY file_name
"""
