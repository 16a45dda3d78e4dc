"""Tests for validating and loading extract lines. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import datetime

from caseflow.operators.extracts import find_invalid_dates, parse_dump_lines
from caseflow.plans.extract_loads import LatestHistory, TypedExtract
from tests.support import collect_column, frame, rows_of


def make_extract(spark, *lines: str, first_id: int = 1):
    rows = (
        {"line_id": line_id, "file_name": "a.csv", "line": line}
        for line_id, line in enumerate(lines, first_id)
    )
    return frame(spark, "trail_extract", *rows)


def test_first_matching_validation_rule_determines_verdict(spark):
    expected_verdicts = {
        " TINSID ,x": "header",
        "": "field_count",
        "x,,,,,,,,": "field_count",
        ",1,O,,,,,CF": "bad_number",
        "1,1e3,O,bad,,,,CF": "bad_number",
        "1,,O,,,,02/30/2024,CF": "bad_date",
        " 1 ,, , 2/29/2024 ,,,,": "ok",
    }
    parsed_df = parse_dump_lines(make_extract(spark, *expected_verdicts))
    assert collect_column(parsed_df, "verdict") == list(expected_verdicts.values())
    assert rows_of(parsed_df.dropna(subset="tinsid"), "tinsid", "status", "assnro") == [
        (1, None, datetime(2024, 2, 29))
    ]


def test_reports_every_invalid_date_in_line(spark):
    extract_df = make_extract(
        spark, "x,1,O,02/29/2024,02/29/2023,,01/01/0000,CF", "1,1,O,too short"
    )
    assert rows_of(
        find_invalid_dates(extract_df), "tinsid_text", "column_name", "bad_value"
    ) == [
        ("x", "assnfld", "02/29/2023"),
        ("x", "extrdt", "01/01/0000"),
    ]


def test_reload_adds_only_new_lines(spark, tmp_path):
    lines = ["1,,,,,,,", "broken", "1,,,,,,,"]
    for line_count in (2, 3):
        extract = TypedExtract(spark, str(tmp_path))
        extract.load(make_extract(spark, *lines[:line_count]))
    assert rows_of(extract.verdicts(), "line_id", "verdict") == [
        (1, "ok"),
        (2, "field_count"),
        (3, "ok"),
    ]
    assert rows_of(extract.quarantine.read()) == [(2, "a.csv", "broken", "field_count")]


def test_upsert_does_not_overwrite_newer_record_with_older(spark, tmp_path):
    history = LatestHistory(spark, str(tmp_path))
    existing_rows = (
        {
            "row_id": 90 + tinsid,
            "tinsid": tinsid,
            "org": "CF",
            "extrdt": datetime(2024, 2, 1),
        }
        for tinsid in (1, 2)
    )
    history.start_from(frame(spark, "trantrail", *existing_rows))
    extract_df = make_extract(
        spark,
        "1,,,,,,01/01/2024,CF",
        "2,,,,,,02/01/2024,CF",
        "3,,,,,,01/01/2024,CF",
        "broken",
    )
    for _ in range(2):
        history.upsert(extract_df)
    assert rows_of(history.latest.read(), "tinsid", "source", "source_id") == [
        (1, "trail", 91),
        (2, "extract", 2),
        (3, "extract", 3),
    ]
    assert collect_column(history.quarantine.read(), "line") == ["broken"]
