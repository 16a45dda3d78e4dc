"""Every standard report against the SQL beside it, on ordinary, awkward and empty tables."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from caseflow.operators.ordered import SLICE_ROWS_SETTING
from caseflow.queries.catalog import REPORTS
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, get_reference_sql, run_duckdb_sql, settings

# Reports that estimate or learn, and so have tests of their own in place of SQL.
APPROXIMATE_REPORTS = {
    "activity_catalog_publish",
    "column_distinct_estimates",
    "column_histogram_estimates",
    "frequent_value_estimates",
    "predcd_backfill_model",
}

# Reports that promise an order, and the columns that show it.
SORT_KEYS_BY_REPORT = {
    "activity_age_histogram": ["day_bucket"],
    "cutover_value_diff": ["tinsid", "roid", "aroid", "mft", "period", "src"],
    "mixed_role_audit": ["total_roles", "seid"],
    "mixed_role_details": ["total_roles", "seid"],
    "role_lookup": ["elevel", "roid"],
    "staff_mix_audit": ["total_roles", "seid"],
}

# The awkward tables are treated as large ones would be: nothing is broadcast, and groups are cut into slices.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, tmp_path_factory) -> tuple[str, str, dict[str, Future]]:
    """The selected reports on one set of tables. They run side by side, as planning takes most of their time."""
    if request.param == "empty":
        folder = tmp_path_factory.mktemp("empty")
        write_tables(folder, {})
    else:
        folder = request.getfixturevalue(f"{request.param}_folder")
    tests = (
        item
        for item in request.session.items
        if item.originalname == test_report_matches_its_sql.__name__
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run(name: str):
        return REPORTS[name](spark, str(folder)).toArrow()

    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "odd" else {}
    ), ThreadPoolExecutor(6) as pool:
        return (
            request.param,
            str(folder),
            {name: pool.submit(run, name) for name in names},
        )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in APPROXIMATE_REPORTS]
)
def test_report_matches_its_sql(results, name):
    tables, folder, futures = results
    actual = futures[name].result()
    expected = run_duckdb_sql(folder, get_reference_sql(REPORTS[name]))
    assert_same_rows(actual, expected)
    if name in SORT_KEYS_BY_REPORT:
        assert (
            actual.select(SORT_KEYS_BY_REPORT[name]).to_pylist()
            == expected.select(SORT_KEYS_BY_REPORT[name]).to_pylist()
        )
    if tables == "odd":
        assert (
            actual.num_rows > 0
        ), "the awkward tables should give every report something to find"


def test_the_guide_describes_every_report():
    guide = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert [
        name
        for name, report in REPORTS.items()
        if f"| `{name}` | {report.__doc__} |" not in guide
    ] == []


def test_only_inexact_reports_lack_sql():
    assert {
        name for name, report in REPORTS.items() if get_reference_sql(report) is None
    } == APPROXIMATE_REPORTS
