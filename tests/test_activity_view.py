"""Tests for the activity view and the snapshot jobs that persist it."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caseflow.operators.filters import Scope
from caseflow.plans import snapshots
from caseflow.plans.activity_view import (
    VIEW_COLUMNS,
    ActivityView,
    filter_view_by_scope,
)
from caseflow.plans.cutover import CUTOVER_COLUMNS, cutover_findings, validate_cutover
from caseflow.sources.catalog import get_catalog_statistics
from caseflow.sources.tables import Tables
from tests.support import (
    CODE,
    EARLIER,
    LATER,
    OTHER_CODE,
    assert_same_rows,
    get_final_plan,
    random_text_column,
    rows_of,
    settings,
    measure_shuffle_bytes,
    make_tables,
    values,
)

FULL_CF_SCOPE = Scope("CF", 0, 0, 365)


def make_single_entity_tables(spark, orgs: list[str], activities: int = 1) -> Tables:
    """Build tables for one entity with ``activities`` identical activity rows and one trail row per item in ``orgs``."""
    return make_tables(
        spark,
        ent=[{"tinsid": 1}],
        entact=[
            {
                "actsid": 1,
                "roid": CODE,
                "aroid": CODE,
                "mft": 1,
                "period": EARLIER,
                "actdt": LATER,
            }
        ]
        * activities,
        trantrail=[
            {"row_id": row_id, "tinsid": 1, "org": org, "tdacnt": row_id}
            for row_id, org in enumerate(orgs, 1)
        ],
    )


def test_view_has_100_unique_columns():
    assert len(set(VIEW_COLUMNS)) == len(VIEW_COLUMNS) == 100


def test_view_rejects_unknown_columns_and_missing_balance_cutoff(spark):
    with pytest.raises(ValueError, match="no columns"):
        ActivityView(make_tables(spark), ["tinsid", "colour"])
    with pytest.raises(ValueError, match="balance_cutoff"):
        ActivityView(make_tables(spark), ["bal_941"])


def test_live_query_keeps_unmatched_rows_that_snapshot_filter_drops(spark):
    view = ActivityView(
        make_single_entity_tables(spark, ["CP", "AD"]),
        ["b_org", "tdacnt", "roid", "actdt"],
    )
    assert rows_of(view.all_orgs(), "b_org", "tdacnt") == [("AD", 2), ("CP", 1)]
    assert filter_view_by_scope(view.all_orgs(), FULL_CF_SCOPE, LATER).isEmpty()
    assert rows_of(view.live_query(FULL_CF_SCOPE, LATER), "b_org", "tdacnt") == [
        (None, 0)
    ]


@pytest.mark.parametrize(
    "columns",
    [["pickdt", "pyrent"], ["assnque", "city", "closedt"], ["assnro", "bal_941"]],
)
def test_column_subset_matches_projection_of_full_view(
    spark, odd_folder, whole_view, columns
):
    projected_view = ActivityView(
        Tables.in_folder(spark, odd_folder), columns, LATER.date()
    )
    assert_same_rows(projected_view.all_orgs(), whole_view.select(columns))


@pytest.fixture(scope="module")
def whole_view(spark, odd_folder):
    return (
        ActivityView(Tables.in_folder(spark, odd_folder), balance_cutoff=LATER.date())
        .all_orgs()
        .toArrow()
    )


def test_pyrent_requires_module_due_more_than_150_days_after_assignment(spark):
    day_offsets = (150, 151)
    tables = make_tables(
        spark,
        ent=[
            {"tinsid": days, "casecode": "201", "totassd": Decimal(10000)}
            for days in day_offsets
        ],
        entact=[{"actsid": days, "roid": CODE, "code": "999"} for days in day_offsets],
        trantrail=[
            {
                "row_id": days,
                "tinsid": days,
                "status": "O",
                "segind": "A",
                "assnro": LATER,
            }
            for days in day_offsets
        ],
        entmod=[
            {"emodsid": days, "status": "O", "mft": 1, "duedt": LATER + timedelta(days)}
            for days in day_offsets
        ],
    )
    assert rows_of(
        ActivityView(tables, ["tinsid", "casecode", "pyrent"]).all_orgs()
    ) == [
        (150, "999", 0),
        (151, "999", 1),
    ]


def test_qpickind_uses_international_assignee_for_overseas_cases(spark):
    addresses = {
        1: ("Town", 12345),
        2: ("APO", 12345),
        3: ("Town", 0),
        4: ("Town", 12345),
    }
    tables = make_tables(
        spark,
        ent=[
            {"tinsid": tinsid, "tin": tinsid // 4, "city": city}
            for tinsid, (city, _) in addresses.items()
        ],
        entact=[{"actsid": tinsid, "roid": CODE} for tinsid in addresses],
        trantrail=[
            {"row_id": tinsid, "tinsid": tinsid, "proid": CODE, "zipcde": zip_code}
            for tinsid, (_, zip_code) in addresses.items()
        ],
        rule_lookups=[
            {"fn": "intlqpick", "tin": 0, "status": "P", "num_value": OTHER_CODE},
            {"fn": "assnqpick", "tin": 0, "roid": CODE, "num_value": 7},
            {"fn": "assnqpick", "tin": 0, "roid": OTHER_CODE, "num_value": 8},
        ],
    )
    assert rows_of(ActivityView(tables, ["tinsid", "qpickind"]).all_orgs()) == [
        (1, "7"),
        (2, "?"),
        (3, "?"),
        (4, "0"),
    ]


def test_refresh_overwrites_all_rows_and_statistics(spark, tmp_path):
    for orgs in (["CF", "CP", "AD"], ["SI", "WI"]):
        view = ActivityView(make_single_entity_tables(spark, orgs), CUTOVER_COLUMNS)
        table = snapshots.refresh_activity_snapshot(view, str(tmp_path))
    assert rows_of(table.read(), "b_org") == [("SI",), ("WI",)]
    statistics = (
        snapshots.get_statistics_table(table)
        .read()
        .filter(F.col("column_name") == "tdacnt")
    )
    assert rows_of(
        statistics, "row_count", "distinct_estimate", "min_number", "max_number"
    ) == [(2, 2, 1, 2)]


def test_sql_reads_latest_published_snapshot_with_partition_pruning_and_statistics(
    spark, tmp_path
):
    for orgs in (["AD", "SI"], ["CF", "cf", None]):
        view = ActivityView(
            make_single_entity_tables(spark, orgs, activities=2), CUTOVER_COLUMNS
        )
        snapshots.publish_activity_snapshot(view, f"{tmp_path}/it's here", "published")
    assert_same_rows(spark.table("published"), view.all_orgs())
    statistics = set(rows_of(get_catalog_statistics(spark, "published")))
    assert {("b_org", 6, 2, 2), ("tdacnt", 6, 0, 3), ("assnro", 6, 6, 0)} < statistics

    query = "SELECT tdacnt FROM published WHERE b_org = 'CF' AND actdt >= TIMESTAMP_NTZ '2024-01-01'"
    with settings(
        spark,
        {"spark.sql.cbo.enabled": "true", "spark.sql.maxMetadataStringLength": "2000"},
    ):
        assert rows_of(spark.sql(query)) == [(1,), (1,)]
        assert "InMemoryFileIndex(1 paths)" in get_final_plan(spark.sql(query))
        assert (
            "rowCount=6" in spark.sql("EXPLAIN COST SELECT * FROM published").first()[0]
        )


def test_publish_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed")
    view = ActivityView(make_single_entity_tables(spark, ["CF"]), CUTOVER_COLUMNS)
    with pytest.raises(ValueError, match="not an external table"):
        snapshots.publish_activity_snapshot(view, str(tmp_path), "managed")
    assert spark.table("managed").count() == 1


def test_org_refresh_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    def load(orgs: list[str], activities: int):
        view = ActivityView(
            make_single_entity_tables(spark, ["CF"], activities),
            ["tinsid", "roid", "actdt", "b_org"],
        )
        return snapshots.refresh_org_partitions(view, str(tmp_path), orgs)

    load(["CF", "CP"], activities=1)
    assert rows_of(load(["CP"], activities=2).read(), "scope_org", "b_org") == [
        ("CF", "CF"),
        *[("CP", None)] * 2,
    ]
    table = load(["CP"], activities=0)
    assert rows_of(table.read(), "scope_org") == [("CF",)]
    assert set(
        rows_of(snapshots.get_statistics_table(table).read(), "scope_org", "row_count")
    ) == {("CF", 1), ("CP", 0)}


def test_org_layout_sorts_by_area_and_month_without_shuffling_case_data_per_activity(
    spark,
):
    months = F.lit([EARLIER.date() + timedelta(31 * month) for month in range(10)])
    input_df = (
        spark.range(0, 100, 1, 2)
        .select(F.col("id").alias("tinsid"), random_text_column("id", 1000).alias("tp"))
        .withColumn(
            "roid", CODE + F.col("tinsid") % 3 * 1_000_000 + F.col("tinsid") % 7
        )
        .withColumn("actdt", F.explode(months))
        .withColumn("scope_org", F.explode(F.lit(["CP", "SI"])))
    )
    clustered_df = snapshots.ORG_LAYOUT.arrange(input_df)
    assert measure_shuffle_bytes(clustered_df) < 3 * 100 * 1000
    assert_same_rows(clustered_df, input_df)
    sort_exprs = (
        "spark_partition_id()",
        "scope_org",
        "roid div 1000000",
        "trunc(actdt, 'month')",
        "roid",
        "tinsid",
    )
    sort_keys = clustered_df.selectExpr(*sort_exprs).collect()
    assert sort_keys == sorted(sort_keys)


def test_merge_inserts_updates_and_deletes_keys_idempotently(spark, tmp_path):
    def merge(*rows: tuple):
        source_df = values(spark, "key int, value string", *rows)
        return snapshots.merge_snapshot(
            source_df, str(tmp_path), ["key"], snapshots.TableLayout(cluster_by=["key"])
        )

    merge((None, "same"), (1, "old"), (2, "twice"), (2, "twice"), (3, "gone"))
    source_rows = [(None, "same"), (1, "new"), (2, "twice"), (4, "added")]
    table = merge(*source_rows)
    expected_actions = ["unchanged", "updated", "updated", "inserted"]
    assert rows_of(table.read()) == [
        (*row, action) for row, action in zip(source_rows, expected_actions)
    ]
    assert (3, "deleted") in rows_of(snapshots.get_changes_table(table).read())
    assert rows_of(merge(*source_rows).read()) == [
        (*row, "unchanged") for row in source_rows
    ]


def test_cutover_validation_passes_on_current_snapshot_and_fails_on_stale_snapshot(
    spark,
):
    tables = make_single_entity_tables(spark, ["CF", "CF"])
    scopes = {1: FULL_CF_SCOPE, 2: Scope("CF", 2, 35, 365)}
    current_df, stale_df = (
        ActivityView(loader, CUTOVER_COLUMNS).all_orgs()
        for loader in (tables, make_single_entity_tables(spark, ["CF"]))
    )
    empty_scope_result = (2, 0, 0, 0, 0, 0, True)
    assert rows_of(validate_cutover(tables, current_df, scopes, LATER)) == [
        (1, 1, 1, 0, 0, 0, True),
        empty_scope_result,
    ]
    assert rows_of(validate_cutover(tables, stale_df, scopes, LATER)) == [
        (1, 1, 1, 0, 0, 1, False),
        empty_scope_result,
    ]
    stale_findings = cutover_findings(tables, stale_df, scopes, LATER)
    assert rows_of(
        stale_findings, "param_id", "finding", "legacy_tdacnt", "snapshot_tdacnt"
    ) == [(1, "values_differ", 2, 1)]
    duplicate_findings = cutover_findings(
        tables, current_df.union(current_df), scopes, LATER
    )
    assert rows_of(duplicate_findings, "finding", "legacy_rows", "snapshot_rows") == [
        ("count_differs", 1, 2)
    ]
