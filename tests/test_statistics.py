"""Tests comparing approximate column statistics with exact counts from the same tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from caseflow.operators.statistics import estimate_histograms, profile_columns
from caseflow.queries import quality
from caseflow.sources.schemas import ENTITY_FOREIGN_KEYS, SCHEMAS
from tests.odd_tables import write_tables
from tests.support import rows_of, values


@pytest.fixture(scope="module", params=["large", "odd", "empty"])
def folder(request, test_data, odd_folder, tmp_path_factory) -> str:
    """Return the path of a large, edge-case or empty dataset. The large one has enough rows to make sketches inexact."""
    if request.param != "empty":
        return odd_folder if request.param == "odd" else str(test_data / "sf0.1")
    empty_folder = tmp_path_factory.mktemp("empty")
    write_tables(empty_folder, {})
    return str(empty_folder)


def read_column(folder: str, table: str, column: str) -> tuple[int, pa.ChunkedArray]:
    """Return a column's total row count and its values, excluding nulls and empty strings."""
    array = pq.read_table(f"{folder}/{table}.parquet", columns=[column])[column]
    return len(array), (
        array.filter(pc.not_equal(array, ""))
        if array.type == pa.string()
        else array.drop_null()
    )


def read_sorted_values(folder: str, table: str, column: str) -> list:
    return sorted(read_column(folder, table, column)[1].to_pylist())


def test_distinct_estimates_are_within_five_percent(spark, folder):
    estimates = quality.column_distinct_estimates(spark, folder).collect()
    expected_columns = [
        (table, column)
        for table in ("ent", *ENTITY_FOREIGN_KEYS)
        for column in SCHEMAS[table].names
    ]
    assert sorted(row[:2] for row in estimates) == sorted(expected_columns)
    for row in estimates:
        row_count, non_null_values = read_column(
            folder, row.table_name, row.column_name
        )
        distinct_count = len(non_null_values.unique())
        assert (row.row_count, row.null_count) == (
            row_count,
            row_count - len(non_null_values),
        )
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        assert row.distinct_estimate <= len(non_null_values)


def test_histogram_endpoints_exist_in_data_and_have_rank_error_within_half_percent(
    spark, folder
):
    histograms = quality.column_histogram_estimates(spark, folder).collect()
    for column in quality.FILTER_COLUMNS:
        sorted_values = read_sorted_values(folder, "entact", column)
        buckets = sorted(row for row in histograms if row.column_name == column)
        assert [row.bucket for row in buckets] == (
            list(range(1, 101)) if sorted_values else []
        )
        endpoints = [
            row.endpoint_time if column == "actdt" else row.endpoint_number
            for row in buckets
        ]
        assert endpoints == sorted(endpoints) and endpoints[-1:] == sorted_values[-1:]
        for row, endpoint in zip(buckets, endpoints):
            lower_rank = bisect_left(sorted_values, endpoint)
            upper_rank = bisect_right(sorted_values, endpoint)
            assert row.value_count == len(sorted_values) and lower_rank < upper_rank
            assert (
                lower_rank / len(sorted_values) - 0.005
                <= row.bucket / 100
                <= upper_rank / len(sorted_values) + 0.005
            )
            assert None in (row.endpoint_time, row.endpoint_number)


def test_frequent_values_include_all_above_one_percent_and_none_below_half_percent(
    spark, folder
):
    estimates = quality.frequent_value_estimates(spark, folder).collect()
    assert len({row[:3] for row in estimates}) == len(estimates)
    for table, columns in quality.JOIN_COLUMNS.items():
        for column in columns:
            sorted_values = read_sorted_values(folder, table, column)
            counts = Counter(sorted_values)
            estimates_by_value = {
                row.frequent_value: row
                for row in estimates
                if row[:2] == (table, column)
            }
            assert {
                value
                for value, count in counts.items()
                if count >= 0.01 * len(sorted_values)
            } <= set(estimates_by_value)
            for value, row in estimates_by_value.items():
                assert row.value_count == len(sorted_values) and counts[
                    value
                ] >= 0.005 * len(sorted_values)
                assert abs(row.rows_estimate - counts[value]) <= 0.005 * len(
                    sorted_values
                )


def test_profile_columns_supports_arbitrary_schemas_and_column_names(spark):
    rows = [(1.5, True, 1), (None, True, 2), (-2.0, False, 3)]
    df = values(spark, "`a.b` double, position boolean, ignored int", *rows)
    profile = profile_columns(df, ["a.b", "position"])
    assert rows_of(
        profile, "column_name", "null_count", "distinct_count", "min_number", "max_text"
    ) == [
        ("a.b", 1, 2, -2, None),
        ("position", 0, 2, None, "true"),
    ]


def test_estimate_histograms_skips_all_null_columns_and_rejects_unsupported_types(
    spark,
):
    df = values(spark, "text string, nothing long", ("a", None))
    assert estimate_histograms(df, ["nothing"]).isEmpty()
    with pytest.raises(TypeError, match="text"):
        estimate_histograms(df, ["text"])
