"""Tests for code validation, filters and display rules against hand-computed expected values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from caseflow.functions.dates import SENTINEL_DATE
from caseflow.operators import fields
from caseflow.operators.filters import (
    Scope,
    filter_by_hierarchy,
    filter_recent,
    filter_valid_codes,
)
from caseflow.operators.history import attach_latest_trail
from tests.support import CODE, EARLIER, collect_column, frame, rows_of


def cases(spark, *pairs: tuple[dict, dict | None]):
    """Build one case per (entity, optional trail row) pair, with ``tinsid`` numbered from 0."""
    entity_rows = [
        {"tinsid": tinsid, **entity} for tinsid, (entity, _) in enumerate(pairs)
    ]
    trail_rows = [
        {"row_id": tinsid, "tinsid": tinsid, **row}
        for tinsid, (_, row) in enumerate(pairs)
        if row
    ]
    return attach_latest_trail(
        frame(spark, "ent", *entity_rows), frame(spark, "trantrail", *trail_rows)
    )


def test_code_is_valid_only_if_first_three_digit_pairs_are_in_range(spark):
    codes = [
        21011000,
        35165899,
        21171000,
        22015900,
        22001000,
        22010999,
        36011000,
        210110000,
        -21011000,
        None,
    ]
    activities_df = frame(
        spark, "entact", *({"roid": code, "aroid": code} for code in codes)
    )
    assert collect_column(filter_valid_codes(activities_df), "roid") == [
        21011000,
        35165899,
    ]


def test_activity_is_valid_if_either_assignee_code_is_valid(spark):
    activities_df = frame(
        spark, "entact", {"roid": 99999999, "aroid": CODE}, {"roid": CODE}, {"aroid": 0}
    )
    assert rows_of(filter_valid_codes(activities_df), "roid", "aroid") == [
        (CODE, None),
        (99999999, CODE),
    ]


@pytest.mark.parametrize(
    ("level", "node", "kept"),
    [
        (4, 2101, [21010000, 21019999]),
        (8, 21020000, [21020000]),
        (0, 0, [-19999, -9999, 21010000, 21019999, 21020000]),
        (4, 0, [-9999]),
        (4, -1, [-19999]),
    ],
)
def test_hierarchy_filter_keeps_codes_that_truncate_to_node(spark, level, node, kept):
    codes = [-19999, -9999, 21010000, 21019999, 21020000, 100000000, None]
    activities_df = frame(spark, "entact", *({"roid": code} for code in codes))
    assert (
        collect_column(filter_by_hierarchy(activities_df, level, node), "roid") == kept
    )


@pytest.mark.parametrize("level", [-1, 9, 2.5])
def test_scope_rejects_invalid_elevel(level):
    with pytest.raises(ValueError, match="elevel"):
        Scope("CF", level, 0, 30)


@pytest.mark.parametrize(("from_midnight", "kept"), [(True, 2), (False, 1)])
def test_from_midnight_changes_recency_cutoff_on_boundary_day(
    spark, from_midnight, kept
):
    dates = [
        datetime(2024, 2, 29, 23),
        datetime(2024, 3, 1),
        datetime(2030, 1, 1),
        None,
    ]
    activities_df = frame(spark, "entact", *({"actdt": date} for date in dates))
    assert (
        filter_recent(
            activities_df, datetime(2024, 3, 11, 9), 10, from_midnight=from_midnight
        ).count()
        == kept
    )


def test_clean_identity_truncates_by_code_point_and_fills_defaults(spark):
    entities_df = frame(
        spark,
        "ent",
        {"tpctrl": "E7", "tp": "😀" * 36},
        {"tpctrl": "e7", "tp": " a ", "street2": "b"},
    )
    assert rows_of(
        fields.clean_identity(entities_df), "tpctrl", "tp", "street2", "dt_dod"
    ) == [
        (" ", "😀" * 35, " ", SENTINEL_DATE),
        ("e7", " a ", "b", SENTINEL_DATE),
    ]


def test_normalize_zip_keeps_first_five_digits(spark):
    expected_zips = {
        501: 501,
        99999: 99999,
        100000: 10,
        123456789: 12345,
        123456789012: 12345,
        10**12: None,
        None: 0,
    }
    entities_df = frame(
        spark, "ent", *({"zipcde": zip_code} for zip_code in expected_zips)
    )
    assert collect_column(fields.normalize_zip(entities_df), "zipcde") == list(
        expected_zips.values()
    )


def test_malformed_indicator_is_null_and_missing_indicator_uses_default(spark):
    entities_df = frame(
        spark,
        "ent",
        *(
            {"pdtind": text, "lfiind": text}
            for text in (" 07 ", None, " ", "-1", "1e3")
        ),
    )
    result_df = fields.indicator_columns(entities_df)
    assert collect_column(result_df, "cauind") == [7, None, None, None, None]
    assert collect_column(result_df, "lfiind") == [7, 0, None, None, None]


def test_risk_rank_is_padded_or_truncated_to_four_characters(spark):
    entities_df = frame(
        spark, "ent", {}, {"risk": 7, "arisk": "a"}, {"risk": 1234, "arisk": "b"}
    )
    assert collect_column(fields.risk_rank_key(entities_df), "arank") == [
        "399e",
        "  7a",
        "1234",
    ]


def test_module_count_is_zero_when_a_component_is_null(spark):
    result_df = fields.trail_defaults(
        cases(spark, ({}, {"tdacnt": 3}), ({}, {"tdacnt": 3, "tdicnt": 4}))
    )
    assert rows_of(result_df, "tdacnt", "tdicnt", "modcnt", "naicscd") == [
        (3, 0, 0, " "),
        (3, 4, 7, " "),
    ]


def test_closure_date_is_populated_only_for_closed_cases(spark):
    trail_rows = (
        {"status": "C", "closedt": EARLIER},
        {"status": "O", "closedt": EARLIER},
        {"status": "X"},
    )
    result_df = fields.closure_dates(cases(spark, *(({}, row) for row in trail_rows)))
    assert rows_of(result_df, "tinsid", "closedt") == [
        (0, EARLIER),
        (1, SENTINEL_DATE),
        (2, SENTINEL_DATE),
    ]


def test_null_hours_count_as_zero_but_null_contacts_propagate(spark):
    entity = {"tothrs": Decimal(4), "tottouch": 4, "ccptouch": 1}
    higher_effort = {"emphrs": Decimal(9), "emptouch": 9}
    trail_rows = (
        {"org": "CF"},
        {"org": "CF", **higher_effort},
        {"org": "CP", **higher_effort},
    )
    result_df = fields.effort_totals(
        cases(spark, *((entity, row) for row in trail_rows))
    )
    assert rows_of(result_df, "tinsid", "tothrs", "tottouch") == [
        (0, 4, None),
        (1, 9, 9),
        (2, None, 1),
    ]


def test_flags_use_defaults_outside_class_one_segments(spark):
    entity = {"ageind": "O", "pyrind": 1}
    result_df = fields.segment_flags(
        cases(
            spark, (entity, {"segind": "I"}), (entity, {"segind": "B"}), (entity, None)
        )
    )
    assert rows_of(result_df, "tinsid", "ageind", "pyrind", "rptind") == [
        (0, "O", 1, None),
        (1, "C", 0, "F"),
        (2, "C", 0, "F"),
    ]
