"""Tests for module rollups, using hand-computed results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from caseflow.operators import rollups
from tests.support import EARLIER, LATER, frame, rows_of, values

CUTOFF = EARLIER.date()


def make_balances(spark, *rows: tuple):
    """Build balances of the rolled-up module type from (entity, record type, period end, amount) tuples."""
    columns = ("modsid", "rectype", "dtper")
    return frame(
        spark,
        "dialmod",
        *(
            {"mft": 1, **dict(zip(columns, row)), "baldue": row[3] and Decimal(row[3])}
            for row in rows
        ),
    )


def test_rollup_rounds_before_summing_and_excludes_cutoff_day_from_recent_totals(spark):
    late_on_cutoff_day = EARLIER + timedelta(hours=23)
    balances = make_balances(
        spark,
        (1, 5, late_on_cutoff_day, "0.50"),
        (1, 5, LATER, "1.50"),
        (1, 0, LATER, "9"),
        (2, 5, None, "-2.50"),
    )
    assert rows_of(rollups.module_rollup(balances, CUTOFF)) == [
        (1, 2, 3, 1, 2, 1),
        (2, 1, -3, 0, 0, 0),
    ]
    assert rows_of(rollups.module_totals(balances, CUTOFF, modsid=1)) == [
        (2, 3, 1, 2, 1)
    ]
    selected_ids = values(spark, "modsid long", (2,), (2,), (3,))
    assert rows_of(rollups.module_rollup(balances, CUTOFF, selected_ids)) == [
        (2, 1, -3, 0, 0, 0)
    ]


def test_conditional_sum_is_null_only_when_all_rows_match_with_null_balance(spark):
    balances = make_balances(
        spark, (1, 5, LATER, None), (2, 5, LATER, None), (2, 0, LATER, None)
    )
    assert rows_of(rollups.module_rollup(balances, CUTOFF), "modsid", "bal_rt5") == [
        (1, None),
        (2, 0),
    ]


def test_entity_without_balances_has_null_totals_but_zero_filled_attached_rollup(spark):
    balances = make_balances(spark, (1, 5, LATER, "1"))
    assert rows_of(rollups.module_totals(balances, CUTOFF, modsid=2)) == [(None,) * 5]
    entities = values(spark, "tinsid long", (2,))
    assert rows_of(rollups.attach_module_rollup(entities, balances, CUTOFF)) == [
        (2, 0, 0, 0, 0, 0)
    ]


def test_summarize_modules_accepts_due_date_expression(spark):
    module = {"emodsid": 1, "status": "O", "mft": 9, "period": EARLIER, "selcode": 5}
    modules = frame(
        spark,
        "entmod",
        module,
        {**module, "status": "C", "period": LATER, "selcode": 2},
    )
    due_date = F.col("period") + F.make_dt_interval("mft")
    assert rows_of(rollups.summarize_modules(modules, due_date)) == [
        (1, 2, EARLIER + timedelta(days=9))
    ]
