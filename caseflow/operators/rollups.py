"""Aggregate modules and their balances to one row per entity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import CLASS_ONE_SEGMENTS
from caseflow.operators.joins import join_lookup

# The module type to roll up, and the record types for a balance due and a missing return.
ROLLUP_MODULE_TYPE = 1
BALANCE_DUE_RECTYPE = 5
MISSING_RETURN_RECTYPE = 0

# The five rollup measures, mapped to their column names in the views.
MEASURES = {
    "cnt_rt5": "cnt_941",
    "bal_rt5": "bal_941",
    "cnt_rt5_gt0": "cnt_941_14",
    "bal_rt5_gt0": "bal_941_14",
    "cnt_rt0": "tdi_cnt_941",
}
_MEASURE_TYPES = {
    name: "decimal(38,0)" if name.startswith("bal") else "long" for name in MEASURES
}

# Eligibility criteria for the late-due flag: module types, case codes and minimum assessed amount.
DUE_MODULE_TYPES = (1, 9, 11, 12, 13, 14, 16, 64)
LATE_DUE_CASE_CODES = ("201", "301", "401", "601")
LATE_DUE_MIN_ASSESSED = 10_000


def compute_row_measures(
    balances: DataFrame, cutoff: date, mft: int = ROLLUP_MODULE_TYPE
) -> DataFrame:
    """Compute the contribution of each balance row of module type ``mft`` to its entity's five measures.

    The measures are the count and sum of balances due, the same for periods with an end date after
    ``cutoff``, and the count of missing returns. Balances are rounded before summing. Non-qualifying
    rows contribute 0, so a sum is null only if every row qualifies and has a null balance.
    """
    is_due = F.col("rectype") == BALANCE_DUE_RECTYPE
    is_recent_due = is_due & (
        F.col("dtper").cast("date") > F.lit(cutoff.isoformat()).cast("date")
    )
    balance = F.round("baldue")
    measures = {
        "cnt_rt5": F.when(is_due, 1),
        "bal_rt5": F.when(is_due, balance),
        "cnt_rt5_gt0": F.when(is_recent_due, 1),
        "bal_rt5_gt0": F.when(is_recent_due, balance),
        "cnt_rt0": F.when(F.col("rectype") == MISSING_RETURN_RECTYPE, 1),
    }
    module_balances = balances.filter(F.col("mft") == mft)
    return module_balances.select(
        "modsid",
        *(measure.otherwise(0).alias(name) for name, measure in measures.items()),
    )


def _sum_measures() -> list[Column]:
    return [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in _MEASURE_TYPES.items()
    ]


def add_up_rollups(addends: DataFrame) -> DataFrame:
    """Sum the output of :func:`compute_row_measures`, or partial rollups of disjoint rows, by entity."""
    return addends.groupBy("modsid").agg(*_sum_measures())


def module_totals(
    balances: DataFrame, cutoff: date, modsid: int, mft: int = ROLLUP_MODULE_TYPE
) -> DataFrame:
    """Return a single row with one entity's five measures, all null if no rows match."""
    return (
        compute_row_measures(balances, cutoff, mft)
        .filter(F.col("modsid") == modsid)
        .agg(*_sum_measures())
    )


def compute_control_totals(
    balances: DataFrame, cutoff: date, mft: int = ROLLUP_MODULE_TYPE
) -> DataFrame:
    """Compute the five measures over the whole table, grouped by whether the row has an entity ID.

    :func:`module_rollup` must sum to the row where ``has_entity`` is true. The other row covers
    balances that are excluded from every rollup.
    """
    has_entity = F.col("modsid").isNotNull().alias("has_entity")
    return (
        compute_row_measures(balances, cutoff, mft)
        .groupBy(has_entity)
        .agg(*_sum_measures())
    )


def module_rollup(
    balances: DataFrame,
    cutoff: date,
    entities: DataFrame | None = None,
    mft: int = ROLLUP_MODULE_TYPE,
) -> DataFrame:
    """Compute the five measures per entity in a single pass, optionally only for each ``modsid`` in ``entities``."""
    row_measures = compute_row_measures(balances, cutoff, mft).filter(
        F.col("modsid").isNotNull()
    )
    if entities is not None:
        row_measures = join_lookup(
            row_measures, entities.select("modsid").distinct(), ["modsid"], "left_semi"
        )
    return add_up_rollups(row_measures)


def attach_module_rollup(
    entities: DataFrame, balances: DataFrame, cutoff: date
) -> DataFrame:
    """Join the measures to entities or cases using the views' column names, filling nulls with 0."""
    joined = entities.join(
        module_rollup(balances, cutoff), F.col("tinsid") == F.col("modsid"), "left"
    )
    measures = {
        view_column: F.zeroifnull(name) for name, view_column in MEASURES.items()
    }
    return joined.withColumns(measures).drop("modsid", *MEASURES)


def summarize_modules(modules: DataFrame, due_date: Column | None = None) -> DataFrame:
    """Return each entity's ``min_selcode`` over all modules and ``max_due`` over open ones in ``DUE_MODULE_TYPES``.

    Pass a ``due_date`` expression if the table has no ``duedt`` column.
    """
    is_eligible = (F.col("status") == "O") & F.col("mft").isin(*DUE_MODULE_TYPES)
    eligible_due_date = F.when(
        is_eligible, F.col("duedt") if due_date is None else due_date
    )
    return (
        modules.filter(F.col("emodsid").isNotNull())
        .groupBy("emodsid")
        .agg(
            F.min("selcode").alias("min_selcode"),
            F.max(eligible_due_date).alias("max_due"),
        )
    )


def attach_module_summary(entities: DataFrame, modules: DataFrame) -> DataFrame:
    """Add ``selcode`` and ``max_due`` from :func:`summarize_modules` to entities or cases."""
    summary = summarize_modules(modules).withColumnsRenamed(
        {"emodsid": "tinsid", "min_selcode": "selcode"}
    )
    return entities.join(summary, "tinsid", "left")


def late_due_flag(cases: DataFrame, days: int = 150) -> DataFrame:
    """Add ``pyrent``: 1 for a high-value open case with a module due more than ``days`` after its assignment.

    Checking the latest due date is equivalent to checking every module, so ``cases`` only needs ``max_due``.
    """
    is_late = (
        (F.col("b_status") == "O")
        & F.col("b_segind").isin(*CLASS_ONE_SEGMENTS)
        & F.col("casecode").isin(*LATE_DUE_CASE_CODES)
        & (F.col("totassd") >= LATE_DUE_MIN_ASSESSED)
        & (F.col("max_due") - F.col("b_assnro") > F.lit(timedelta(days=days)))
    )
    return cases.withColumn("pyrent", F.when(is_late, 1).otherwise(0))
