"""Derive columns from the database's stored rules.

The rule logic is not available here, but the results are, in a lookup table with one row per rule
and argument list. Evaluating a rule for every row is therefore a null-safe join.
If a call matches multiple values, the maximum is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import CLASS_ONE_SEGMENTS
from caseflow.functions.dates import start_of_day
from caseflow.operators.history import fill_null_status
from caseflow.operators.joins import join_lookup
from caseflow.sources.schemas import BUSINESS_KEY
from caseflow.sources.tables import Tables

# Returns the lookup rows for the given rule names.
RuleProvider = Callable[..., DataFrame]

# Entity columns used as rule arguments or to select which rule applies.
RULE_INPUTS = (*BUSINESS_KEY, "assncff", "city")

# Military post offices, which are treated as international, and the highest known queue number.
MILITARY_CITIES = ("APO", "FPO")
LAST_QUEUE = 7


class _RuleCall(NamedTuple):
    """A case's argument struct (null if no lookup is needed) and a lookup table of (arguments, value) rows."""

    arguments: Column
    values: DataFrame


def load_rule_provider(tables: Tables) -> RuleProvider:
    """Return a provider that reads rule results from the ``rule_lookups`` table."""
    return lambda *rule_names: tables.read(
        "rule_lookups", where=F.col("fn").isin(*rule_names)
    )


def add_entity_indicators(
    entities: DataFrame, rule_provider: RuleProvider
) -> DataFrame:
    """Add ``ind_941``, its display label ("No" only for 0) and ``entity_statind`` to entities or cases.

    Both rules are keyed by entity ID, which cannot be a hot key here, so the join preserves the input partitioning.
    """
    is_statind = F.col("fn") == "statind"
    rule_results = (
        rule_provider("ind_941", "statind")
        .groupBy("tinsid")
        .agg(
            F.max(F.when(is_statind, F.col("num_value"))).alias("entity_statind"),
            choices(
                F.when(
                    ~is_statind,
                    _key_value_struct(F.col("num_value"), F.struct("tinfs")),
                )
            ).alias("_by_source"),
        )
    )
    joined = entities.join(rule_results, "tinsid", "left").withColumn(
        "ind_941", _lookup_by_key("_by_source", F.struct("tinfs"))
    )
    label = F.when(F.col("ind_941") == 0, "No").otherwise("Yes")
    return joined.withColumn("formatted_ind_941", label).drop("_by_source")


def status_indicator(cases: DataFrame) -> DataFrame:
    """Add ``statind``: the value from :func:`add_entity_indicators` for open cases, otherwise 0."""
    return cases.withColumn(
        "statind",
        F.when(F.col("b_status") == "O", F.col("entity_statind")).otherwise(0),
    )


def add_queue_columns(
    cases: DataFrame,
    rule_provider: RuleProvider,
    *,
    date: bool = True,
    pick: bool = True,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add each case's queue ``date``, queue ``pick``, or both, using a single join on the cases.

    ``date`` adds ``assnque``, which is looked up only for class 1 segments. ``pick`` adds the case's
    domestic or international ``assignee`` and that assignee's queue as ``qpickind``.

    Columns in ``without`` are available to the rules but are neither shuffled nor returned.
    """
    calls, output_columns = {}, {}
    if pick:
        is_international = (
            (F.zeroifnull("b_zipcde") == 0) | F.col("city").isin(*MILITARY_CITIES)
        ).eqNullSafe(True)
        cases = cases.withColumn("_abroad", is_international)
        domestic_assignee = F.when(~F.col("_abroad"), F.zeroifnull("b_proid"))
        queues = rule_provider("assnqpick").select(
            _arguments_struct(roid=F.col("roid")), F.col("num_value").alias("queue")
        )
        # Pre-join the two rules' lookup tables to avoid a second join on the cases.
        routes = join_lookup(
            rule_provider("intlqpick"),
            queues,
            {"arguments": _arguments_struct(roid=F.col("num_value"))},
        )
        route = F.struct(F.col("num_value").alias("assignee"), "queue")
        calls["_queue"] = _RuleCall(_arguments_struct(roid=domestic_assignee), queues)
        calls["_route"] = _RuleCall(
            F.when(
                F.col("_abroad"), _arguments_struct(status=fill_null_status("b_status"))
            ),
            routes.select(_arguments_struct(status=F.col("status")), route),
        )
        queue = F.zeroifnull(
            F.when(F.col("_route").isNull(), F.col("_queue")).otherwise(
                F.col("_route.queue")
            )
        )
        output_columns["assignee"] = F.coalesce(domestic_assignee, "_route.assignee")
        output_columns["qpickind"] = F.when(
            queue.between(0, LAST_QUEUE), queue.cast("string")
        ).otherwise("?")
    if date:
        in_class_one = F.col("b_segind").isin(*CLASS_ONE_SEGMENTS)
        calls["_queued"] = _RuleCall(
            F.when(
                in_class_one,
                _arguments_struct(assncff=F.col("assncff"), assnro=F.col("b_assnro")),
            ),
            rule_provider("getassnque").select(
                _arguments_struct(assncff=F.col("assncff"), assnro=F.col("assnro")),
                "date_value",
            ),
        )
        output_columns["assnque"] = F.when(in_class_one, F.col("_queued")).otherwise(
            F.col("b_assnro")
        )
    if not calls:
        return cases.drop(*without)
    return (
        _join_rule_results(cases, calls, without)
        .withColumns(output_columns)
        .drop(*calls, "_abroad")
    )


def pick_key() -> Column:
    """Return the case-level part of the pick date join key. The other part is an activity's assignee."""
    return _arguments_struct(
        status=fill_null_status("b_status"), proid=F.zeroifnull("b_proid")
    ).alias("pick_key")


def picks(
    assignees: DataFrame, cases: DataFrame, rule_provider: RuleProvider
) -> DataFrame:
    """Join (``tinsid``, ``roid``) rows to each matching ``pick``, a stored date for one of the entity's cases.

    ``cases`` only needs ``tinsid``, ``b_org`` and :func:`pick_key`.
    """
    lookup_key = _arguments_struct(status=F.col("status"), proid=F.col("proid")).alias(
        "pick_key"
    )
    pick_dates = rule_provider("assnpickdt").select(lookup_key, "roid", "date_value")
    assignee_cases = join_lookup(
        assignees, cases.select("tinsid", "b_org", "pick_key"), ["tinsid"], "inner"
    )
    matched = join_lookup(
        assignee_cases, pick_dates, ["pick_key", "roid"], "inner", nulls_match=True
    )
    return matched.select(
        *assignees.columns,
        _key_value_struct(start_of_day(F.col("date_value")), F.struct("b_org")).alias(
            "pick"
        ),
    )


def pick_date(picks_column: str) -> Column:
    """Return the date an assignee picked the row's case, from their :func:`picks` aggregated by :func:`choices`."""
    return _lookup_by_key(picks_column, F.struct("b_org"))


def choices(column: Column | str) -> Column:
    """Aggregate a small set of distinct values into an array, sorted descending, for a later lookup."""
    return F.sort_array(F.collect_set(column), asc=False)


def _key_value_struct(value: Column, key: Column) -> Column:
    return F.struct(value.alias("value"), key.alias("key"))


def _lookup_by_key(entries_column: str, key: Column) -> Column:
    return F.get(
        f"{entries_column}.value",
        F.array_position(f"{entries_column}.key", key).cast("int") - 1,
    )


def _arguments_struct(**extra_fields: Column) -> Column:
    return F.struct(
        *BUSINESS_KEY, *(value.alias(name) for name, value in extra_fields.items())
    ).alias("arguments")


def _join_rule_results(
    cases: DataFrame, calls: dict[str, _RuleCall], without: Sequence[str]
) -> DataFrame:
    """Add a result column for each rule call using a single join, then repartition the cases by entity.

    Each case is exploded into one narrow row per call, and only the first row carries its other columns.
    These are packed into a struct, which Spark cannot prune, so the columns in ``without`` are dropped here.
    """
    case_keys = [
        name for name in ("tinsid", "scope_org", "b_org") if name in cases.columns
    ]
    join_keys = [f"{name}_of" for name in calls]
    call_index = F.col("_turn")
    exploded = cases.withColumn(
        "_turn", F.explode(F.sequence(F.lit(0), F.lit(len(calls) - 1)))
    ).select(
        *case_keys,
        F.when(
            call_index == 0, F.struct(*cases.drop(*case_keys, *without).columns)
        ).alias("_case"),
        *(
            F.when(call_index == index, call.arguments).alias(join_keys[index])
            for index, call in enumerate(calls.values())
        ),
    )
    rule_results = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            call.values.toDF(key, name)
            for key, (name, call) in zip(join_keys, calls.items())
        ),
    )
    joined = join_lookup(
        exploded.dropna("all", subset=["_case", *join_keys]),
        rule_results,
        join_keys,
        nulls_match=True,
    )
    by_case = joined.repartition("tinsid").groupBy(*case_keys)
    aggregated = by_case.agg(
        F.any_value("_case", True).alias("_case"),
        *(F.max(name).alias(name) for name in calls),
    )
    return aggregated.select(*case_keys, "_case.*", *calls)
