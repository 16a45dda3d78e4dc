"""Filters that select activities by assignee code, hierarchy node and age."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import codes_per_node, is_under_node, is_valid_code
from caseflow.functions.dates import truncate_to_midnight, timestamp_ntz_literal


def filter_valid_codes(
    df: DataFrame, columns: Sequence[str] = ("roid", "aroid")
) -> DataFrame:
    """Keep the rows in which at least one of ``columns`` is a valid assignee code."""
    return df.filter(reduce(or_, (is_valid_code(F.col(column)) for column in columns)))


def filter_by_hierarchy(df: DataFrame, elevel: int, level_value: int) -> DataFrame:
    """Keep the rows whose ``roid`` is under the given node. Level 0 with value 0 selects the whole hierarchy."""
    return df.filter(is_under_node(F.col("roid"), elevel, level_value))


def is_recent(now: datetime, days: int, *, from_midnight: bool) -> Column:
    """Return a predicate that is true if ``actdt`` is at most ``days`` days old or in the future.

    Snapshot queries measure from midnight, so that their results are consistent throughout the day.
    The live query measures from ``now``.
    """
    reference_time = truncate_to_midnight(now) if from_midnight else now
    return F.col("actdt") >= timestamp_ntz_literal(
        reference_time - timedelta(days=days)
    )


def filter_recent(
    df: DataFrame, now: datetime, days: int, *, from_midnight: bool
) -> DataFrame:
    """Keep the rows that satisfy :func:`is_recent`."""
    return df.filter(is_recent(now, days, from_midnight=from_midnight))


@dataclass(frozen=True)
class Scope:
    """The application's query parameters: an org, a hierarchy node and a lookback window in days."""

    org: str
    elevel: int
    level_value: int
    days: int

    def __post_init__(self) -> None:
        codes_per_node(self.elevel)

    def covers(self, now: datetime, *, from_midnight: bool) -> Column:
        """Return a predicate for activities under the node and within the lookback window, regardless of org."""
        under_node = is_under_node(F.col("roid"), self.elevel, self.level_value)
        return under_node & is_recent(now, self.days, from_midnight=from_midnight)
