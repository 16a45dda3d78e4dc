"""Search the loader logs and extract the messages of a given logger."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import truncate_to_midnight, timestamp_ntz_literal
from caseflow.functions.text import (
    contains_ignore_case,
    equals_ignore_case,
    starts_with_ignore_case,
)

# The daily load's logger name, the regex that captures the message after a logger name, and the
# keyword that marks a message as an error.
DAILY_LOGGER = "dailyLogger"
MESSAGE_PATTERN = r"\s*-\s*([^\r\n]+)"
ERROR_KEYWORD = "error"

_SEPARATOR_CHARACTERS = "-" + string.whitespace


@dataclass(frozen=True)
class LogSearch:
    """Log event filter: exact values for origin columns, a pod name prefix and a search term in the raw text."""

    origin: Mapping[str, str] = field(default_factory=dict)
    pod_prefix: str = ""
    term: str = ""

    def matches(self) -> Column:
        """Return a predicate for events that meet all criteria, ignoring ASCII case."""
        conditions = [
            equals_ignore_case(F.col(name), value)
            for name, value in self.origin.items()
        ]
        if self.pod_prefix:
            conditions.append(starts_with_ignore_case(F.col("pod"), self.pod_prefix))
        if self.term:
            conditions.append(contains_ignore_case(F.col("raw"), self.term))
        return reduce(and_, conditions, F.lit(True))


def filter_recent_events(
    logs: DataFrame, search: LogSearch, now: datetime, days_back: int
) -> DataFrame:
    """Return matching events since midnight ``days_back`` days before ``now``, keeping duplicates."""
    cutoff = truncate_to_midnight(now) - timedelta(days=days_back)
    return logs.filter(
        (F.col("ts") >= timestamp_ntz_literal(cutoff)) & search.matches()
    )


def search_logs(
    logs: DataFrame, search: LogSearch, now: datetime, days_back: int
) -> DataFrame:
    """Return the deduplicated events from :func:`filter_recent_events`."""
    return (
        filter_recent_events(logs, search, now, days_back)
        .select("seq", "ts", "pod", "raw")
        .distinct()
    )


def extract_messages(text: Column, logger: str) -> Column:
    """Extract an array of ``logger``'s messages from ``text``. Each is the rest of the line after the logger name."""
    return F.regexp_extract_all(text, F.lit(re.escape(logger) + MESSAGE_PATTERN))


def may_have_split_message(text: Column, logger: str) -> Column:
    """Check whether ``text`` may end between the logger name and its message, which continues in the next event."""
    trimmed = F.btrim(text, F.lit(_SEPARATOR_CHARACTERS))
    return (trimmed == "") | trimmed.endswith(logger.strip(_SEPARATOR_CHARACTERS))


def is_error(message: Column) -> Column:
    """Check whether a message contains the error keyword, ignoring case."""
    return contains_ignore_case(message, ERROR_KEYWORD)


def error_signatures(logs: DataFrame, logger: str = DAILY_LOGGER) -> DataFrame:
    """Group errors by message with numbers masked, returning occurrence count, pod count and time range."""
    errors = (
        logs.filter(is_error(F.col("raw")))
        .select(
            "seq",
            "ts",
            "pod",
            F.posexplode(extract_messages(F.col("raw"), logger)).alias(
                "index", "message"
            ),
        )
        .filter(is_error(F.col("message")))
        .select(
            "seq",
            "index",
            "ts",
            "pod",
            F.trim(F.regexp_replace("message", "[0-9]+", "#")).alias("signature"),
        )
        .distinct()
    )
    return errors.groupBy("signature").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("pod").alias("pods"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
