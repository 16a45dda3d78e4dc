"""Date expressions. All timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the source database stores for a missing date.
SENTINEL_DATE = datetime(1900, 1, 1)

_EPOCH = datetime(1970, 1, 1)
_MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def truncate_to_midnight(timestamp: datetime) -> datetime:
    """Truncate a Python datetime to midnight."""
    return datetime.combine(timestamp.date(), time())


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def fill_null_date(timestamp: Column | str) -> Column:
    """Replace null timestamps with :data:`SENTINEL_DATE`."""
    return F.coalesce(timestamp, timestamp_ntz_literal(SENTINEL_DATE))


def start_of_day(timestamp: Column) -> Column:
    """Truncate a timestamp column to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (seconds_between(timestamp_ntz_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "long"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`to_micros`."""
    return timestamp_ntz_literal(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def parse_month_day_year(text: Column) -> Column:
    """Parse an ``M/D/YYYY`` string as a midnight timestamp. Returns null for invalid dates, including year 0."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    parsed_date = F.concat_ws(
        "-", F.substring_index(text, "/", -1), month_and_day
    ).try_cast("date")
    return F.when(
        text.rlike(_MONTH_DAY_YEAR_PATTERN), parsed_date.cast("timestamp_ntz")
    )
