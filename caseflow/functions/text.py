"""String expressions. Case folding is ASCII-only to avoid false matches on Unicode look-alike characters."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case."""
    return text.rlike(f"(?i){re.escape(substring)}")


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring case."""
    return text.rlike(rf"(?i)\A{re.escape(prefix)}")


def equals_ignore_case(text: Column, value: str) -> Column:
    """Check whether ``text`` equals ``value``, ignoring case. Whitespace is not trimmed."""
    return text.rlike(rf"(?i)\A{re.escape(value)}\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_digits(text: Column, max_digits: int, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it consists of 1 to ``max_digits`` ASCII digits, otherwise return null."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))
