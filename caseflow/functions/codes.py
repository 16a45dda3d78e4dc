"""Column expressions for assignee codes and segments.

An assignee code consists of four two-digit fields: area, territory, group and person. Its first
``level`` digits identify its ancestor node at that level of the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_DIGITS = 8

# Prefix lengths for the national, area, territory, group and person levels.
HIERARCHY_LEVELS = (0, 2, 4, 6, 8)
GROUP_LEVEL = 6

# Inclusive bounds for each two-digit field of a valid code.
AREA_RANGE = (21, 35)
TERRITORY_RANGE = (1, 16)
GROUP_RANGE = (10, 58)

# Six-digit prefixes of staff codes. Each maps to one org.
STAFF_PREFIXES = (859062, 859162, 859362, 859462)

# Segments in class 1. All other segments, including null, are class 0.
CLASS_ONE_SEGMENTS = ("A", "C", "I")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def codes_per_node(level: int) -> int:
    """Return the number of codes under a single node at ``level``."""
    if level not in range(CODE_DIGITS + 1):
        raise ValueError(f"elevel must be from 0 to {CODE_DIGITS}, not {level!r}")
    return 10 ** (CODE_DIGITS - level)


def ancestor_node(code: Column, level: Column | int) -> Column:
    """Return the ancestor of ``code`` at ``level``, which can be a constant or a column."""
    if isinstance(level, Column):
        widths = F.array(
            *(
                F.lit(codes_per_node(prefix_length))
                for prefix_length in range(CODE_DIGITS + 1)
            )
        )
        return integer_divide(code, F.get(widths, level))
    return integer_divide(code, codes_per_node(level))


def is_under_node(code: Column, level: int, node: int) -> Column:
    """Check ``ancestor_node(code, level) == node`` using a range filter to allow Parquet predicate pushdown."""
    width = codes_per_node(level)
    lower_bound = node * width - (width - 1 if node <= 0 else 0)
    upper_bound = node * width + (width - 1 if node >= 0 else 0)
    return code.between(lower_bound, upper_bound)


def is_valid_code(code: Column) -> Column:
    """Check whether ``code`` has a valid area, territory and group. Returns null for a null code."""
    area_width = codes_per_node(2)
    return (
        code.between(AREA_RANGE[0] * area_width, (AREA_RANGE[1] + 1) * area_width - 1)
        & (ancestor_node(code, 4) % 100).between(*TERRITORY_RANGE)
        & (ancestor_node(code, GROUP_LEVEL) % 100).between(*GROUP_RANGE)
    )


def segment_class(segment: Column) -> Column:
    """Map a trail row's segment to its class (1 or 0)."""
    return F.when(segment.isin(*CLASS_ONE_SEGMENTS), 1).otherwise(0)


def expected_segment_class(module_type: Column) -> Column:
    """Return the trail segment class that matches an activity: 0 if it has no module (type 0), otherwise 1."""
    return F.when(module_type == 0, 0).otherwise(1)
