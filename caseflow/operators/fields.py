"""Display rules for the activity view. Each adds or replaces a few columns and never adds or drops rows.

Entity columns are unprefixed. Columns from the latest trail row are prefixed with ``b_`` and are all
null for an entity without history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.codes import CLASS_ONE_SEGMENTS, integer_divide
from caseflow.functions.dates import fill_null_date
from caseflow.functions.text import parse_digits

# Name controls that are displayed as blank, and the maximum width of a name or address line.
HIDDEN_NAME_CONTROLS = ("E3", "E7")
LINE_WIDTH = 35

# Trail statuses that have a closing date.
CLOSED_STATUSES = ("C", "X")

# The org whose hours and contact counts are stored in dedicated entity columns.
SELF_COUNTING_ORG = "CP"

# Defaults that replace the entity's flags for cases outside the class 1 segments.
SEGMENT_FLAG_DEFAULTS = {"ageind": "C", "pyrind": 0, "rptind": "F"}

# Defaults for a null risk score or grade, and the width of the rank key built from them.
DEFAULT_RISK = 399
DEFAULT_RISK_GRADE = "e"
RANK_WIDTH = 4

_ZERO_FILL_FIELDS = ("tdacnt", "tdicnt", "fldhrs", "emphrs", "hrs", "proid")
_PASSTHROUGH_FIELDS = ("assnfld", "xxdt", "initdt", "emptouch", "lsttouch")
TRAIL_FIELDS = (*_ZERO_FILL_FIELDS, *_PASSTHROUGH_FIELDS, "modcnt", "naicscd")


def _fill_null_blank(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit(" "))


def clean_identity(entities: DataFrame) -> DataFrame:
    """Truncate the names and street, blank out hidden name controls, and fill null ``street2`` and ``dt_dod``."""
    name_control = F.col("tpctrl")
    return entities.withColumns(
        {
            "tpctrl": F.when(name_control.isin(*HIDDEN_NAME_CONTROLS), " ").otherwise(
                name_control
            ),
            **{
                name: F.substring(name, 1, LINE_WIDTH)
                for name in ("tp", "tp2", "street")
            },
            "street2": _fill_null_blank("street2"),
            "dt_dod": fill_null_date("dt_dod"),
        }
    )


def normalize_zip(entities: DataFrame) -> DataFrame:
    """Truncate a 5-, 9- or 12-digit ZIP code to its first five digits. Null becomes 0 and longer codes become null."""
    zip_code = F.zeroifnull("zipcde")
    prefixes = (
        F.when(zip_code < 10**digits, integer_divide(zip_code, 10 ** (digits - 5)))
        for digits in (5, 9, 12)
    )
    return entities.withColumn("zipcde", F.coalesce(*prefixes))


def indicator_columns(entities: DataFrame) -> DataFrame:
    """Parse ``pdtind`` (as ``cauind``) and ``lfiind`` as integers. Invalid values become null instead of raising."""
    raw_columns = {
        "cauind": F.col("pdtind"),
        "lfiind": F.coalesce("lfiind", F.lit("0")),
    }
    return entities.withColumns(
        {
            name: parse_digits(F.trim(text), 9, "int")
            for name, text in raw_columns.items()
        }
    )


def risk_rank_key(entities: DataFrame) -> DataFrame:
    """Add ``arank``, the fixed-width string sort key for work lists."""
    score = F.coalesce("risk", F.lit(DEFAULT_RISK)).cast("string")
    grade = F.coalesce("arisk", F.lit(DEFAULT_RISK_GRADE))
    return entities.withColumn("arank", F.lpad(F.concat(score, grade), RANK_WIDTH, " "))


def trail_defaults(cases: DataFrame) -> DataFrame:
    """Add the trail row's counts, hours and dates. ``modcnt`` is 0 if ``b_tdacnt`` or ``b_tdicnt`` is null."""
    return cases.withColumns(
        {
            **{name: F.zeroifnull(f"b_{name}") for name in _ZERO_FILL_FIELDS},
            **{name: F.col(f"b_{name}") for name in _PASSTHROUGH_FIELDS},
            "modcnt": F.zeroifnull(F.col("b_tdacnt").cast("long") + F.col("b_tdicnt")),
            "naicscd": _fill_null_blank("b_naicscd"),
        }
    )


def closure_dates(cases: DataFrame) -> DataFrame:
    """Take ``closedt`` from the trail row for closed cases, and use the placeholder date otherwise."""
    closed_date = F.when(F.col("b_status").isin(*CLOSED_STATUSES), F.col("b_closedt"))
    return cases.withColumn("closedt", fill_null_date(closed_date))


def effort_totals(cases: DataFrame) -> DataFrame:
    """Set total hours and contacts to the greater of the entity's and the assignee's values.

    Null hours count as 0, whereas the contact total is null if either count is null.
    """
    hours = F.greatest(F.zeroifnull("tothrs"), F.zeroifnull("b_emphrs"))
    both_not_null = F.col("tottouch").isNotNull() & F.col("b_emptouch").isNotNull()
    contacts = F.when(both_not_null, F.greatest("tottouch", "b_emptouch"))
    uses_ccp_totals = F.col("b_org") == SELF_COUNTING_ORG
    return cases.withColumns(
        {
            "tothrs": F.when(uses_ccp_totals, F.col("ccphrs")).otherwise(hours),
            "tottouch": F.when(uses_ccp_totals, F.col("ccptouch")).otherwise(contacts),
        }
    )


def segment_flags(cases: DataFrame) -> DataFrame:
    """Keep the entity's age, pyramid and repeater flags for cases in a class 1 segment, and use defaults otherwise."""
    is_class_one = F.col("b_segind").isin(*CLASS_ONE_SEGMENTS)
    return cases.withColumns(
        {
            name: F.when(is_class_one, F.col(name)).otherwise(default)
            for name, default in SEGMENT_FLAG_DEFAULTS.items()
        }
    )
