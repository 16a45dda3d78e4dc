"""Validation and type conversion for CSV dumps of the trail table.

Dumps have no quoting, so lines are split at every comma. Corrupt values never fail the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.dates import parse_month_day_year
from caseflow.functions.text import parse_digits

# The fields of a line, in order, and the first field of a header.
DUMP_FIELDS = (
    "tinsid",
    "roid",
    "status",
    "assnro",
    "assnfld",
    "closedt",
    "extrdt",
    "org",
)
NUMBER_FIELDS = ("tinsid", "roid")
DATE_FIELDS = ("assnro", "assnfld", "closedt", "extrdt")
HEADER_FIRST_FIELD = "TINSID"

HEADER, OK = "header", "ok"

# Maps each verdict to its count column in the per-file summary.
VERDICT_COUNT_COLUMNS = {
    HEADER: "header_lines",
    OK: "loaded",
    "field_count": "bad_field_count",
    "bad_number": "bad_number",
    "bad_date": "bad_date",
}


def _evaluate_once(*columns: Column) -> Column:
    """Select ``columns`` through a generator, so that predicate pushdown does not re-evaluate them in a later filter."""
    return F.inline(F.array(F.struct(*columns)))


def _split_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``_field_count`` and a ``_text`` struct of trimmed fields, with empty strings converted to null."""
    trimmed_fields = (
        F.nullif(F.trim(F.get("_fields", index)), F.lit(""))
        for index in range(len(DUMP_FIELDS))
    )
    text = F.struct(
        *(value.alias(name) for value, name in zip(trimmed_fields, DUMP_FIELDS))
    )
    split_df = lines_df.withColumn("_fields", F.split("line", ","))
    return split_df.select(
        *lines_df.columns,
        _evaluate_once(text.alias("_text"), F.size("_fields").alias("_field_count")),
    )


def _is_header() -> Column:
    return F.col("_text.tinsid").eqNullSafe(HEADER_FIRST_FIELD)


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each ``line``, adding a ``verdict`` and eight typed fields that are null unless it is ``ok``.

    The other verdicts, in the order in which they are checked, are ``header``, ``field_count``,
    ``bad_number`` and ``bad_date``.
    """
    text, value = F.col("_text"), F.col("_value")
    typed_columns = {
        **{name: text[name] for name in DUMP_FIELDS},
        **{name: parse_digits(text[name], 18, "long") for name in NUMBER_FIELDS},
        **{name: parse_month_day_year(text[name]) for name in DATE_FIELDS},
    }

    def has_parse_error(names: tuple[str, ...]) -> Column:
        return reduce(
            or_, (text[name].isNotNull() & value[name].isNull() for name in names)
        )

    verdict = (
        F.when(_is_header(), HEADER)
        .when(F.col("_field_count") != len(DUMP_FIELDS), "field_count")
        .when(text["tinsid"].isNull() | has_parse_error(NUMBER_FIELDS), "bad_number")
        .when(has_parse_error(DATE_FIELDS), "bad_date")
        .otherwise(OK)
    )
    values = F.struct(*(column.alias(name) for name, column in typed_columns.items()))
    validated_df = (
        _split_fields(lines_df)
        .select("*", _evaluate_once(values.alias("_value")))
        .withColumn("verdict", verdict)
    )
    fields = (
        F.when(F.col("verdict") == OK, value[name]).alias(name) for name in DUMP_FIELDS
    )
    return validated_df.select(*lines_df.columns, "verdict", *fields)


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed records from :func:`parse_dump_lines`, without their raw text."""
    return parsed_df.filter(F.col("verdict") == OK).drop("line", "verdict")


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines from :func:`parse_dump_lines` that failed validation, with their raw text and verdict."""
    return parsed_df.filter(~F.col("verdict").isin(OK, HEADER)).drop(*DUMP_FIELDS)


def line_verdict_counts(parsed_df: DataFrame) -> DataFrame:
    """One-hot encode each line's verdict as count columns, to be summed by :func:`add_up_tallies`."""
    counts = (
        (F.col("verdict") == verdict).cast("long").alias(name)
        for verdict, name in VERDICT_COUNT_COLUMNS.items()
    )
    return parsed_df.select("file_name", *counts)


def add_up_tallies(tallies: DataFrame) -> DataFrame:
    """Sum the verdict counts per file."""
    return tallies.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in VERDICT_COUNT_COLUMNS.values())
    )


def find_invalid_dates(lines_df: DataFrame) -> DataFrame:
    """Return one row per unparseable date value, checking only data lines with the expected field count."""
    complete_df = _split_fields(lines_df).filter(
        ~_is_header() & (F.col("_field_count") == len(DUMP_FIELDS))
    )
    dates_df = complete_df.select(
        *lines_df.columns,
        F.col("_text.tinsid").alias("tinsid_text"),
        *(f"_text.{name}" for name in DATE_FIELDS),
    )
    unpivoted_df = dates_df.unpivot(
        [*lines_df.columns, "tinsid_text"],
        list(DATE_FIELDS),
        "column_name",
        "bad_value",
    )
    return unpivoted_df.filter(
        F.col("bad_value").isNotNull()
        & parse_month_day_year(F.col("bad_value")).isNull()
    )
