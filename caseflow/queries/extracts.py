"""Reports that validate and load the CSV history extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.extracts import find_invalid_dates
from caseflow.plans.extract_loads import LatestHistory, TypedExtract
from caseflow.session import new_work_dir
from caseflow.sources.tables import read_table, stream_table
from caseflow.streaming.extracts import DumpIngest


def extract_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every value in the extracts' date fields that cannot be parsed as a date."""
    invalid_dates_df = find_invalid_dates(read_table(spark, folder, "trail_extract"))
    return invalid_dates_df.select(
        "line_id", "column_name", "file_name", "tinsid_text", "bad_value"
    )


def extract_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts into typed and quarantine tables, and return each line's validation result and fields."""
    extract = TypedExtract(spark, new_work_dir(spark, "typed-extract"))
    extract.load(read_table(spark, folder, "trail_extract"))
    return extract.verdicts()


def extract_trail_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a table with the latest history row per entity and org, upsert the extracts, and return the result."""
    history = LatestHistory(spark, new_work_dir(spark, "latest-history"))
    history.start_from(read_table(spark, folder, "trantrail"))
    history.upsert(read_table(spark, folder, "trail_extract"))
    return history.latest.read()


def extract_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the extracts as a stream and return each file's line counts by validation result."""
    job = DumpIngest(spark, new_work_dir(spark, "dump-ingest"))
    job.catch_up(stream_table(spark, folder, "trail_extract"))
    return job.tallies.read()
