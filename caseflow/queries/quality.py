"""Statistics and integrity checks for the base tables, and backfill proposals for missing values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import integrity, statistics
from caseflow.plans.activity_view import read_activities
from caseflow.plans.backfill import BackfillRun
from caseflow.session import new_work_dir
from caseflow.sources.schemas import ACTIVITY_KEY, ENTITY_FOREIGN_KEYS
from caseflow.sources.tables import Tables, read_table

# Join and grouping keys of the large tables.
JOIN_COLUMNS = {
    "entact": ("actsid", "roid"),
    "trantrail": ("tinsid", "roid"),
    "dialmod": ("modsid",),
}

# Activity columns used in the view's filters and aggregations.
FILTER_COLUMNS = ("actsid", "roid", "amount", "actdt")


def _union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def activity_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate natural keys in the activities, which cause join fan-out in comparisons."""
    return integrity.find_duplicate_keys(
        read_activities(Tables.in_folder(spark, folder)), ACTIVITY_KEY, "actdt"
    )


def orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's orphaned rows, which have no matching entity and are silently dropped by the view."""
    tables = Tables.in_folder(spark, folder)
    references = {
        name: tables.read(name).select(column)
        for name, column in ENTITY_FOREIGN_KEYS.items()
    }
    return integrity.find_orphan_references(tables.read("ent"), "tinsid", references)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics for every column of the entity table."""
    return statistics.profile_columns(read_table(spark, folder, "ent"))


def column_distinct_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every column of the base tables."""
    tables = Tables.in_folder(spark, folder)
    table_names = ("ent", *ENTITY_FOREIGN_KEYS)
    return _union_table_results(
        {
            name: statistics.estimate_column_stats(tables.read(name), bounds=False)
            for name in table_names
        }
    )


def column_histogram_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate 100-bucket equi-height histograms for the view's filter columns."""
    return statistics.estimate_histograms(
        read_table(spark, folder, "entact"), FILTER_COLUMNS
    )


def frequent_value_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the entities and assignees that account for roughly 1% or more of a large table's rows."""
    tables = Tables.in_folder(spark, folder)
    return _union_table_results(
        {
            name: statistics.estimate_frequent_values(tables.read(name), columns)
            for name, columns in JOIN_COLUMNS.items()
        }
    )


def predcd_backfill_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the entities that have a prediction class and propose a class for every entity."""
    backfill = BackfillRun(spark, new_work_dir(spark, "predcd-backfill"))
    backfill.run(read_table(spark, folder, "ent"))
    return backfill.proposals.read()
