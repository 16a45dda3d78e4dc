"""Reports on the assignment history: latest rows, status tie-breaking, and module matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import fields, history, matching
from caseflow.operators.extracts import DUMP_FIELDS
from caseflow.queries.standard import COHORT_CODES, COHORT_STATUS
from caseflow.session import new_work_dir
from caseflow.sources.exports import export_report
from caseflow.sources.tables import read_table, stream_table
from caseflow.streaming.cases import LatestTrailStream

_AS_PROBE = {"emodsid": "tinsid", "roid": "probe_roid"}


def _read_match_org_trail(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark, folder, "trantrail", where=F.col("org").isin(*matching.MATCH_ORGS)
    )


def _read_module_probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entmod").withColumnsRenamed(_AS_PROBE)


def latest_trail_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest history row per entity and org, with the view's defaults and closure date applied."""
    latest_df = history.with_trail_prefix(
        history.latest_trail(read_table(spark, folder, "trantrail"))
    )
    return fields.closure_dates(fields.trail_defaults(latest_df)).select(
        *(
            F.col(f"b_{name}").alias(name)
            for name in ("tinsid", "org", "row_id", "roid", "status", "extrdt")
        ),
        *(
            "tdacnt",
            "tdicnt",
            "modcnt",
            "fldhrs",
            "emphrs",
            "hrs",
            "proid",
            "naicscd",
            "closedt",
        ),
        *("assnfld", "xxdt", "initdt", "emptouch", "lsttouch"),
    )


def latest_trail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest row per entity and org from the history stream, and return the resulting table."""
    output_columns = (
        "tinsid",
        "org",
        "row_id",
        "roid",
        "segind",
        "status",
        "extrdt",
        "assnro",
        "closedt",
    )
    job = LatestTrailStream(spark, new_work_dir(spark, "latest-trail"))
    job.catch_up(stream_table(spark, folder, "trantrail").select(*output_columns))
    return job.latest.read()


def segment_maxima_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest dates and the legacy status per entity, assignee and segment class."""
    return history.latest_segment_status(read_table(spark, folder, "trantrail"))


def status_tie_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Count the history rows whose extract date equals the latest extract date of the other segment class."""
    return history.count_cross_class_ties(read_table(spark, folder, "trantrail"))


def status_rewrite_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys whose status would change if the legacy tie-breaking rule were simplified."""
    return history.tie_rule_impact(read_table(spark, folder, "trantrail"))


def trail_status_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate history rows for all modules, joined on entity and status."""
    trail_df = _read_match_org_trail(spark, folder)
    probes_df = _read_module_probes(spark, folder)
    return matching.trail_candidates(trail_df, probes_df, same_status=True).select(
        *(
            "probe_roid",
            "row_id",
            "tinsid",
            "roid_rank",
            "status_rank",
            "status",
            "roid",
        ),
        *("assnfld", "assnro", "closedt", "extrdt"),
    )


def trail_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each entity's live history rows by match preference for every assignee of its modules."""
    trail_df = _read_match_org_trail(spark, folder).select(*matching.MATCH_COLUMNS)
    return matching.rank_trails(trail_df, _read_module_probes(spark, folder)).select(
        "probe_roid",
        "row_id",
        "tinsid",
        "preference",
        "roid_rank",
        "status_rank",
        "assnro",
        "closedt",
        "extrdt",
    )


def trail_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return each module assignment with its best-matching history row."""
    best_df = matching.select_best_trail(
        _read_match_org_trail(spark, folder),
        _read_module_probes(spark, folder),
        "assndt",
    )
    return best_df.withColumnsRenamed(
        {probe_col: module_col for module_col, probe_col in _AS_PROBE.items()}
    )


def cohort_trail_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export the live history of one group's entities to CSV, and return the rows read back from the export."""
    modules_df = read_table(spark, folder, "entmod")
    cohort_df = matching.cohort_trails(
        _read_match_org_trail(spark, folder), modules_df, COHORT_STATUS, COHORT_CODES
    )
    return export_report(
        cohort_df.select("row_id", *DUMP_FIELDS),
        new_work_dir(spark, "cohort-dump"),
        "csv",
    ).rows
