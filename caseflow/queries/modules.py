"""Reports that aggregate modules and their balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import rollups
from caseflow.plans.snapshots import refresh_module_snapshot
from caseflow.queries.standard import BALANCE_CUTOFF
from caseflow.session import new_work_dir
from caseflow.sources.tables import Tables, read_table, stream_table
from caseflow.streaming.cases import ModuleRollupStream


def module_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the five module count and balance measures per entity."""
    return rollups.module_rollup(read_table(spark, folder, "dialmod"), BALANCE_CUTOFF)


def module_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the control totals for reconciling a rollup, with separate totals for balances that have no entity."""
    return rollups.compute_control_totals(
        read_table(spark, folder, "dialmod"), BALANCE_CUTOFF
    )


def module_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Update the rollup incrementally from the balance stream and return the totals."""
    job = ModuleRollupStream(
        spark, new_work_dir(spark, "module-rollup"), BALANCE_CUTOFF
    )
    job.catch_up(stream_table(spark, folder, "dialmod"))
    return job.rollup.read()


def module_selcode_and_due(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's minimum selection code and latest open due date."""
    return rollups.summarize_modules(read_table(spark, folder, "entmod"))


def module_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return a snapshot of modules with their entity and best history row, once row counts reconcile."""
    return refresh_module_snapshot(
        Tables.in_folder(spark, folder), new_work_dir(spark, "module-snapshot")
    ).read()
