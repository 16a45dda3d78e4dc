"""Jobs that materialize the activity, entity and module views as stored tables.

Each job can be interrupted at any point and rerun: readers see the old rows until the new ones
are fully written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.dates import fill_null_date
from caseflow.functions.text import quoted
from caseflow.operators import matching, reconcile
from caseflow.operators.history import attach_latest_trail
from caseflow.operators.joins import join_lookup
from caseflow.operators.rollups import MEASURES, attach_module_rollup
from caseflow.operators.statistics import estimate_column_stats
from caseflow.plans.activity_view import CASE_COLUMNS, ActivityView
from caseflow.session import materialize
from caseflow.sources.catalog import publish_table
from caseflow.sources.schemas import BUSINESS_KEY
from caseflow.sources.stored import StoredTable
from caseflow.sources.tables import Tables


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table, which uses partition pruning and data skipping in place of indexes.

    Rows are partitioned by ``partition_by``. Within a partition, they are clustered by ``cluster_by``
    and sorted by ``sort_by`` (both SQL expressions). Columns in ``lookup_by`` get a Bloom filter
    for point lookups.

    ``repeated`` lists columns whose values tend to repeat across consecutive input rows. They are
    packed into one struct for the shuffle, so compression stores them roughly once per run of such rows.
    """

    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    lookup_by: Sequence[str] = ()
    repeated: Sequence[str] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` for writing. Spark splits large clusters and coalesces small ones."""
        cluster_cols = {
            f"_cluster_{index}": F.expr(sql)
            for index, sql in enumerate(self.cluster_by)
        }
        layout_keys = (
            [self.partition_by, *cluster_cols]
            if self.partition_by
            else list(cluster_cols)
        )
        repeated_cols = [
            name
            for name in df.columns
            if name in self.repeated and name not in layout_keys
        ]
        result = df.withColumns(cluster_cols)
        if repeated_cols:
            result = result.withColumn("_repeated", F.struct(*repeated_cols)).drop(
                *repeated_cols
            )
        # Near-duplicate rows from different table partitions stay adjacent in the shuffle; the sort separates them.
        result = result.hint("rebalance", *(cluster_cols or layout_keys))
        if repeated_cols:
            result = result.select("*", "_repeated.*").drop("_repeated")
        result = result.sortWithinPartitions(*layout_keys, *map(F.expr, self.sort_by))
        return result.selectExpr(*map(quoted, df.columns))

    def table(self, spark: SparkSession, path: str) -> StoredTable:
        """Return the table at ``path``, configured with this layout's partitioning and write options."""
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in self.lookup_by
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        options["compression"] = "zstd"
        return StoredTable(spark, path, partition_by=self.partition_by, options=options)


# The application filters on org, date range and code range, and does point lookups by entity.
# Month is a sort key, not a cluster key: shuffling by month would resend a case's columns with every activity.
ACTIVITY_LAYOUT = TableLayout(
    partition_by="b_org",
    cluster_by=("roid div 1000000",),
    sort_by=("trunc(actdt, 'month')", "roid", "actdt", "tinsid"),
    lookup_by=("tinsid",),
    repeated=CASE_COLUMNS,
)
ORG_LAYOUT = replace(ACTIVITY_LAYOUT, partition_by="scope_org")
SINGLE_ORG_LAYOUT = replace(ACTIVITY_LAYOUT, partition_by=None)
ENTITY_LAYOUT = TableLayout(
    partition_by="b_org", cluster_by=("roid div 10000",), sort_by=("roid", "tinsid")
)
MODULE_LAYOUT = TableLayout(
    partition_by="m_status",
    cluster_by=("m_roid div 10000",),
    sort_by=("m_roid", "tinsid"),
)


def get_statistics_table(
    table: StoredTable, partition_by: str | None = None
) -> StoredTable:
    """Return the table of column statistics stored alongside ``table``."""
    return StoredTable(
        table.spark, f"{table.path}/statistics", partition_by=partition_by
    )


def get_changes_table(table: StoredTable) -> StoredTable:
    """Return the table of keys inserted, updated or deleted by the last merge into ``table``."""
    return StoredTable(table.spark, f"{table.path}/changes")


def overwrite_snapshot(df: DataFrame, target: str, layout: TableLayout) -> StoredTable:
    """Overwrite the table at ``target`` with ``df``."""
    table = layout.table(df.sparkSession, target)
    table.replace(layout.arrange(df))
    return table


def refresh_activity_snapshot(view: ActivityView, target: str) -> StoredTable:
    """Rebuild the snapshot for all orgs, then compute column statistics on the written data."""
    table = overwrite_snapshot(
        replace(view, by_entity=True).all_orgs(), target, ACTIVITY_LAYOUT
    )
    get_statistics_table(table).replace(estimate_column_stats(table.read()))
    return table


def publish_activity_snapshot(
    view: ActivityView, target: str, name: str, *, time_statistics: bool = True
) -> None:
    """Rebuild the snapshot for all orgs and publish it as catalog table ``name``, with catalog statistics."""
    table = overwrite_snapshot(
        replace(view, by_entity=True).all_orgs(), target, ACTIVITY_LAYOUT
    )
    publish_table(table, name, time_statistics=time_statistics)


def refresh_org_partitions(
    view: ActivityView, target: str, orgs: Sequence[str]
) -> StoredTable:
    """Overwrite the data and statistics partitions of ``orgs``, creating the table if needed.

    Orgs that are loaded together share one pass over the input. Other partitions are unchanged.
    """
    df = replace(view, by_entity=True).per_org(orgs)
    table = ORG_LAYOUT.table(df.sparkSession, target)
    table.replace_partitions(ORG_LAYOUT.arrange(df), orgs)
    org_stats = (
        estimate_column_stats(table.read([org])).withColumn("scope_org", F.lit(org))
        for org in set(orgs)
    )
    get_statistics_table(table, "scope_org").replace_partitions(
        reduce(DataFrame.union, org_stats), orgs
    )
    return table


def merge_snapshot(
    source: DataFrame, target: str, keys: Sequence[str], layout: TableLayout
) -> StoredTable:
    """Merge ``source`` into the table at ``target``: insert new keys, update changed ones, delete missing ones.

    Afterwards the table holds the rows of ``source``, each with the ``action`` applied to its key.
    """
    table = layout.table(source.sparkSession, target)
    if not table.exists():
        return overwrite_snapshot(
            source.withColumn("action", F.lit("inserted")), target, layout
        )
    existing = table.read()
    source = materialize(source, "fresh-rows")
    changes_table = get_changes_table(table)
    changes_table.replace(reconcile.detect_changes(existing, source, keys))
    return overwrite_snapshot(
        reconcile.apply_changes(existing, source, changes_table.read(), keys),
        target,
        layout,
    )


def build_entity_view(tables: Tables, balance_cutoff: date) -> DataFrame:
    """Return one row per case with its assignee, status, assessment and module rollup."""
    entities = attach_module_rollup(
        tables.read("ent"), tables.read("dialmod"), balance_cutoff
    )
    return attach_latest_trail(entities, tables.read("trantrail")).select(
        "tinsid",
        "b_org",
        F.col("b_roid").alias("roid"),
        F.col("b_status").alias("status"),
        "totassd",
        *MEASURES.values(),
    )


def refresh_entity_snapshot(
    tables: Tables, balance_cutoff: date, target: str
) -> StoredTable:
    """Rebuild the entity snapshot, so that queries by hierarchy level never scan the balances."""
    return overwrite_snapshot(
        build_entity_view(tables, balance_cutoff), target, ENTITY_LAYOUT
    )


def module_view(tables: Tables) -> DataFrame:
    """Return one row per module of a known entity, with the entity's business key and best-matching history row."""
    modules = tables.read("entmod").withColumnsRenamed(
        {"emodsid": "tinsid", "status": "m_status", "roid": "m_roid"}
    )
    trail = tables.read("trantrail", where=F.col("org").isin(*matching.MATCH_ORGS))
    date_cols = ("assnro", "assnfld", "closedt")
    details = trail.select(
        "row_id",
        F.col("org").alias("b_org"),
        *(fill_null_date(c).alias(c) for c in date_cols),
    )
    matches = matching.select_best_trail(
        trail, modules.withColumnRenamed("m_roid", "probe_roid"), "assndt"
    )
    matches = join_lookup(matches, details, ["row_id"]).withColumnsRenamed(
        {"probe_roid": "m_roid", "row_id": "trail_row_id"}
    )

    entity_modules = join_lookup(
        modules, tables.read("ent").select("tinsid", *BUSINESS_KEY), ["tinsid"], "inner"
    )
    return join_lookup(
        entity_modules, matches, ["tinsid", "m_roid", "assndt"], nulls_match=True
    ).select(
        *(
            "tinsid",
            *BUSINESS_KEY,
            "m_status",
            "m_roid",
            "mft",
            "period",
            "duedt",
            "selcode",
            "assndt",
        ),
        *("trail_row_id", "b_org", "trail_roid", "trail_status", *date_cols),
    )


def refresh_module_snapshot(tables: Tables, target: str) -> StoredTable:
    """Rebuild the module snapshot. If a join changed the row count, raise and keep the previous snapshot."""
    view_df = materialize(module_view(tables), "module-view")
    module_counts = (
        tables.read("entmod").groupBy(F.col("emodsid").alias("tinsid")).count()
    )
    matched_counts = module_counts.join(tables.read("ent"), "tinsid", "left_semi")
    actual = view_df.count()
    expected = matched_counts.agg(F.zeroifnull(F.sum("count"))).first()[0]
    if actual != expected:
        raise ValueError(
            f"the module view has {actual} rows for {expected} modules of known entities"
        )
    return overwrite_snapshot(view_df, target, MODULE_LAYOUT)
