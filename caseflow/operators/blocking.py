"""Resolution of session blocking chains within a snapshot, using pointer jumping.

Each blocked session tracks a ``head``, its furthest known transitive blocker, and repeatedly
advances it to that session's head. The number of jumps is logarithmic in the longest chain length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.joins import join_lookup
from caseflow.operators.sessions import SNAPSHOT_KEY
from caseflow.session import materialize

# A block is a range of 2 ** 12 sids in one snapshot, so it holds at most that many sessions.
_BLOCK_BITS = 12

# Number of joins between materializations, which truncate the lineage.
_JUMPS_PER_PASS = 3

# Session states: resolved to an unblocked root, in or blocked by a cycle, or still unresolved.
_ROOTED = "rooted"
_LOOPED = "looped"
_OPEN = "open"


def _block_id(sid: Column) -> Column:
    return F.shiftright(sid, _BLOCK_BITS)


def _resolve_within_blocks(blocked_df: DataFrame) -> DataFrame:
    """Follow each chain until it leaves its block. This resolves most chains without a join."""
    session = F.struct("sid", "serial", "blocking_session")
    by_block = blocked_df.groupBy(*SNAPSHOT_KEY, _block_id(F.col("sid")).alias("block"))
    blocks_df = by_block.agg(F.sort_array(F.collect_set(session)).alias("sessions"))
    exponents = F.sequence(F.ceil(F.log2(F.size("sessions"))).cast("int"), F.lit(0))

    def find_position(sid: Column) -> Column:
        """Binary search the block's sessions, which are sorted by sid."""

        def advance(position: Column, exponent: Column) -> Column:
            candidate = position + F.call_function("shiftleft", F.lit(1), exponent)
            return F.when(
                F.get("sessions", candidate - 1)["sid"] <= sid, candidate
            ).otherwise(position)

        def zero_if_missing(position: Column) -> Column:
            return F.when(
                F.get("sessions", position - 1)["sid"] == sid, position
            ).otherwise(0)

        return F.aggregate(exponents, F.lit(0), advance, zero_if_missing)

    def make_link(head: Column, depth: Column, position: Column) -> Column:
        """Build a link struct. ``position`` is the head's 1-based index in the block, or 0 if it is absent."""
        return F.struct(
            head.alias("head"),
            depth.cast("long").alias("depth"),
            position.cast("int").alias("place"),
        )

    def jump_all(links: Column, _: Column) -> Column:
        def jump(link: Column) -> Column:
            head_link = F.get(links, link["place"] - 1)
            return F.when(link["place"] == 0, link).otherwise(
                make_link(
                    head_link["head"],
                    link["depth"] + head_link["depth"],
                    head_link["place"],
                )
            )

        return F.transform(links, jump)

    direct_links = F.transform(
        "sessions.blocking_session",
        lambda head: make_link(head, F.lit(1), find_position(head)),
    )
    session_links = F.arrays_zip(
        "sessions", F.aggregate(exponents, direct_links, jump_all).alias("link")
    )
    state = (
        F.when(F.col("link.place") > 0, _LOOPED)
        .when(_block_id(F.col("link.head")) == F.col("block"), _ROOTED)
        .otherwise(_OPEN)
    )
    waits_df = blocks_df.select(*SNAPSHOT_KEY, "block", F.inline(session_links))
    return waits_df.select(
        *SNAPSHOT_KEY,
        "sessions.sid",
        "sessions.serial",
        "link.head",
        "link.depth",
        state.alias("state"),
    )


def _join_on_head(waits_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    return join_lookup(
        waits_df,
        sessions_df,
        {**{name: F.col(name) for name in SNAPSHOT_KEY}, "sid": F.col("head")},
    )


def _jump_across_blocks(waits_df: DataFrame, all_waits_df: DataFrame) -> DataFrame:
    lookup_df = all_waits_df.select(
        *SNAPSHOT_KEY, "sid", F.struct("head", "depth", "state").alias("ahead")
    )
    updated_columns = {
        "head": F.coalesce("ahead.head", "head"),
        "depth": F.col("depth") + F.zeroifnull("ahead.depth"),
        "state": F.coalesce("ahead.state", F.lit(_ROOTED)),
    }
    return _join_on_head(waits_df, lookup_df).withColumns(updated_columns).drop("ahead")


def _resolve_across_blocks(waits_df: DataFrame) -> DataFrame:
    """Resolve the remaining open chains with iterative joins, so that no snapshot has to fit in one task.

    Every pass resolves at least one more session of any chain that has a root. If a pass resolves
    none, the remaining open sessions must be in or blocked by a cycle.
    """
    is_open = F.col("state") == _OPEN
    resolved_dfs = []
    previous_open_count = None
    waits_df = materialize(waits_df, "waits")
    while (open_count := waits_df.filter(is_open).count()) not in (
        0,
        previous_open_count,
    ):
        all_waits_df = reduce(DataFrame.union, resolved_dfs, waits_df)
        resolved_dfs.append(waits_df.filter(~is_open))
        waits_df = waits_df.filter(is_open)
        previous_open_count = open_count
        for _ in range(_JUMPS_PER_PASS):
            waits_df = _jump_across_blocks(waits_df, all_waits_df)
        waits_df = materialize(waits_df, "waits")
    return reduce(DataFrame.union, resolved_dfs, waits_df)


def _resolve_wait_chains(snapshots_df: DataFrame) -> DataFrame:
    return _resolve_across_blocks(
        _resolve_within_blocks(
            snapshots_df.filter(F.col("blocking_session").isNotNull())
        )
    )


def blocking_chains(snapshots_df: DataFrame) -> DataFrame:
    """Trace each blocked session to its root blocker (``root_sid``), or flag it as ``deadlocked``."""
    waits_df = _resolve_wait_chains(snapshots_df)
    is_rooted = F.col("state") == _ROOTED
    roots_df = snapshots_df.filter(
        F.col("blocking_session").isNull() & F.col("sql_id").isNotNull()
    )
    root_sql_df = roots_df.select(
        *SNAPSHOT_KEY, "sid", F.col("sql_id").alias("root_sql_id")
    ).distinct()
    return _join_on_head(waits_df, root_sql_df).select(
        *SNAPSHOT_KEY,
        "sid",
        "serial",
        F.when(is_rooted, F.col("head")).alias("root_sid"),
        F.when(is_rooted, F.col("depth")).cast("int").alias("depth"),
        "root_sql_id",
        (~is_rooted).alias("deadlocked"),
    )


def head_blockers(snapshots_df: DataFrame) -> DataFrame:
    """Return each head blocker with its number of waiting sessions and the length of its longest chain.

    Killing a head blocker unblocks its waiters. Its session details are null if it is missing from the snapshot.
    """
    by_head = (
        _resolve_wait_chains(snapshots_df)
        .filter(F.col("state") == _ROOTED)
        .groupBy(*SNAPSHOT_KEY, F.col("head").alias("sid"))
    )
    stats_df = by_head.agg(
        F.count("*").alias("waiting_sessions"),
        F.max("depth").cast("int").alias("longest_chain"),
    )
    heads_df = snapshots_df.filter(F.col("blocking_session").isNull())
    heads_df = heads_df.select(
        *SNAPSHOT_KEY,
        "sid",
        "serial",
        "username",
        "machine",
        "program",
        "sql_id",
        "last_call_et",
    )
    return stats_df.join(heads_df.distinct(), [*SNAPSHOT_KEY, "sid"], "left")
