"""Distributed connected components using randomised graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import splitmix64, union_sets
from caseflow.operators.joins import join_lookup
from caseflow.session import materialize


def connected_components(
    edges_df: DataFrame, links_at_once: int = 500_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge to another node, identified by one of its members.

    ``edges_df`` has two long columns, ``left`` and ``right``. In each iteration, tasks run union-find on chunks of
    ``links_at_once`` edges, then the edges are rewritten to connect the resulting representatives. Nodes are re-ranked
    by hash in every iteration, so the graph shrinks by a constant factor even if it is one long chain. No step collects
    a node's adjacency list, and each iteration is materialised in the shared directory.
    """
    mappings = []
    edges_df = _normalize_links(edges_df)
    while edge_count := edges_df.count():
        find_representatives = partial(
            _find_local_representatives, links_at_once=links_at_once, seed=len(mappings)
        )
        candidates_df = edges_df.coalesce(-(-edge_count // links_at_once)).mapInArrow(
            find_representatives, "node long, leader long, rank long"
        )
        mapping_df = materialize(
            candidates_df.groupBy("node").agg(
                F.min_by("leader", "rank").alias("leader")
            ),
            "leaders",
        )
        mappings.append(mapping_df)
        for endpoint in ("left", "right"):
            edges_df = (
                join_lookup(edges_df, mapping_df, {"node": F.col(endpoint)})
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges_df = _normalize_links(edges_df)

    components_df = mappings.pop() if mappings else edges_df.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        joined_df = join_lookup(
            mapping_df, components_df.toDF("leader", "later_leader"), ["leader"]
        )
        components_df = joined_df.select("node", F.coalesce("later_leader", "leader"))
    return components_df.toDF("node", "component")


def _normalize_links(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(
        canonical_df.filter(F.col("left") != F.col("right")).distinct(), "links"
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch], links_at_once: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable from it within a single chunk of edges."""
    for chunk in _chunk_batches(batches, links_at_once):
        endpoints = np.concatenate(
            [chunk["left"].to_numpy(), chunk["right"].to_numpy()]
        )
        ranks, first_indices, node_indices = np.unique(
            splitmix64(endpoints + seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        labels = union_sets(np.arange(len(ranks)), *np.split(node_indices, 2))
        yield pa.RecordBatch.from_pydict(
            {"node": nodes, "leader": nodes[labels], "rank": ranks[labels]}
        )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        while row_count >= chunk_size:
            table = pa.Table.from_batches(buffer)
            yield table[:chunk_size]
            buffer = table[chunk_size:].to_batches()
            row_count = row_count - chunk_size
    if row_count:
        yield pa.Table.from_batches(buffer)
