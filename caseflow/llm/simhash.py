"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, and their 64 bits are split into blocks. Two fingerprints within Hamming distance
k differ in at most k blocks, so they share the bucket keyed on the remaining blocks. Each bucket is indexed with a
BK-tree. Oversized buckets are split into shards of bounded size, whose trees are broadcast and probed with the other
shards' fingerprints. The search is exact, regardless of how the fingerprints are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import sizes_to_offsets, batch_slices
from caseflow.llm.bk_trees import build_trees, link_neighbours
from caseflow.llm.components import connected_components
from caseflow.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    map_texts,
    get_shuffle_partitions,
    resample_documents,
    text_hash,
)
from caseflow.operators.joins import join_lookup
from caseflow.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARD_SIZE = 2048

# The block count is chosen so that a bucket holds at most roughly this many unrelated fingerprints.
BUCKET_SIZE = 128

SHINGLE_BATCH_SIZE = 1 << 15
NODE_BATCH_SIZE = 1 << 14


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of ``shingle_words`` words is
    joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set in more
    than half of the hashes. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [_fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. Texts without words get no special treatment. A row with a null id gets its
    component's id, which is null only if every id in the component is null.
    """
    return _with_group_representative(documents, shingle_words, max_distance).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group in :func:`near_duplicate_groups`: the lowest id, nulls last."""
    rows = _with_group_representative(documents, shingle_words, max_distance)
    is_representative = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    copy_counts = rows.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("rows"), F.max(is_representative.cast("int")).alias("copies")
    )
    return resample_documents(documents, copy_counts)


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``left``/``right`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and unique on ``fingerprint``. The trees of oversized buckets are broadcast
    if their measured size is small enough; otherwise they are matched to their probes with a shuffle join.
    """
    trees = materialize(
        _build_shard_trees(fingerprints, max_distance, shard_size), "shard-trees"
    )
    intra_shard_searches = trees.select(
        "nodes", "parents", F.col("nodes").alias("probes")
    )

    sharded_trees = trees.filter(F.col("shards") > 1).drop("shards")
    num_partitions = min(
        sharded_trees.count() + 1, get_shuffle_partitions(trees.sparkSession)
    )
    earlier_shards = F.explode(F.sequence(F.lit(0), F.col("shard") - 1)).alias("shard")
    probe_shards = sharded_trees.filter(F.col("shard") > 0).repartition(
        num_partitions, "bucket", "shard"
    )
    probes = probe_shards.select(
        "bucket", earlier_shards, F.col("nodes").alias("probes")
    )
    cross_shard_searches = probes.join(
        broadcast_if_small(sharded_trees), ["bucket", "shard"]
    ).select(*intra_shard_searches.columns)
    return intra_shard_searches.union(cross_shard_searches).mapInArrow(
        partial(_search_trees, radius=max_distance), "left long, right long"
    )


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks, as longs, such that any two fingerprints within ``max_distance`` match under at least one.

    More blocks give wider masks and smaller buckets, but also more masks. Uses the fewest blocks that meet
    :data:`BUCKET_SIZE` for ``num_fingerprints``, up to a maximum of ``2 * max_distance + 1``.
    """
    num_blocks = max_distance + 1
    while num_blocks <= 2 * max_distance and num_fingerprints > BUCKET_SIZE * 2 ** (
        64 * (num_blocks - max_distance) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_group_representative(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key and ``fingerprint``, with the key of its group's representative in ``first``."""
    fingerprinted = documents.select(
        "doc_id", text_hash(), simhash("text", shingle_words).alias("fingerprint")
    )
    rows = materialize(fingerprinted, "fingerprints")
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY)
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )

    components = connected_components(
        find_near_duplicate_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked = materialize(
        components.join(distinct, "fingerprint"), "linked-fingerprints"
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("first_linked")
    )
    linked = join_lookup(linked, representatives, ["component"]).select(
        "fingerprint", "first_linked"
    )
    groups = distinct.join(linked, "fingerprint", "left")
    groups = groups.select(
        "fingerprint", F.coalesce("first_linked", "first").alias("first")
    )
    return join_lookup(rows, groups, ["fingerprint"])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per ``bucket`` and ``shard``, with its BK-tree encoded as ``nodes`` and ``parents`` arrays."""
    fingerprint = F.col("fingerprint")
    masks = bucket_masks(fingerprints.count(), max_distance)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(index), fingerprint.bitwiseAND(mask))
            for index, mask in enumerate(masks)
        )
    )
    entries = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    shard_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    oversized_buckets = broadcast_if_small(
        materialize(shard_counts.filter(F.col("shards") > 1), "crowded-buckets")
    )
    return (
        join_lookup(entries, oversized_buckets, ["bucket"])
        .fillna({"shards": 1})
        .groupBy(
            "bucket", "shards", F.pmod(F.xxhash64(fingerprint), "shards").alias("shard")
        )
        .agg(F.collect_list(fingerprint).alias("nodes"))
        .filter((F.size("nodes") > 1) | (F.col("shards") > 1))
        .withColumn("parents", F.arrow_udf(_build_tree_parents, "array<int>")("nodes"))
    )


def _build_tree_parents(nodes: pa.Array) -> pa.Array:
    """Build each shard's BK-tree and return its parent indices, relative to that tree's root."""
    sizes = nodes.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    parents = np.maximum(
        build_trees(nodes.flatten().to_numpy(), sizes) - np.repeat(offsets[:-1], sizes),
        -1,
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), parents.astype(np.int32))


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each row's BK-tree for neighbours of its probes, batching small trees together."""
    for batch in batches:
        for row_slice in batch_slices(
            batch["nodes"].value_lengths().to_numpy(), NODE_BATCH_SIZE
        ):
            searches = batch[row_slice]
            nodes, parents, probes = (
                searches[name].flatten().to_numpy()
                for name in ("nodes", "parents", "probes")
            )
            sizes, probe_counts = (
                searches[name].value_lengths().to_numpy()
                for name in ("nodes", "probes")
            )
            roots = sizes_to_offsets(sizes)[:-1]
            parents = np.where(parents < 0, -1, parents + np.repeat(roots, sizes))
            left, right = link_neighbours(
                nodes, parents, probes, np.repeat(roots, probe_counts), radius
            )
            yield pa.RecordBatch.from_pydict({"left": left, "right": right})
