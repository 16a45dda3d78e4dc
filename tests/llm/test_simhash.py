"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from caseflow.llm import bk_trees, simhash
from caseflow.llm.components import connected_components
from caseflow.llm.corpus import BROADCAST_BYTES_CONFIG_KEY
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts, make_documents, generate_text
from tests.support import get_final_plan, settings, values


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def groups_of(edges: Iterable[tuple[int, int]]) -> set[frozenset[int]]:
    group_by_node: dict[int, frozenset[int]] = {}
    for left, right in edges:
        if right not in group_by_node.get(left, {left}):
            merged = frozenset({left, right}).union(
                group_by_node.get(left, ()), group_by_node.get(right, ())
            )
            group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def brute_force_clusters(
    fingerprints: Iterable[int], radius: int
) -> set[frozenset[int]]:
    return groups_of(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate one dense cluster plus random walks with step sizes near the Hamming radius."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    for i in range(600):
        origin = (
            fingerprints[0]
            if i % 3 == 0
            else rng.choice([*fingerprints[-20:], rng.getrandbits(64)])
        )
        fingerprints.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_bk_tree_clusters_match_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "VISITS_AT_ONCE", 300)
    nodes = np.array(generate_clustered_fingerprints(radius))
    parents = bk_trees.build_trees(nodes, np.array([len(nodes)]))
    left, right = bk_trees.link_neighbours(
        nodes, parents, nodes, np.zeros(len(nodes), np.int64), radius
    )
    assert groups_of(zip(left.tolist(), right.tolist())) == brute_force_clusters(
        nodes.tolist(), radius
    )
    assert len(left) < len(nodes)


@pytest.mark.parametrize(
    ("count", "tables"), [(0, 5), (10**7, 15), (10**10, 35), (10**30, 126)]
)
def test_near_duplicates_share_a_bucket_at_any_corpus_size(count, tables):
    masks = simhash.bucket_masks(count, 4)
    rng = Random(3)
    bit_diffs = (sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000))
    assert len(masks) == tables and all(
        any(mask & diff == 0 for mask in masks) for diff in bit_diffs
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_skewed_buckets_preserve_clusters_with_broadcast_or_shuffle_join(spark, limit):
    fingerprints = generate_clustered_fingerprints(7)
    fingerprints_df = values(spark, "fingerprint long", *zip(fingerprints))
    with settings(
        spark,
        {
            BROADCAST_BYTES_CONFIG_KEY: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        edges_df = simhash.find_near_duplicate_links(fingerprints_df, shard_size=16)
        assert ("Broadcast" in get_final_plan(edges_df)) == (limit > 0)
        assert groups_of(edges_df.collect()) == brute_force_clusters(fingerprints, 4)


def test_connected_components_of_chain_and_star_split_across_tasks(spark):
    edges = [
        *pairwise(range(60)),
        *((100, leaf) for leaf in range(101, 140)),
        (-1, 2**63 - 1),
        (500, 500),
        (0, 1),
    ]
    edges_df = values(spark, "left long, right long", *edges, (None, 3))
    assignments = connected_components(edges_df, links_at_once=25).collect()
    assert (
        len(assignments) == 102
        and len({component for _, component in assignments}) == 3
    )
    assert groups_of(assignments) == groups_of(edges)


def test_grouping_and_deduplication_match_brute_force(spark):
    base_text = generate_text(1, 900)
    rows = EDGE_CASE_ROWS + [
        (5, base_text),
        (3, base_text.replace("ba", "BA")),
        (4, base_text + " more"),
        (6, generate_text(2, 900)),
    ]
    fingerprints = [fingerprint(text) for _, text, *_ in rows]
    group_by_fp = {fp: {fp} for fp in fingerprints} | {
        fp: group
        for group in brute_force_clusters(set(fingerprints), 4)
        for fp in group
    }

    def get_min_doc_id(member_fp: int) -> int | None:
        return min(
            {
                row[0]
                for row, fp in zip(rows, fingerprints)
                if fp in group_by_fp[member_fp]
            }
            - {None},
            default=None,
        )

    documents_df = make_documents(spark, rows)
    expected = Counter(
        (row[0], f"{fp:016x}", get_min_doc_id(fp))
        for row, fp in zip(rows, fingerprints)
    )
    assert row_counts(simhash.near_duplicate_groups(documents_df)) == expected

    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 6, 900, 903, 904, 905, 906, 907, 907, None]
    )
