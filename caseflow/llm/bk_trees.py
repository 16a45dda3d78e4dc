"""Batched BK-trees over 64-bit fingerprints, built and searched level by level with numpy.

A node has at most one child per Hamming distance, and that child's entire subtree is at that distance from the node.
By the triangle inequality, a query at distance d from the node can only have neighbours under the edges d - radius to
d + radius. All trees share one flat array of fingerprints and one of parent indices, where -1 marks a root.
"""

from __future__ import annotations

import numpy as np

from caseflow.llm.arrays import sizes_to_offsets, positions_in_segment, union_sets

EDGES_PER_NODE = 65

# Maximum number of (query, node) pairs processed per search step, which bounds memory usage.
VISITS_AT_ONCE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one BK-tree per segment of ``fingerprints``, rooted at its first element, and return the parent indices."""
    roots = sizes_to_offsets(sizes)[:-1]
    parents = np.repeat(roots, sizes)
    parents[roots] = -1
    pending_nodes = np.flatnonzero(parents >= 0)
    while len(pending_nodes):
        _, first_indices, edge_indices = np.unique(
            _edge_keys(fingerprints, parents, pending_nodes),
            return_index=True,
            return_inverse=True,
        )
        edge_children = pending_nodes[first_indices][edge_indices]
        has_collision = edge_children != pending_nodes
        pending_nodes = pending_nodes[has_collision]
        parents[pending_nodes] = edge_children[has_collision]
    return parents


def link_neighbours(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Connect each query to all fingerprints within ``radius`` in the tree at its corresponding root.

    Returns a spanning forest of the connected components (at most one edge per fingerprint), not every matching pair.
    Subtrees already entirely in a query's component are pruned, so dense clusters cost far less than all-pairs search.
    """
    children = np.flatnonzero(parents >= 0)
    edge_keys = _edge_keys(fingerprints, parents, children)
    sort_order = np.argsort(edge_keys)
    children = children[sort_order]
    edge_keys = edge_keys[sort_order]

    unique_fingerprints, vertex_ids = np.unique(
        np.concatenate([fingerprints, queries]), return_inverse=True
    )
    node_vertex_ids = vertex_ids[: len(fingerprints)]
    query_vertex_ids = vertex_ids[len(fingerprints) :]
    labels = np.arange(len(unique_fingerprints))
    subtree_labels = _subtree_groups(node_vertex_ids, parents, children)

    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query_ids, node_ids = stack.pop()
        if len(query_ids) > VISITS_AT_ONCE:
            stack.append((query_ids[VISITS_AT_ONCE:], node_ids[VISITS_AT_ONCE:]))
            query_ids = query_ids[:VISITS_AT_ONCE]
            node_ids = node_ids[:VISITS_AT_ONCE]
        distances = hamming_distance(queries[query_ids], fingerprints[node_ids])
        within_radius = distances <= radius
        left = query_vertex_ids[query_ids[within_radius]]
        right = node_vertex_ids[node_ids[within_radius]]
        if (labels[left] != labels[right]).any():
            labels = union_sets(labels, left, right)
            subtree_labels = _subtree_groups(labels[node_vertex_ids], parents, children)

        needs_search = subtree_labels[node_ids] != labels[query_vertex_ids[query_ids]]
        query_ids = query_ids[needs_search]
        base_keys = node_ids[needs_search] * EDGES_PER_NODE
        distances = distances[needs_search]
        starts = np.searchsorted(
            edge_keys, base_keys + np.maximum(distances - radius, 0)
        )
        counts = (
            np.searchsorted(
                edge_keys,
                base_keys + np.minimum(distances + radius + 1, EDGES_PER_NODE),
            )
            - starts
        )
        if counts.any():
            stack.append(
                (
                    np.repeat(query_ids, counts),
                    children[np.repeat(starts, counts) + positions_in_segment(counts)],
                )
            )
    linked_ids = np.flatnonzero(labels != np.arange(len(unique_fingerprints)))
    return unique_fingerprints[linked_ids], unique_fingerprints[labels[linked_ids]]


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Encode each node's parent edge as an integer key that sorts by parent, then by distance."""
    return parents[nodes] * EDGES_PER_NODE + hamming_distance(
        fingerprints[nodes], fingerprints[parents[nodes]]
    )


def _subtree_groups(
    labels: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    """Return the component label shared by each node's entire subtree, or -1 if it spans multiple components."""
    subtree_labels = labels.copy()
    mixed_nodes = parents[children[labels[children] != labels[parents[children]]]]
    while len(mixed_nodes):
        subtree_labels[mixed_nodes] = -1
        parent_nodes = parents[mixed_nodes]
        mixed_nodes = parent_nodes[
            (parent_nodes >= 0) & (subtree_labels[parent_nodes] >= 0)
        ]
    return subtree_labels
