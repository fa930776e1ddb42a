"""BK-trees over 64-bit values (Burkhard and Keller, 1973), built and searched breadth-first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Hamming distances range from 0 to 64 inclusive.
_NUM_DISTANCES = 65


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and the first node of a bucket is its root.

    Edges are encoded as ``parent * 65 + distance``. ``edges`` is sorted in ascending order, and
    ``children`` holds the child node of each edge.
    """

    buckets: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, values: np.ndarray) -> BKForest:
    """Bulk-insert all values. The first to reach an unused edge becomes its child, and the rest go below that child."""
    order = np.lexsort((values, buckets))
    buckets, values = buckets[order], values[order]
    nodes = np.arange(len(values))
    parents = np.searchsorted(buckets, buckets)
    edge_to = np.full(len(values), -1)
    while (pending := nodes != parents).any():
        nodes, parents = nodes[pending], parents[pending]
        candidate_edges = parents * _NUM_DISTANCES + hamming_distance(
            values[nodes], values[parents]
        )
        edges, first_indices, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edge_to[nodes[first_indices]] = edges
        parents = nodes[first_indices][inverse]
    children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
    return BKForest(buckets, values, edge_to[children], children)


def search(
    forest: BKForest, buckets: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """Find all values within ``radius`` of each query in its bucket's tree, as a 2 x N array of (query, match) pairs.

    By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
    """
    has_tree = np.isin(buckets, forest.buckets)
    queries = queries[has_tree]
    nodes = np.searchsorted(forest.buckets, buckets[has_tree])
    matches = [np.empty((2, 0), np.int64)]
    while len(nodes):
        distances = hamming_distance(queries, forest.values[nodes])
        matches.append(
            np.stack([queries, forest.values[nodes]])[:, distances <= radius]
        )
        start = np.searchsorted(
            forest.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        end = np.searchsorted(
            forest.edges,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius + 1, _NUM_DISTANCES),
        )
        counts = end - start
        edge_indices = np.repeat(end - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )
        queries = np.repeat(queries, counts)
        nodes = forest.children[edge_indices]
    return np.concatenate(matches, axis=1)


def spanning_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce ``pairs`` to a spanning forest that links each value to the minimum of its connected component."""
    values, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(values))
    endpoints = endpoints.reshape(pairs.shape)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([values, values[roots]])[:, values != values[roots]]
