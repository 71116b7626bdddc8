"""A BK-tree (Burkhard and Keller, 1973) over 64-bit values, stored in two arrays and searched breadth-first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from scorelab.llm.batches import expand_ranges

# Hamming distances range from 0 to 64.
_N_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BkTree:
    """Array-backed BK-tree rooted at node 0.

    ``edges[i]`` encodes the edge to node ``i + 1`` as ``65 * parent + distance to the parent``. Edges are sorted,
    so a node's children within any distance range are contiguous.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> BkTree:
        """Build a tree from a non-empty array of distinct values."""
        nodes, edges = values[:1], np.zeros(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _N_DISTANCES + hamming_distance(
                pending, nodes[parents]
            )
            new_edges, inserted_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.append(nodes, pending[inserted_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree level, yield parallel arrays of the queries and values within ``radius`` of each other.

        Every value in an edge's subtree is at that edge's distance from the parent. By the triangle inequality, a
        query only needs to follow edges within ``radius`` of its own distance to the parent.
        """
        nodes = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming_distance(queries, self.values[nodes])
            is_match = distances <= radius
            yield queries[is_match], self.values[nodes[is_match]]
            start_keys = nodes * _N_DISTANCES + np.maximum(distances - radius, 0)
            stop_keys = nodes * _N_DISTANCES + np.minimum(
                distances + radius + 1, _N_DISTANCES
            )
            query_idx, edge_idx = expand_ranges(
                np.searchsorted(self.edges, start_keys),
                np.searchsorted(self.edges, stop_keys),
            )
            queries, nodes = queries[query_idx], edge_idx + 1
