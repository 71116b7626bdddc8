"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

An edge is a row ``(high, low)`` of two bigint node ids, with ``high > low``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from scorelab.llm.joins import join_lookup
from scorelab.session import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    No step increases the edge count or collects a node's neighbours in a single task, and a path of any length needs
    only a logarithmic number of iterations. The loop converges when every component is a star centred on its root.
    """
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes, n_nodes = materialize_with_count(
            symmetric_edges.groupBy("node").agg(
                F.min(least("node", "other")).alias("root"),
                expr("count(*) > 1 AND bool_or(other < node)").alias("unsettled"),
            )
        )
        if nodes.filter("unsettled").isEmpty():
            return nodes.drop("unsettled")
        edges = _small_star(_large_star(edges, nodes, n_nodes))


def _large_star(edges: DataFrame, nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    roots = nodes.selectExpr("node AS low", "root")
    return join_lookup(edges, roots, n_nodes, "low", col("high")).selectExpr(
        "high", "root AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    roots, n_roots = materialize_with_count(
        edges.groupBy("high").agg(F.min("low").alias("root"))
    )
    joined = join_lookup(edges, roots, n_roots, "high", col("low"))
    return joined.selectExpr("IF(low = root, high, low) AS high", "root AS low")


def contract_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to its root, preserving the components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
