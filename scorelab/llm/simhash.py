"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and radius searches in sharded BK-trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. :mod:`scorelab.llm.hamming_shards`
co-locates every matching pair in some shard of a few trees. The search is therefore exact, and each fingerprint
queries a bounded number of trees even in a very large cluster of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, size, sort_array

from scorelab.llm.batches import map_texts
from scorelab.llm.bk_tree import BkTree
from scorelab.llm.components import connected_components, contract_local_components
from scorelab.llm.hamming_shards import FINGERPRINT_BITS, assign_shards
from scorelab.llm.hashing import xxh64
from scorelab.llm.joins import join_lookup, row_key, filter_deduplicated_rows
from scorelab.session import materialize, materialize_with_count

HASHES_PER_STEP = 1 << 15

# Maximum total number of tree nodes to broadcast, at 16 bytes per node.
MAX_BROADCAST_NODES = 1 << 21

_TREE_SCHEMA = "shard bigint, part bigint, n_parts bigint, values array<bigint>, edges array<bigint>"


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose fingerprints over ``shingle_words``-word shingles are within Hamming distance ``radius``.

    ``tree_size`` is the approximate maximum number of fingerprints per tree, and a shard that needs more than
    ``trees_per_shard`` trees is split further. Both bound memory and compute without affecting the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    tree_size: int = 1_024
    trees_per_shard: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tree_size, self.trees_per_shard) < 1
            or not 0 <= self.radius <= FINGERPRINT_BITS - 2
        ):
            raise ValueError(
                f"sizes must be positive, and the radius between 0 and {FINGERPRINT_BITS - 2}"
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Compute the full text's fingerprint as a bigint, by bitwise majority vote over its XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
        forms a single shingle. A null text, or one without words, has fingerprint 0.
        """
        return map_texts(self._fingerprints, "bigint", text)

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key``.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        ``kept`` flags that document and any exact duplicates of its row. Other input columns are ignored, and empty
        input produces no rows.
        """
        hashed = materialize(
            docs.select(row_key().alias("row_key"), self.fingerprint().alias("node"))
        )
        nodes, n_nodes = materialize_with_count(
            _min_key_per_group(hashed, "node", "row_key")
        )
        roots = connected_components(self.links(nodes.select("node"), n_nodes))
        linked, n_linked = materialize_with_count(nodes.join(roots, "node"))
        min_keys, n_components = materialize_with_count(
            _min_key_per_group(linked, "root", "leader")
        )
        resolved = join_lookup(
            linked.drop("leader"), min_keys, n_components, "root", col("node")
        ).select("node", "leader")
        canonical_keys = (
            materialize(resolved.union(nodes.join(roots, "node", "left_anti")))
            if n_linked
            else nodes
        )
        return join_lookup(
            hashed, canonical_keys, n_nodes, "node", col("row_key")
        ).selectExpr(
            "row_key.doc_id AS doc_id",
            "node AS fingerprint",
            "leader.doc_id AS component_id",
            "row_key = leader AS kept",
            "row_key",
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per near-duplicate cluster, keeping the smallest id and all input columns."""
        return filter_deduplicated_rows(docs, self.groups(docs))

    def links(self, fingerprints: DataFrame, n_fingerprints: int) -> DataFrame:
        """Return edges ``(high, low)`` with the same connected components as the graph of all pairs within the radius.

        ``fingerprints`` must be materialized and hold distinct ``node`` values. Each tree is queried with its own
        members without a shuffle. An oversized shard has several trees, which are also broadcast to the shard's other
        parts, or joined to them with a shuffle if they exceed :data:`MAX_BROADCAST_NODES`.
        """
        trees = materialize(self._shard_trees(fingerprints, n_fingerprints))
        searches = trees.select("values", "edges", col("values").alias("queries"))
        multipart_trees = trees.filter("n_parts > 1")
        if n_nodes := multipart_trees.agg(F.sum(size("values"))).first()[0]:
            probes = multipart_trees.filter("part > 0").selectExpr(
                "shard", "explode(sequence(0, part - 1)) AS part", "values AS queries"
            )
            target_trees = (
                broadcast(multipart_trees)
                if n_nodes <= MAX_BROADCAST_NODES
                else multipart_trees
            )
            probes = probes.repartition(_n_tasks(trees), "shard", "part").join(
                target_trees, ["shard", "part"]
            )
            searches = searches.union(probes.select(*searches.columns))
        return searches.mapInArrow(
            partial(_search_trees, self.radius), "high bigint, low bigint"
        )

    def _shard_trees(self, fingerprints: DataFrame, n_fingerprints: int) -> DataFrame:
        return (
            assign_shards(
                fingerprints,
                n_fingerprints,
                self.radius,
                self.tree_size,
                self.trees_per_shard,
            )
            .repartition(_n_tasks(fingerprints), "shard", "part")
            .groupBy("shard", "part", "n_parts")
            .agg(sort_array(collect_set("node")).alias("values"))
            .mapInArrow(_build_trees, _TREE_SCHEMA)
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._fingerprint, texts.cast(pa.binary()).to_pylist()), pa.int64()
        )

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, start, None)
                for start in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = xxh64(map(b" ".join, shingles), self.seed).astype("<u8", copy=False)
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), HASHES_PER_STEP):
            bits = np.unpackbits(hashes[start : start + HASHES_PER_STEP].view(np.uint8))
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )


def _n_tasks(rows: DataFrame) -> int:
    """Return an explicit partition count. Trees are small but expensive to search, so AQE must not coalesce them."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _min_key_per_group(rows: DataFrame, by: str, key: str) -> DataFrame:
    return rows.groupBy(by).agg(F.min(key).alias("leader"))


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BkTree.build(members.values.to_numpy()) for members in batch["values"]]
        yield (
            batch.drop_columns("values")
            .append_column(
                "values",
                pa.array([tree.values for tree in trees], pa.list_(pa.int64())),
            )
            .append_column(
                "edges", pa.array([tree.edges for tree in trees], pa.list_(pa.int64()))
            )
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each tree and emit a spanning star for each local component instead of all matching pairs."""
    for batch in filter(len, batches):
        star_edges = []
        for row in zip(*batch.columns, strict=True):
            values, edges, queries = (cell.values.to_numpy() for cell in row)
            pairs = zip(*BkTree(values, edges).search(queries, radius), strict=True)
            star_edges.append(contract_local_components(*map(np.concatenate, pairs)))
        high, low = contract_local_components(
            *map(np.concatenate, zip(*star_edges, strict=True))
        )
        yield pa.record_batch({"high": high, "low": low})
