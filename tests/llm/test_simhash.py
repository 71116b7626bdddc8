"""Tests for SimHash fingerprints, BK-trees and connected components."""

from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count, spark_partition_id

from scorelab.llm import simhash
from scorelab.llm.bk_tree import BkTree, hamming_distance
from scorelab.llm.components import connected_components, contract_local_components
from scorelab.llm.jobs import find_near_duplicates
from scorelab.llm.joins import join_lookup
from scorelab.llm.simhash import SimHash
from scorelab.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, documents, random_text
from tests.support import physical_plan, read_rows, session_settings


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_roots(edges):
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_components(texts_by_id):
    hashes = {doc_id: plain_fingerprint(text) for doc_id, text in texts_by_id.items()}
    return reference_roots(
        (a, b)
        for a in hashes
        for b in hashes
        if a <= b and (hashes[a] ^ hashes[b]).bit_count() <= 2
    )


def make_near_duplicate_values(n_values):
    """Generate distinct 64-bit values, most of them one to three bit flips away from another value."""
    rng, values = Random(1), [0, 2**64 - 1]
    while len(values) < n_values:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(values) ^ flip_mask
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


def pairs_within_radius(values, radius):
    left, right = np.nonzero(hamming_distance(values[:, None], values) <= radius)
    return sorted(zip(values[left].tolist(), values[right].tolist(), strict=True))


def test_fingerprints_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HASHES_PER_STEP", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "spam " * 70_000 + random_text(1, 50),
        random_text(2, 999),
    ]
    actual = evaluate_column(spark, texts, SimHash().fingerprint())
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = make_near_duplicate_values(300)
    actual = [
        pair
        for level in BkTree.build(values).search(values, radius)
        for pair in zip(*level, strict=True)
    ]
    assert sorted(actual) == pairs_within_radius(values, radius)


@pytest.mark.parametrize("radius, broadcast_nodes", [(2, 10**6), (3, 0)])
def test_oversized_shards_preserve_connectivity(
    spark, monkeypatch, radius, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    values = make_near_duplicate_values(400)
    nodes_df = create_small_df(spark, zip(values.tolist()), "node bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df = SimHash(radius=radius, tree_size=8).links(nodes_df, len(values))
        assert "Join" in physical_plan(edges_df) and (
            "Broadcast" in physical_plan(edges_df)
        ) == bool(broadcast_nodes)
        assert reference_roots(edges_df.collect()) == reference_roots(
            (a, b) for a, b in pairs_within_radius(values, radius) if a < b
        )


def test_chain_and_star_components_resolve_to_smallest_node(spark):
    chain = Random(2).sample(range(-50, 50), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 400))]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high bigint, low bigint"
    )
    expected = reference_roots(edges)
    assert dict(connected_components(edges_df).collect()) == expected
    assert dict(zip(*contract_local_components(*np.array(edges).T))) == {
        n: root for n, root in expected.items() if n != root
    }


def test_find_near_duplicates_matches_brute_force(spark, small_data):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(small_data, "documents")}
    roots = reference_components(texts)
    expected = [
        (doc_id, f"{plain_fingerprint(text):016x}", roots[doc_id])
        for doc_id, text in texts.items()
    ]
    assert sorted(
        map(tuple, find_near_duplicates(spark, small_data).collect())
    ) == sorted(expected)


def test_near_duplicate_groups_match_brute_force_with_large_scale_plans(
    spark, many_ranges
):
    texts = [
        None,
        " ",
        *(f"{random_text(n % 3, 400)} {random_text(n, n % 7)}" for n in range(90)),
    ]
    expected = reference_components(dict(enumerate(texts)))
    assert len(set(expected.values())) < len(set(map(plain_fingerprint, texts)))
    assert (
        dict(
            SimHash()
            .groups(documents(spark, texts))
            .select("doc_id", "component_id")
            .collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a B"),
        (None, "x y z"),
        (2, "p q"),
        (7, None),
        (8, ""),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = documents(spark, texts, ids)
    deduplicated_df = SimHash().drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[4], rows[5], rows[6]]
    )


def test_lookup_join_spreads_skewed_key_across_partitions(spark, many_ranges):
    skewed_df = spark.range(4_000).selectExpr("id", "id DIV 4000 AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "7 AS value")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(skewed_df, lookup_df, 2, "key", col("id"))
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id())
            .agg(count("value"))
            .collect()
        ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 800
