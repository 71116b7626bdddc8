"""Shard 64-bit values so that any two within a Hamming radius share a shard, even when the values are heavily skewed.

The bits are split into ``radius + 2`` groups. Two values within the radius match in at least two groups, so each pair
of groups defines a mask, and every value is assigned to one shard per mask, keyed by its masked bits. When too many
values share a key, the bits outside the mask are split into ``radius + 1`` groups, at least one of which must match for
such a pair, and those values are resharded under each extended mask. Few remaining bits allow only a few distinct
values, so the depth is bounded: at most four levels for a radius of 2 and parts of 1,024 values.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from scorelab.llm.joins import join_lookup
from scorelab.operators.relational import union_all
from scorelab.session import materialize_with_count

FINGERPRINT_BITS = 64


def assign_shards(
    nodes_df: DataFrame, n_nodes: int, radius: int, part_size: int, max_parts: int
) -> DataFrame:
    """Shard materialized, distinct ``node`` values, returning ``node``, ``shard``, ``n_parts`` and ``part``.

    The average shard size is half of ``part_size``. Shards larger than ``part_size`` are hash-partitioned into
    ``n_parts`` parts of about that size, and those that would need more than ``max_parts`` are resharded with extended
    masks. A node may appear more than once in its part.
    """
    masks = _initial_masks(radius)
    entries_df = nodes_df.select(
        "node",
        explode(lit(masks.view(np.int64).tolist()).cast("array<bigint>")).alias("mask"),
    )
    n_entries = n_nodes * len(masks)
    n_free_bits = FINGERPRINT_BITS - int(np.bitwise_count(masks).min())
    level_dfs, shard_offset = [], 0
    while True:
        n_shards = max(1, math.ceil(2 * n_entries / part_size))
        shard_key = xxhash64("mask", col("node").bitwiseAND(col("mask")))
        sharded_df = entries_df.withColumn(
            "shard", shard_offset + pmod(shard_key, lit(n_shards))
        )
        sizes_df = sharded_df.groupBy("shard").agg(
            ceil(count("*") / part_size).alias("n_parts")
        )
        large_shards_df, n_large_shards = materialize_with_count(
            sizes_df.filter("n_parts > 1")
        )
        sharded_df = join_lookup(
            sharded_df, large_shards_df, n_large_shards, "shard", col("node")
        ).fillna({"n_parts": 1})

        is_oversized = col("n_parts") > max_parts
        if (
            n_free_bits <= max(radius, math.log2(part_size))
            or large_shards_df.filter(is_oversized).isEmpty()
        ):
            assignments_df = union_all([*level_dfs, sharded_df]).drop("mask")
            return assignments_df.withColumn(
                "part", pmod(xxhash64("node"), col("n_parts"))
            )
        level_dfs.append(sharded_df.filter(~is_oversized))
        extended_df = sharded_df.filter(is_oversized).select(
            "node", explode(_extend_mask(col("mask"), radius)).alias("mask")
        )
        entries_df, n_entries = materialize_with_count(extended_df.distinct())
        shard_offset += n_shards
        n_free_bits -= n_free_bits // (radius + 1)


def _initial_masks(radius: int) -> np.ndarray:
    n_groups = radius + 2
    group_masks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_groups))
        for start in range(n_groups)
    ]
    return np.array(
        [left | right for left, right in combinations(group_masks, 2)], np.uint64
    )


def _extend_mask(mask: Column, radius: int) -> Column:
    """Split the bits outside ``mask`` into ``radius + 1`` groups and return the mask ORed with each group."""
    bits = expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    free_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_with_group(group_index: int) -> Column:
        group_bits = F.filter(free_bits, lambda _, i: i % (radius + 1) == group_index)
        return aggregate(group_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(extend_with_group, range(radius + 1)))
