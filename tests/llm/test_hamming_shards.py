"""Tests that sharding skewed values bounds shard size and preserves all close pairs. All values are synthetic."""

from random import Random

import numpy as np
import pytest

from scorelab.llm.bk_tree import hamming_distance
from scorelab.llm.hamming_shards import assign_shards
from scorelab.session import materialize, create_small_df

PART_SIZE, MAX_PARTS = 16, 6


def make_skewed_values(radius, n_values):
    """Generate close pairs of values that all share the first two bit groups, so they start in the same shard."""
    rng, values = Random(radius), set()
    free_bits = [1 << bit for bit in range(64) if bit % (radius + 2) >= 2]
    while len(values) < n_values:
        value = sum(rng.sample(free_bits, 4))
        values |= {value, value ^ sum(rng.sample(free_bits, radius))}
    return np.array(sorted(values), np.uint64).view(np.int64)


def get_shard_members(spark, values, radius):
    nodes_df = materialize(
        create_small_df(spark, [(value,) for value in values], "node bigint")
    )
    return (
        assign_shards(nodes_df, len(values), radius, PART_SIZE, MAX_PARTS)
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_oversized_shard_is_split_without_separating_close_pairs(spark, radius):
    values = make_skewed_values(radius, 800)
    members = get_shard_members(spark, values.tolist(), radius)
    assert members.groupby("shard").size().max() <= PART_SIZE * MAX_PARTS
    assert (
        members.groupby("shard").n_parts.nunique().max() == 1
        and (members.part < members.n_parts).all()
    )

    shards_by_node = members.groupby("node").shard.agg(set).to_dict()
    close_pairs = np.argwhere(
        np.triu(hamming_distance(values[:, None], values) <= radius, 1)
    )
    assert len(close_pairs) >= len(values) / 2
    assert all(
        shards_by_node[left] & shards_by_node[right]
        for left, right in values[close_pairs]
    )


def test_empty_input_produces_no_shards(spark):
    assert get_shard_members(spark, [], 2).empty
