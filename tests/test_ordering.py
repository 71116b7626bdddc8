"""Test that ranks and running totals are exact and that large groups are split across tasks."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from scorelab.operators.ordering import (
    KeyRanges,
    get_keys_at_positions,
    with_row_number,
    with_running_totals,
)
from scorelab.session import materialize, create_small_df
from tests.support import assert_same_rows, physical_plan, session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: half of the rows share a group key, and half of those tie on the first sort key."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(200)}"]),
            rng.choice([0.5, 0.5, None, rng.random()]),
            f'é"\n{i}',
            rng.randrange(5),
        )
        for i in range(4_000)
    ]
    return materialize(
        create_small_df(spark, rows, "g string, x double, id string, v bigint")
    )


@pytest.mark.parametrize(
    ("by", "descending", "partitions"),
    [(["g"], False, 1), (["g"], True, 50), ([], True, 7)],
)
def test_running_totals_match_window_function(
    spark, skewed, many_ranges, by, descending, partitions
):
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(
        *map(desc if descending else asc, ["x", "id"])
    )
    expected_df = skewed.withColumns(
        {
            "cum_v": F.sum("v").over(ordered_window),
            "total_v": F.sum("v").over(group_window),
        }
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        actual_df = with_running_totals(
            skewed.repartition(partitions),
            by,
            ["x", "id"],
            ["v"],
            descending=descending,
        )
        assert_same_rows(actual_df, expected_df)


def test_key_ranges_split_skewed_groups_and_ties(skewed):
    ranges = KeyRanges(skewed, ["g", "x", "id"], 4_000, rows_per_range=100)
    range_sizes = Counter(
        row.range_no for row in ranges.place(skewed, "range_no").collect()
    )
    assert len(range_sizes) >= 30 and max(range_sizes.values()) < 250


def test_key_ranges_scale_to_thousands_of_ranges(spark):
    df = spark.range(50_000)
    ranges = KeyRanges(df, ["id"], 50_000, rows_per_range=10)
    assert ranges.count == 5_000
    assert [
        row.id for row in ranges.place(df, "r").filter("r = 4321").collect()
    ] == list(range(43_210, 43_220))


def get_max_partition_size(df):
    with session_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return max(
            Counter(
                row.task
                for row in df.withColumn("task", spark_partition_id()).collect()
            ).values()
        )


def test_small_table_is_ranked_in_single_partition(skewed):
    assert (
        get_max_partition_size(with_row_number(skewed, [], ["id"], "position")) == 4_000
    )


def test_global_rank_avoids_single_partition(skewed, many_ranges):
    ranked_df = with_row_number(skewed, [], ["id"], "position")
    assert (
        "SinglePartition" not in physical_plan(ranked_df)
        and get_max_partition_size(ranked_df) < 2_000
    )
    assert [row.position for row in ranked_df.orderBy("id").collect()] == list(
        range(1, 4_001)
    )


def test_looks_up_keys_by_position(skewed):
    ids = sorted(row.id for row in skewed.collect())
    positions = [1, 1_234, 1_234, 4_000]
    assert [
        key.id for key in get_keys_at_positions(skewed, ["id"], positions, 4_000)
    ] == [ids[pos - 1] for pos in positions]
    with pytest.raises(ValueError):
        get_keys_at_positions(skewed, ["id"], [0], 4_000)


def test_running_totals_handle_empty_input(skewed, many_ranges):
    assert (
        with_running_totals(
            skewed.filter("v < 0"), ["g"], ["id"], ["v"], n_rows=4_000
        ).count()
        == 0
    )
