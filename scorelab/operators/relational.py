"""Join, deduplication and reshaping helpers shared across operators."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    isnull,
    lit,
    spark_partition_id,
    stack,
    struct,
    when,
    xxhash64,
)

from scorelab.defaults import SEED
from scorelab.session import materialize_with_count

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_AGGREGATION = 400_000
SAMPLES_PER_AGGREGATION = 100


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most :data:`MAX_BROADCAST_ROWS`; otherwise return ``rows`` unchanged."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate so it can be joined back on potentially skewed keys.

    A small result is broadcast. A large one gets its own shuffle, so adaptive query execution can split
    skewed partitions, which it cannot do if the join reuses the aggregation's partitioning.
    """
    return broadcast_if_small(*materialize_with_count(rows))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as in ``groupBy``."""
    if not keys:
        raise ValueError("at least one grouping column is needed")
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (expr(f"`{key}` <=> `{alias}`") for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, salting null keys (which never match) so they do not skew a single partition."""
    left_key = struct(
        F.col(key).alias("key"),
        when(isnull(key), xxhash64(*rows.columns)).alias("salt"),
    )
    right_key = struct(
        F.col("_key").alias("key"), lit(None).cast("bigint").alias("salt")
    )
    return rows.join(
        lookup_df.withColumnRenamed(key, "_key"), left_key == right_key, "left"
    ).drop("_key")


def distinct_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows, partitioned by ``keys`` so that grouping by them needs no further shuffle.

    With few duplicates, a plain ``distinct`` builds a hash table of each entire input split. Here the partition
    count scales with the row count instead. If sampling detects a skewed key, rows are first deduplicated within
    each input split. The result is the same either way.
    """
    n_rows = rows.count()
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / ROWS_PER_AGGREGATION),
    )
    if n_rows > ROWS_PER_AGGREGATION:
        sample_fraction = min(1.0, SAMPLES_PER_AGGREGATION / ROWS_PER_AGGREGATION)
        key_counts_df = (
            rows.select(*keys)
            .sample(sample_fraction, SEED)
            .groupBy(*keys)
            .agg((count("*") / sample_fraction).alias("_size"))
        )
        if not key_counts_df.filter(
            F.col("_size") > ROWS_PER_AGGREGATION / 2
        ).isEmpty():
            salted_df = rows.withColumn("_split", spark_partition_id())
            rows = (
                salted_df.repartition(n_partitions, *salted_df.columns)
                .distinct()
                .drop("_split")
            )
    return rows.repartition(n_partitions, *keys).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_entries(entries: Mapping[str | int, Sequence[Column]]) -> Column:
    """Return a generator expression that emits one row per entry: its key followed by its values."""
    return stack(
        lit(len(entries)),
        *(
            col
            for key, value_cols in entries.items()
            for col in (lit(key), *value_cols)
        ),
    )


def melt(
    rows: DataFrame,
    keep: Sequence[str | Column],
    value_cols: Mapping[str, Column],
    name: str,
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and ``value_cols`` entry, with the entry's key in column ``name``."""
    return rows.select(
        *keep,
        explode_entries({key: [col] for key, col in value_cols.items()}).alias(
            name, value
        ),
    )


def filter_latest_date(rows: DataFrame, date_col: str) -> DataFrame:
    """Filter to the latest date. The date is collected as a literal to enable predicate pushdown."""
    return rows.filter(F.col(date_col) == lit(rows.agg(F.max(date_col)).first()[0]))


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order`` for each key.

    Uses an aggregate rather than a window so that skewed keys are reduced map-side before the shuffle.
    """
    value_cols = [
        col_name for col_name in rows.columns if col_name not in (*keys, *order)
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").select(*rows.columns)


def single_partition_key(name: str) -> Column:
    """Return a window key that puts all rows in one partition. Use only on tables known to be small.

    The key is derived from an arbitrary column because Spark treats a literal key as unpartitioned and warns.
    """
    return expr(f"hash(`{name}`) % 1")


def global_rank(order: Column, name: str) -> Column:
    """Return the row number by ``order``, then by column ``name``, for a small table with one row per mart column."""
    return F.row_number().over(
        Window.partitionBy(single_partition_key(name)).orderBy(order, name)
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col`` if given.

    Spark also applies the limit map-side, so a large group is never shuffled to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_n_df = rows.withColumn("_position", row_number).filter(F.col("_position") <= n)
    return (
        top_n_df.withColumnRenamed("_position", rank_col)
        if rank_col
        else top_n_df.drop("_position")
    )
