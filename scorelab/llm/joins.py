"""Join helpers for heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from scorelab.operators import relational
from scorelab.session import materialize_with_count

N_SALTS = 1024


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, n_keys: int, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has ``n_keys`` rows and is unique on ``join_key``.

    Both inputs should be materialized. A small lookup is broadcast. Otherwise rows are salted into :data:`N_SALTS`
    buckets by ``salt_by``, and each lookup row is replicated only for the salts in use, so rare keys add no overhead.
    """
    if n_keys <= relational.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), join_key, "left")
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(N_SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def filter_deduplicated_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents kept by deduplication, preserving all columns.

    ``decisions_df`` has each row's :func:`row_key` as ``row_key``, and a ``kept`` flag. At most one row is kept among
    those with the same id and text. Only dropped or repeated keys are joined, so the texts are not shuffled when there
    are few duplicates.
    """
    key_stats_df = decisions_df.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_keys_df, n_duplicate_keys = materialize_with_count(
        key_stats_df.filter("NOT kept OR n_rows > 1")
    )
    key_column = unique_column_name(docs, "exception")

    def join_on_row_key(keys_df: DataFrame, how: str) -> DataFrame:
        lookup_df = relational.broadcast_if_small(
            keys_df.select(col("row_key").alias(key_column)), n_duplicate_keys
        )
        return docs.join(lookup_df, row_key() == col(key_column), how)

    unique_df = join_on_row_key(duplicate_keys_df, "left_anti")
    repeated_keys_df = duplicate_keys_df.filter("kept")
    if repeated_keys_df.isEmpty():
        return unique_df
    repeated_df = join_on_row_key(repeated_keys_df, "left_semi").select(
        row_key().alias("key"), struct("*").alias("row")
    )
    return unique_df.union(
        repeated_df.groupBy("key")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
