"""Tests for sort-based exact deduplication."""

import hashlib
from collections import Counter

from pyspark.sql.functions import lit

from scorelab.llm import exact_dedup, jobs_sql
from scorelab.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    text_length,
    remove_whitespace,
)
from scorelab.llm.jobs import find_exact_duplicates
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_records, run_sql, session_settings

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_job_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        find_exact_duplicates(spark, medium_data),
        run_sql(jobs_sql.EXACT_DUPLICATES_SQL, medium_data),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    long_text = "x" * 2_000_000
    texts = [
        "ab",
        "a b",
        "a\x0bb",
        "a\u00a0b",
        None,
        "",
        " ",
        "AB",
        long_text + "1",
        long_text + "2",
        long_text + "\n1",
    ]
    rows = to_records(
        find_duplicate_groups(
            documents(spark, texts), remove_whitespace(), text_length()
        ).orderBy("doc_id")
    )
    assert [row["keep_id"] for row in rows] == [1, 1, 1, 3, 6, 6, 6, 7, 10, 9, 10]
    assert [row["group_size"] for row in rows] == [3, 3, 3, 1, 3, 3, 3, 1, 2, 1, 2]
    assert all(row["kept"] == (row["doc_id"] == row["keep_id"]) for row in rows)
    assert rows[1]["digest"] == hashlib.sha256(b"ab").digest()


def test_groups_merge_across_batches_and_partitions_despite_hash_collisions(
    spark, many_ranges, monkeypatch
):
    texts = [
        "a common opening that outlasts any splitter "
        + ("hot" if i % 3 else str(i % 50))
        for i in range(300)
    ]
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda content, bits: lit("00"))
    with session_settings(spark, SMALL_BATCH_CONF):
        rows = to_records(
            find_duplicate_groups(documents(spark, texts).repartition(5)).orderBy(
                "doc_id"
            )
        )
    expected = [
        (texts.index(text), texts.count(text), texts.index(text) == i)
        for i, text in enumerate(texts)
    ]
    assert [
        (row["keep_id"], row["group_size"], row["kept"]) for row in rows
    ] == expected


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    pairs = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (2, "a"),
        (3, None),
        (4, ""),
    ]
    ids, texts = zip(*pairs, strict=True)
    docs = documents(spark, texts, ids)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(1, "a"), (1, "b"), (None, "c"), (3, None)]
    )
