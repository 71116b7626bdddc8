"""Sort-based exact deduplication.

Spark samples range boundaries, range-partitions the normalised bytes and sorts each partition, spilling to disk if
needed. Identical texts end up adjacent, so comparing the full content of adjacent rows finds every duplicate group
without any risk from hash collisions.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from scorelab.llm.joins import N_SALTS, row_key, filter_deduplicated_rows
from scorelab.operators.relational import materialize_lookup
from scorelab.session import materialize

# Length of the text prefix in the range partitioning key. Keeps the boundary sample small regardless of text length.
SPLITTER_BYTES = 32

_RUN_SCHEMA = (
    "digest binary, group_size bigint, kept boolean, edge bigint, content binary"
)


def remove_whitespace(text: Column | str = "text") -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), string.whitespace, text)


def text_length(text: Column | str = "text") -> Column:
    """Return the length in code points, or 0 for null. As a ``preference``, it keeps the most formatted duplicate."""
    return length(coalesce(text, lit("")))


def find_duplicate_groups(
    docs: DataFrame, content: Column | str = "text", preference: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key`` for each document.

    Documents are grouped by ``content``, with null treated as empty; ``digest`` is the content's SHA-256. Exactly one
    row per group is kept: the one with the highest ``preference``, then the smallest id, with nulls last in both.
    Fully identical rows count as separate group members. Other columns are ignored, and empty input returns no rows.

    The partitioning key includes the digest and the id, so a common prefix or a very large group can be split across
    partitions. Runs at batch boundaries are merged afterwards, again by comparing their full content.
    """
    keyed_df = docs.select(
        coalesce(content, lit("")).cast("binary").alias("content"),
        _dedup_sort_key(lit(0) if preference is None else preference).alias("claim"),
    ).withColumns(
        {
            "head": substring("content", 1, SPLITTER_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    sorted_df = keyed_df.repartitionByRange(
        "head", "digest", "claim.row_key.doc_id"
    ).sortWithinPartitions("head", "digest", "content", "claim")
    sort_key_type = keyed_df.schema["claim"].dataType
    schema = (
        StructType.fromDDL(_RUN_SCHEMA)
        .add("claim", sort_key_type)
        .add("best", sort_key_type)
    )
    runs_df = materialize(
        sorted_df.drop("head").mapInArrow(_find_duplicate_runs, schema)
    )
    boundary_df = runs_df.filter("edge IS NOT NULL")
    return _select_group_columns(runs_df.filter("edge IS NULL")).union(
        _select_group_columns(_merge_boundary_runs(boundary_df))
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | str = "text", preference: Column | None = None
) -> DataFrame:
    """Keep one row per group, as selected by :func:`find_duplicate_groups`, preserving all columns."""
    return filter_deduplicated_rows(
        docs, find_duplicate_groups(docs, content, preference)
    )


def _dedup_sort_key(preference: Column) -> Column:
    """Build a sort key that orders the row to keep first."""
    return struct(
        preference.isNull().alias("unranked"),
        (-preference).alias("rank"),
        row_key().alias("row_key"),
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of identical content in sorted batches.

    Runs with the batch's first or last digest may continue in another batch. Each such boundary run gets a unique id
    in ``edge``, and its first row retains the content for merging.
    """
    run_id_offset = TaskContext.get().partitionId() << 36
    for batch in filter(len, batches):
        content = batch["content"]
        digest = batch["digest"]
        is_run_start = np.concatenate([[True], pc.not_equal(content[1:], content[:-1])])
        run_index = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        is_interior = ~np.asarray(pc.is_in(digest, digest.take([0, len(batch) - 1])))
        yield pa.record_batch(
            {
                "digest": digest,
                "group_size": np.bincount(run_index)[run_index],
                "kept": is_run_start,
                "edge": pa.array(
                    run_id_offset + run_starts[run_index], pa.int64(), mask=is_interior
                ),
                "content": content.take(
                    pa.array(np.arange(len(batch)), mask=is_interior | ~is_run_start)
                ),
                "claim": batch["claim"],
                "best": batch["claim"].take(run_starts[run_index]),
            }
        )
        run_id_offset += len(batch)


def _merge_boundary_runs(boundary_df: DataFrame) -> DataFrame:
    """Merge boundary runs with identical content, giving each row its group's total size and minimum sort key.

    A very large group has one run in every batch it spans, so the join back to the runs is salted to avoid skew.
    """
    runs_df = boundary_df.filter("kept").withColumn(
        "salt", pmod(xxhash64("edge"), lit(N_SALTS))
    )
    groups_df = runs_df.groupBy("content").agg(
        F.min(struct("best", "edge")).alias("winner"),
        F.sum("group_size").alias("total"),
        collect_set("salt").alias("salts"),
    )
    salted_df = groups_df.select(
        "content", explode("salts").alias("salt"), "winner", "total"
    )
    lookup_df = materialize_lookup(
        runs_df.join(salted_df.hint("merge"), ["content", "salt"]).select(
            "edge", "winner", "total"
        )
    )
    return boundary_df.join(lookup_df, "edge").selectExpr(
        "claim",
        "digest",
        "winner.best AS best",
        "total AS group_size",
        "kept AND edge = winner.edge AS kept",
    )


def _select_group_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "claim.row_key.doc_id AS doc_id",
        "best.row_key.doc_id AS keep_id",
        "group_size",
        "kept",
        "digest",
        "claim.row_key AS row_key",
    )
