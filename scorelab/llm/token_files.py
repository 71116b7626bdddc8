"""Token sequences as compact binary files, in ascending order of document id.

Each id is replaced by its frequency rank in the whole corpus, so the most frequent tokens take one byte, and the ranks
are encoded with :mod:`scorelab.llm.stream_vbyte`. A token file directory contains:

``blocks/``
    One file per shard. Each row is a block of consecutive documents: its ``shard``, the ``offset`` of its first token
    in the shard, the documents' ``doc_ids`` and ``lengths``, and the ``control`` and ``data`` bytes. Uncompressed
    Parquet is only a container, which lets Spark commit each shard exactly once on any file system.
``manifest/``
    A JSON document with the rank-to-id mapping and the starting token offset of each shard. It is written last, so
    a directory without it is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, asc_nulls_last, col, lit, xxhash64

from scorelab.llm import stream_vbyte
from scorelab.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    get_value_sizes,
    slice_by_size,
)
from scorelab.session import materialize
from scorelab.sources.files import StoragePath

FORMAT = "ranked-stream-vbyte-1"
BLOCK_SCHEMA = "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary"
TOKENS_PER_BLOCK = 1 << 18
TOKENS_PER_SHARD = 1 << 27

# Exclusive upper bound on token ids, which limits the size of the rank table.
MAX_VOCABULARY = 1 << 22

# Blocks are large rows, so row groups are kept small and their size is checked often.
_CONTAINER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files on any file system supported by Spark."""

    spark: SparkSession
    folder: str

    def write(
        self, sequences: DataFrame, tokens_per_shard: int = TOKENS_PER_SHARD
    ) -> None:
        """Write each row's ``doc_id`` and ``ids`` to the directory, which must not already contain token files.

        A null ``ids`` array is treated as empty. Rows with a duplicate ``doc_id`` are all written, in deterministic
        order, and null ``doc_id`` values sort last. A token id that is null, negative or at least
        :data:`MAX_VOCABULARY` fails the job.
        """
        docs_df = sequences.select(col("doc_id").cast("bigint"), "ids")
        packed = materialize(
            docs_df.mapInArrow(
                _compress_token_ids, "doc_id bigint, length bigint, packed binary"
            )
        )
        counts = (
            packed.mapInArrow(_count_ids, "id bigint, n bigint")
            .groupBy("id")
            .agg(F.sum("n").alias("n"))
        )
        ranking = counts.toArrow().sort_by([("n", "descending"), ("id", "ascending")])
        id_of_rank = ranking["id"].to_numpy()
        n_tokens = int(ranking["n"].to_numpy().sum())
        parallelism = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            n_tokens // TOKENS_PER_BLOCK,
        )
        n_shards = max(1, parallelism, math.ceil(n_tokens / tokens_per_shard))

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("packed")]
        shards = packed.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = shards.mapInArrow(partial(_encode_blocks, id_of_rank), BLOCK_SCHEMA)
        blocks.write.options(**_CONTAINER_OPTIONS).parquet(
            str(self._location / "blocks")
        )

        token_count = aggregate(
            "lengths", lit(0).cast("bigint"), lambda acc, length: acc + length
        )
        shard_sizes = dict(
            self._blocks().groupBy("shard").agg(F.sum(token_count)).collect()
        )
        starts = sizes_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=-1) + 1)
            ]
        )
        manifest = {
            "format": FORMAT,
            "id_of_rank": id_of_rank.tolist(),
            "shard_starts": starts.tolist(),
        }
        (self._location / "manifest").save_document(manifest)

    def read(self) -> DataFrame:
        """Return one row per document with its ``doc_id``, ``ids`` and ``start``, its token offset in the corpus."""
        manifest = (self._location / "manifest").load_document()
        if manifest is None or manifest["format"] != FORMAT:
            raise FileNotFoundError(
                f"{self.folder} holds no finished token files of format {FORMAT}"
            )
        decode = partial(
            _decode_blocks,
            np.array(manifest["id_of_rank"], np.int32),
            manifest["shard_starts"],
        )
        return self._blocks().mapInArrow(
            decode, "doc_id bigint, start bigint, ids array<int>"
        )

    @property
    def _location(self) -> StoragePath:
        return StoragePath(self.spark, self.folder)

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(
            str(self._location / "blocks")
        )


def _compress_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each document's raw ids, which must be materialized and shuffled before they are mapped to ranks."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in filter(len, batches):
        lengths = get_value_sizes(batch["ids"])
        flat_ids = batch["ids"].flatten().fill_null(-1).to_numpy()
        if flat_ids.min(initial=0) < 0 or flat_ids.max(initial=0) >= MAX_VOCABULARY:
            raise ValueError(f"token ids must lie between 0 and {MAX_VOCABULARY - 1}")
        packed = list(
            map(compress, np.split(flat_ids.astype("<u4"), np.cumsum(lengths)[:-1]))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "length": lengths, "packed": packed}
        )


def _iter_decompressed_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield consecutive documents in blocks of about :data:`TOKENS_PER_BLOCK` tokens, with their decompressed ids."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy(), TOKENS_PER_BLOCK):
            rows = batch[row_slice]
            yield rows, np.frombuffer(
                b"".join(map(decompress, rows["packed"].to_pylist())), "<u4"
            )


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for _, ids in _iter_decompressed_blocks(batches):
        updated_counts = np.bincount(ids, minlength=len(counts))
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    seen_ids = np.flatnonzero(counts)
    yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})


def _encode_blocks(
    id_of_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rank_of_id = np.zeros(id_of_rank.max(initial=0) + 1, np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    offset = 0
    for rows, ids in _iter_decompressed_blocks(batches):
        control, data = stream_vbyte.encode(rank_of_id[ids])
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "doc_ids": to_list_array(rows["doc_id"], [0, len(rows)]),
                "lengths": to_list_array(rows["length"], [0, len(rows)]),
                "control": [control],
                "data": [data],
            }
        )
        offset += len(ids)


def _decode_blocks(
    id_of_rank: np.ndarray, shard_starts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            offsets = sizes_to_offsets(block["lengths"])
            ranks = stream_vbyte.decode(block["control"], block["data"], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": shard_starts[block["shard"]]
                    + block["offset"]
                    + offsets[:-1],
                    "ids": to_list_array(id_of_rank[ranks], offsets),
                }
            )
