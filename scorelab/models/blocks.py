"""Training rows cached on the executors as NumPy blocks, for iterative training.

This is the only module that uses RDDs, for the same reason Spark ML does: a pass over cached blocks needs no query
planning, code generation or row conversion.
"""

from __future__ import annotations

import hashlib
import math
import pickle
import zlib
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, groupby, starmap
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from scorelab.session import get_checkpoint_dir

Block = dict[str, Any]
PartialSums = dict[Hashable, Sequence[Any]]

# Rows per task: the minimum justifies the task's startup overhead, and the maximum is a soft limit.
MIN_TASK_ROWS = 15_000
MAX_TASK_ROWS = 1_000_000
MAX_BLOCK_ROWS = 65_536

# Up to this many partial sums per pass are collected directly. Beyond that they are merged on the executors first.
MERGE_FAN_IN = 24
SUMS_PER_MERGE = 256


def truncate_row_hashes(rows: pa.Table) -> np.ndarray:
    """Return the upper 32 bits of each ``row_hash``, as used by :func:`sample_mask`."""
    return (rows["row_hash"].to_numpy() >> 32).astype(np.uint32)


def sample_mask(
    row_hash: np.ndarray, seed: int, sample_id: int, share: float
) -> np.ndarray:
    """Return a boolean mask of the rows in random sample ``sample_id``. Membership is deterministic for each row."""
    multiplier = (
        int.from_bytes(hashlib.sha256(f"{seed}:{sample_id}".encode()).digest()[:4]) | 1
    )
    return row_hash * np.uint32(multiplier) <= np.uint32(share * (2**32 - 1))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1.0 / (1.0 + np.exp(np.minimum(-log_odds, 80.0)))


def _merge_sums(total: PartialSums, more: PartialSums) -> PartialSums:
    for key, values in more.items():
        total[key] = (
            [a + b for a, b in zip(total[key], values, strict=True)]
            if key in total
            else values
        )
    return total


def _partition_sums(
    n_merges: int, sums: PartialSums
) -> Iterable[tuple[int, PartialSums]]:
    """Hash-partition the sums by key, returning ``(partition id, sums)`` pairs for the merge tasks."""
    partitions: dict[int, PartialSums] = {}
    for key, values in sums.items():
        partitions.setdefault(zlib.crc32(repr(key).encode()) % n_merges, {})[
            key
        ] = values
    return partitions.items()


def repartition_by_set(
    rows: DataFrame, sizes: Sequence[int], min_task_rows: int = MIN_TASK_ROWS
) -> DataFrame:
    """Distribute each set by row hash over a number of partitions proportional to its size, and at least two.

    Each task therefore processes only some of the sets, and returns statistics only for their models.
    """
    n_rows = max(sum(sizes), 1)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        2, min(n_cores, n_rows // min_task_rows), math.ceil(n_rows / MAX_TASK_ROWS)
    )
    if n_tasks > n_cores:
        # Every pass waits for its last wave of tasks, so round up to keep all cores busy in that wave too.
        n_tasks += -n_tasks % n_cores
    shard_counts = [max(2, round(n_tasks * size / n_rows)) for size in sizes]
    offset, n_shards = (
        lit(values)[col("set_id")]
        for values in ([0, *accumulate(shard_counts)], shard_counts)
    )
    partition_id = ((offset + pmod("row_hash", n_shards)) % n_tasks).cast("int")
    return rows.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "set_id", "row_hash"
    )


def split_sets(
    batches: Iterable[pa.RecordBatch], max_rows: int = MAX_BLOCK_ROWS
) -> Iterator[tuple[int, pa.Table]]:
    """Split one partition from :func:`repartition_by_set` into single-set chunks, yielding ``(set_id, chunk)``.

    Runs on the executors and reads at most one batch ahead of the current chunk, regardless of partition size.
    """
    for set_id, set_batches in groupby(_split_batches_by_set(batches), itemgetter(0)):
        buffered = []
        for _, batch in set_batches:
            table = pa.Table.from_batches([*buffered, batch])
            while len(table) > max_rows:
                yield set_id, table[:max_rows]
                table = table[max_rows:]
            buffered = table.to_batches()
        yield set_id, table


def _split_batches_by_set(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for set_id, start, length in zip(
            *np.unique(batch["set_id"], return_index=True, return_counts=True)
        ):
            yield int(set_id), batch.slice(start, length)


class BlockDataset:
    """Rows with a ``set_id`` and a ``row_hash``, packed into cached blocks that each belong to one set.

    ``sizes`` gives the row count of each set. ``pack_fn`` converts a set id and a chunk of its rows to named arrays;
    each block also includes ``set_id`` and ``row_hash``. Set ``is_dealt`` to skip the shuffle for rows already
    partitioned by :func:`repartition_by_set`. Exiting the context manager unpersists the blocks.
    """

    def __init__(
        self,
        rows: DataFrame,
        sizes: Sequence[int],
        pack_fn: Callable[[int, pa.Table], Mapping[str, Any]],
        block_rows: int = MAX_BLOCK_ROWS,
        is_dealt: bool = False,
    ) -> None:
        def pack_chunk(set_id: int, chunk: pa.Table) -> pa.RecordBatch:
            block = {
                "set_id": set_id,
                "row_hash": truncate_row_hashes(chunk),
                **pack_fn(set_id, chunk),
            }
            return pa.record_batch({"block": [pickle.dumps(block)]})

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # A loop would keep each chunk and its block in memory while the next one is read.
            return starmap(pack_chunk, split_sets(batches, block_rows))

        get_checkpoint_dir(rows.sparkSession)
        packed_df = (rows if is_dealt else repartition_by_set(rows, sizes)).mapInArrow(
            pack_partition, "block binary"
        )
        self._serialised: dict[Callable, bytes] = {}
        self._cached: list[RDD] = []
        self._cache(packed_df.rdd.map(lambda row: pickle.loads(row[0])))
        self._n_tasks = self._cached[0].getNumPartitions()
        self._n_shares = 1
        self._n_keys = 1

    def __enter__(self) -> BlockDataset:
        return self

    def __exit__(self, *_: object) -> None:
        self._release(keep=0)

    def share_work(self, max_splits: int) -> None:
        """Use idle cores by running several tasks per partition, each on the ``block["share"]`` slice of the work."""
        self._n_shares = max(
            1,
            min(
                max_splits, self._cached[-1].context.defaultParallelism // self._n_tasks
            ),
        )

    def expect_keys(self, n_keys: int) -> None:
        """Set how many keys later passes return. With many keys, executors merge the sums before they are collected."""
        self._n_keys = n_keys

    def total(self, map_fn: Callable[..., PartialSums], *args: Any) -> PartialSums:
        """Run one pass over the blocks, summing by key the arrays returned by ``map_fn(block, *args)``."""
        load_fn = self._ship(map_fn, args)
        cached_rdd = self._cached[-1]
        n_tasks = self._n_tasks
        n_shares = self._n_shares
        n_keys = self._n_keys

        def sum_partition(
            partition_id: int, blocks: Iterator[Block]
        ) -> Iterator[PartialSums]:
            share = slice(partition_id // n_tasks, None, n_shares)
            yield reduce(
                _merge_sums,
                map(load_fn(), ({**block, "share": share} for block in blocks)),
                {},
            )

        replicated_rdd = (
            cached_rdd
            if n_shares == 1
            else cached_rdd.context.union([cached_rdd] * n_shares)
        )
        partial_sums = replicated_rdd.mapPartitionsWithIndex(sum_partition)
        if n_keys > 1 and n_tasks > 2 and n_tasks * n_keys > MERGE_FAN_IN:
            n_merges = min(n_keys, math.ceil(n_tasks * n_keys / SUMS_PER_MERGE))
            shuffled = (
                partial_sums.flatMap(partial(_partition_sums, n_merges))
                .partitionBy(n_merges, int)
                .values()
            )
            sums = reduce(
                _merge_sums,
                shuffled.mapPartitions(
                    lambda part: [reduce(_merge_sums, part, {})]
                ).collect(),
            )
        elif n_tasks * n_shares <= MERGE_FAN_IN:
            sums = reduce(_merge_sums, partial_sums.collect())
        else:
            sums = partial_sums.treeReduce(
                _merge_sums, math.ceil(math.log(n_tasks * n_shares, MERGE_FAN_IN))
            )
        self._release(keep=1)
        return sums

    def update(
        self, update_fn: Callable[..., Block], *args: Any, checkpoint: bool = False
    ) -> None:
        """Lazily apply ``update_fn`` to every block, optionally checkpointing to shared storage to truncate lineage."""
        load_fn = self._ship(update_fn, args)
        self._cache(
            self._cached[-1].mapPartitions(lambda blocks: map(load_fn(), blocks))
        )
        if checkpoint:
            self._cached[-1].checkpoint()

    def _ship(
        self, func: Callable, args: tuple
    ) -> Callable[[], Callable[[Block], Any]]:
        """Serialize ``func`` once for all passes, snapshot its plain-data ``args``, and return a loader for both."""
        if func not in self._serialised:
            self._serialised[func] = cloudpickle.dumps(func)
        pickled_func = self._serialised[func]
        pickled_args = pickle.dumps(args)

        def deserialize() -> Callable[[Block], Any]:
            loaded_func = pickle.loads(pickled_func)
            loaded_args = pickle.loads(pickled_args)
            return lambda block: loaded_func(block, *loaded_args)

        return deserialize

    def _cache(self, blocks: RDD) -> None:
        # The blocks are already bytes. A serialized storage level would compress them, and every pass would then
        # have to decompress them.
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
