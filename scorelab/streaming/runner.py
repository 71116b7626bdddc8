"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StructType

from scorelab.sources.files import StoragePath
from scorelab.sources.outputs import JobOutput

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows, however late they arrive. State holds a hash of each row rather than the full row."""
    hash_cols = [
        (col(f.name) + 0.0).alias(f.name) if f.dataType == DoubleType() else f.name
        for f in stream_df.schema
    ]
    digest = unhex(sha2(to_json(struct(*hash_cols)), 256))
    return (
        stream_df.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def read_landing_stream(
    landing_dir: StoragePath, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files moved into a landing directory, including those in subdirectories."""
    return (
        landing_dir.spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(str(landing_dir))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output: JobOutput,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be reprocessed after a restart.

    Unless the session configures a state store provider, RocksDB is used so that state can exceed memory.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", str(output.location / "_progress")
    )
    conf = output.spark.conf
    if conf.get(STATE_STORE_SETTING, None):
        return writer.foreachBatch(process_batch).start()
    conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        return writer.foreachBatch(process_batch).start()
    finally:
        conf.unset(STATE_STORE_SETTING)


def replay_as_stream(
    df: DataFrame,
    output: JobOutput,
    start_query: Callable[[DataFrame, JobOutput], StreamingQuery],
    n_batches: int = 3,
    together: Sequence[str] = (),
) -> None:
    """Backfill a streaming job by replaying ``df`` unchanged in several micro-batches, then stop the query.

    Rows with the same values in the ``together`` columns arrive in the same batch. An interrupted replay
    resumes with the batches that are still pending.
    """
    if n_batches < 1:
        raise ValueError(f"at least one batch is needed, got {n_batches}")
    pending_dir = output.location / "waiting"
    landing_dir = output.location / "landing"
    if not pending_dir.exists():
        staging_dir = output.location / f"_draft-{uuid.uuid4().hex}"
        batch_index = pmod(
            xxhash64(*together or [monotonically_increasing_id()]), n_batches
        )
        df.withColumn("delivery", batch_index).write.parquet(
            str(staging_dir), partitionBy="delivery"
        )
        if not _list_delivery_dirs(staging_dir):
            df.write.parquet(str(staging_dir / "delivery=0"))
        staging_dir.move_to(pending_dir)
    landing_dir.make_folder()
    query = start_query(read_landing_stream(landing_dir, df.schema), output)
    try:
        for name in _list_delivery_dirs(pending_dir):
            (pending_dir / name).move_to(landing_dir / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


def _list_delivery_dirs(base_dir: StoragePath) -> list[str]:
    return [name for name in base_dir.names() if name.startswith("delivery=")]
