"""Output tables with atomic commits, and the job output directory that contains them."""

from __future__ import annotations

import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scorelab.operators.relational import null_safe_join
from scorelab.session import (
    collect_bounded,
    run_concurrently,
    get_checkpoint_dir,
    create_small_df,
)
from scorelab.sources.files import StoragePath

log = logging.getLogger(__name__)

MAX_PARTITIONS = 100_000

# Compact a size tier once it has this many writes. Writes up to SMALL_WRITE_BYTES all share the lowest tier.
COMPACTION_FAN_IN = 8
SMALL_WRITE_BYTES = 1 << 20

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

WriteMode = Literal["replace", "append", "replace_partitions"]


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str = "parquet"
    write_options: Mapping[str, Any] = field(default_factory=dict)
    read_options: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A single-writer table with atomic commits, so readers never see a partial write.

    Each write goes to a new staging directory and is committed by saving a manifest that lists
    the active directories. A job that fails before the commit leaves the previous data intact.
    Superseded directories are not deleted; see :meth:`unused_folders`.

    Appends use size-tiered compaction, which keeps the manifest small and rewrites each row only a logarithmic
    number of times. If appended rows supersede earlier ones, ``resolve`` selects the current rows, both on
    read and during compaction.
    """

    location: StoragePath
    partition_by: str | None = None
    file_format: FileFormat = FileFormat()
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        return self._manifest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows that is unaffected by later writes."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return self._resolved(
            manifest["folders"], StructType.fromJson(manifest["schema"])
        )

    def write(
        self,
        rows: DataFrame,
        mode: WriteMode = "replace",
        *,
        also_replace: Callable[[str | None], bool] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Stage ``rows``, validate the staged data with ``check``, and commit unless it raises.

        ``replace_partitions`` overwrites only the partitions present in ``rows`` and those whose string value
        satisfies ``also_replace``. Streaming writers pass ``batch_id`` so that a replayed micro-batch is a no-op.
        """
        prev_manifest = self._manifest() or {"folders": [], "batch_id": -1}
        if batch_id is not None and batch_id <= prev_manifest["batch_id"]:
            return
        staged_folders = self._stage(rows)
        if check:
            check(self._load(staged_folders, rows.schema))
        affected_partitions = set(map(_parse_partition_value, staged_folders))
        if also_replace:
            affected_partitions.update(
                filter(
                    also_replace, map(_parse_partition_value, prev_manifest["folders"])
                )
            )
        retained_folders = {
            "replace": [],
            "append": prev_manifest["folders"],
            "replace_partitions": [
                f
                for f in prev_manifest["folders"]
                if _parse_partition_value(f) not in affected_partitions
            ],
        }[mode]
        batch_id = prev_manifest["batch_id"] if batch_id is None else batch_id
        folders = retained_folders + staged_folders
        sizes = {}
        if mode == "append":
            folders, sizes = self._compacted(
                folders, prev_manifest.get("sizes", {}), rows.schema
            )
        manifest = {
            "folders": folders,
            "sizes": sizes,
            "batch_id": batch_id,
            "schema": rows.schema.jsonValue(),
        }
        (self.location / "_manifests").save_document(manifest)

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table. Rows with the same key must be in the same partition."""
        return (
            null_safe_join(rows, self._read_beside(rows).select(*key), key, "anti")
            if self.exists()
            else rows
        )

    def append_unseen(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append only rows with new keys, making replays and restarts idempotent."""
        self.write(self.unseen(rows, key), "append")

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows``, overwriting affected partitions with ``combine`` applied to the existing and new rows."""
        union_df = self._read_beside(rows).unionByName(rows) if self.exists() else rows
        self.write(combine(union_df), "replace_partitions", batch_id=batch_id)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, which the storage owner may clean up."""
        manifest = self._manifest() or {"folders": []}
        active_dirs = set(map(_parse_write_dir, manifest["folders"]))
        unused_dirs = [
            name
            for name in self.location.names()
            if name.startswith("write=") and name not in active_dirs
        ]
        return [str(self.location / name) for name in unused_dirs]

    def _compacted(
        self, folders: list[str], cached_sizes: Mapping[str, int], schema: StructType
    ) -> tuple[list[str], dict[str, int]]:
        """Compact every full size tier and return the resulting directories and the size of each write in bytes."""
        write_dirs = set(map(_parse_write_dir, folders))
        sizes = {
            write_dir: cached_sizes.get(write_dir) or (self.location / write_dir).size()
            for write_dir in write_dirs
        }
        tiers = defaultdict(set)
        for write_dir, size in sizes.items():
            tiers[
                math.ceil(
                    math.log(max(1.0, size / SMALL_WRITE_BYTES), COMPACTION_FAN_IN)
                )
            ].add(write_dir)
        full_tier = next(
            (tier for tier in tiers.values() if len(tier) >= COMPACTION_FAN_IN), None
        )
        if full_tier is None:
            return folders, sizes
        compacted_folders = self._stage(
            self._resolved(
                [f for f in folders if _parse_write_dir(f) in full_tier], schema
            ).hint("rebalance")
        )
        return self._compacted(
            [f for f in folders if _parse_write_dir(f) not in full_tier]
            + compacted_folders,
            sizes,
            schema,
        )

    def _resolved(self, folders: list[str], schema: StructType) -> DataFrame:
        df = self._load(folders, schema)
        return self.resolve(df) if self.resolve else df

    def _read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows, pruned to the partitions present in ``rows`` plus the null partition."""
        if self.partition_by is None:
            return self.read()
        affected_partitions = collect_bounded(
            rows.select(self.partition_by).distinct(), MAX_PARTITIONS, "partitions"
        )
        partition_col = col(self.partition_by)
        return self.read().filter(
            partition_col.isin([row[0] for row in affected_partitions])
            | partition_col.isNull()
        )

    def _manifest(self) -> dict[str, Any] | None:
        return (self.location / "_manifests").load_document()

    def _stage(self, rows: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        writer = rows.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.save(str(self.location / write_dir), partitionBy=self.partition_by)
        if self.partition_by is None:
            return [write_dir]
        names = (self.location / write_dir).names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return create_small_df(spark, [], schema)
        reader = spark.read.format(self.file_format.name).schema(schema)
        reader = reader.options(
            basePath=str(self.location), **self.file_format.read_options
        )
        return reader.load([str(self.location / folder) for folder in folders]).select(
            *schema.names
        )


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str | None:
    """Parse the partition value from ``write=<id>/<column>=<value>``: None if null, empty if unpartitioned."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value == NULL_PARTITION else value


class JobOutput:
    """The output directory for a job's tables and reports.

    ``folder`` defaults to a new directory under the session's checkpoint directory. Reuse the same
    ``folder`` to overwrite earlier results or to resume an interrupted run.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.location = StoragePath(
            spark, folder or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        )
        log.info("writing to %s", self.location)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.location / name, partition_by)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named table and read it back."""
        table = self.table(name, partition_by)
        table.write(rows)
        return table.read()

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and read them back, keyed by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def report(self, name: str, /, **results: Any) -> None:
        """Log ``results`` and save them as a JSON report."""
        log.info("%s: %s", name, results)
        (self.location / name).save_document(results)

    def read_report(self, name: str) -> dict[str, Any] | None:
        return (self.location / name).load_document()
