"""Sources of the feature mart and dataset split for training jobs."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.operators.export_lines import export_date
from scorelab.operators.splits import (
    DatasetSplit,
    apply_split_assignment,
    require_time_order,
    split_by_time,
)
from scorelab.sources.catalog import MART, Catalog
from scorelab.sources.files import StoragePath
from scorelab.sources.inputs import validate_mart, input_path, read_mart
from scorelab.sources.outputs import JobOutput, Table
from scorelab.sources.snapshots import (
    get_latest_snapshot_date,
    read_export_lines,
    replay_latest_export,
    get_snapshot_table,
)


@dataclass(frozen=True)
class LoadedMart:
    """A schema-validated mart with its origin and, if available, its export date."""

    rows: DataFrame
    origin: str
    export_date: datetime.date | None = None

    @classmethod
    def replayed(
        cls,
        lines_df: DataFrame,
        origin: str,
        output: JobOutput,
        catalog: Catalog = MART,
    ) -> LoadedMart:
        """Load the latest CSV export in ``lines_df``, recording rejected files and malformed lines in ``output``."""
        export_df = replay_latest_export(lines_df, catalog, output)
        latest_date = export_df.agg(F.max(export_date())).first()[0]
        if latest_date is None:
            raise FileNotFoundError(
                f"{origin} holds no export with rows that fit the contract"
            )
        return cls(
            export_df.select(*catalog.names),
            f"{origin}, export of {latest_date}",
            latest_date,
        )


@dataclass(frozen=True)
class MartSource:
    """Optional overrides for the mart's source (the data directory by default) and its split assignment.

    Set at most one of ``csv_dir`` (a directory of dated CSV exports), ``snapshot_dir`` (the output directory of a
    snapshot job) and ``table`` (a name in Spark's catalog). If there are several exports or snapshots, the latest is
    read. ``split_dir`` is the ``splits`` table in the output directory of an earlier job.
    """

    csv_dir: str = ""
    snapshot_dir: str = ""
    table: str = ""
    split_dir: str = ""

    def __post_init__(self) -> None:
        if sum(map(bool, (self.csv_dir, self.snapshot_dir, self.table))) > 1:
            raise ValueError(f"the mart can come from one place only, got {self}")

    @property
    def names_a_mart(self) -> bool:
        return bool(self.csv_dir or self.snapshot_dir or self.table)

    def load(
        self, data_dir: str, output: JobOutput, catalog: Catalog = MART
    ) -> LoadedMart:
        """Read the mart, raising if its source is missing or its schema violates the contract."""
        spark = output.spark
        if self.csv_dir:
            return LoadedMart.replayed(
                read_export_lines(spark, self.csv_dir), self.csv_dir, output, catalog
            )
        if self.snapshot_dir:
            snapshot_root = StoragePath(spark, self.snapshot_dir)
            latest_date = get_latest_snapshot_date(snapshot_root, "feature_mart")
            snapshot = get_snapshot_table(snapshot_root, "feature_mart", latest_date)
            return LoadedMart(
                validate_mart(snapshot.read(), catalog),
                str(snapshot.location),
                latest_date,
            )
        if self.table:
            return LoadedMart(
                validate_mart(spark.table(self.table), catalog), f"table {self.table}"
            )
        return LoadedMart(
            read_mart(spark, data_dir, catalog), input_path(data_dir, "feature_mart")
        )

    def assignment(self, output: JobOutput) -> DataFrame:
        """Read the saved split assignment from ``split_dir``."""
        return Table(StoragePath(output.spark, self.split_dir)).read()

    def split(self, mart_df: DataFrame, output: JobOutput) -> DatasetSplit:
        """Apply the saved split assignment as is if ``split_dir`` is set; otherwise create a time-based split."""
        if self.split_dir:
            return apply_split_assignment(mart_df, self.assignment(output))
        split = split_by_time(mart_df)
        require_time_order(split.rows)
        return split
