"""Jobs that export the feature mart to dated CSV snapshots and load those snapshots back."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from scorelab.operators.export_lines import audit_files, classify_files, parse_lines
from scorelab.session import materialize, create_small_df
from scorelab.sources.files import StoragePath
from scorelab.sources.inputs import input_path, read_catalog, read_input, read_mart
from scorelab.sources.outputs import JobOutput
from scorelab.sources.snapshots import (
    DEFAULT_BYTE_CAP,
    describe_schema,
    replay_latest_export,
    require_within_byte_cap,
    get_snapshot_table,
    write_snapshot,
)

WHOLE_MART_BYTE_CAP = 2**50


def export_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_date: datetime.date | None = None,
    byte_cap: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Export the mart as a dated CSV snapshot, subject to a size limit.

    ``export_date`` defaults to today in UTC and ``byte_cap`` to 50 MiB. The size is estimated from file metadata
    before any rows are read; a dry run only reports it and returns an empty DataFrame. Otherwise the snapshot is
    read back and returned, with the same rows as the mart. Re-exporting a date overwrites only that date.
    """
    output = JobOutput(spark, output_dir)
    n_bytes = StoragePath(spark, input_path(data_dir, "feature_mart")).size()
    output.report("size_estimate", n_bytes=n_bytes, dry_run=dry_run)
    catalog = read_catalog(spark, data_dir)
    if dry_run:
        return create_small_df(spark, [], catalog.schema)
    require_within_byte_cap(n_bytes, byte_cap)
    mart_df = read_mart(spark, data_dir, catalog)
    export_date = export_date or datetime.datetime.now(datetime.UTC).date()
    snapshot_table = get_snapshot_table(output.location, "feature_mart", export_date)
    write_snapshot(mart_df, snapshot_table)
    output.write("feature_mart_columns", describe_schema(spark, mart_df.schema))
    return snapshot_table.read()


def mart_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_date: datetime.date = datetime.date(2026, 1, 5),
    byte_cap: int = WHOLE_MART_BYTE_CAP,
    dry_run: bool = False,
) -> DataFrame:
    """Archive the full mart by calling :func:`export_snapshot` with a size limit large enough to fit it."""
    return export_snapshot(
        spark,
        data_dir,
        output_dir,
        export_date=export_date,
        byte_cap=byte_cap,
        dry_run=dry_run,
    )


def snapshot_replay_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the latest CSV export into typed rows, each with its source file name and line number.

    A file whose header violates the schema contract is rejected entirely. Lines with malformed quoting, the wrong
    number of fields or a value that cannot be cast to its column type are quarantined.
    """
    lines_df = read_input(spark, data_dir, "snapshot_lines")
    return replay_latest_export(
        lines_df, read_catalog(spark, data_dir), JobOutput(spark, output_dir)
    )


def snapshot_file_audit(
    spark: SparkSession, data_dir: str, *, byte_cap: int = DEFAULT_BYTE_CAP
) -> DataFrame:
    """Report the size, status and valid and invalid line counts of each export file."""
    catalog = read_catalog(spark, data_dir)
    lines_df = read_input(spark, data_dir, "snapshot_lines")
    files_df = materialize(classify_files(lines_df, catalog))
    return audit_files(files_df, parse_lines(lines_df, files_df, catalog), byte_cap)
