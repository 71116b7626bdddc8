"""Streaming ingestion of the mart's CSV exports as the files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorelab.operators.export_lines import (
    bad_lines,
    classify_files,
    filter_valid_lines,
    parse_lines,
    refused_files,
)
from scorelab.session import run_concurrently, materialize
from scorelab.sources.catalog import MART, Catalog
from scorelab.sources.outputs import JobOutput
from scorelab.streaming.runner import start_foreach_batch


def start_snapshot_ingest(
    lines: DataFrame, output: JobOutput, catalog: Catalog = MART
) -> StreamingQuery:
    """Append valid lines to ``snapshot_rows`` and quarantine the rest. Each file must arrive in one micro-batch."""
    rows_table = output.table("snapshot_rows", partition_by="export_date")
    bad_lines_table = output.table("bad_lines")
    refused_files_table = output.table("refused_files")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = materialize(classify_files(batch_df, catalog))
        parsed_df = materialize(parse_lines(batch_df, files_df, catalog))
        run_concurrently(
            output.spark,
            lambda: rows_table.write(
                filter_valid_lines(parsed_df), "append", batch_id=batch_id
            ),
            lambda: bad_lines_table.write(
                bad_lines(parsed_df), "append", batch_id=batch_id
            ),
            lambda: refused_files_table.write(
                refused_files(files_df, catalog), "append", batch_id=batch_id
            ),
        )

    return start_foreach_batch(lines, output, ingest_batch)
