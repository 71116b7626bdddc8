"""Date-stamped CSV snapshots of the mart, for rerunning an analysis without the warehouse."""

from __future__ import annotations

import datetime
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from scorelab.defaults import SNAPSHOT_KEY_COLS
from scorelab.errors import SizeLimitError
from scorelab.functions.text import PARSERS
from scorelab.operators.export_lines import (
    bad_lines,
    classify_files,
    filter_valid_lines,
    filter_latest_export,
    parse_lines,
    refused_files,
)
from scorelab.operators.ordering import with_row_number
from scorelab.session import materialize, create_small_df
from scorelab.sources.catalog import MART, SPARK_TYPES, Catalog, ColumnSpec
from scorelab.sources.files import StoragePath
from scorelab.sources.outputs import FileFormat, JobOutput, Table

DEFAULT_BYTE_CAP = 50 * 1024 * 1024

# Multiline CSV files are not splittable across tasks, so limit the size of each file.
MAX_ROWS_PER_FILE = 2_000_000

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them when
# nullValue is non-empty, so use a random sentinel that cannot collide with real data.
LOSSLESS_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        **_PRESERVE_WHITESPACE,
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    },
    read_options={
        **_CSV_DIALECT,
        **_PRESERVE_WHITESPACE,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)


def require_within_byte_cap(n_bytes: int, byte_cap: int | None = None) -> None:
    """Raise :class:`SizeLimitError` if the input size exceeds ``byte_cap``; ``None`` uses the default cap."""
    byte_cap = DEFAULT_BYTE_CAP if byte_cap is None else byte_cap
    if n_bytes > byte_cap:
        raise SizeLimitError(
            f"the input holds {n_bytes:,} bytes, above the cap of {byte_cap:,}"
        )


def get_snapshot_table(
    base_dir: StoragePath, name: str, export_date: datetime.date
) -> Table:
    """Return the snapshot of table ``name`` for the given export date."""
    return Table(
        base_dir / f"{name}_{export_date.isoformat()}", file_format=LOSSLESS_CSV
    )


def write_snapshot(mart: DataFrame, snapshot: Table) -> None:
    """Overwrite the snapshot with the mart's rows, sorted by employee."""
    # The unique trailing sort key lets the range partitioner split a skewed key across partitions.
    sorted_df = mart.withColumn("position", monotonically_increasing_id()).orderBy(
        *SNAPSHOT_KEY_COLS, "position"
    )
    snapshot.write(sorted_df.drop("position"))


def get_latest_snapshot_date(base_dir: StoragePath, name: str) -> datetime.date:
    """Return the export date of the latest fully written snapshot of table ``name``."""
    snapshot_pattern = re.compile(
        rf"{re.escape(name)}_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
    )
    for match in filter(
        None, map(snapshot_pattern.fullmatch, reversed(base_dir.names()))
    ):
        if Table(base_dir / match[0]).exists():
            return datetime.date.fromisoformat(match[1])
    raise FileNotFoundError(f"{base_dir} holds no snapshot of {name}")


def read_latest_snapshot(base_dir: StoragePath, name: str) -> DataFrame:
    """Read the latest fully written snapshot of table ``name``."""
    return get_snapshot_table(
        base_dir, name, get_latest_snapshot_date(base_dir, name)
    ).read()


def replay_latest_export(
    lines: DataFrame, catalog: Catalog, output: JobOutput
) -> DataFrame:
    """Write and return the parsed rows of the latest export in ``lines``, quarantining invalid lines and files."""
    lines = filter_latest_export(lines)
    files_df = materialize(classify_files(lines, catalog))
    parsed_df = materialize(parse_lines(lines, files_df, catalog))
    return output.write_all(
        snapshot_rows=filter_valid_lines(parsed_df).drop("export_date"),
        bad_lines=bad_lines(parsed_df),
        refused_files=refused_files(files_df, catalog),
    )["snapshot_rows"]


def read_csv_export(
    spark: SparkSession, path: str, catalog: Catalog = MART
) -> DataFrame:
    """Read externally exported CSV files that contain the catalog's columns in any consistent order.

    The header is validated eagerly; a malformed line or value fails the action that reads it.
    """
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"there is no CSV export at {path}")
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    catalog.check_names(raw_df.columns)

    def parse_column(spec: ColumnSpec) -> Column:
        name = spec.column_name
        parse_error = raise_error(concat(lit(f"{name} is no {spec.data_type}: "), name))
        return when(
            isnotnull(name), coalesce(PARSERS[spec.data_type](name), parse_error)
        ).alias(name)

    return raw_df.select(*map(parse_column, catalog.columns))


def read_export_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files into the ``snapshot_lines`` schema, for jobs that quarantine bad lines.

    Large files are still read in parallel; lines are numbered by block offset, then by position in the block.
    """
    lines = spark.read.text(input_dir, lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS at",
        "value",
    )
    numbered_df = with_row_number(lines, ["file_name"], ["block", "at"], "line_no")
    return numbered_df.selectExpr("file_name", "line_no", "value AS line_text")


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return the position, name, warehouse type and nullability of each column in ``schema``."""
    type_names = {spark_type: name for name, spark_type in SPARK_TYPES.items()}
    rows = [
        (
            position,
            field.name,
            type_names.get(field.dataType, field.dataType.simpleString().upper()),
            "YES" if field.nullable else "NO",
        )
        for position, field in enumerate(schema, start=1)
    ]
    return create_small_df(
        spark,
        rows,
        "ordinal_position int, column_name string, data_type string, is_nullable string",
    )
