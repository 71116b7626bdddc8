"""Parse raw CSV export lines into typed mart rows, enforcing the schema contract.

Input rows are ``(file_name, line_no, line_text)``. Column order can differ between files, so each line is
joined to its file's header. This avoids parsing a whole file in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    when,
)

from scorelab.functions.text import PARSERS, parse_csv_fields, parse_date
from scorelab.operators.relational import materialize_lookup
from scorelab.sources.catalog import Catalog

EXPORT_FILE_PATTERN = r"\Afeatures_([0-9]{4}-[0-9]{2}-[0-9]{2})_[0-9]+\.csv\z"
BOM_PATTERN = r"\A\ufeff"


def export_date() -> Column:
    """Parse the date from ``file_name``. Null for files that are not part of an export, such as incomplete ones."""
    return parse_date(regexp_extract("file_name", EXPORT_FILE_PATTERN, 1))


def filter_latest_export(lines: DataFrame) -> DataFrame:
    """Return the lines of the export with the latest date."""
    latest_date = (
        lines.select("file_name").distinct().agg(F.max(export_date())).first()[0]
    )
    if latest_date is None:
        raise FileNotFoundError(
            "no file is named like an export: features_YYYY-MM-DD_<number>.csv"
        )
    # The redundant prefix filter enables predicate pushdown, so the Parquet reader can skip row groups.
    return lines.filter(
        col("file_name").startswith(f"features_{latest_date}_")
        & (export_date() == latest_date)
    )


def _strip_carriage_return() -> Column:
    return expr(
        r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )


def classify_files(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per file with its size, header and status (``accepted``, ``refused`` or ``ignored``)."""
    expected_cols = lit(sorted(catalog.names))
    sizes = lines.groupBy("file_name").agg(
        expr("sum(octet_length(line_text) + 1L) AS n_bytes")
    )
    header = parse_csv_fields(regexp_replace(_strip_carriage_return(), BOM_PATTERN, ""))
    headers = lines.filter("line_no = 1").select("file_name", header.alias("header"))
    files = sizes.join(headers, "file_name", "left").withColumns(
        {"export_date": export_date(), "header": expr("coalesce(header, array())")}
    )
    status = (
        when(isnull("export_date"), "ignored")
        .when(sort_array("header") == expected_cols, "accepted")
        .otherwise("refused")
    )
    return files.withColumn("file_status", status)


def refused_files(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the files rejected by :func:`classify_files`, with the reason and any missing or extra columns."""
    expected_cols = lit(catalog.names)
    return files.filter("file_status = 'refused'").select(
        "file_name",
        "export_date",
        expr(
            "IF(size(header) = 0, 'no_readable_header', 'header_breaks_contract') AS reason"
        ),
        sort_array(array_except(expected_cols, "header")).alias("missing_columns"),
        sort_array(array_except("header", expected_cols)).alias("extra_columns"),
    )


def parse_lines(lines: DataFrame, files: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse the non-empty data lines of accepted files into the catalog's typed columns.

    ``reason`` is null for valid lines. Invalid lines have a ``reason`` and keep their raw ``line_text``.
    """
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in catalog.names)
    )
    layouts = files.filter("file_status = 'accepted'").select(
        "file_name", "export_date", positions.alias("positions")
    )
    lineage_cols = ["file_name", "line_no", "export_date"]
    records = (
        lines.filter(r"line_no != 1 AND line_text NOT IN ('', '\r')")
        .join(materialize_lookup(layouts), "file_name")
        .withColumn("fields", parse_csv_fields(_strip_carriage_return()))
    )
    raw_cols = [f"text{index}" for index in range(len(catalog.names))]
    raw_df = records.selectExpr(
        *lineage_cols,
        "line_text",
        "array_size(fields) AS n_fields",
        *(
            f"nullif(get(fields, positions[{index}]), '') AS {raw_col}"
            for index, raw_col in enumerate(raw_cols)
        ),
    )
    specs = dict(zip(raw_cols, catalog.columns, strict=True))
    typed_df = raw_df.withColumns(
        {
            spec.column_name: PARSERS[spec.data_type](raw_col)
            for raw_col, spec in specs.items()
        }
    )
    type_errors = [
        when(
            isnotnull(raw_col) & isnull(spec.column_name), f"misfit_{spec.column_name}"
        )
        for raw_col, spec in specs.items()
    ]
    reason = (
        when(isnull("n_fields"), "broken_quoting")
        .when(col("n_fields") != len(raw_cols), "wrong_field_count")
        .otherwise(coalesce(*type_errors))
    )
    return typed_df.withColumn("reason", reason).select(
        *lineage_cols,
        *catalog.names,
        "reason",
        expr("IF(reason IS NULL, NULL, line_text) AS line_text"),
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows from :func:`parse_lines`."""
    return parsed.filter("reason IS NULL").drop("reason", "line_text")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from :func:`parse_lines` to be quarantined."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def audit_files(files: DataFrame, parsed: DataFrame, max_bytes: int) -> DataFrame:
    """Return each file's status, size and line counts, and whether its export's total size exceeds ``max_bytes``."""
    line_counts = parsed.groupBy("file_name").agg(
        expr("count_if(reason IS NULL) AS n_good"), expr("count(reason) AS n_bad")
    )
    exports = files.groupBy("export_date").agg(
        (F.sum("n_bytes") > max_bytes).alias("over_cap")
    )
    return (
        files.join(line_counts, "file_name", "left")
        .join(exports, "export_date", "left")
        .fillna(0, ["n_good", "n_bad"])
        .select(
            "file_name",
            "file_status",
            "export_date",
            "n_bytes",
            "n_good",
            "n_bad",
            "over_cap",
        )
    )
