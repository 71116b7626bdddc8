"""Test the catalog, output tables, snapshots and the shared checkpoint directory."""

import datetime
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from scorelab.errors import QualityGateError, SchemaContractError, SizeLimitError
from scorelab.plans.ingestion import (
    export_snapshot,
    snapshot_file_audit,
    snapshot_replay_latest,
)
from scorelab.plans.quality import schema_drift_report
from scorelab.session import collect_bounded, get_checkpoint_dir, create_small_df
from scorelab.sources.catalog import MART, Catalog, ColumnSpec
from scorelab.sources.outputs import JobOutput
from scorelab.sources.snapshots import (
    DEFAULT_BYTE_CAP,
    read_latest_snapshot,
    read_csv_export,
    read_export_lines,
    require_within_byte_cap,
    get_snapshot_table,
    write_snapshot,
)
from tests.support import (
    assert_same_rows,
    make_catalog_rows,
    make_input_df,
    session_settings,
    write_inputs,
)

MONDAY = datetime.date(2026, 1, 5)
TUESDAY = datetime.date(2026, 1, 6)
CSV_HEADER = ",".join(MART.names)
CSV_ROW = "E1,2024-03-31,12.0,3,0.9,False,1,35,F,,3.5,4,True"


def test_catalog_selects_features_by_cohort_and_flags():
    assert (len(MART.features("hris_only")), len(MART.features("hybrid"))) == (7, 10)
    assert MART.features(is_protected=True) == ["age_at_window_close", "gender"]
    assert MART.features(is_protected=True, is_mutable=True) == []
    with pytest.raises(ValueError, match="unknown cohort"):
        MART.features("everything")
    with pytest.raises(SchemaContractError, match="empty"):
        Catalog(())


def test_schema_check_reports_all_mismatches(spark):
    fields = [field for field in MART.schema if field.name not in ("gender", "enps")]
    with pytest.raises(
        SchemaContractError,
        match=r"missing.*gender.*extra.*site.*retyped.*enps is double",
    ):
        MART.check_schema(
            StructType([*fields, *StructType.fromDDL("enps double, site string")])
        )


@pytest.mark.parametrize(("name", "offset"), [("bonus", -1), ("bonus", 13)])
def test_leakage_check_rejects_features_unavailable_at_snapshot_date(name, offset):
    MART.check_leakage()
    feature = ColumnSpec(
        name, "INT64", "feature", "numeric", "HRIS", offset_months=offset
    )
    with pytest.raises(SchemaContractError, match=name):
        Catalog((*MART.columns, feature)).check_leakage()


def test_output_location_defaults_to_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in str(JobOutput(spark).location)


def test_cluster_mode_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "rows")


def test_read_report_returns_latest_version(output):
    assert output.read_report("counter") is None
    for number in range(25):
        output.report("counter", number=number)
        assert output.read_report("counter") == {"number": number}


def test_failed_write_or_check_leaves_table_unchanged(spark, output):
    def reject(_):
        raise QualityGateError("rejected")

    table = output.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(QualityGateError):
        table.write(spark.range(9), check=reject)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("lost")).alias("id")
            )
        )
    assert table.read().count() == 3 and table.unused_folders()


def test_overwrites_partitions_and_appends_idempotently(spark, output):
    def make_df(*rows):
        return create_small_df(spark, rows, "day date, n int")

    table = output.table("daily", partition_by="day")
    table.write(make_df((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    before_df = table.read()
    table.write(make_df((TUESDAY, 4)), "replace_partitions")
    for _ in range(2):
        table.write(make_df((MONDAY, 5)), "append", batch_id=0)
        table.append_unseen(make_df((None, 3), (TUESDAY, 6)), ["n"])
    assert_same_rows(
        table.read(),
        make_df((MONDAY, 1), (None, 3), (TUESDAY, 4), (MONDAY, 5), (TUESDAY, 6)),
    )
    assert before_df.count() == 3


def test_snapshot_round_trip_is_lossless(spark, output):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        'say "hi"',
        '""',
        '"',
        "two\nlines",
        "cr\r\nlf\r",
        "\\",
        '\\"',
        "#x",
        "null",
    ]
    texts += ["\\N", "não ☃", "\t", "\n", "\ufeffx", "nul\x00", "x" * 30_000]
    numbers = [math.nan, math.inf, -math.inf, 1e-320, 0.1 + 0.2, None]
    rows = [{"employee_id": text, "gender": text} for text in texts] + [
        {"compa_ratio": x} for x in numbers
    ]
    mart_df = make_input_df(
        spark,
        "feature_mart",
        [*rows, *rows[:3], dict.fromkeys(MART.names), {"enps": 2**63 - 1}],
    )
    write_snapshot(mart_df, get_snapshot_table(output.location, "mart", MONDAY))
    assert_same_rows(
        read_latest_snapshot(output.location, "mart"), mart_df, tolerance=0
    )


def test_reexport_overwrites_only_matching_date(spark, tmp_path, output):
    def export(export_date, *employee_ids):
        mart_rows = [{"employee_id": employee_id} for employee_id in employee_ids]
        data_dir = write_inputs(
            tmp_path / employee_ids[0],
            feature_mart=mart_rows,
            feature_catalog=make_catalog_rows(),
        )
        exported_df = export_snapshot(
            spark, data_dir, str(output.location), export_date=export_date
        )
        return [row.employee_id for row in exported_df.collect()]

    assert export(TUESDAY, "t") == ["t"] and export(MONDAY, "m") == ["m"]
    assert export(MONDAY, "c", "a", "b") == ["a", "b", "c"]
    (Path(str(output.location)) / "feature_mart_2026-01-07" / "write=unfinished").mkdir(
        parents=True
    )
    assert (
        read_latest_snapshot(output.location, "feature_mart").first().employee_id == "t"
    )
    assert (
        output.read("feature_mart_columns").filter("data_type = 'INT64'").count() == 4
    )


def test_no_snapshot_is_written_on_dry_run_or_exceeded_byte_cap(
    spark, small_data, output
):
    assert (
        export_snapshot(
            spark, small_data, str(output.location), byte_cap=10, dry_run=True
        ).count()
        == 0
    )
    assert (
        output.read_report("size_estimate")["n_bytes"]
        == (Path(small_data) / "feature_mart.parquet").stat().st_size
    )
    with pytest.raises(SizeLimitError):
        export_snapshot(spark, small_data, str(output.location), byte_cap=10)
    with pytest.raises(SizeLimitError):
        require_within_byte_cap(DEFAULT_BYTE_CAP + 1, None)
    with pytest.raises(FileNotFoundError):
        read_latest_snapshot(output.location, "feature_mart")


def test_external_csv_export_is_cast_and_validated(spark, tmp_path):
    def write_and_read(file_name, *lines):
        (tmp_path / file_name).write_text("\n".join(lines))
        return read_csv_export(spark, str(tmp_path / file_name)).first()

    row = write_and_read("good.csv", CSV_HEADER, CSV_ROW)
    assert (
        row.tenure_months,
        row.performance_tier,
        row.enps,
        row.voluntary_exit_label,
    ) == (12, "3", None, True)
    with pytest.raises(SchemaContractError, match="site"):
        write_and_read("wide.csv", CSV_HEADER + ",site", CSV_ROW + ",x")
    with pytest.raises(PySparkException, match="tenure_months"):
        write_and_read("misfit.csv", CSV_HEADER, CSV_ROW.replace("12.0", "long"))
    with pytest.raises(FileNotFoundError):
        read_csv_export(spark, str(tmp_path / "absent.csv"))


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, many_ranges):
    files = {
        "a.csv": [f"{CSV_ROW} {i}\r" for i in range(200)],
        "b.csv": [CSV_HEADER, "", CSV_ROW],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    expected = [
        dict(file_name=f, line_no=n, line_text=t)
        for f, file_lines in files.items()
        for n, t in enumerate(file_lines, 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            read_export_lines(spark, str(tmp_path)),
            make_input_df(spark, "snapshot_lines", expected),
        )


def test_replay_reports_rejection_reasons_for_files_and_lines(spark, tmp_path, output):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    # These files are intentionally malformed.
    files = {
        "features_2026-01-05_1.csv": [
            f"\ufeff{CSV_HEADER}\r",
            f"{CSV_ROW}\r",
            "\r",
            CSV_HEADER,
            CSV_ROW + ",x",
            CSV_ROW + ',"',
        ],
        "features_2026-01-05_2.csv": [
            reverse_fields(CSV_HEADER),
            reverse_fields(CSV_ROW),
        ],
        "features_2026-01-05_3.csv": [CSV_HEADER.replace("gender", "Gender"), CSV_ROW],
        "features_2026-01-04_1.csv": [CSV_HEADER + ",enps", CSV_ROW],
        "features_2026-02-30_1.csv": [CSV_HEADER, CSV_ROW],
        "features_2026-01-09_1.csv.tmp": [CSV_HEADER, CSV_ROW],
    }
    lines = [
        dict(file_name=f, line_no=n, line_text=text)
        for f, file_lines in files.items()
        for n, text in enumerate(file_lines, 1)
    ]
    data_dir = write_inputs(
        tmp_path / "all", snapshot_lines=lines, feature_catalog=make_catalog_rows()
    )
    first, second = (
        snapshot_replay_latest(spark, data_dir, str(output.location))
        .drop("file_name")
        .collect()
    )
    assert first == second
    reasons = [
        row.reason for row in output.read("bad_lines").orderBy("line_no").collect()
    ]
    assert reasons == ["misfit_snapshot_date", "wrong_field_count", "broken_quoting"]
    (rejected_file,) = output.read("refused_files").collect()
    assert (rejected_file.missing_columns, rejected_file.extra_columns) == (
        ["gender"],
        ["Gender"],
    )
    audit = {
        row.file_name: row
        for row in snapshot_file_audit(spark, data_dir, byte_cap=1_000).collect()
    }
    assert [audit[name].file_status for name in files] == ["accepted"] * 2 + [
        "refused"
    ] * 2 + ["ignored"] * 2
    assert [audit[name].over_cap for name in files] == [
        True,
        True,
        True,
        False,
        None,
        None,
    ]
    invalid_names_dir = write_inputs(
        tmp_path / "none",
        snapshot_lines=lines[-4:],
        feature_catalog=make_catalog_rows(),
    )
    with pytest.raises(FileNotFoundError):
        snapshot_replay_latest(spark, invalid_names_dir)


def test_strict_schema_drift_lists_missing_columns_in_order(spark, tmp_path):
    legacy_types = {"INT64": "integer", "FLOAT64": "FLOAT", "BOOL": "Boolean"}
    schema_dump = [
        dict(
            row,
            dump_id=1,
            data_type=legacy_types.get(row["data_type"], row["data_type"]),
        )
        for row in make_catalog_rows()
    ]
    no_drift_dir = write_inputs(
        tmp_path / "same", schema_dumps=schema_dump, feature_catalog=make_catalog_rows()
    )
    assert schema_drift_report(spark, no_drift_dir, strict=True).count() == 0
    missing_cols_dir = write_inputs(
        tmp_path / "short",
        schema_dumps=schema_dump[2:],
        feature_catalog=make_catalog_rows(),
    )
    with pytest.raises(
        SchemaContractError, match=r"\['employee_id', 'snapshot_date'\]"
    ):
        schema_drift_report(spark, missing_cols_dir, strict=True)
