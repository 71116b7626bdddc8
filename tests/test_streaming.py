"""A streaming job that dies in the middle of a batch resumes without losing or doubling rows."""

import itertools

import pytest
from pyspark.errors import StreamingQueryException

from scorelab.operators.relational import latest
from scorelab.plans import streams, streams_sql
from scorelab.session import create_small_df
from scorelab.sources import outputs
from scorelab.sources.outputs import Table
from tests.support import assert_same_rows, run_sql, write_inputs


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_snapshot_ingest, "snapshot_rows"),
        (streams.stream_champion_scoring, "scores"),
        (streams.stream_latest_predictions, "latest_predictions"),
        (streams.stream_calibration_monitor, "calibration_monitor"),
        (streams.stream_prediction_monitor, "prediction_monitor"),
    ],
)
def test_a_stop_between_writing_and_saving_progress_is_harmless(
    spark, rough_data, output, monkeypatch, job, table
):
    write, writes = Table.write, itertools.count(1)

    def write_then_stop(self, *arguments, **options):
        write(self, *arguments, **options)
        if str(self.location).endswith(f"/{table}") and next(writes) == 2:
            raise OSError("stopped")

    monkeypatch.setattr(Table, "write", write_then_stop)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, rough_data, str(output.location))
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), rough_data)
    assert_same_rows(job(spark, rough_data, str(output.location)), expected)
    assert next(writes) == 5 and not spark.streams.active


def test_an_empty_feed_gives_an_empty_serving_table(spark, tmp_path):
    assert (
        streams.stream_latest_predictions(
            spark, write_inputs(tmp_path, prediction_feed=[])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_champion_scoring, "scores"),
        (streams.stream_latest_predictions, "latest_predictions"),
    ],
)
def test_a_batch_never_reads_the_stored_table(
    spark, small_data, monkeypatch, job, table
):
    load, loaded = Table._load, []
    monkeypatch.setattr(
        Table,
        "_load",
        lambda self, *rest: loaded.append(str(self.location)) or load(self, *rest),
    )
    job(spark, small_data)
    assert [name.rpartition("/")[2] for name in loaded] == [table]


def test_small_appends_are_compacted_without_touching_a_large_one(
    spark, output, monkeypatch
):
    monkeypatch.setattr(outputs, "COMPACTION_FAN_IN", 3)
    monkeypatch.setattr(outputs, "SMALL_WRITE_BYTES", 20_000)
    table = Table(
        output.location / "keyed",
        resolve=lambda rows: latest(rows, ["id"], ["version"]),
    )
    table.write(spark.range(50_000).selectExpr("id", "0 AS version"), "append")
    (large,) = table._manifest()["folders"]
    for version in range(1, 8):
        table.write(
            create_small_df(spark, [(version % 2, version)], "id bigint, version int"),
            "append",
        )
        assert (
            large in table._manifest()["folders"]
            and len(table._manifest()["folders"]) <= 3
        )
    assert table.read().count() == 50_000 and dict(
        table.read().filter("version > 0").collect()
    ) == {0: 6, 1: 7}
