"""Test idempotent writes to the run store, model registry, prediction history and published tables."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add

from scorelab.errors import QualityGateError
from scorelab.operators.predictions import require_consistent_periods
from scorelab.operators.runs import build_leaderboard
from scorelab.plans.serving import predictions_writeback
from scorelab.plans.serving_sql import PREDICTION_HISTORY_MERGE
from scorelab.plans.tracking import registry_versions, run_log_append
from scorelab.plans.tracking_sql import REGISTRY_VERSIONS, RUN_LOG_APPEND
from scorelab.sources import predictions
from scorelab.sources.inputs import read_input
from scorelab.sources.predictions import PredictionHistory
from scorelab.sources.tracking import ModelRegistry, Run, RunStore
from tests.support import (
    DEFAULT_TIMESTAMP,
    assert_same_rows,
    make_input_df,
    run_sql,
    write_inputs,
)


def make_prediction(prediction_id, month, probability, **extra_fields):
    return dict(
        prediction_id=prediction_id,
        prediction_date=datetime.date(2025, month, 1),
        proba=[probability],
        **extra_fields
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [(run_log_append, RUN_LOG_APPEND), (registry_versions, REGISTRY_VERSIONS)],
    ids=["runs", "registry"],
)
def test_jobs_are_idempotent_regardless_of_batch_count(
    spark, rough_data, output, job, sql
):
    for n_batches in (3, 1):
        assert_same_rows(
            job(spark, rough_data, str(output.location), n_batches=n_batches),
            run_sql(sql, rough_data),
        )


def test_invalid_entries_are_rejected_with_reason(spark, output):
    invalid_entries = {
        "unknown_kind": dict(entry_kind="Metric", entry_value="1"),
        "illegal_key": dict(entry_key="p@10", entry_value="1"),
        "no_value": dict(entry_kind="param"),
        "not_a_number": dict(entry_value="1e999"),
    }
    store = RunStore(output)
    store.append(
        make_input_df(
            spark,
            "run_log",
            [
                dict(entry_id=i, run_id=reason, **invalid_entries[reason])
                for i, reason in enumerate(invalid_entries)
            ],
        )
    )
    assert (
        store.rejected.read().filter("reason = run_id").count() == 4
        and store.entries.read().count() == 0
    )


def test_logged_runs_can_be_ranked_and_promoted(spark, output):
    store = RunStore(output)
    registry = ModelRegistry(output)
    first, second = (
        Run("LR_hybrid", {"model": "LR"}, {"auc_pr": value, "auc_roc": None})
        for value in (0.3, 0.4)
    )
    store.log("trial", [first, second])
    leaderboard = build_leaderboard(store.entries.read()).orderBy("run_rank").collect()
    assert [(row.run_id, row.auc_pr) for row in leaderboard] == [
        (second.run_id, 0.4),
        (first.run_id, 0.3),
    ]
    versions = [
        registry.promote("risk", run.run_id, store.entries.read())
        for run in (first, second, first, first)
    ]
    assert versions == [1, 2, 3, 3] and registry.versions().count() == 3
    assert str(registry.serving("risk")) == str(registry.location_of(first.run_id))
    with pytest.raises(QualityGateError, match="unknown_run"):
        registry.promote("risk", "never logged", store.entries.read())
    with pytest.raises(LookupError):
        registry.serving("risk", "Staging")


def test_late_arriving_rows_split_and_merge_validity_periods(spark, output):
    history = PredictionHistory(output)

    def merge_and_get_periods(*rows):
        history.merge(make_input_df(spark, "prediction_feed", rows))
        periods = (
            history.periods.read()
            .filter("employee_id = 'E1'")
            .orderBy("valid_from")
            .collect()
        )
        return [
            (row.valid_from.month, row.predicted_tier, row.is_current)
            for row in periods
        ]

    other_employee_row = make_prediction(3, 5, 0.9, employee_id="E2")
    late_row = make_prediction(4, 6, 0.6)
    assert merge_and_get_periods(
        make_prediction(1, 5, 0.1), make_prediction(2, 7, 0.15), other_employee_row
    ) == [(5, "none", True)]
    assert merge_and_get_periods(late_row) == [
        (5, "none", False),
        (6, "immediate", False),
        (7, "none", True),
    ]
    with pytest.raises(QualityGateError, match="E1"):
        require_consistent_periods(
            history.periods.read().withColumn("valid_to", date_add("valid_to", 1))
        )
    assert (
        merge_and_get_periods(make_prediction(5, 6, 0.12), make_prediction(6, 6, 7.0))
        == merge_and_get_periods(late_row)
        == [(5, "none", True)]
    )
    assert (history.periods.read().count(), history.invalid.read().count()) == (2, 1)


def test_history_is_independent_of_batch_order(spark, rough_data, output):
    history = PredictionHistory(output)
    feed_df = read_input(spark, rough_data, "prediction_feed")
    for months in ([12], [5, 9], [6, 7, 8], [10, 11], [12]):
        history.merge(feed_df.filter(F.month("prediction_date").isin(months)))
    history.merge(feed_df.filter("feed_mode = 'shadow'"))
    assert_same_rows(
        history.periods.read(), run_sql(PREDICTION_HISTORY_MERGE, rough_data)
    )


def test_table_is_not_published_when_validation_fails(
    spark, tmp_path, output, monkeypatch
):
    corrected_row = make_prediction(
        0, 6, 0.4, written_at=DEFAULT_TIMESTAMP + datetime.timedelta(hours=1)
    )
    data_dir = write_inputs(
        tmp_path,
        prediction_feed=[
            make_prediction(1, 6, 0.1),
            corrected_row,
            make_prediction(2, 7, -1.0),
        ],
    )
    (published_row,) = predictions_writeback(
        spark, data_dir, str(output.location)
    ).collect()
    assert (published_row.prediction_date.month, published_row.predicted_tier) == (
        6,
        "quarterly",
    )
    valid_df = output.read("predictions")
    for invalid_df in (valid_df.union(valid_df), valid_df.drop("predicted_tier")):
        monkeypatch.setattr(
            predictions, "newest_predictions", lambda *_, df=invalid_df: df
        )
        with pytest.raises(ValueError):
            predictions_writeback(spark, data_dir, str(output.location))
    assert output.read("predictions").collect() == [published_row]
