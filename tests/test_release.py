"""Test the release workflow, from loading a mart to registering a model and publishing predictions."""

import datetime
import io
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from scorelab.defaults import SNAPSHOT_KEY_COLS
from scorelab.errors import QualityGateError, SchemaContractError
from scorelab.models.champion import Champion
from scorelab.models.trees import Node, TreeEnsemble
from scorelab.operators.splits import apply_split_assignment
from scorelab.plans.common import register_champion
from scorelab.plans.features import temporal_split
from scorelab.plans.ingestion import mart_snapshot_export
from scorelab.plans.serving import predict_and_publish
from scorelab.plans.training import boosted_trees_fit
from scorelab.sources.catalog import MART
from scorelab.sources.marts import MartSource
from scorelab.sources.outputs import JobOutput
from tests.support import assert_same_rows, make_input_df, sigmoid, write_inputs


def make_constant_champion(log_odds):
    return Champion(
        TreeEnsemble([Node(1, log_odds)]), "GBM", "hybrid", 0.5, run_id=f"at {log_odds}"
    )


def test_loads_mart_from_csv_files_or_named_table(spark, tmp_path, output):
    mart_df = make_input_df(
        spark,
        "feature_mart",
        [{"employee_id": "A"}, {"employee_id": "B", "gender": "x, y"}],
    )
    mart_df.createOrReplaceTempView("whole_mart")
    mart_df.drop("enps").createOrReplaceTempView("narrow_mart")
    (csv_dir := tmp_path / "csv").mkdir()
    mart_df.toPandas()[MART.names[::-1]].to_csv(
        csv_dir / "features_2025-02-01_0001.csv", index=False
    )
    csv_mart = MartSource(csv_dir=str(csv_dir)).load("", output)
    assert csv_mart.export_date == datetime.date(2025, 2, 1)
    assert_same_rows(
        csv_mart.rows, MartSource(table="whole_mart").load("", output).rows
    )
    with pytest.raises(SchemaContractError, match="enps"):
        MartSource(table="narrow_mart").load("", output)
    with pytest.raises(FileNotFoundError):
        MartSource(snapshot_dir=str(csv_dir)).load("", output)


def test_split_assignment_rejects_missing_and_duplicate_keys(spark):
    mart_df = make_input_df(
        spark, "feature_mart", [{"employee_id": employee_id} for employee_id in "ABC"]
    )
    assignment_df = mart_df.where("employee_id = 'A'").selectExpr(
        *SNAPSHOT_KEY_COLS, "'train' AS split_name"
    )
    with pytest.raises(QualityGateError, match="misses 2 units and assigns 1 twice"):
        apply_split_assignment(mart_df, assignment_df.union(assignment_df))


def test_publish_uses_rollback_version_and_quarantines_invalid_rows(
    spark, tmp_path, output
):
    rows = [
        {},
        {},
        {"employee_id": None},
        {"employee_id": "E2"},
        {"employee_id": "E2", "enps": 0},
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        feature_mart=[*rows, {"snapshot_date": datetime.date(2020, 1, 1)}],
    )
    publish_output = JobOutput(spark, str(tmp_path / "published"))

    def publish():
        return predict_and_publish(
            spark,
            data_dir,
            str(publish_output.location),
            registry_dir=str(output.location),
        ).collect()

    with pytest.raises(LookupError, match="Production"):
        publish()
    for log_odds, stage in (
        (-1.0, "Production"),
        (1.0, "Production"),
        (-1.0, "Production"),
        (3.0, "Staging"),
    ):
        register_champion(make_constant_champion(log_odds), output, "exit-risk", stage)
    (row,) = publish()
    assert (row.employee_id, row.predicted_tier, row.model_version) == (
        "E1",
        "passive",
        3,
    )
    assert row.predicted_probability == pytest.approx(sigmoid(-1.0))
    reason_counts_df = publish_output.read("set_aside_rows").groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        "no_employee_id": 1,
        "conflicting_rows": 2,
    }
