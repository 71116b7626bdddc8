"""Tests for temporal splits, cross-validation folds, class weights, preprocessing and column profiling."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from scorelab.defaults import LABEL_COL
from scorelab.errors import NoTrainingRowsError, QualityGateError, SchemaContractError
from scorelab.models.preparation import TrainingSets
from scorelab.operators.cohorts import select_cohort_features, require_same_rows
from scorelab.operators.splits import (
    apply_split_assignment,
    require_time_order,
    set_aside_rows,
    split_by_time,
    with_folds,
)
from scorelab.operators.weights import with_class_weights
from scorelab.plans import exploration_sql
from scorelab.plans.exploration import approx_column_profile, exploration_report
from scorelab.plans.features import stratified_folds
from scorelab.plans.quality import label_leak_gate
from scorelab.sources.inputs import read_mart
from tests.support import (
    DEFAULT_DATE,
    assert_same_rows,
    make_input_df,
    physical_plan,
    make_random_mart,
    run_sql,
    session_settings,
    write_inputs,
)


def daily(n_rows):
    return [
        {
            "employee_id": f"E{99 - n:02d}",
            "snapshot_date": DEFAULT_DATE + datetime.timedelta(n),
        }
        for n in range(n_rows)
    ]


@pytest.mark.parametrize(("n_rows", "n_held"), [(100, 15), (30, 4), (10, 2), (1, 0)])
def test_split_trains_on_oldest_rows_and_rounds_sizes_half_to_even(
    spark, n_rows, n_held
):
    split = split_by_time(make_input_df(spark, "feature_mart", daily(n_rows)))
    split_names = [
        row.split_name for row in split.rows.orderBy("snapshot_date").collect()
    ]
    assert (
        split_names
        == ["train"] * (n_rows - 2 * n_held) + ["val"] * n_held + ["test"] * n_held
    )
    assert split.size("val", "test") == 2 * n_held
    require_time_order(split.rows)


def test_split_deduplicates_and_excludes_conflicting_rows(spark):
    rows = [
        *[{"employee_id": "copy", "compa_ratio": math.nan, "enps": None}] * 3,
        {"employee_id": "copy", LABEL_COL: None},
        *({"employee_id": "conflict", "enps": enps} for enps in (None, 5, 5)),
        {"employee_id": None},
        {"snapshot_date": None},
    ]
    mart_df = make_input_df(spark, "feature_mart", rows)
    split = split_by_time(mart_df)
    assert [row.employee_id for row in split.rows.collect()] == ["copy"]
    reasons = sorted(row.reason for row in set_aside_rows(mart_df, split).collect())
    assert reasons == [
        "conflicting_rows",
        "conflicting_rows",
        "no_employee_id",
        "no_label",
        "no_snapshot_date",
    ]


def test_excluded_rows_use_broadcast_join_to_avoid_reshuffling_mart(spark):
    mart_df = make_input_df(
        spark,
        "feature_mart",
        [*daily(5), *({"employee_id": "conflict", "enps": enps} for enps in (1, 2))],
    )
    computed_split = split_by_time(mart_df)
    for split in (computed_split, apply_split_assignment(mart_df, computed_split.rows)):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            excluded_df = set_aside_rows(mart_df, split)
            assert "BroadcastHashJoin" in physical_plan(
                excluded_df
            ) and "SortMergeJoin" not in physical_plan(excluded_df)
            assert (
                sorted(row.enps for row in excluded_df.collect()) == [1, 2]
                and split.rows.count() == split.size() == 5
            )


def test_rejects_invalid_splits(spark):
    mart_df = make_input_df(spark, "feature_mart", daily(2))
    with pytest.raises(ValueError, match="room for train"):
        split_by_time(mart_df, 0.5, 0.5)
    with pytest.raises(NoTrainingRowsError):
        split_by_time(mart_df, 0.4, 0.4)
    with pytest.raises(SchemaContractError, match="snapshot_date"):
        split_by_time(mart_df.drop("snapshot_date"))
    with pytest.raises(QualityGateError, match="train reaches"):
        require_time_order(
            mart_df.withColumn(
                "split_name", expr("IF(employee_id = 'E99', 'test', 'train')")
            )
        )
    with pytest.raises(ValueError, match="no positive"):
        with_class_weights(mart_df)


def test_folds_are_stratified_and_exclude_test_rows(spark, rough_data, many_ranges):
    folds_pdf = (
        stratified_folds(spark, rough_data)
        .toPandas()
        .sort_values(["snapshot_date", "employee_id"])
    )
    sizes = folds_pdf.groupby(["actual_exit", "fold_no"]).size().unstack()
    assert sizes.shape == (2, 5) and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert set(folds_pdf.split_name) == {"train", "val"}
    assert np.bincount(
        np.diff(folds_pdf.fold_no[~folds_pdf.actual_exit]) % 5
    ).max() < 0.3 * len(folds_pdf)


def test_folds_depend_on_seed_not_row_order(spark):
    def assign_folds(rows, seed):
        folds_df = with_folds(make_input_df(spark, "feature_mart", rows), 3, seed)
        return {row.employee_id: row.fold_no for row in folds_df.collect()}

    rows = make_random_mart(60)
    assert assign_folds(rows, 1) == assign_folds(rows[::-1], 1) != assign_folds(rows, 2)
    with pytest.raises(ValueError, match="two folds"):
        with_folds(make_input_df(spark, "feature_mart", rows), 1)


def test_cohorts_require_feature_columns_and_matching_rows(spark):
    mart_df = make_input_df(spark, "feature_mart", daily(3))
    hris_df = select_cohort_features(mart_df.drop("enps"), "hris_only")
    require_same_rows(hris_df, select_cohort_features(mart_df, "hybrid"))
    with pytest.raises(QualityGateError):
        require_same_rows(hris_df, hris_df.union(hris_df.limit(1)))
    with pytest.raises(SchemaContractError, match="enps"):
        select_cohort_features(mart_df.drop("enps"), "hybrid")


def test_preprocessing_imputes_scales_and_encodes_identically_in_spark_and_numpy(spark):
    tenures = [1, 2, 4, 9, None]
    genders = ["M", "F", None, "", "é"]
    train_rows = [
        dict(tenure_months=t, gender=g, compa_ratio=0.1, enps=None)
        for t, g in zip(tenures, genders)
    ]
    preprocessor = TrainingSets.learn(
        make_input_df(spark, "feature_mart", train_rows)
    ).preparation()
    unseen_df = make_input_df(
        spark,
        "feature_mart",
        [dict(tenure_months=None, gender="X", compa_ratio=0.6, is_critical_role=None)],
    )
    vector = unseen_df.select(preprocessor.linear_vector()).first()[0]
    term_values = dict(zip(preprocessor.terms, vector, strict=True))
    assert term_values["tenure_months"] == pytest.approx(
        (3 - 3.8) / np.std([1, 2, 4, 9, 3])
    )
    assert (
        term_values["compa_ratio"],
        term_values["enps"],
        term_values["performance_tier_3"],
    ) == (0.5, 10.0, 1.0)
    assert (
        preprocessor.levels["gender"] == ["", "F", "M", "__missing__", "é"]
        and vector[-6:] == [0.0] * 6
    )
    assert (
        preprocessor.design(preprocessor.encode(unseen_df.toArrow()))[:, 0].tolist()
        == vector
    )


def test_approx_column_profile_is_within_error_bounds(spark, medium_data):
    mart_pdf = read_mart(spark, medium_data).toPandas()
    snapshot_names = mart_pdf.snapshot_date.map(
        lambda day: "unknown" if day is None else str(day)
    )
    profile = approx_column_profile(spark, medium_data).collect()
    assert len(profile) == 8 * (snapshot_names.nunique() + 1)
    for row in profile:
        values = mart_pdf[row.column_name][
            (snapshot_names == row.snapshot_name) | (row.snapshot_name == "all")
        ].dropna()
        assert row.n_present == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for value, fraction in zip((row.q1, row.q2, row.q3), (0.25, 0.5, 0.75)):
            if row.column_name == "employee_id" or values.empty:
                assert value is None
            else:
                tolerance = 0.01 * len(values) + 1
                assert (
                    sum(values < value) - tolerance
                    <= fraction * len(values)
                    <= sum(values <= value) + tolerance
                )


def test_exploration_reports_undefined_gates_without_failing(spark, tmp_path, output):
    data_dir = write_inputs(
        tmp_path,
        feature_mart=[{LABEL_COL: None, "enps": None, "compa_ratio": math.nan}] * 2,
    )
    gates_df = exploration_report(spark, data_dir, str(output.location))
    assert_same_rows(gates_df, run_sql(exploration_sql.EXPLORATION_REPORT, data_dir))
    for table in (
        "column_profile",
        "spearman_matrix",
        "class_histograms",
        "survey_selection_bias",
    ):
        assert_same_rows(
            output.read(table),
            run_sql(getattr(exploration_sql, table.upper()), data_dir),
        )
    assert (
        gates_df.count() == 32
        and output.read_report("skipped_tables")["table"] == "split_base_rates"
    )


def test_strict_label_leak_gate_reports_leaking_feature(spark, tmp_path):
    rows = [
        {**row, "successor_count": int(row[LABEL_COL])} for row in make_random_mart(80)
    ]
    with pytest.raises(QualityGateError, match=r"\['successor_count'\]"):
        label_leak_gate(
            spark, write_inputs(tmp_path / "enough", feature_mart=rows), strict=True
        )
    small_sample_df = label_leak_gate(
        spark, write_inputs(tmp_path / "few", feature_mart=rows[:49]), strict=True
    )
    assert {row.verdict for row in small_sample_df.collect()} == {"skipped"}
