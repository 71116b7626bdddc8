"""Test the training jobs end to end, evaluating their results on held-out data."""

import math
from dataclasses import replace

import numpy as np
import pytest

from scorelab.defaults import LABEL_COL, SNAPSHOT_KEY_COLS
from scorelab.models.classifier import score
from scorelab.plans.common import read_split
from scorelab.plans.fairness import equalized_odds_training, reweighed_model_comparison
from scorelab.plans.serving import champion_batch_scoring
from scorelab.plans.training import (
    additive_encoding_sensitivity,
    additive_shape_functions,
    baseline_risk_ranking,
    boosted_trees_fit,
    champion_save_load,
    logistic_fit,
    score_all_cells,
)
from tests.support import (
    assert_same_rows,
    reference_average_precision,
    read_rows,
    write_inputs,
)


def test_baseline_ranks_all_rows_and_outperforms_random(spark, medium_data, output):
    ranking_pdf = baseline_risk_ranking(
        spark, medium_data, str(output.location)
    ).toPandas()
    sorted_pdf = ranking_pdf.sort_values(
        ["exit_probability", *SNAPSHOT_KEY_COLS], ascending=False
    )
    assert sorted_pdf.risk_rank.tolist() == list(range(1, len(ranking_pdf) + 1))
    test_pdf, val_pdf = (
        sorted_pdf[sorted_pdf.split_name == name] for name in ("test", "val")
    )
    report = output.read_report("test_metrics")
    assert report["auc_pr"] == pytest.approx(
        reference_average_precision(test_pdf.actual_exit, test_pdf.exit_probability)
    )
    assert (
        report["skill_ratio"] > 1.3
        and report["auc_roc"] >= 0.62
        and not report["is_degenerate"]
    )
    assert report["top_ten_exit_share"] == test_pdf.actual_exit[:10].mean()
    final_metrics = output.read("val_learning_curve").where("n_trees = 100").first()
    assert final_metrics.auc_pr == pytest.approx(
        reference_average_precision(val_pdf.actual_exit, val_pdf.exit_probability)
    )
    assert (
        output.read("test_precision_recall").count()
        == test_pdf.exit_probability.nunique()
    )


def test_odds_ratios_of_categorical_feature_multiply_to_one(spark, rough_data, output):
    ratios_pdf = logistic_fit(spark, rough_data, str(output.location)).toPandas()
    gender_ratios_pdf = ratios_pdf[ratios_pdf.term.str.startswith("gender_")]
    assert gender_ratios_pdf.groupby(
        "cohort"
    ).odds_ratio.prod().tolist() == pytest.approx([1, 1])
    assert ratios_pdf[ratios_pdf.term == "enps"].cohort.tolist() == ["hybrid"]
    assert output.read_report("convergence_hybrid")["converged"]


def test_shape_functions_cover_each_feature_without_gaps(spark, medium_data):
    shapes = (
        additive_shape_functions(spark, medium_data)
        .toPandas()
        .sort_values("bin_no")
        .groupby("feature")
    )
    assert (
        len(shapes) == 10
        and shapes.n_train.sum().nunique() == 1
        and shapes.size().max() <= 256
    )
    for _, bins in shapes:
        assert bins.n_train @ bins.effect == pytest.approx(0, abs=1e-8)
        if bins.level_text.isna().all():
            assert [*bins.lower_edge, math.inf] == [-math.inf, *bins.upper_edge]
        else:
            assert bins.level_text.tolist() == sorted(bins.level_text)
    compa_ratio_bins = shapes.get_group("compa_ratio")
    assert np.corrcoef(compa_ratio_bins.bin_no, compa_ratio_bins.effect)[0, 1] < -0.5


def test_encoding_has_negligible_effect_on_additive_model(spark, medium_data, output):
    for row in additive_encoding_sensitivity(
        spark, medium_data, str(output.location)
    ).collect():
        assert min(row.native_auc_pr, row.onehot_auc_pr) > row.base_rate * (
            1.3 if row.cohort == "hybrid" else 1
        )
        assert (
            row.delta == row.native_auc_pr - row.onehot_auc_pr != 0
            and row.verdict == "negligible"
        )
    assert (
        output.read("encoding_metrics").count() == 4
        and not output.table("splits").exists()
    )


def test_scores_ignore_held_out_labels_and_hris_only_ignores_survey_features(
    spark, small_data, tmp_path
):
    before_df = score_all_cells(spark, small_data).drop("exit_label")
    held_out_keys = {
        tuple(key)
        for key in read_split(spark, small_data)
        .part("val", "test")
        .select(*SNAPSHOT_KEY_COLS)
        .collect()
    }
    mart_rows = read_rows(small_data, "feature_mart")
    for row in mart_rows:
        if (row["employee_id"], row["snapshot_date"]) in held_out_keys and row[
            LABEL_COL
        ] is not None:
            row[LABEL_COL] = not row[LABEL_COL]
        row["enps"] = row["enps"] and row["enps"] ** 3
    after_df = score_all_cells(
        spark, write_inputs(tmp_path, feature_mart=mart_rows[::-1])
    ).drop("exit_label")
    # Tree models are invariant to monotonic feature transformations such as cubing.
    unaffected_filter = "cohort = 'hris_only' OR model_name = 'GBM'"
    assert_same_rows(
        after_df.where(unaffected_filter),
        before_df.where(unaffected_filter),
        tolerance=1e-7,
    )
    assert [
        row["count"]
        for row in after_df.groupBy(*SNAPSHOT_KEY_COLS)
        .count()
        .select("count")
        .distinct()
        .collect()
    ] == [6]


def test_equalized_odds_reduces_error_rate_disparity_on_held_out_data(
    spark, medium_data
):
    results = {
        row.variant: row
        for row in equalized_odds_training(spark, medium_data).collect()
    }
    baseline = results["baseline"]
    constrained = results["equalized_odds"]
    assert set(results) == {"baseline", "reweighed", "equalized_odds"}
    assert constrained.fpr_spread < 0.6 * baseline.fpr_spread
    assert constrained.fpr_spread + constrained.tpr_spread < 0.8 * (
        baseline.fpr_spread + baseline.tpr_spread
    )
    assert constrained.auc_pr > 0.9 * baseline.auc_pr
    assert constrained.train_violation < 0.6 * baseline.train_violation
    assert all(
        row.constraint_met == (row.train_violation <= 0.01) for row in results.values()
    )
