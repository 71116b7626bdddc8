"""Test that isotonic and Platt recalibration converge to the optimal fit."""

import math

import numpy as np
import pytest

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.models.platt import fit_platt
from scorelab.operators import isotonic
from scorelab.operators.isotonic import apply_isotonic, fit_isotonic
from scorelab.operators.scores import usable
from scorelab.plans.common import read_test, read_validation
from scorelab.plans.evaluation import (
    isotonic_recalibration,
    platt_recalibration,
    recalibration_comparison,
)
from tests.support import make_input_df, make_score_rows, make_scores_df, sigmoid


def group_scores_by_cell(scores_df):
    return usable(scores_df).toPandas().groupby(list(MODEL_COHORT_COLS))


def test_isotonic_fit_matches_max_min_formula(
    spark, rough_data, many_ranges, monkeypatch
):
    monkeypatch.setattr(isotonic, "MERGE_FAN_IN", 3)
    block_groups = (
        isotonic_recalibration(spark, rough_data)
        .toPandas()
        .sort_values("block_no")
        .groupby(list(MODEL_COHORT_COLS))
    )
    for group_key, scores_pdf in group_scores_by_cell(
        read_validation(spark, rough_data)
    ):
        counts, blocks = scores_pdf.groupby("probability").exit_label.agg(
            ["size", "sum"]
        ), block_groups.get_group(group_key)
        cum_rows, cum_positives = (
            np.concatenate([[0], counts[name].cumsum()]) for name in ("size", "sum")
        )
        means = (cum_positives[1:] - cum_positives[:-1, None]) / np.maximum(
            cum_rows[1:] - cum_rows[:-1, None], 1
        )
        expected = [means[: i + 1, i:].min(axis=1).max() for i in range(len(counts))]
        block_indices = np.searchsorted(blocks.high_probability, counts.index)
        assert blocks.calibrated.to_numpy()[block_indices] == pytest.approx(
            expected, abs=1e-15
        )
        assert (
            blocks.low_probability.tolist()
            == counts.index[np.unique(block_indices, return_index=True)[1]].tolist()
        )
        assert np.all(np.diff(blocks.calibrated) > 0) and blocks.n_rows.sum() == len(
            scores_pdf
        )
        assert blocks.block_no.tolist() == list(range(1, len(blocks) + 1))


def test_apply_isotonic_matches_scores_to_blocks_by_lower_bound(spark):
    blocks_df = fit_isotonic(
        make_scores_df(spark, [0, 1, 0, 1], [0.1, 0.4, 0.5, 0.5001])
    )
    new_scores_df = make_scores_df(
        spark, [0] * 7, [0.0, 0.39, 0.4, 0.50005, 1.0, math.nan, 1.5]
    )
    actual = apply_isotonic(new_scores_df, blocks_df).orderBy("score_id").collect()
    assert [row.calibrated for row in actual] == [0.0, 0.0, 0.5, 0.5, 1.0, None, None]


def test_platt_fit_converges_to_zero_gradient(spark, rough_data):
    def compute_log_odds(scores_pdf):
        clipped = scores_pdf.probability.clip(0.000001, 0.999999)
        return np.log(clipped / (1 - clipped))

    val_groups, test_groups = (
        group_scores_by_cell(read(spark, rough_data))
        for read in (read_validation, read_test)
    )
    curves = platt_recalibration(spark, rough_data).collect()
    assert len(curves) == 6
    for curve in curves:
        val_pdf, test_pdf = (
            split.get_group((curve.model_name, curve.cohort))
            for split in (val_groups, test_groups)
        )
        n_positives = val_pdf.exit_label.sum()
        intercept = math.log(curve.odds_factor)
        targets = np.where(
            val_pdf.exit_label,
            (n_positives + 1) / (n_positives + 2),
            1 / (len(val_pdf) - n_positives + 2),
        )
        residuals = (
            sigmoid(curve.slope * compute_log_odds(val_pdf) + intercept) - targets
        )
        assert (
            residuals.sum(),
            residuals @ compute_log_odds(val_pdf),
        ) == pytest.approx((0, 0), abs=1e-8)
        expected_brier = np.mean(
            (
                sigmoid(curve.slope * compute_log_odds(test_pdf) + intercept)
                - test_pdf.exit_label
            )
            ** 2
        )
        assert (curve.n_test, curve.brier_after) == pytest.approx(
            (len(test_pdf), expected_brier)
        )


def test_platt_handles_perfect_separation_and_skips_degenerate_groups(spark):
    degenerate_rows = make_score_rows(
        [1, 1], [0.2, 0.4], model_name="one_class"
    ) + make_score_rows([1, 0], [0.0, 1e-9], model_name="flat")
    (curve,) = fit_platt(
        make_input_df(
            spark, "model_scores", degenerate_rows + make_score_rows([0, 1], [0.0, 1.0])
        )
    ).collect()
    assert curve.converged and sigmoid(
        curve.slope * math.log(999_999) + curve.intercept
    ) == pytest.approx(2 / 3)
    assert fit_platt(make_input_df(spark, "model_scores", degenerate_rows)).count() == 0


def test_recalibration_reduces_ece_of_class_weighted_models(spark, medium_data):
    comparison_pdf = (
        recalibration_comparison(spark, medium_data)
        .toPandas()
        .set_index([*MODEL_COHORT_COLS, "method"])
        .sort_index()
    )
    logistic_pdf = comparison_pdf.loc["LR", "hybrid"]
    assert len(comparison_pdf) == 18 and logistic_pdf.n_rows.nunique() == 1
    assert logistic_pdf.passed_gate.to_dict() == {
        "raw": False,
        "platt": True,
        "isotonic": True,
    }
    assert (
        max(logistic_pdf.ece["platt"], logistic_pdf.ece["isotonic"])
        < logistic_pdf.ece["raw"] / 5
    )
