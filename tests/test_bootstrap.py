"""Test the Poisson weights and compare the distributed bootstrap with a local reference using the same weights."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from scorelab.defaults import MODEL_COHORT_COLS, SEED, SNAPSHOT_KEY_COLS
from scorelab.operators.bootstrap import (
    draw_poisson_weights,
    resampled_average_precision,
)
from scorelab.plans.evaluation import (
    bootstrap_intervals,
    bootstrap_survey_lift,
    bootstrap_winner_share,
)
from scorelab.sources.inputs import read_input
from tests.support import reference_average_precision, make_score_rows, write_inputs

N_RESAMPLES = 101


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write duplicate rows and five model/cohort pairs: continuous, mostly tied, two identical, and all-negative."""
    rng = np.random.default_rng(5)
    risk = rng.random(240)
    labels = rng.random(240) < risk**2
    noisy_risk = np.clip(risk + rng.normal(0, 0.1, 240), 0, 1).round(2)
    rows = [
        *make_score_rows(labels, risk, model_name="LR"),
        *make_score_rows(
            labels, np.where(risk < 0.8, 0.3, risk), model_name="LR", cohort="hris_only"
        ),
        *make_score_rows(labels, noisy_risk),
        *make_score_rows(labels, noisy_risk, cohort="hris_only"),
        *make_score_rows([0, 0], [0.1, 0.2], model_name="EBM"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("bootstrap"),
        model_scores=rows + rows[:30] + [rows[0]] * 300,
    )


@pytest.fixture(scope="module")
def direct(spark, data):
    scores_pdf = (
        read_input(spark, data, "model_scores")
        .withColumn("unit", xxhash64(lit(SEED), *SNAPSHOT_KEY_COLS))
        .toPandas()
    )
    resampled = {}
    for model_cohort, group in scores_pdf.groupby(list(MODEL_COHORT_COLS)):
        weights = np.vstack(
            list(draw_poisson_weights(group.unit.to_numpy(), N_RESAMPLES))
        )
        resampled[model_cohort] = np.array(
            [
                reference_average_precision(group.exit_label, group.probability, w)
                for w in weights.T
            ]
        )
    return resampled


def test_weights_are_independent_poisson_counts():
    weights = np.vstack(
        list(
            draw_poisson_weights(
                np.random.default_rng(0).integers(-(2**63), 2**63, 2_000), 1_000
            )
        )
    )
    expected = [math.exp(-1) / math.factorial(count) for count in range(6)]
    assert np.bincount(weights.ravel())[:6] / weights.size == pytest.approx(
        expected, abs=0.001
    )
    assert weights.sum(axis=0).var() == pytest.approx(2_000, rel=0.15)
    assert weights.sum(axis=1).var() == pytest.approx(1_000, rel=0.15)


def test_resamples_and_intervals_match_reference(
    spark, data, direct, output, many_ranges
):
    intervals = bootstrap_intervals(
        spark, data, str(output.location), n_resamples=N_RESAMPLES
    ).collect()
    saved_resamples = (
        output.read("resamples")
        .toPandas()
        .sort_values("resample_no")
        .groupby(list(MODEL_COHORT_COLS))
    )
    assert len(intervals) == len(direct)
    for row in intervals:
        expected = direct[row.model_name, row.cohort]
        assert saved_resamples.get_group(
            (row.model_name, row.cohort)
        ).auc_pr.to_numpy() == pytest.approx(expected, abs=1e-12)
        assert (row.n_resamples, row.ci_low, row.ci_high) == pytest.approx(
            (101, *np.percentile(expected, [2.5, 97.5]))
        )


def test_winner_share_breaks_ties_toward_simpler_candidate(spark, data, direct):
    candidates = [
        ("LR", "hris_only"),
        ("GBM", "hris_only"),
        ("LR", "hybrid"),
        ("GBM", "hybrid"),
        ("EBM", "hybrid"),
    ]
    expected = (
        np.bincount(
            np.argmax([direct[candidate] for candidate in candidates], axis=0),
            minlength=5,
        )
        / N_RESAMPLES
    )
    result_pdf = bootstrap_winner_share(spark, data, n_resamples=N_RESAMPLES).toPandas()
    shares = dict(zip(result_pdf.contender, result_pdf.win_share))
    assert [shares["_".join(candidate)] for candidate in candidates] == pytest.approx(
        expected
    )
    assert (
        shares["LR"] == pytest.approx(expected[0] + expected[2])
        and shares["GBM_hybrid"] == 0
    )
    assert result_pdf.groupby("grain").win_share.sum().tolist() == pytest.approx(
        [1, 1, 1]
    )


def test_survey_lift_uses_paired_resamples(spark, data, direct):
    actual = {
        row.model_name: row
        for row in bootstrap_survey_lift(spark, data, n_resamples=N_RESAMPLES).collect()
    }
    lifts = direct["LR", "hybrid"] - direct["LR", "hris_only"]
    assert set(actual) == {"LR", "GBM"}
    assert tuple(actual["LR"])[3:] == pytest.approx(
        (np.mean(lifts > 0), *np.percentile(lifts, [2.5, 97.5]))
    )
    assert tuple(actual["GBM"])[3:] == pytest.approx((0, 0, 0), abs=1e-12)


def test_rejects_zero_resamples(spark, data):
    with pytest.raises(ValueError):
        resampled_average_precision(
            read_input(spark, data, "model_scores"), n_resamples=0
        )
