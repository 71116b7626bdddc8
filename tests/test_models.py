"""Test the three model families against reference computations on small datasets."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelab.defaults import LABEL_COL
from scorelab.errors import QualityGateError
from scorelab.models import blocks
from scorelab.models.additive import AdditiveSettings, fit_additive
from scorelab.models.blocks import sample_mask
from scorelab.models.classifier import score
from scorelab.models.logistic import LogisticSettings, fit_logistic
from scorelab.models.preparation import TrainingSets
from scorelab.session import materialize
from tests.support import make_input_df, make_random_mart, reference_roc_auc

ROWS = make_random_mart(1_500)
LABELS = np.array([row[LABEL_COL] for row in ROWS])


@pytest.fixture(scope="module")
def mart(spark):
    return materialize(make_input_df(spark, "feature_mart", ROWS))


@pytest.fixture(scope="module")
def sets(mart):
    return TrainingSets.learn(mart)


def probabilities(model, df):
    return np.array(
        [row.probability for row in score(model, df).orderBy("employee_id").collect()]
    )


def test_logistic_fit_reports_non_convergence(sets):
    assert not fit_logistic(sets, ["hris_only"], LogisticSettings(max_iterations=1))[
        0, "hris_only"
    ].converged


def test_additive_fit_raises_on_non_convergence(sets):
    with pytest.raises(QualityGateError, match="did not converge"):
        fit_additive(sets, "hris_only", AdditiveSettings(max_iterations=1))


def test_sample_masks_match_fraction_and_are_independent():
    row_hash = np.random.default_rng(0).integers(2**32, size=50_000, dtype=np.uint32)
    first, second, reseeded = (
        sample_mask(row_hash, seed, draw, 0.8)
        for seed, draw in ((1, 0), (1, 1), (2, 0))
    )
    fractions = [first.mean(), (first & second).mean(), (first & reseeded).mean()]
    assert fractions == pytest.approx([0.8, 0.64, 0.64], abs=0.01)
    assert sample_mask(row_hash, 1, 0, 1.0).all()


def test_additive_model_detects_pure_interaction(spark):
    rows = [
        {
            **row,
            LABEL_COL: (row["age_at_window_close"] > 43)
            != (row["successor_count"] > 1),
        }
        for row in ROWS
    ]
    mart = make_input_df(spark, "feature_mart", rows)
    model = fit_additive(
        TrainingSets.learn(mart),
        "hris_only",
        AdditiveSettings(n_pairs=1, n_bags=2, one_hot=True),
    )
    assert {axis.feature for axis in model.terms[-1].axes} == {
        "age_at_window_close",
        "successor_count",
    }
    assert (
        reference_roc_auc([row[LABEL_COL] for row in rows], probabilities(model, mart))
        > 0.95
    )
