"""Test ranking metrics and score validation on inputs with known results."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import lit

from scorelab.errors import QualityGateError
from scorelab.operators.calibration import (
    bin_totals,
    calibration_metrics,
    reliability_table,
)
from scorelab.operators.ranking import (
    compute_comparison_metrics,
    estimate_ranking_metrics,
    ranking_metrics,
    build_top_risk_lists,
    count_by_score,
    compute_top_k_metrics,
)
from scorelab.operators.scores import (
    require_sane_scores,
    check_score_sanity,
    get_invalid_scores,
    usable,
    with_probability,
)
from scorelab.operators.thresholds import sweep
from scorelab.plans.common import read_validation
from scorelab.plans.evaluation import approx_ranking_metrics
from scorelab.plans.quality import score_validation
from scorelab.sources.inputs import read_input
from tests.support import (
    reference_average_precision,
    make_input_df,
    physical_plan,
    reference_roc_auc,
    make_score_rows,
    make_scores_df,
    write_inputs,
)


def collect_by_model(df):
    return {row.model_name: row for row in df.collect()}


def test_comparison_metrics_match_known_values(spark):
    rankers = {
        "perfect": ([1] * 5 + [0] * 5, np.linspace(0.95, 0.05, 10)),
        "inverted": ([0, 0, 1, 1], [0.9, 0.8, 0.2, 0.1]),
        "tied": ([1, 0] * 20, [0.5] * 40),
        "no_exits": ([0, 0], [0.1, 0.3]),
    }
    rows = [
        row
        for name, ranker in rankers.items()
        for row in make_score_rows(*ranker, model_name=name)
    ]
    metrics = collect_by_model(
        compute_comparison_metrics(make_input_df(spark, "model_scores", rows))
    )
    perfect, inverted, tied, no_exits = (metrics[name] for name in rankers)
    assert (perfect.auc_pr, perfect.auc_roc, perfect.prec_at_20, perfect.rec_at_10) == (
        1.0,
        1.0,
        1.0,
        0.2,
    )
    assert (inverted.auc_pr, inverted.auc_roc) == (
        pytest.approx((1 / 3 + 2 / 4) / 2),
        0.0,
    )
    assert inverted.is_degenerate and not tied.is_degenerate
    assert (tied.auc_pr, tied.auc_roc, tied.brier) == (0.5, 0.5, 0.25)
    assert (
        no_exits.auc_pr,
        no_exits.rec_at_10,
        no_exits.auc_roc,
        no_exits.skill_ratio,
    ) == (0.0, 0.0, None, None)


def test_top_k_cutoff_splits_ties_and_duplicates(spark):
    rows = make_score_rows([1, 0, 0, 1, 0, 0], [0.9, 0.5, 0.5, 0.5, 0.1, 0.1])
    top_k_df = compute_top_k_metrics(
        make_input_df(spark, "model_scores", rows + [rows[3]] * 4),
        shares=[0.01, 0.3, 0.7, 1.0],
    )
    actual = [
        (row.n_top, row.n_hits, row.cutoff_probability)
        for row in top_k_df.orderBy("top_share").collect()
    ]
    assert actual == [(1, 1, 0.9), (3, 3, 0.5), (7, 6, 0.5), (10, 6, 0.1)]


@pytest.mark.parametrize("top_share", [0.0, 1.5])
def test_rejects_out_of_range_top_share(spark, top_share):
    with pytest.raises(ValueError):
        compute_top_k_metrics(make_scores_df(spark, [1], [0.5]), shares=[top_share])


def test_calibration_error_weights_bins_by_row_count(spark):
    scores_df = make_scores_df(spark, [1, 0, 0, 0, 0], [0.25, 0.25, 0.25, 0.25, 1.0])
    assert calibration_metrics(scores_df).first().ece == pytest.approx(0.2)
    bins = reliability_table(bin_totals(scores_df)).orderBy("bin_no").collect()
    assert [(row.bin_no, row.n_rows, row.direction) for row in bins] == [
        (2, 4, "under"),
        (9, 1, "over"),
    ]


def test_estimates_stay_within_bounds_for_tied_or_clustered_scores(spark):
    rng = np.random.default_rng(3)
    uniform_scores = rng.random(3_000)
    labels = rng.random(3_000) < uniform_scores**2
    distributions = {
        "smooth": uniform_scores,
        "tied": uniform_scores.round(1),
        "crowded": 0.3 + uniform_scores * 1e-7,
    }
    rows = [
        row
        for name, scores in distributions.items()
        for row in make_score_rows(labels, scores, model_name=name)
    ]
    estimates = collect_by_model(
        estimate_ranking_metrics(make_input_df(spark, "model_scores", rows))
    )
    for name, scores in distributions.items():
        assert estimates[name].auc_pr == pytest.approx(
            reference_average_precision(labels, scores), abs=0.005
        )
        assert estimates[name].auc_roc == pytest.approx(
            reference_roc_auc(labels, scores), abs=0.005
        )
        assert sum(scores > estimates[name].cutoff_probability) <= 315
        assert sum(scores >= estimates[name].cutoff_probability) >= 300


def test_approximate_metrics_are_close_to_exact_metrics(spark, medium_data):
    group_cols = ["model_name", "cohort", "split_name"]
    exact_rows = (
        ranking_metrics(
            usable(read_input(spark, medium_data, "model_scores")), group_cols
        )
        .orderBy(*group_cols)
        .collect()
    )
    for estimate, exact in zip(
        approx_ranking_metrics(spark, medium_data).orderBy(*group_cols).collect(),
        exact_rows,
        strict=True,
    ):
        assert (estimate.n_rows, estimate.n_positives) == (
            exact.n_rows,
            exact.n_positives,
        )
        assert (estimate.auc_pr, estimate.auc_roc) == pytest.approx(
            (exact.auc_pr, exact.auc_roc), abs=0.005
        )


def test_invalid_scores_are_complement_of_usable_scores(spark):
    scores_df = make_scores_df(
        spark, [1, None, 1, 1, 1, 0], [1.0, 0.5, math.nan, None, -0.1, 0.0]
    )
    assert sorted(row.score_id for row in usable(scores_df).collect()) == [0, 5]
    assert [
        row.reason
        for row in get_invalid_scores(scores_df).orderBy("score_id").collect()
    ] == [
        "no_label",
        "non_finite_probability",
        "non_finite_probability",
        "probability_out_of_range",
    ]
    top_risk_df = (
        build_top_risk_lists(scores_df, lit("team"), n=2)
        .filter("list_name = 'all'")
        .orderBy("risk_rank")
    )
    assert [row.score_id for row in top_risk_df.collect()] == [0, 1]


@pytest.mark.parametrize(
    "probabilities", [[], [0.2, math.nan, 0.4], [0.2, 0.3, 1.2], [0.3, 0.3 + 1e-9]]
)
def test_rejects_empty_invalid_and_constant_scores(spark, probabilities):
    with pytest.raises(QualityGateError):
        require_sane_scores(
            make_scores_df(spark, [1] * len(probabilities), probabilities)
        )


@pytest.mark.parametrize("metric", [ranking_metrics, calibration_metrics, sweep])
@pytest.mark.parametrize(("label", "probability"), [(1, math.nan), (None, 0.5)])
def test_metrics_raise_on_null_label_or_nan_probability(
    spark, metric, label, probability
):
    with pytest.raises(PySparkException, match="a label and a probability"):
        metric(make_scores_df(spark, [0, label], [0.2, probability])).collect()


def test_near_zero_scores_fail_sanity_check(spark):
    assert check_score_sanity(make_scores_df(spark, [1, 0], [0.4, 0.1])).first().passed
    assert (
        not check_score_sanity(make_scores_df(spark, [1, 0], [0.004, 0.001]))
        .first()
        .passed
    )


def test_score_validation_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(QualityGateError):
        score_validation(spark, write_inputs(tmp_path, model_scores=[]))


def test_extracts_same_probability_from_scalar_array_and_vector(spark):
    class_probs = lit([0.75, 0.25])
    outputs_df = spark.range(1).withColumns(
        {
            "number": lit(0.25),
            "pair": class_probs,
            "vector": array_to_vector(class_probs),
        }
    )
    assert {
        with_probability(outputs_df, name).first().probability
        for name in ("number", "pair", "vector")
    } == {0.25}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = physical_plan(count_by_score(usable(read_validation(spark, small_data))))
    assert (
        "EqualTo(split_name,val)" in plan and "LessThanOrEqual(probability,1.0)" in plan
    )
    assert "employee_id" not in plan and "partial_sum" in plan
