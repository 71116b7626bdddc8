"""Tests for decision thresholds, expected value and champion model selection."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from scorelab.operators.ranking import COMPARISON_METRICS
from scorelab.operators.selection import select_champion, select_best_per_metric
from scorelab.operators.thresholds import (
    ThresholdGrid,
    compute_confusion_counts,
    operating_points,
    sweep,
)
from scorelab.operators.value import (
    CostModel,
    compute_decision_ranges,
    effectiveness_sweep,
    replacement_cost,
)
from scorelab.plans.decisions import champion_selection, optimism_gap, threshold_report
from scorelab.session import create_small_df
from tests.support import make_score_rows, make_scores_df, write_inputs

SUMMARY_SCHEMA = "model_name string, cohort string, auc_pr double, brier double, ece double, threshold double"


def test_threshold_grid_values_and_validation():
    assert ThresholdGrid().values == [percent / 100 for percent in range(5, 96)]
    assert ThresholdGrid(0.1, 0.35, 0.1).values == [0.1, 0.2, 0.3]
    for invalid_kwargs in ({"step": 0.0}, {"start": 0.96}, {"stop": 1.5}):
        with pytest.raises(ValueError):
            ThresholdGrid(**invalid_kwargs)


def test_sweep_flags_scores_at_threshold_but_not_just_below(spark):
    grid = np.array(ThresholdGrid().values)
    sweep_rows = (
        sweep(
            make_scores_df(spark, [1] * 91 + [0] * 91, [*grid, *np.nextafter(grid, 0)])
        )
        .orderBy("threshold")
        .collect()
    )
    assert [(row.tp, row.fp, row.fn, row.tn) for row in sweep_rows] == [
        (91 - i, 90 - i, i, i + 1) for i in range(91)
    ]


def test_operating_points_break_ties_by_lowest_threshold(spark):
    scores_df = make_scores_df(
        spark,
        [1] * 5 + [0] * 5,
        [0.95, 0.85, 0.75, 0.65, 0.55, 0.45, 0.35, 0.25, 0.15, 0.05],
    )
    points = operating_points(sweep(scores_df)).collect()
    assert {row.criterion for row in points} == {"f1", "f2", "youden"}
    assert {(row.threshold, row.lift) for row in points} == {(0.46, 2)}
    with pytest.raises(ValueError, match="criteria"):
        operating_points(sweep(scores_df), criteria=["accuracy"])


def test_expected_value_and_breakeven_for_known_confusion_matrix(spark):
    counts_df = compute_confusion_counts(
        make_scores_df(spark, [1, 1, 0, 0], [0.9, 0.8, 0.7, 0.1]), 0.5
    )
    costs = CostModel(100, 10)
    actual = counts_df.select(
        "tp", "fp", "fn", "tn", costs.expected_value(0.5), costs.breakeven()
    ).first()
    assert tuple(actual) == (2, 1, 0, 1, 70, 0.15)


def test_expected_value_at_default_costs(spark):
    counts_df = create_small_df(
        spark, [(24, 46), (39, 137), (0, 5), (1, 99)], "tp bigint, fp bigint"
    )
    actual = counts_df.select(
        CostModel().expected_value(), CostModel().breakeven()
    ).collect()
    assert [row[0] for row in actual] == [508_000, 701_000, -10_000, -173_000]
    assert [row[1] for row in actual] == pytest.approx(
        [0.0648, 0.1003, math.inf, 2.2222], abs=1e-4
    )


def test_effectiveness_sweep_is_profitable_above_breakeven(spark):
    sweep_rows = (
        effectiveness_sweep(create_small_df(spark, [(1, 17)], "tp bigint, fp bigint"))
        .orderBy("p_eff")
        .collect()
    )
    assert [row.expected_value for row in sweep_rows] == list(
        range(-27_000, 46_000, 9_000)
    )
    assert [row.is_profitable for row in sweep_rows] == [False] * 4 + [True] * 5
    assert {(row.breakeven, row.breakeven_zone) for row in sweep_rows} == {
        (0.4, "within")
    }


def test_model_without_flags_never_beats_no_action_baseline(spark):
    points_df = operating_points(
        sweep(make_scores_df(spark, [1, 0], [0.01, 0.02])), criteria=["f1", "f2"]
    )
    ranges_by_arm = {
        row.arm: (row.p_eff_from, row.p_eff_to, row.clears_bar)
        for row in compute_decision_ranges(points_df).collect()
    }
    assert ranges_by_arm == {
        "none": (0, math.inf, False),
        "f1": (math.inf, math.inf, False),
        "f2": (math.inf, None, False),
    }


def test_rejects_invalid_cost_inputs(spark):
    salaries_df = create_small_df(spark, [(60_000.0,), (-1.0,)], "salary double")
    assert (
        salaries_df.filter("salary > 0").select(replacement_cost("salary")).first()[0]
        == 90_000
    )
    with pytest.raises(PySparkException, match="negative"):
        salaries_df.select(replacement_cost("salary")).collect()
    for invalid_call in (
        lambda: CostModel(0),
        lambda: CostModel(1, -1),
        lambda: CostModel().expected_value(1.2),
    ):
        with pytest.raises(ValueError):
            invalid_call()
    with pytest.raises(ValueError):
        effectiveness_sweep(salaries_df, grid=[0.5, 1.5])


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        pytest.param(
            [("LR", "hybrid", 0.4, 0.24), ("GBM", "hybrid", 0.3, 0.15)],
            ("GBM", "hybrid", 1),
            id="gate",
        ),
        pytest.param(
            [("LR", "hybrid", 0.4, 0.1875), ("GBM", "hybrid", 0.3, 0.1)],
            ("LR", "hybrid", 2),
            id="inclusive",
        ),
        pytest.param(
            [("LR", "hybrid", 0.3, 0.24), ("EBM", "hybrid", 0.4, 0.3)],
            ("EBM", "hybrid", 0),
            id="fallback",
        ),
        pytest.param(
            [
                ("LR", "hybrid", 0.3, 0.1),
                ("EBM", "hris_only", 0.3, 0.1),
                ("GBM", "hris_only", 0.3, 0.1),
            ],
            ("GBM", "hris_only", 3),
            id="ties",
        ),
    ],
)
def test_champion_selection_rule(spark, cells, expected):
    champion = select_champion(
        create_small_df(
            spark, [(*candidate, 0.05, 0.2) for candidate in cells], SUMMARY_SCHEMA
        ),
        base_rate=0.25,
    )
    assert (champion.model_name, champion.cohort, champion.n_eligible) == expected
    assert (
        champion.passed_gate
        == (champion.n_eligible > 0)
        == ("recalibrate" not in champion.rationale)
    )


def test_selection_requires_candidates_columns_and_both_classes(spark, tmp_path):
    summary_df = create_small_df(
        spark, [("LR", "hybrid", 0.3, 0.1, 0.1, 0.1)], SUMMARY_SCHEMA
    )
    for invalid_args in (
        (summary_df.limit(0), 0.2),
        (summary_df.drop("ece"), 0.2),
        (summary_df, 0.0),
        (summary_df, 1.0),
    ):
        with pytest.raises(ValueError):
            select_champion(*invalid_args)
    with pytest.raises(ValueError, match="both classes"):
        champion_selection(spark, write_inputs(tmp_path, model_scores=[]))


def test_all_null_metric_has_no_winner(spark):
    schema = "model_name string, cohort string, " + ", ".join(
        f"{name} double" for name in COMPARISON_METRICS
    )
    candidates = [
        ("LR", "hybrid", 0.3, None, 0.5, 0.5, 0.1, 0.2),
        ("GBM", "hybrid", 0.4, None, 0.5, 0.4, 0.2, 0.1),
    ]
    winners = {
        row.metric: row.model_name
        for row in select_best_per_metric(
            create_small_df(spark, candidates, schema)
        ).collect()
    }
    assert winners == {
        "auc_pr": "GBM",
        "prec_at_10": "LR",
        "prec_at_20": "LR",
        "rec_at_10": "GBM",
        "brier": "GBM",
    }


def test_reports_list_excluded_rows_and_models(spark, tmp_path, output):
    rows = make_score_rows([1, 0, 1], [0.8, 0.1, math.nan]) + make_score_rows(
        [0, 0], [0.4, 0.2], 10, model_name="LR"
    )
    data_dir = write_inputs(tmp_path, model_scores=rows)
    assert {
        row.model_name
        for row in threshold_report(spark, data_dir, str(output.location)).collect()
    } == {"GBM"}
    assert [
        row.model_name for row in output.read("cells_without_positives").collect()
    ] == ["LR"]
    assert [(row.reason, row.n_rows) for row in output.read("left_out").collect()] == [
        ("non_finite_probability", 1)
    ]
    assert (
        champion_selection(spark, data_dir, str(output.location)).first().base_rate
        == 0.25
    )
    assert output.read_report("selection")["criterion"] == "f2"
    assert [
        (row.test_value, row.gap) for row in optimism_gap(spark, data_dir).collect()
    ] == [(None, None)] * 4
