"""Test jobs on small synthetic datasets against hand-calculated results."""

import datetime
import math
from decimal import Decimal

import pytest

from scorelab.defaults import LABEL_COL
from scorelab.plans import (
    decisions,
    evaluation,
    exploration,
    fairness,
    features,
    quality,
    serving,
)
from scorelab.plans.exploration import exploration_report
from tests.support import DEFAULT_DATE, assert_same_rows, make_score_rows, write_inputs

NEXT_QUARTER_DATE = DEFAULT_DATE + datetime.timedelta(91)


@pytest.fixture(scope="module")
def mart_data(tmp_path_factory):
    columns = (
        "employee_id",
        "snapshot_date",
        "tenure_months",
        "compa_ratio",
        "gender",
        "enps",
        LABEL_COL,
    )
    rows = [
        ("A", DEFAULT_DATE, 1, 1.0, "F", 10, True),
        ("B", DEFAULT_DATE, 2, 1.2, "F", 30, False),
        ("C", NEXT_QUARTER_DATE, 3, 1.1, "F", None, False),
        ("D", NEXT_QUARTER_DATE, 4, math.nan, "M", None, False),
    ]
    employees = [
        dict(
            employee_id="A",
            hire_date=DEFAULT_DATE,
            exit_date=NEXT_QUARTER_DATE,
            exit_type=" Voluntary",
        ),
        dict(employee_id="B", hire_date=NEXT_QUARTER_DATE),
        dict(
            employee_id="C",
            hire_date=DEFAULT_DATE,
            exit_date=NEXT_QUARTER_DATE,
            exit_type="retirement",
        ),
    ]
    mart_rows = [dict(zip(columns, row, strict=True)) for row in rows]
    return write_inputs(
        tmp_path_factory.mktemp("mart"), feature_mart=mart_rows, employees=employees
    )


@pytest.fixture(scope="module")
def score_data(tmp_path_factory):
    scores = make_score_rows([1, 0, 1, 0, 0], [0.9, 0.6, 0.6, 0.18, 0.1])
    employees = [
        dict(employee_id=f"E{n}", dept_id=1, annual_salary=Decimal(40_000 + 10_000 * n))
        for n in range(5)
    ]
    departments = [dict(dept_id=1, dept_name="Sales", division_name="West")]
    predictions = [
        ("E0", "live", 0.1),
        ("E0", "shadow", 0.3),
        ("E1", "live", 0.6),
        ("E1", "shadow", 0.5),
    ]
    predictions.append(("not on the staff", "live", 0.2))
    feed = [
        dict(prediction_id=n, employee_id=e, feed_mode=mode, proba=[p])
        for n, (e, mode, p) in enumerate(predictions)
    ]
    data_dir = tmp_path_factory.mktemp("scores")
    return write_inputs(
        data_dir,
        model_scores=scores,
        employees=employees,
        departments=departments,
        prediction_feed=feed,
    )


@pytest.fixture(scope="module")
def survival_data(tmp_path_factory):
    """Write three employees with survival probability 0.75: one retires at 30 days, one resigns at 60, one stays."""
    exits = {
        "A": (DEFAULT_DATE + datetime.timedelta(30), "retirement"),
        "B": (DEFAULT_DATE + datetime.timedelta(60), "voluntary"),
    }
    leavers = [
        dict(employee_id=e, hire_date=DEFAULT_DATE, exit_date=day, exit_type=exit_type)
        for e, (day, exit_type) in exits.items()
    ]
    prediction = dict(
        model_name="COX", risk_score=0.0, stay_3m=0.75, stay_6m=0.75, stay_12m=0.75
    )
    return write_inputs(
        tmp_path_factory.mktemp("survival"),
        employees=[*leavers, dict(employee_id="C", hire_date=DEFAULT_DATE)],
        survival_scores=[
            dict(prediction, employee_id=employee_id) for employee_id in "ABC"
        ],
    )


def table(df, key_col, *columns):
    return {row[key_col]: tuple(row[name] for name in columns) for row in df.collect()}


def test_missingness(spark, mart_data):
    actual = table(
        exploration.missingness_report(spark, mart_data),
        "column_name",
        "missing_share",
        "missing_rank",
    )
    assert actual == {"enps": (0.5, 1), "compa_ratio": (0.25, 2)}


def test_survey_coverage(spark, mart_data):
    columns = ("coverage_all", "coverage_active", "passed", "median_value")
    assert table(
        exploration.survey_coverage(spark, mart_data), "column_name", *columns
    )["enps"] == (0.5, 1 / 3, 0, 20)


def test_category_exit_rates(spark, mart_data):
    gender_df = exploration.category_exit_rates(spark, mart_data).where(
        "feature = 'gender'"
    )
    assert table(gender_df, "level_text", "n_rows", "exit_rate", "rate_rank") == {
        "M": (1, 0, 1),
        "F": (3, 1 / 3, 2),
    }


def test_spearman_ranks_pairwise_complete_rows(spark, mart_data):
    tenure_df = exploration.spearman_matrix(spark, mart_data).where(
        "column_a = 'tenure_months'"
    )
    actual = table(tenure_df, "column_b", "n_pairs", "rho")
    assert actual["compa_ratio"] == pytest.approx((3, 0.5)) and actual[
        "enps"
    ] == pytest.approx((2, 1))
    assert actual[LABEL_COL] == pytest.approx((4, -math.sqrt(0.6))) and actual[
        "successor_count"
    ] == (4, None)


def test_selection_bias(spark, mart_data):
    actual = table(
        exploration.survey_selection_bias(spark, mart_data),
        "feature",
        "hellinger",
        "is_biased",
    )
    assert actual["tenure_months"] == pytest.approx((1, True)) and actual[
        "successor_count"
    ] == (0, False)


def test_feature_drift(spark, mart_data):
    actual = table(exploration.feature_drift(spark, mart_data), "feature", "hellinger")
    assert actual["gender"] == pytest.approx(
        (math.sqrt(1 - math.sqrt(0.5)),)
    ) and actual["performance_tier"] == (0,)


def test_label_timing(spark, mart_data):
    actual = table(
        quality.label_timing_audit(spark, mart_data),
        "finding",
        "snapshot_date",
        "row_share",
    )
    early = (DEFAULT_DATE, 0.5)
    late = (NEXT_QUARTER_DATE, 0.5)
    assert actual == {
        "ok": early,
        "before_hire": early,
        "after_exit": late,
        "unknown_employee": late,
    }


def test_precision_recall_curve(spark, score_data):
    actual = table(
        evaluation.precision_recall_curve(spark, score_data),
        "threshold",
        "prec",
        "recall",
    )
    assert actual == {0.9: (1, 0.5), 0.6: (2 / 3, 1), 0.18: (0.5, 1), 0.1: (0.4, 1)}


def test_value_optimal_threshold(spark, score_data):
    actual = table(
        decisions.value_optimal_threshold(spark, score_data),
        "p_eff_pct",
        "threshold",
        "expected_value",
    )
    assert actual[30] == (0.19, 2 * 27_000 - 3 * 2_000)


def test_value_at_given_threshold(spark, score_data):
    columns = ("tp", "fp", "fn", "tn", "expected_value", "breakeven")
    for threshold, expected in (
        (0.18, (2, 2, 0, 1, 10_000, 8 / 180)),
        (1, (0, 0, 2, 3, 0, math.inf)),
    ):
        value_df = decisions.value_at_given_threshold(
            spark, score_data, threshold=threshold
        )
        assert table(value_df, "p_eff_pct", *columns)[10] == pytest.approx(expected)
    with pytest.raises(ValueError, match="threshold"):
        decisions.value_at_given_threshold(spark, score_data, threshold=1.5)


def test_salary_weighted_value(spark, score_data):
    replacement_cost = 1.5 * (40_000 + 60_000)
    (row,) = decisions.salary_weighted_value(spark, score_data).collect()
    assert tuple(row) == pytest.approx(
        (1, 0, 4, 2, replacement_cost, 37_000, 8_000 / replacement_cost)
    )


def test_shadow_comparison(spark, score_data):
    (row,) = serving.shadow_comparison(spark, score_data).collect()
    assert row[1:] == pytest.approx((2, 1, 0, 0.05, 0.15, 0.2, 1, 0))


def test_department_dashboard(spark, score_data):
    columns = ("n_employees", "expected_exits", "n_immediate", "n_passive", "n_none")
    actual = table(
        serving.department_risk_dashboard(spark, score_data), "group_name", *columns
    )
    assert actual["1"] == actual["West"] == pytest.approx((2, 0.7, 1, 0, 1))
    assert actual["unknown"] == (1, 0.2, 0, 1, 0) and actual["all"] == pytest.approx(
        (3, 0.9, 1, 1, 1)
    )


def test_perfect_gender_proxy_has_one_bit_of_mutual_information(spark, tmp_path):
    rows = [
        dict(employee_id=f"E{n:02}", gender="MF"[n % 2], is_critical_role=n % 2 == 0)
        for n in range(20)
    ]
    proxies_df = fairness.proxy_feature_detection(
        spark, write_inputs(tmp_path, feature_mart=rows, employees=[])
    )
    actual = table(
        proxies_df.where("protected_column = 'gender'"),
        "feature",
        "mutual_information",
        "proxy_rank",
    )
    assert actual["is_critical_role"] == pytest.approx((math.log(2), 1)) and actual[
        "enps"
    ][0] == pytest.approx(0)


def test_holdout_leaks(spark, tmp_path):
    assignments = [
        ("A", DEFAULT_DATE, "val"),
        ("A", DEFAULT_DATE, "test"),
        ("B", NEXT_QUARTER_DATE, "val"),
        ("B", DEFAULT_DATE, "test"),
    ]
    scores = [
        dict(score_id=n, employee_id=e, snapshot_date=day, split_name=s)
        for n, (e, day, s) in enumerate(assignments)
    ]
    data_dir = write_inputs(
        tmp_path,
        model_scores=[*scores, dict(score_id=9, employee_id="C", model_name="LR")],
    )
    (row,) = (
        quality.holdout_leak_check(spark, data_dir)
        .where("model_name = 'GBM'")
        .collect()
    )
    assert row[2:] == (2, 2, 1, 2, 1, NEXT_QUARTER_DATE, DEFAULT_DATE, True, False)


def test_cohort_alignment(spark, tmp_path):
    aligned_rows = [
        dict(score_id=1),
        dict(score_id=1),
        dict(score_id=2, cohort="hris_only"),
    ]
    data_dir = write_inputs(
        tmp_path, model_scores=[*aligned_rows, dict(score_id=3, employee_id="E2")]
    )
    actual = table(
        quality.cohort_alignment_check(spark, data_dir),
        "employee_id",
        "n_hris_only",
        "n_hybrid",
    )
    assert actual == {"E2": (0, 1)}


def test_additive_design_matrix_handles_high_cardinality_categories(spark, tmp_path):
    rows = [
        dict(employee_id=f"E{n}", gender=f"level {n}", enps=n % 2 * 8 or None)
        for n in range(7_500)
    ]
    design_pdf = features.additive_design_matrix(
        spark, write_inputs(tmp_path, feature_mart=rows)
    ).toPandas()
    assert design_pdf.gender.nunique() == 7_500 and set(design_pdf.enps) == {8}


def test_report_tables_from_shared_counts_match_standalone_jobs(
    spark, rough_data, output
):
    exploration_report(spark, rough_data, str(output.location))
    for name in (
        "column_profile",
        "class_balance",
        "class_histograms",
        "category_exit_rates",
        "kaplan_meier_curve",
    ):
        assert_same_rows(
            output.read(name), getattr(exploration, name)(spark, rough_data)
        )
