"""Tests for fairness audits, using groups of known sizes."""

import datetime

import pytest

from scorelab.errors import QualityGateError
from scorelab.operators.fairness import with_impact_ratio
from scorelab.plans.fairness import (
    compound_group_sizes,
    fairness_gate,
    fairness_group_audit,
    reweighing_weights,
)
from scorelab.session import create_small_df
from tests.support import make_score_rows, write_inputs

GROUP_SIZES = {"F": 30, "M": 40, "NB": 29, "f": 19, "rare": 4, "rarer": 1}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write inputs in which all employees in group F, and no others, are flagged."""
    genders = [gender for gender, size in GROUP_SIZES.items() for _ in range(size)]
    scores = make_score_rows(
        [n % 2 for n in range(len(genders))],
        [0.6 if gender == "F" else 0.1 for gender in genders],
    )
    dates = dict(
        birth_date=datetime.date(1993, 4, 1), hire_date=datetime.date(2021, 3, 31)
    )
    employees = [
        dict(employee_id=f"E{n}", gender=gender, **dates)
        for n, gender in enumerate(genders)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("fairness"), model_scores=scores, employees=employees
    )


def test_group_status_depends_on_group_size(spark, data):
    sizes = compound_group_sizes(spark, data).collect()
    actual = {
        row.group_name: row.group_status
        for row in sizes
        if row.attribute_name == "gender"
    }
    assert actual == {
        "F": "ok",
        "M": "ok",
        "NB": "insufficient",
        "f": "skipped",
        "(pooled)": "suppressed",
    }
    assert "F|22-30|3-7" in {row.group_name for row in sizes}


def test_outputs_suppress_small_group_names(spark, data, output):
    audit_df = fairness_group_audit(spark, data, str(output.location))
    for df in (audit_df, output.read("group_reliability")):
        assert df.count() and df.where("group_name LIKE 'rare%'").count() == 0
    assert audit_df.where("group_name = 'NB'").first().selection_rate is None


def test_strict_gate_reports_failed_checks(spark, data):
    assert fairness_gate(spark, data).count() == 16
    with pytest.raises(QualityGateError, match="gender selection_rate") as exc_info:
        fairness_gate(spark, data, strict=True)
    assert "age_band" not in str(exc_info.value)


def test_impact_ratio_of_exactly_four_fifths_passes(spark):
    groups_df = create_small_df(
        spark,
        [("a", 5, 6), ("a", 2, 3), ("a", 19, 30), ("b", 0, 9)],
        "key string, k int, n int",
    )
    actual = {
        (row.k, row.n): row.passed
        for row in with_impact_ratio(groups_df, ["key"], "k", "n").collect()
    }
    assert (2 / 3) / (5 / 6) < 0.8
    assert actual == {(5, 6): True, (2, 3): True, (19, 30): False, (0, 9): None}


def test_reweighing_equalises_exit_rate_for_groups_with_both_classes(spark, rough_data):
    weights_pdf = reweighing_weights(spark, rough_data).toPandas()
    for _, group in weights_pdf.groupby("group_name"):
        if group.actual_exit.nunique() == 2:
            weighted_rate = (
                group.sample_weight @ group.actual_exit / group.sample_weight.sum()
            )
            assert weighted_rate == pytest.approx(weights_pdf.actual_exit.mean())
