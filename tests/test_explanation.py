"""Compare model explanations and the pay-change effect estimate with brute-force references."""

import datetime
import math
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorelab.defaults import LABEL_COL
from scorelab.models.counterfactuals import (
    generate_counterfactuals,
    build_actionable_features,
)
from scorelab.models.trees import SplitCondition, Node, TreeEnsemble
from scorelab.plans.common import read_serving_model
from scorelab.plans.explanation import (
    accumulated_local_effects,
    attribution_agreement,
    champion_attributions,
    counterfactual_actions,
    pay_change_effect,
)
from scorelab.sources.catalog import MART
from tests.support import (
    DEFAULT_DATE,
    make_input_df,
    holds,
    make_random_mart,
    read_rows,
    sigmoid,
    predict_tree,
    write_inputs,
)


@pytest.fixture(scope="module")
def champion(spark, small_data):
    return read_serving_model(spark, small_data)


def probability(model, row):
    return sigmoid(sum(predict_tree(tree, row) for tree in model.trees))


def conditional_expectation(node, row, known_features):
    """Return a tree's expected value conditioned on the row's ``known_features``."""
    if node.condition is None:
        return node.value
    if node.condition.feature in known_features:
        return conditional_expectation(
            node.yes if holds(node.condition, row) else node.no, row, known_features
        )
    return sum(
        c.cover * conditional_expectation(c, row, known_features)
        for c in (node.yes, node.no)
    ) / (node.yes.cover + node.no.cover)


def test_attributions_summarise_all_rows_of_latest_snapshot(spark, rough_data, output):
    summary_pdf = (
        champion_attributions(spark, rough_data, str(output.location))
        .orderBy("importance_rank")
        .toPandas()
    )
    dates = [
        row["snapshot_date"]
        for row in read_rows(rough_data, "feature_mart")
        if row["snapshot_date"]
    ]
    importances = (
        output.read("contributions")
        .select("contributions.*")
        .toPandas()
        .abs()
        .mean()
        .sort_values(ascending=False)
    )
    assert (
        set(summary_pdf.n_rows) == {dates.count(max(dates))}
        and summary_pdf.feature.tolist() == importances.index.tolist()
    )
    assert summary_pdf.mean_abs_contribution.tolist() == pytest.approx(
        importances.tolist()
    )


def test_both_attribution_methods_rank_compa_ratio_in_top_two(spark, medium_data):
    ranks_pdf = (
        attribution_agreement(spark, medium_data).toPandas().set_index("feature")
    )
    assert (
        len(ranks_pdf) == 10
        and max(
            ranks_pdf.shapley_rank["compa_ratio"],
            ranks_pdf.additive_rank["compa_ratio"],
        )
        <= 2
    )
    assert ranks_pdf.rank_correlation.iloc[0] == pytest.approx(
        np.corrcoef(ranks_pdf.shapley_rank, ranks_pdf.additive_rank)[0, 1]
    )


def test_accumulated_local_effects_match_scoring_at_bin_edges(
    spark, small_data, champion, tmp_path
):
    rows = [
        {**row, "enps": None, "age_at_window_close": 40} for row in make_random_mart(57)
    ]
    rows += rows[:5]
    data_dir = write_inputs(
        tmp_path,
        feature_mart=rows,
        champion_trees=read_rows(small_data, "champion_trees"),
    )
    bins_by_feature = (
        accumulated_local_effects(spark, data_dir)
        .toPandas()
        .sort_values("bin_no")
        .groupby("feature")
    )
    assert len(bins_by_feature) == 5
    for feature, bins in bins_by_feature:
        finite_rows = [
            row
            for row in rows
            if row[feature] is not None and math.isfinite(row[feature])
        ]
        values = sorted(row[feature] for row in finite_rows)
        edges = sorted(
            {
                values[0],
                *(values[math.ceil(i * len(values) / 10) - 1] for i in range(1, 11)),
            }
        )
        effects = [
            [
                probability(champion, {**row, feature: upper})
                - probability(champion, {**row, feature: lower})
                for row in finite_rows
                if lower < row[feature] <= upper or row[feature] == lower == edges[0]
            ]
            for lower, upper in zip(edges, edges[1:])
        ]
        cumulative_effects = np.cumsum(list(map(np.mean, effects)))
        bin_counts = list(map(len, effects))
        assert [
            bins.lower_edge.iloc[0],
            *bins.upper_edge,
        ] == edges and bins.n_rows.tolist() == bin_counts
        assert bins.ale.tolist() == pytest.approx(
            cumulative_effects - np.average(cumulative_effects, weights=bin_counts),
            abs=1e-9,
        )


def test_counterfactuals_are_lowest_effort_minimal_changes(spark):
    def make_stump(feature, split_value, yes_value):
        return Node(
            2,
            0.0,
            SplitCondition(feature, split_value, True),
            Node(1, yes_value),
            Node(1, 0.0),
        )

    interaction_tree = Node(
        3,
        0.0,
        SplitCondition("enps", 2.5, False),
        make_stump("successor_count", 3.0, 0.4),
        Node(1, -0.1),
    )
    trees = [
        make_stump("enps", 5.0, 0.7),
        make_stump("successor_count", 2.0, 0.5),
        make_stump("performance_tier", "4", -0.6),
    ]
    model = TreeEnsemble([*trees, interaction_tree, make_stump("gender", "M", 0.9)])
    mutable_features = ["performance_tier", "enps", "successor_count"]
    combos = enumerate(product(["3", "4", None], [0, 4, None], [0, 2], ["F", "M"]))
    rows = [
        dict(zip([*mutable_features, "gender"], combo), employee_id=f"E{n}")
        for n, combo in combos
    ]
    rows = [row for row in rows if probability(model, row) >= 0.51]
    mart_df = make_input_df(spark, "feature_mart", rows)
    actionable_features = build_actionable_features(model, mart_df, mutable_features)
    actions_pdf = (
        generate_counterfactuals(mart_df, model, actionable_features, threshold=0.51)
        .toPandas()
        .sort_values("action_no")
    )
    assert actions_pdf.action_no.isna().any() and actions_pdf.n_changes.max() == 3

    scales = {
        actionable.feature: actionable.scale for actionable in actionable_features
    }
    for row in rows:
        change_efforts = {
            "performance_tier": {"4": 1.0} if row["performance_tier"] == "3" else {}
        }
        for name in ("enps", "successor_count"):
            higher_values = [] if row[name] is None else range(row[name] + 1, 7)
            change_efforts[name] = {
                value: (value - row[name]) / scales[name] for value in higher_values
            }
        expected = []
        for subset in (
            subset
            for size in (1, 2, 3)
            for subset in combinations(mutable_features, size)
        ):
            changes = [
                dict(zip(subset, values))
                for values in product(*(change_efforts[name] for name in subset))
            ]
            efforts = [
                sum(change_efforts[name][value] for name, value in change.items())
                for change in changes
                if probability(model, row | change) < 0.51
                and all(
                    probability(model, row | change | {name: row[name]}) >= 0.51
                    for name in subset
                )
            ]
            expected += [(len(subset), min(efforts))] if efforts else []
        employee_actions = actions_pdf[
            (actions_pdf.employee_id == row["employee_id"])
            & actions_pdf.action_no.notna()
        ]
        assert employee_actions[
            ["n_changes", "effort"]
        ].to_numpy().ravel() == pytest.approx(np.ravel(sorted(expected)[:3]))


def test_actions_lower_risk_below_threshold_using_only_mutable_features(
    spark, small_data, champion
):
    mart_rows = read_rows(small_data, "feature_mart")
    mutable_features = MART.features(is_mutable=True)
    latest_date = max(row["snapshot_date"] for row in mart_rows if row["snapshot_date"])
    latest_rows = [
        row
        for row in mart_rows
        if row["snapshot_date"] == latest_date and row["employee_id"]
    ]
    latest_rows.sort(key=lambda row: probability(champion, row))
    flagged = {
        row["employee_id"]: row
        for row in latest_rows
        if probability(champion, row) >= 0.18
    }
    actions = counterfactual_actions(spark, small_data).collect()
    assert {action.employee_id for action in actions} == set(flagged) and len(
        actions
    ) > 2.5 * len(flagged)
    for action in filter(lambda action: action.action_no, actions):
        original_row = flagged[action.employee_id]
        changes = {name: action[name] for name in action.changed_features.split(", ")}
        assert (
            set(changes) <= set(mutable_features) and len(changes) == action.n_changes
        )
        assert all(value > original_row[name] for name, value in changes.items())
        assert probability(champion, original_row | changes) == pytest.approx(
            action.new_probability
        )
        assert action.new_probability < 0.18 <= action.exit_probability


def write_pay_change_inputs(directory, is_treated):
    """Write inputs with treated pay changes on the snapshot date and control ones, if any, just outside the window."""
    mart_rows = [
        {**row, "snapshot_date": DEFAULT_DATE}
        for row in make_random_mart(300)
        if row["tenure_months"] is not None
    ]
    control_dates = [
        None,
        [],
        [None, DEFAULT_DATE.replace(year=2023)],
        [DEFAULT_DATE + datetime.timedelta(1)],
    ]
    employees = [
        dict(
            employee_id=row["employee_id"],
            dept_id=n % 4 or None,
            manager_id=[None, "a", "b", f"own{n}", "c"][n % 5],
            pay_change_dates=(
                [None, DEFAULT_DATE] if is_treated(n) else control_dates[n % 4]
            ),
        )
        for n, row in enumerate(mart_rows)
    ]
    joined_pdf = (
        pd.DataFrame(mart_rows)
        .merge(pd.DataFrame(employees))
        .assign(treated=list(map(is_treated, range(len(mart_rows)))))
    )
    return (
        write_inputs(
            directory,
            feature_mart=[*mart_rows, {"employee_id": "unknown"}],
            employees=employees,
        ),
        joined_pdf,
    )


def test_pay_change_effect_matches_ols_with_dummy_variables(spark, tmp_path, output):
    data_dir, joined_pdf = write_pay_change_inputs(tmp_path, lambda n: n % 7 < 3)
    team_dummies = pd.get_dummies(
        joined_pdf.dept_id.astype(str) + joined_pdf.manager_id.astype(str)
    )
    tier_dummies = pd.get_dummies(joined_pdf.performance_tier, dummy_na=True)
    design = np.column_stack(
        [joined_pdf.treated, joined_pdf.tenure_months, team_dummies, tier_dummies]
    ).astype(float)
    labels = joined_pdf[LABEL_COL].astype(float)
    coefficients, _, rank, _ = np.linalg.lstsq(design, labels)
    residual_variance = np.sum((labels - design @ coefficients) ** 2) / (
        len(joined_pdf) - rank
    )
    effect_variance = residual_variance * np.sum(np.linalg.pinv(design)[0] ** 2)

    actual = pay_change_effect(spark, data_dir, str(output.location)).first()
    raw_difference = (
        labels[joined_pdf.treated].mean() - labels[~joined_pdf.treated].mean()
    )
    assert tuple(actual)[1:] == pytest.approx(
        (len(joined_pdf), joined_pdf.treated.sum(), raw_difference, coefficients[0])
    )
    report = output.read_report("pay_change_effect")
    assert report["ci_high"] - report["estimate"] == pytest.approx(
        1.959963985 * math.sqrt(effect_variance)
    )
    assert report["random_control"]["estimate"] == pytest.approx(
        coefficients[0], abs=0.02
    )


def test_adjusted_effect_is_null_when_treatment_is_collinear_with_team(spark, tmp_path):
    actual = pay_change_effect(
        spark, write_pay_change_inputs(tmp_path, lambda n: n % 4 == 1)[0]
    ).first()
    assert actual.raw_difference is not None and actual.adjusted_effect is None
