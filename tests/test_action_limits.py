"""Tests for counterfactual actions under employer-defined limits, checked against brute-force search."""

from itertools import combinations, product

import numpy as np
import pytest

from scorelab.models.action_limits import ActionLimit, load_action_limits
from scorelab.models.counterfactuals import (
    generate_counterfactuals,
    build_actionable_features,
    apply_action_limits,
)
from scorelab.models.trees import SplitCondition, Node, TreeEnsemble
from scorelab.plans.common import read_serving_model
from scorelab.plans.explanation import permitted_actions
from tests.support import make_input_df, read_rows, sigmoid, predict_tree


def probability(model, row):
    return sigmoid(sum(predict_tree(tree, row) for tree in model.trees))


def get_reachable_values(limit, value):
    if value is None:
        return []
    above = [allowed for allowed in limit.allowed_values if allowed > float(value)]
    below = [
        allowed
        for allowed in limit.allowed_values
        if allowed < float(value) and limit.may_fall
    ]
    reachable = above[: limit.max_steps] + below[-limit.max_steps :]
    return (
        [str(int(number)) for number in reachable]
        if isinstance(value, str)
        else reachable
    )


def make_stump(feature, split_value, yes_value):
    return Node(
        2,
        0.0,
        SplitCondition(feature, split_value, False),
        Node(1, yes_value),
        Node(1, 0.0),
    )


def test_search_finds_min_cost_permitted_changes(spark):
    limits = {
        "performance_tier": ActionLimit([1, 2, 3, 4, 5], 1),
        "enps": ActionLimit([0, 10, 20, 30, 40], 2),
        "compa_ratio": ActionLimit([0.8, 0.9, 1.0, 1.1], 1, may_fall=True),
    }
    splits = [
        ("enps", 15.0, 0.5),
        ("enps", 35.0, 0.4),
        ("performance_tier", "4", -0.45),
        ("compa_ratio", 0.95, -0.3),
    ]
    model = TreeEnsemble([make_stump(*split) for split in splits])
    threshold = 0.51
    combos = enumerate(
        product(["2", "3", "5", None], [-5, 0, 14, 20, 55, None], [0.85, 1.0, 1.3])
    )
    rows = [dict(zip(limits, combo), employee_id=f"E{n}") for n, combo in combos]
    rows = [row for row in rows if probability(model, row) >= threshold]
    mart_df = make_input_df(spark, "feature_mart", rows)
    actionable_features = apply_action_limits(
        build_actionable_features(model, mart_df, list(limits)), limits
    )
    actions = (
        generate_counterfactuals(mart_df, model, actionable_features, threshold)
        .toPandas()
        .sort_values("action_no")
    )
    assert actions.action_no.isna().any() and actions.n_changes.max() >= 2

    scales = {feature.feature: feature.scale for feature in actionable_features}
    for row in rows:
        candidates = []
        for names in (
            names for size in (1, 2, 3) for names in combinations(limits, size)
        ):
            changes = [
                dict(zip(names, values))
                for values in product(
                    *(get_reachable_values(limits[name], row[name]) for name in names)
                )
            ]
            efforts = [
                sum(
                    abs(float(value) - float(row[name])) / scales[name]
                    for name, value in change.items()
                )
                for change in changes
                if probability(model, row | change) < threshold
                and all(
                    probability(model, row | change | {name: row[name]}) >= threshold
                    for name in names
                )
            ]
            candidates += [(len(names), min(efforts))] if efforts else []
        employee_actions = actions[
            (actions.employee_id == row["employee_id"]) & actions.action_no.notna()
        ]
        assert employee_actions[
            ["n_changes", "effort"]
        ].to_numpy().ravel() == pytest.approx(np.ravel(sorted(candidates)[:3]))


def test_permitted_actions_respect_limits_and_bring_probability_below_threshold(
    spark, small_data, output
):
    limits = {
        row.pop("column_name"): ActionLimit(**row)
        for row in read_rows(small_data, "action_limits")
    }
    model = read_serving_model(spark, small_data)
    mart_rows = read_rows(small_data, "feature_mart")
    latest_date = max(row["snapshot_date"] for row in mart_rows if row["snapshot_date"])
    latest_rows = [
        row
        for row in mart_rows
        if row["snapshot_date"] == latest_date and row["employee_id"]
    ]
    latest_rows.sort(key=lambda row: probability(model, row))
    flagged = {
        row["employee_id"]: row
        for row in latest_rows
        if probability(model, row) >= 0.18
    }

    actions = permitted_actions(spark, small_data, str(output.location)).collect()
    ids_with_actions = {action.employee_id for action in actions if action.action_no}
    assert ids_with_actions and {action.employee_id for action in actions} == set(
        flagged
    )
    assert output.read_report("reach") == {
        "n_helped": len(ids_with_actions),
        "n_beyond_limits": len(flagged) - len(ids_with_actions),
    }
    for action in filter(lambda action: action.action_no, actions):
        original_row = flagged[action.employee_id]
        changes = {name: action[name] for name in action.changed_features.split(", ")}
        assert all(
            value in get_reachable_values(limits[name], original_row[name])
            for name, value in changes.items()
        )
        assert probability(model, original_row | changes) == pytest.approx(
            action.new_probability
        )
        assert action.new_probability < 0.18


@pytest.mark.parametrize(
    "values, steps",
    [(None, 1), ([], 1), ([2, 1], 1), ([None], 1), ([1, 2], 0), ([1, 2], None)],
)
def test_rejects_malformed_limits(values, steps):
    with pytest.raises(ValueError, match="ascending"):
        ActionLimit(values, steps)


def test_load_action_limits_deduplicates_and_rejects_conflicts(spark):
    limit = dict(column_name="enps", allowed_values=[0.0, 10.0], max_steps=1)
    features = ["enps", "compa_ratio"]
    assert load_action_limits(
        make_input_df(spark, "action_limits", [limit] * 3), features
    ) == {"enps": ActionLimit([0.0, 10.0], 1)}
    with pytest.raises(ValueError, match="several"):
        load_action_limits(
            make_input_df(spark, "action_limits", [limit, limit | {"max_steps": 2}]),
            features,
        )
