"""Tests that the counterfactual search scores only feature values within each row's action limits."""

import math

import pyarrow as pa

from scorelab.models import counterfactuals
from scorelab.models.action_limits import ActionLimit
from scorelab.models.counterfactuals import ActionableFeature
from scorelab.models.trees import SplitCondition, Node, TreeEnsemble


def test_action_limits_prune_search_grid(monkeypatch):
    cuts = [float(cut) for cut in range(1, 31)]
    original_grids = counterfactuals._log_odds_grids
    grid_shapes = []
    stumps = [
        Node(2, 0.0, SplitCondition(name, cut, True), Node(1, 0.0), Node(1, -1.0))
        for name in "ab"
        for cut in cuts
    ]
    features = [
        ActionableFeature(
            name, [-math.inf, *cuts], [0.0, *cuts], 1.0, False, ActionLimit(cuts, 2)
        )
        for name in "ab"
    ]

    def record_grid_shapes(*args):
        for chunk, log_odds in original_grids(*args):
            grid_shapes.append(log_odds.shape)
            yield chunk, log_odds

    monkeypatch.setattr(counterfactuals, "_log_odds_grids", record_grid_shapes)
    rows = pa.table(
        {
            "employee_id": ["near", "far", "uneven"],
            "a": [10.0, 1.0, 18.0],
            "b": [10.0, 1.0, 2.0],
        }
    )
    (result,) = counterfactuals._find_min_cost_changes(
        TreeEnsemble(stumps), features, -23.5, rows
    )
    assert grid_shapes == [(3, 3, 3)] and result["employee_id"].to_pylist() == [
        "near",
        "uneven",
    ]
    assert (result["new_a"].tolist(), result["new_b"].tolist()) == ([12, 20], [12, 4])
