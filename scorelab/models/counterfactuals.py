"""Find minimal changes to mutable features that bring an employee's tree model score below the flag threshold.

The model is constant between split thresholds, so one candidate value per interval covers every possible change
and the search is exact. It tries feature subsets of increasing size. Each size runs as a Spark job over only the
employees who still need more counterfactuals, so the few hard cases are repartitioned across the cluster.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    stddev_pop,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType, StringType

from scorelab.defaults import EMPLOYEE_COL
from scorelab.errors import SizeLimitError
from scorelab.functions.numeric import finite_or_null
from scorelab.models.action_limits import ActionLimit
from scorelab.models.blocks import repartition_by_set, split_sets
from scorelab.models.preparation import encode_levels, to_float_array
from scorelab.models.trees import ConditionCache, TreeEnsemble, paths
from scorelab.operators.correlation import TIER_ORDER
from scorelab.operators.profiling import null_if_non_finite
from scorelab.operators.relational import top_n_per_group, union_all
from scorelab.session import materialize, materialize_with_count

LEVEL_ORDERS = {"performance_tier": TIER_ORDER}

MIN_ROWS_PER_TASK = 50
MAX_ROWS_PER_SEARCH = 5_000

# Maximum number of candidate value combinations in a search grid, and the number a task scores per chunk.
MAX_GRID_CELLS = 50_000_000
CELLS_PER_STEP = 1_000_000

# Offset that places a continuous feature just below a split threshold.
UNDERCUT = 1e-6

# A counterfactual must clear the threshold by more than the floating-point summation error.
LOG_ODDS_MARGIN = 1e-9


class CandidateMoves(NamedTuple):
    """Each row's current candidate index, and its target value and cost per candidate (infinite if infeasible)."""

    own: np.ndarray
    targets: np.ndarray
    efforts: np.ndarray

    def within_reach(self) -> np.ndarray:
        """Return each row's current and feasible indices, sorted. Shorter rows are padded with infeasible indices."""
        is_infeasible = self.efforts == np.inf
        is_infeasible[np.arange(len(self.own)), self.own] = False
        return np.sort(
            np.argsort(is_infeasible, axis=1, kind="stable")[
                :, : (~is_infeasible).sum(axis=1).max()
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ActionableFeature:
    """A mutable feature with one candidate per split interval, or per categorical level in ascending order.

    A numeric value moves to the nearest bound of an interval, given by ``lowest`` and ``highest``. Its cost
    (effort) is the distance in units of ``scale``; each step between levels costs 1. A level missing from
    the ordering has no rank and is left unchanged. With a ``limit``, candidates are restricted to the values
    it allows for each row, and levels are parsed as numbers.
    """

    feature: str
    lowest: Sequence[float] | Sequence[str]
    highest: Sequence[float] | None = None
    scale: float = 1.0
    may_fall: bool = True
    limit: ActionLimit | None = None

    def representatives(self) -> pa.Array:
        """Return one value per interval, or every level followed by a sentinel for unknown levels."""
        if self.highest is None:
            return pa.array([*self.lowest, "".join(self.lowest) + "?"], pa.string())
        return pa.array([self.highest[0], *self.lowest[1:]], pa.float64())

    def options(self, values: pa.Array) -> CandidateMoves:
        """Compute the candidate moves and their costs for each of the given values."""
        if self.highest is None:
            current_idx = encode_levels(values, self.lowest)
            targets = np.tile(np.array([*self.lowest, None], object), (len(values), 1))
            ranks = np.append(np.arange(len(self.lowest)), np.nan)
            deltas = ranks - ranks[current_idx, None]
            if self.limit:
                numeric_levels = np.array([*self.lowest, np.nan], float)
                deltas[
                    self.limit.nearest(numeric_levels[current_idx], numeric_levels)
                    != numeric_levels
                ] = np.nan
        else:
            current_values = to_float_array(values, np.nan)
            current_idx = np.searchsorted(self.lowest, current_values, "right") - 1
            if self.limit:
                targets = self.limit.nearest(current_values, self.lowest)
            else:
                targets = np.clip(current_values[:, None], self.lowest, self.highest)
            deltas = (targets - current_values[:, None]) / self.scale
        costs = np.where(
            (deltas > 0) | self.may_fall & (deltas < 0), np.abs(deltas), np.inf
        )
        costs[np.arange(len(values)), current_idx] = np.inf
        return CandidateMoves(current_idx, targets, costs)


def build_actionable_features(
    model: TreeEnsemble,
    population_df: DataFrame,
    mutable_features: Sequence[str],
    may_fall: bool = False,
    level_orders: Mapping[str, Sequence[str]] = LEVEL_ORDERS,
) -> list[ActionableFeature]:
    """Build an :class:`ActionableFeature` for each mutable feature that the model uses.

    Numeric features are scaled by their population standard deviation. A categorical feature is included only
    if ``level_orders`` defines its ordering.
    """
    cuts = {
        name: sorted({c.cut for c in model.conditions if c.feature == name})
        for name in mutable_features
    }
    dtypes = {
        name: population_df.schema[name].dataType
        for name in mutable_features
        if cuts[name]
    }
    numeric_cols = [
        name for name, dtype in dtypes.items() if not isinstance(dtype, StringType)
    ]
    scales = population_df.agg(
        count("*"),
        *(stddev_pop(finite_or_null(name)).alias(name) for name in numeric_cols),
    ).first()

    def build_feature(name: str) -> ActionableFeature:
        if name not in numeric_cols:
            return ActionableFeature(name, level_orders[name], may_fall=may_fall)
        is_integral = isinstance(dtypes[name], IntegralType)
        lower_bounds = (
            sorted({float(math.ceil(cut)) for cut in cuts[name]})
            if is_integral
            else cuts[name]
        )
        upper_bounds = [
            bound - (1 if is_integral else UNDERCUT) for bound in lower_bounds
        ]
        return ActionableFeature(
            name,
            [-math.inf, *lower_bounds],
            [*upper_bounds, math.inf],
            scales[name] or 1.0,
            may_fall,
        )

    return [
        build_feature(name)
        for name in dtypes
        if name in numeric_cols or name in level_orders
    ]


def apply_action_limits(
    levers: Sequence[ActionableFeature], limits: Mapping[str, ActionLimit]
) -> list[ActionableFeature]:
    """Attach the employer's action limits to the features. Features without a limit are immutable and dropped."""
    return [
        replace(lever, limit=limit, may_fall=limit.may_fall)
        for lever in levers
        if (limit := limits.get(lever.feature))
    ]


def _log_odds_grids(
    model: TreeEnsemble,
    levers: Sequence[ActionableFeature],
    rows: pa.Table,
    reach: Sequence[np.ndarray],
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk's row slice and its log-odds for every combination of the candidate indices in ``reach``.

    A leaf adds its value to an axis-aligned box of the grid, for rows that satisfy its splits on the other features.
    Stacking the boxes that constrain the same axes reduces the sum over leaves to a few small matrix products.
    """
    row_cache = ConditionCache(rows)
    grid_cache = ConditionCache(
        {lever.feature: lever.representatives() for lever in levers}
    )
    names = [lever.feature for lever in levers]
    values_by_box: dict[frozenset, np.ndarray] = defaultdict(
        lambda: np.zeros(rows.num_rows)
    )
    for leaf_value, splits in chain.from_iterable(map(paths, model.trees)):
        box = frozenset(
            (split.condition, split.answer)
            for split in splits
            if split.condition.feature in names
        )
        row_masks = (
            row_cache[split.condition] == split.answer
            for split in splits
            if split.condition.feature not in names
        )
        values_by_box[box] += leaf_value * reduce(operator.and_, row_masks, True)

    boxes_by_axes = defaultdict(list)
    for box, values in values_by_box.items():
        axis_masks: dict[int, np.ndarray] = {}
        for condition, outcome in box:
            axis = names.index(condition.feature)
            axis_masks[axis] = axis_masks.get(axis, 1.0) * (
                grid_cache[condition] == outcome
            )
        boxes_by_axes[tuple(sorted(axis_masks))].append(
            (values, *(axis_masks[axis] for axis in sorted(axis_masks)))
        )
    factors = {
        axes: list(map(np.column_stack, zip(*boxes, strict=True)))
        for axes, boxes in boxes_by_axes.items()
    }

    shape = [indices.shape[1] for indices in reach]
    operand_sizes = (
        len(boxes) * math.prod(shape[axis] for axis in axes[len(axes) // 2 :])
        for axes, boxes in boxes_by_axes.items()
    )
    chunk_size = max(1, CELLS_PER_STEP // max(math.prod(shape), *operand_sizes))
    for start in range(0, rows.num_rows, chunk_size):
        chunk = slice(start, min(start + chunk_size, rows.num_rows))
        partial_sums = {}
        for axes, (values, *axis_masks) in factors.items():
            total = _sum_boxes(
                values[chunk],
                [
                    mask[reach[axis][chunk]]
                    for axis, mask in zip(axes, axis_masks, strict=True)
                ],
            )
            partial_sums[axes] = total.reshape(
                -1, *(n if axis in axes else 1 for axis, n in enumerate(shape))
            )
        # Add each partial sum to the one with the smallest superset of its axes, to limit additions to the full grid.
        log_odds, sorted_axes = np.zeros((chunk.stop - start, *shape)), sorted(
            partial_sums, key=len
        )
        for axes in sorted_axes:
            superset_sum = next(
                (
                    partial_sums[other]
                    for other in sorted_axes
                    if set(axes) < set(other)
                ),
                log_odds,
            )
            superset_sum += partial_sums[axes]
        yield chunk, log_odds


def _sum_boxes(values: np.ndarray, axis_masks: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the values of the boxes containing each grid cell, per row. Masks have shape (row, candidate, box)."""
    operands = [values[:, None], np.ones_like(values)[:, None]]
    for axis, mask in enumerate(axis_masks):
        half = axis >= len(axis_masks) // 2
        operands[half] = (operands[half][:, :, None] * mask[:, None]).reshape(
            len(values), -1, values.shape[1]
        )
    return operands[0] @ operands[1].transpose(0, 2, 1)


def _find_min_cost_changes(
    model: TreeEnsemble,
    levers: Sequence[ActionableFeature],
    limit: float,
    rows: pa.Table,
) -> Iterator[dict[str, Sequence]]:
    """Find each row's lowest-cost change that brings its log-odds below ``limit`` and requires all of ``levers``."""
    moves_by_feature = {
        lever.feature: lever.options(rows[lever.feature]) for lever in levers
    }
    reachable = {name: moves.within_reach() for name, moves in moves_by_feature.items()}
    for chunk, log_odds in _log_odds_grids(
        model, levers, rows, list(reachable.values())
    ):
        is_below = log_odds < limit
        is_minimal, total_cost = is_below.copy(), 0.0
        for axis, (name, (current_idx, _, costs)) in enumerate(
            moves_by_feature.items(), start=1
        ):
            broadcast_shape = [
                len(is_below),
                *(-1 if other == axis else 1 for other in range(1, is_below.ndim)),
            ]
            unchanged_idx = (reachable[name][chunk] == current_idx[chunk, None]).argmax(
                axis=1
            )
            is_minimal &= ~np.expand_dims(
                np.moveaxis(is_below, axis, 1)[np.arange(len(is_below)), unchanged_idx],
                axis,
            )
            total_cost = total_cost + np.take_along_axis(
                costs[chunk], reachable[name][chunk], 1
            ).reshape(broadcast_shape)
        masked_costs = np.where(is_minimal, total_cost, np.inf).reshape(
            len(is_below), -1
        )
        min_cost = masked_costs.min(axis=1)
        solved_idx = np.flatnonzero(min_cost < np.inf)
        best_coords, row_idx = (
            np.unravel_index(
                masked_costs.argmin(axis=1)[solved_idx], is_below.shape[1:]
            ),
            chunk.start + solved_idx,
        )
        targets = {
            f"new_{name}": moves_by_feature[name].targets[
                row_idx, reachable[name][row_idx, coord]
            ]
            for name, coord in zip(moves_by_feature, best_coords, strict=True)
        }
        yield {
            EMPLOYEE_COL: rows[EMPLOYEE_COL].take(row_idx).combine_chunks(),
            "effort": min_cost[solved_idx],
            **targets,
        }


def _search_feature_subsets(
    rows: DataFrame,
    n_rows: int,
    model: TreeEnsemble,
    levers: Sequence[ActionableFeature],
    size: int,
    limit: float,
) -> DataFrame:
    """Find each row's lowest-cost change, if any, per subset of ``size`` features. Missing values are never changed."""
    subsets = list(combinations(levers, size))
    new_value_types = {
        f"new_{lever.feature}": "string" if lever.highest is None else "double"
        for lever in levers
    }
    schema = pa.schema(
        {
            EMPLOYEE_COL: "string",
            "changed_features": "string",
            "effort": "double",
            **new_value_types,
        }
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subset_id, subset_rows in split_sets(batches, MAX_ROWS_PER_SEARCH):
            changed_features = ", ".join(lever.feature for lever in subsets[subset_id])
            for result in _find_min_cost_changes(
                model, subsets[subset_id], limit, subset_rows
            ):
                n_results = len(result["effort"])
                result["changed_features"] = pa.repeat(changed_features, n_results)
                yield pa.record_batch(
                    [result.get(f.name, pa.nulls(n_results, f.type)) for f in schema],
                    schema=schema,
                )

    is_present = {
        lever.feature: null_if_non_finite(rows, lever.feature).isNotNull()
        for lever in levers
    }
    can_move = array(
        *(
            reduce(operator.and_, (is_present[lever.feature] for lever in subset))
            for subset in subsets
        )
    )
    candidates_df = rows.select(
        "*", posexplode(can_move).alias("set_id", "can_move")
    ).where("can_move")
    partitioned_df = repartition_by_set(
        candidates_df.withColumn("row_hash", xxhash64(EMPLOYEE_COL)),
        [n_rows] * len(subsets),
        MIN_ROWS_PER_TASK,
    )
    return partitioned_df.mapInArrow(
        search_partition, from_arrow_schema(schema)
    ).withColumn("n_changes", lit(size))


def generate_counterfactuals(
    flagged_df: DataFrame,
    model: TreeEnsemble,
    levers: Sequence[ActionableFeature],
    threshold: float,
    n_actions: int = 3,
    max_grid_cells: int = MAX_GRID_CELLS,
) -> DataFrame:
    """Return up to ``n_actions`` rows per flagged employee, each with the feature values of one counterfactual.

    Each counterfactual changes a different set of features, with no redundant changes. They are ranked by number
    of changes, then by ``effort``. An employee with no counterfactual gets one row with a null ``action_no``.
    Raises :class:`SizeLimitError` if any employee requires a search over more than ``max_grid_cells`` combinations.
    """
    if not (0.0 < threshold < 1.0 and levers):
        raise ValueError(
            "the search needs a threshold within (0, 1) and a mutable feature that the model uses"
        )
    log_odds_limit = math.log(threshold / (1 - threshold)) - LOG_ODDS_MARGIN
    flagged_df, n_pending = materialize_with_count(flagged_df)
    pending_df, result_dfs = flagged_df, []
    for size in range(1, len(levers) + 1):
        if (
            math.prod(sorted(len(lever.representatives()) for lever in levers)[-size:])
            > max_grid_cells
        ):
            raise SizeLimitError(
                f"changing {size} features spans more than {max_grid_cells:,} combinations"
            )
        result_dfs.append(
            materialize(
                _search_feature_subsets(
                    pending_df, n_pending, model, levers, size, log_odds_limit
                )
            )
        )
        completed_df = (
            union_all(result_dfs)
            .groupBy(EMPLOYEE_COL)
            .count()
            .where(col("count") >= n_actions)
        )
        pending_df, n_pending = materialize_with_count(
            pending_df.join(completed_df, EMPLOYEE_COL, "anti")
        )
        if not n_pending:
            break

    order_cols = ["n_changes", "effort", "changed_features"]
    actions_df = top_n_per_group(
        union_all(result_dfs), [EMPLOYEE_COL], order_cols, n_actions, "action_no"
    )
    dtypes = {
        lever.feature: flagged_df.schema[lever.feature].dataType for lever in levers
    }
    counterfactuals_df = flagged_df.join(actions_df, EMPLOYEE_COL, "left").withColumns(
        {
            name: coalesce(col(f"new_{name}").cast(dtype), name)
            for name, dtype in dtypes.items()
        }
    )
    return counterfactuals_df.fillna(0, ["n_changes"]).select(
        *flagged_df.columns,
        "action_no",
        *order_cols,
        model.probability().alias("new_probability"),
    )
