"""An additive model with pairwise interactions (Lou et al., 2013): the log-odds are a sum of lookup tables.

Each feature gets a step function. The tables minimize the class-balanced logistic loss with a penalty on
differences between adjacent bins. This objective is convex and takes a few dozen passes, whereas cyclic boosting
takes thousands. The feature pairs that best explain the residuals then get their own coarsely binned tables.
Every table is averaged over several bags (row subsamples).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import combinations
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from scorelab.defaults import LABEL_COL, SEED
from scorelab.errors import QualityGateError
from scorelab.models.blocks import (
    Block,
    BlockDataset,
    PartialSums,
    logistic,
    sample_mask,
)
from scorelab.models.classifier import Classifier, vectorized_column
from scorelab.models.preparation import Bins, ArrowColumns, TrainingSets
from scorelab.models.solvers import quasi_newton

PAIR_BINS = 8

# Penalties expressed as prior variances, in squared log-odds, of: a numeric feature's effect from its first bin to
# its last, one categorical level's effect, and one interaction table cell (candidates, selected from the data).
CURVE_VARIANCE = 0.5
LEVEL_VARIANCE = 0.1
PAIR_VARIANCES = (0.001, 0.01, 0.1, 1.0)


@dataclass(frozen=True)
class AdditiveSettings:
    """Hyperparameters of the additive model. With ``one_hot``, each categorical level is a separate binary feature.

    A fit that has not converged after ``max_iterations`` passes raises :class:`QualityGateError`.
    """

    max_bins: int = 256
    n_pairs: int = 10
    n_bags: int = 8
    bag_share: float = 0.85
    one_hot: bool = False
    max_iterations: int = 1_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            self.n_pairs < 0
            or min(self.n_bags, self.max_iterations) < 1
            or not 0 < self.bag_share <= 1
        ):
            raise ValueError(f"invalid settings: {self}")


@dataclass(frozen=True)
class Term:
    """A row-major lookup table over the bins of one or two features, with the training row count of each cell."""

    axes: Sequence[Bins]
    effects: list[float]
    n_train: list[int]

    @property
    def mean(self) -> float:
        return float(np.average(self.effects, weights=self.n_train))

    def centred(self) -> Term:
        return replace(self, effects=np.subtract(self.effects, self.mean).tolist())

    @property
    def importance(self) -> float:
        """Mean absolute effect over the training rows."""
        return float(np.average(np.abs(self.effects), weights=self.n_train))


@dataclass(frozen=True)
class AdditiveModel(Classifier):
    """Models the log-odds as an intercept plus a sum of terms, each mean-centered on the training rows."""

    intercept: float
    terms: Sequence[Term]

    @property
    def main_effects(self) -> list[Term]:
        return [term for term in self.terms if len(term.axes) == 1]

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys(term.axes[0].feature for term in self.main_effects))

    def evaluate(self, columns: ArrowColumns, n_rows: int) -> np.ndarray:
        """Compute the log-odds for one batch. Runs on the executors."""
        log_odds = np.full(n_rows, self.intercept)
        for term in self.terms:
            table = np.reshape(term.effects, [axis.count for axis in term.axes])
            log_odds += table[tuple(axis.codes(columns) for axis in term.axes)]
        return log_odds

    def log_odds(self, **overrides: Column) -> Column:
        return vectorized_column(self.evaluate, self.features, overrides)

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> AdditiveModel:
        terms = [
            Term([Bins(**axis) for axis in t["axes"]], t["effects"], t["n_train"])
            for t in document["terms"]
        ]
        return cls(document["intercept"], terms)


class _TableLayout:
    """Layout of several tables concatenated into one flat vector. Each table is identified by its axis indices."""

    def __init__(
        self,
        axes: Sequence[Bins],
        tables: Iterable[tuple[int, ...]],
        pair_variances: Mapping | None = None,
    ) -> None:
        self.axes = axes
        self.tables = list(tables)
        self.pair_variances = pair_variances
        self.sizes = [
            int(np.prod([axes[axis_idx].count for axis_idx in table]))
            for table in self.tables
        ]

    def split(self, vector: np.ndarray) -> list[np.ndarray]:
        return np.split(vector, np.cumsum(self.sizes)[:-1], axis=-1)

    def cells(self, block: Block, table: tuple[int, ...]) -> np.ndarray:
        """Return each row's flat cell index in ``table``."""
        cell = np.zeros(len(block["label"]), np.intp)
        for axis_idx in table:
            cell = cell * self.axes[axis_idx].count + block["codes"][axis_idx]
        return cell

    def penalty(self, table: tuple[int, ...], size: int) -> np.ndarray:
        """Return the table's quadratic penalty matrix, or just its diagonal. The intercept (no axes) is unpenalized."""
        if len(table) != 1:
            return np.full(size, 1 / self.pair_variances[table] if table else 0.0)
        if self.axes[table[0]].levels is not None:
            return np.full(size, 1 / LEVEL_VARIANCE)
        diff_matrix = np.diff(np.eye(size), axis=0)
        return diff_matrix.T @ diff_matrix * (size - 1) / CURVE_VARIANCE

    def times(
        self, matrices: Sequence[np.ndarray], bag_effects: np.ndarray
    ) -> np.ndarray:
        """Multiply each table of each bag by that table's matrix, which may be given as a diagonal."""
        pairs = zip(self.split(bag_effects), matrices, strict=True)
        return np.hstack(
            [
                part * m if m.ndim == 1 else np.einsum("bi,ij->bj", part, m)
                for part, m in pairs
            ]
        )


def _inverse_hessian(curvature: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Return the inverse Hessian of one table with all other tables held fixed."""
    curvature = curvature + 1e-6
    return (
        1 / (curvature + penalty)
        if penalty.ndim == 1
        else np.linalg.inv(np.diag(curvature) + penalty)
    )


def _sum_effects(
    tables: _TableLayout, cells: Sequence[np.ndarray], effects: np.ndarray
) -> np.ndarray:
    return sum(
        table.take(cell)
        for table, cell in zip(tables.split(effects), cells, strict=True)
    )


def _compute_cell_totals(blocks: BlockDataset, tables: _TableLayout) -> np.ndarray:
    """Compute the row count, gradient and curvature of each cell at the blocks' ``offset`` log-odds."""

    def aggregate_block(block: Block) -> PartialSums:
        probability = logistic(block["offset"])
        weight = block["weight"]
        row_stats = (
            None,
            weight * (probability - block["label"]),
            weight * probability * (1 - probability),
        )
        totals = []
        for table, size in zip(tables.tables, tables.sizes, strict=True):
            cell = tables.cells(block, table)
            totals.append([np.bincount(cell, stat, size) for stat in row_stats])
        return {0: [np.hstack(totals)]}

    return blocks.total(aggregate_block)[0][0]


def _fit_terms(
    blocks: BlockDataset,
    tables: _TableLayout,
    totals: np.ndarray,
    settings: AdditiveSettings,
) -> list[Term]:
    """Fit the tables' effects on top of the blocks' ``offset`` for all bags at once, then average over the bags."""
    n_train, _, curvature = totals
    penalties = [
        tables.penalty(table, size)
        for table, size in zip(tables.tables, tables.sizes, strict=True)
    ]
    inverses = list(
        map(_inverse_hessian, tables.split(settings.bag_share * curvature), penalties)
    )

    def aggregate_block(block: Block, bag_effects: np.ndarray) -> PartialSums:
        cells = [tables.cells(block, table) for table in tables.tables]
        loss = 0.0
        gradients = []
        for bag_idx, effects in enumerate(bag_effects):
            weight = block["weight"] * sample_mask(
                block["row_hash"], settings.seed, bag_idx, settings.bag_share
            )
            error = (
                logistic(block["offset"] + _sum_effects(tables, cells, effects))
                - block["label"]
            )
            loss -= weight @ np.log(np.maximum(1 - np.abs(error), 1e-300))
            error *= weight
            gradients.append(
                np.hstack(
                    [
                        np.bincount(cell, error, n)
                        for cell, n in zip(cells, tables.sizes)
                    ]
                )
            )
        return {0: (loss, np.array(gradients))}

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        (loss, gradient), penalty_grad = blocks.total(aggregate_block, params)[
            0
        ], tables.times(penalties, params)
        return loss + np.sum(params * penalty_grad) / 2, gradient + penalty_grad

    initial = np.zeros((settings.n_bags, sum(tables.sizes)))
    result = quasi_newton(
        objective,
        initial,
        partial(tables.times, inverses),
        max_iterations=settings.max_iterations,
    )
    if not result.converged:
        raise QualityGateError(
            f"the additive model did not converge in {result.n_iterations} iterations"
        )
    mean_effects = result.point.mean(axis=0)
    return [
        Term(
            [tables.axes[axis_idx] for axis_idx in table],
            effects.tolist(),
            n.astype(int).tolist(),
        )
        for table, effects, n in zip(
            tables.tables,
            tables.split(mean_effects),
            tables.split(n_train),
            strict=True,
        )
    ]


def _score_interaction(totals: np.ndarray) -> tuple[float, float]:
    """Return the highest log Bayes factor of an interaction versus none, and the prior variance that achieves it.

    The score is the table's gain minus what its cells would gain from noise, so large tables have no advantage.
    """
    _, gradient, curvature = totals
    return max(
        (
            float(
                np.sum(
                    gradient**2 / (curvature + 1 / variance)
                    - np.log1p(curvature * variance)
                )
                / 2
            ),
            variance,
        )
        for variance in PAIR_VARIANCES
    )


def _fit_interactions(
    blocks: BlockDataset, candidates: _TableLayout, settings: AdditiveSettings
) -> list[Term]:
    """Select the feature pairs that score highest on the residuals of the blocks' ``offset``, and fit their tables."""
    totals = dict(
        zip(
            candidates.tables,
            candidates.split(_compute_cell_totals(blocks, candidates)),
            strict=True,
        )
    )
    scores = {
        pair: _score_interaction(pair_totals) for pair, pair_totals in totals.items()
    }
    top_pairs = sorted(scores, key=scores.get, reverse=True)[: settings.n_pairs]
    pair_tables = _TableLayout(
        candidates.axes, top_pairs, {pair: scores[pair][1] for pair in top_pairs}
    )
    return _fit_terms(
        blocks, pair_tables, np.hstack([totals[pair] for pair in top_pairs]), settings
    )


def _with_offset(block: Block, tables: _TableLayout, effects: np.ndarray) -> Block:
    return {
        **block,
        "offset": _sum_effects(
            tables, [tables.cells(block, table) for table in tables.tables], effects
        ),
    }


def fit_additive(
    sets: TrainingSets,
    cohort: str = "hybrid",
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Fit the model to a single training set."""
    (classes,), preparation = sets.classes, sets.preparation(cohort)
    classes.require_both()
    main_axes = preparation.bins(settings.max_bins, settings.one_hot)
    axes = [
        *main_axes,
        *preparation.bins(min(PAIR_BINS, settings.max_bins), settings.one_hot),
    ]
    weights = np.array(classes.balanced_weights())

    def build_block(_: int, rows: pa.Table) -> Block:
        label = rows[LABEL_COL].to_numpy().astype(np.uint8)
        return {
            "codes": [axis.codes(rows) for axis in axes],
            "label": label,
            "weight": weights[label],
            "offset": 0.0,
        }

    main_tables = _TableLayout(
        axes, [(), *((axis_idx,) for axis_idx in range(len(main_axes)))]
    )
    candidates = _TableLayout(axes, combinations(range(len(main_axes), len(axes)), 2))
    with sets.blocks(build_block) as blocks:
        terms = _fit_terms(
            blocks, main_tables, _compute_cell_totals(blocks, main_tables), settings
        )
        if settings.n_pairs and candidates.tables:
            blocks.update(
                partial(
                    _with_offset,
                    tables=main_tables,
                    effects=np.hstack([t.effects for t in terms]),
                )
            )
            terms += _fit_interactions(blocks, candidates, settings)
    return AdditiveModel(
        sum(term.mean for term in terms),
        [term.centred() for term in terms if term.axes],
    )
