"""Class-balanced logistic regression with an L2 penalty."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from scorelab.defaults import COHORTS, LABEL_COL
from scorelab.models.blocks import Block, PartialSums, logistic
from scorelab.models.classifier import Classifier
from scorelab.models.preparation import Preprocessor, TrainingSets
from scorelab.models.solvers import newton

# Every pass expands a block into dense matrices of doubles, which are several times the size of the block.
MAX_DESIGN_ROWS = 16_384
MAX_DESIGN_CELLS = 4_000_000


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters. The L2 penalty is ``sum(coef ** 2) / (2 * inverse_penalty)`` and excludes the intercept."""

    inverse_penalty: float = 1.0
    max_iterations: int = 1_000

    def __post_init__(self) -> None:
        if self.inverse_penalty <= 0 or self.max_iterations < 1:
            raise ValueError(f"invalid settings: {self}")


@dataclass(frozen=True)
class LogisticModel(Classifier):
    """A fitted intercept and one coefficient per preprocessor term. Scoring runs entirely in the JVM."""

    preparation: Preprocessor
    intercept: float
    coefficients: list[float]
    converged: bool
    n_iterations: int

    @property
    def features(self) -> list[str]:
        return self.preparation.features

    def odds_ratios(self) -> dict[str, float]:
        terms = zip(
            ["intercept", *self.preparation.terms],
            [self.intercept, *self.coefficients],
            strict=True,
        )
        return {term: math.exp(coefficient) for term, coefficient in terms}

    def log_odds(self, **overrides: Column) -> Column:
        return (
            self.preparation.linear_score(self.coefficients, **overrides)
            + self.intercept
        )

    def to_document(self) -> dict[str, Any]:
        return {**vars(self), "preparation": self.preparation.to_document()}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> LogisticModel:
        return cls(
            **{
                **document,
                "preparation": Preprocessor.from_document(document["preparation"]),
            }
        )


def max_design_block_rows(preprocessors: Sequence[Preprocessor]) -> int:
    """Return the maximum rows per block that keeps the dense design matrix within the size limits."""
    return min(
        MAX_DESIGN_ROWS,
        MAX_DESIGN_CELLS
        // max(len(preprocessor.terms) for preprocessor in preprocessors),
    )


def cross_entropy(
    design: np.ndarray, target: np.ndarray, weight: np.ndarray, params: np.ndarray
) -> tuple:
    """Return a block's weighted logistic loss, gradient and Hessian. ``params[0]`` is the intercept."""
    design = np.vstack([np.ones(len(target)), design])
    log_odds = params @ design
    probability = logistic(log_odds)
    loss = weight @ (np.logaddexp(0.0, log_odds) - target * log_odds)
    gradient = design @ (weight * (probability - target))
    design *= np.sqrt(weight * probability * (1.0 - probability))
    return loss, gradient, design @ design.T


def fit_logistic(
    training_sets: TrainingSets,
    cohorts: Sequence[str] = COHORTS,
    settings: LogisticSettings = LogisticSettings(),
) -> dict[tuple[int, str], LogisticModel]:
    """Fit one model per training set and cohort. The loss is summed over rows with balanced class weights."""
    for counts in training_sets.classes:
        counts.require_both()
    full_preprocessors = training_sets.preparations
    class_weights = [
        np.array(counts.balanced_weights()) for counts in training_sets.classes
    ]
    preprocessors = {
        (s, cohort): training_sets.preparation(cohort, s)
        for s in range(len(full_preprocessors))
        for cohort in cohorts
    }
    parts_by_set = training_sets.members

    def pack_block(_: int, table: pa.Table) -> Block:
        return {"rows": table.drop_columns(["set_id", "row_hash"]).sort_by("part")}

    def compute_block_loss(
        block: Block, params_by_model: Mapping[tuple[int, str], np.ndarray]
    ) -> PartialSums:
        sums = {}
        for (set_id, cohort), params in params_by_model.items():
            table = block["rows"].filter(
                np.isin(block["rows"]["part"], parts_by_set[set_id])
            )
            preprocessor = preprocessors[set_id, cohort]
            labels = table[LABEL_COL].to_numpy().astype(np.uint8)
            sums[set_id, cohort] = cross_entropy(
                preprocessor.design(preprocessor.encode(table)),
                labels,
                class_weights[set_id][labels],
                params,
            )
        return sums

    penalties = {
        key: np.array([0.0] + [1 / settings.inverse_penalty] * len(preprocessor.terms))
        for key, preprocessor in preprocessors.items()
    }
    with training_sets.blocks(
        pack_block, max_design_block_rows(full_preprocessors)
    ) as blocks:
        solutions = newton(
            partial(blocks.total, compute_block_loss),
            penalties,
            settings.max_iterations,
        )
    return {
        key: LogisticModel(
            preprocessors[key],
            float(s.point[0]),
            s.point[1:].tolist(),
            s.converged,
            s.n_iterations,
        )
        for key, s in solutions.items()
    }
