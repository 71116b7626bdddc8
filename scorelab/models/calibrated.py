"""A classifier whose probabilities are calibrated with isotonic regression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from scorelab.defaults import LABEL_COL
from scorelab.models.classifier import Classifier, score, vectorized_column
from scorelab.models.preparation import ArrowColumns
from scorelab.models.trees import TreeEnsemble
from scorelab.operators.isotonic import fit_isotonic
from scorelab.session import collect_bounded

MAX_STEPS = 1_000_000


@dataclass(frozen=True)
class CalibratedTrees(Classifier):
    """Maps a raw probability to the value of the last step starting at or below it, defaulting to the first step."""

    raw: TreeEnsemble
    starts: list[float]
    values: list[float]

    @classmethod
    def fit(
        cls, raw: TreeEnsemble, df: DataFrame, max_steps: int = MAX_STEPS
    ) -> CalibratedTrees:
        """Fit the calibration steps on held-out labeled rows. Raises if there are more than ``max_steps`` steps."""
        scored = score(raw, df).select(
            lit(0).alias("model_no"), col(LABEL_COL).alias("exit_label"), "probability"
        )
        steps_df = fit_isotonic(scored, ["model_no"]).select(
            "low_probability", "calibrated"
        )
        starts, values = zip(
            *sorted(collect_bounded(steps_df, max_steps, "calibration steps")),
            strict=True,
        )
        return cls(raw, list(starts), list(values))

    @property
    def features(self) -> list[str]:
        return self.raw.features

    def probability(self, **overrides: Column) -> Column:
        return self._by_step(np.array(self.values), overrides)

    def log_odds(self, **overrides: Column) -> Column:
        """Return the calibrated log-odds, which are infinite for a step with an exit rate of 0 or 1."""
        with np.errstate(divide="ignore"):
            return self._by_step(
                np.log(self.values) - np.log1p(np.negative(self.values)), overrides
            )

    def to_document(self) -> dict[str, Any]:
        return {**vars(self), "raw": self.raw.to_document()}

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> CalibratedTrees:
        return cls(**{**document, "raw": TreeEnsemble.from_document(document["raw"])})

    def _by_step(
        self, step_values: np.ndarray, overrides: Mapping[str, Column]
    ) -> Column:
        boundaries = np.array(self.starts[1:])

        def look_up(columns: ArrowColumns, _: int) -> np.ndarray:
            return step_values[
                np.searchsorted(boundaries, columns["raw"].to_numpy(), "right")
            ]

        return vectorized_column(
            look_up, ["raw"], {"raw": self.raw.probability(**overrides)}
        )
