"""Estimate the effect of a binary treatment on exits using least squares with team fixed effects.

There can be as many teams as employees, so teams are not one-hot encoded. By the Frisch-Waugh-Lovell theorem
it is enough to demean every other column within each team. The demeaned cross products equal the raw cross
products minus the between-team cross products, which takes two aggregations and no join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from scorelab.operators.survival import Z_95
from scorelab.session import collect_bounded, run_concurrently, materialize_with_count

MAX_CONTROL_LEVELS = 1_000

# A column is collinear with the controls when its residual sum of squares is below this fraction of the raw one.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Effect:
    """A coefficient with its 95% confidence interval. Fields are ``None`` when they cannot be estimated."""

    estimate: float | None = None
    ci_low: float | None = None
    ci_high: float | None = None


def one_hot_encode(
    rows: DataFrame, category_col: str, max_levels: int = MAX_CONTROL_LEVELS
) -> tuple[DataFrame, list[str]]:
    """Add an indicator column per value of ``category_col``, including null. Return the result and the new names.

    Raises :class:`SizeLimitError` if there are more than ``max_levels`` distinct values.
    """
    levels = collect_bounded(
        rows.select(category_col).distinct(), max_levels, f"levels of {category_col}"
    )
    indicators = {
        f"{category_col}_{n}": col(category_col).eqNullSafe(level[0])
        for n, level in enumerate(levels)
    }
    return rows.withColumns(indicators), list(indicators)


def _cross_products(rows: DataFrame) -> np.ndarray:
    """Compute the Gram matrix ``X'X`` of a DataFrame of doubles by summing per-partition results."""
    n_cols = len(rows.columns)

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_cols, n_cols))
        for batch in batches:
            values = np.stack([column.to_numpy() for column in batch.columns])
            total += values @ values.T
        yield pa.record_batch(
            {"position": np.arange(total.size), "product": total.ravel()}
        )

    partial_sums = rows.mapInArrow(
        compute_partition_gram, "position bigint, product double"
    )
    sums = (
        partial_sums.groupBy("position")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    products = np.zeros(n_cols * n_cols)
    products[sums["position"].to_numpy()] = sums["product"].to_numpy()
    return products.reshape(n_cols, n_cols)


class WithinTeamRegression:
    """Within-team cross products of numeric columns, sufficient to fit any regression among those columns."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str], team_cols: Sequence[str]
    ) -> None:
        self._columns = list(columns)
        numeric_df = rows.select(
            *team_cols, *(col(name).cast("double") for name in columns)
        )
        team_sums = numeric_df.groupBy(*team_cols).agg(
            count("*").alias("_n"), *(F.sum(name).alias(name) for name in columns)
        )
        team_sums, self._n_teams = materialize_with_count(team_sums)
        raw, between, self._n_rows = run_concurrently(
            rows.sparkSession,
            lambda: _cross_products(numeric_df.select(*columns)),
            lambda: _cross_products(
                team_sums.select(
                    *((col(name) / sqrt("_n")).alias(name) for name in columns)
                )
            ),
            lambda: team_sums.agg(F.sum("_n")).first()[0] or 0,
        )
        self._scale = np.sqrt(np.where(np.diag(raw) > 0, np.diag(raw), 1.0))
        self._within = (raw - between) / np.outer(self._scale, self._scale)

    def effect(self, outcome: str, treatment: str, controls: Sequence[str]) -> Effect:
        """Estimate the treatment coefficient. Collinear controls do not affect the result."""
        y, t = main_idx = [self._columns.index(name) for name in (outcome, treatment)]
        control_idx = [self._columns.index(name) for name in controls]
        eigvals, eigvecs = np.linalg.eigh(
            self._within[np.ix_(control_idx, control_idx)]
        )
        is_nonzero = eigvals > COLLINEARITY_TOLERANCE
        projection = (
            eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero])
        ).T @ self._within[np.ix_(control_idx, main_idx)]
        (yy, yt), (_, tt) = (
            self._within[np.ix_(main_idx, main_idx)] - projection.T @ projection
        )
        if tt <= COLLINEARITY_TOLERANCE:
            return Effect()
        scale_ratio = self._scale[y] / self._scale[t]
        estimate = float(yt / tt * scale_ratio)
        degrees_of_freedom = self._n_rows - self._n_teams - int(is_nonzero.sum()) - 1
        if degrees_of_freedom < 1:
            return Effect(estimate)
        margin = float(
            Z_95
            * scale_ratio
            * np.sqrt(max(yy - yt * yt / tt, 0.0) / degrees_of_freedom / tt)
        )
        return Effect(estimate, estimate - margin, estimate + margin)
