"""Platt scaling: fit a logistic curve that maps a model's log-odds to calibrated probabilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, struct, when
from pyspark.sql.types import StructType

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.functions.numeric import sigmoid
from scorelab.functions.probability import clipped_log_odds, is_probability
from scorelab.models.blocks import Block, BlockDataset, PartialSums
from scorelab.models.logistic import cross_entropy
from scorelab.models.solvers import newton
from scorelab.operators.relational import null_safe_join
from scorelab.operators.scores import to_label_counts, label_count_aggregates
from scorelab.session import collect_bounded, materialize, create_small_df

MAX_CURVES = 10_000


def _pack_block(_: int, rows: pa.Table) -> Block:
    return {
        name: rows[name].to_numpy().astype(np.float64) for name in ("x", "target", "n")
    }


def _compute_block_loss(block: Block, points: Mapping[int, np.ndarray]) -> PartialSums:
    set_id = block["set_id"]
    if set_id not in points:
        return {}
    return {
        set_id: cross_entropy(block["x"], block["target"], block["n"], points[set_id])
    }


def fit_platt(
    scored_df: DataFrame,
    group_cols: Sequence[str] = MODEL_COHORT_COLS,
    max_curves: int = MAX_CURVES,
) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` for each group with both classes and at least two distinct scores.

    The targets are Platt's smoothed labels, which keep the coefficients finite under perfect separation.
    Raises :class:`SizeLimitError` if there are more than ``max_curves`` groups to fit.
    """
    spark = scored_df.sparkSession
    counts_df = materialize(
        to_label_counts(scored_df)
        .groupBy(*group_cols, clipped_log_odds("probability").alias("x"))
        .agg(*label_count_aggregates())
    )
    groups = counts_df.groupBy(struct(*group_cols).alias("key")).agg(
        *label_count_aggregates(), count("*").alias("n_scores")
    )
    groups = collect_bounded(
        groups.filter("pos > 0 AND pos < n AND n_scores > 1"),
        max_curves,
        "curves to fit",
    )

    def create_keyed_df(rows: list[tuple], value_ddl: str) -> DataFrame:
        return create_small_df(
            spark,
            rows,
            StructType(
                [*counts_df.select(*group_cols).schema, *StructType.fromDDL(value_ddl)]
            ),
        )

    solutions = {}
    if groups:
        targets_df = create_keyed_df(
            [
                (*g.key, set_id, (g.pos + 1) / (g.pos + 2), 1 / (g.n - g.pos + 2))
                for set_id, g in enumerate(groups)
            ],
            "set_id int, high double, low double",
        )
        train_df = null_safe_join(
            counts_df, broadcast(targets_df), group_cols
        ).selectExpr(
            "set_id",
            "xxhash64(x) AS row_hash",
            "x",
            "n",
            "(pos * high + (n - pos) * low) / n AS target",
        )
        with BlockDataset(
            train_df, [group.n_scores for group in groups], _pack_block
        ) as blocks:
            zero_penalties = {set_id: np.zeros(2) for set_id in range(len(groups))}
            solutions = newton(
                partial(blocks.total, _compute_block_loss), zero_penalties
            )
    curves = [
        (*groups[set_id].key, *s.point.tolist(), s.converged)
        for set_id, s in solutions.items()
    ]
    return create_keyed_df(curves, "intercept double, slope double, converged boolean")


def apply_platt(
    scored_df: DataFrame,
    curves_df: DataFrame,
    group_cols: Sequence[str] = MODEL_COHORT_COLS,
) -> DataFrame:
    """Add a ``calibrated`` column using the curves from :func:`fit_platt`; null without a curve or a valid score."""
    calibrated = sigmoid(
        col("slope") * clipped_log_odds("probability") + col("intercept")
    )
    return null_safe_join(scored_df, broadcast(curves_df), group_cols, "left").select(
        *scored_df.columns,
        when(is_probability("probability"), calibrated).alias("calibrated"),
    )
