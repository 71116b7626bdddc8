"""Probability calibration metrics: reliability bins and expected calibration error (ECE)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.functions.probability import probability_bin
from scorelab.operators.scores import (
    squared_error,
    to_label_counts,
    label_count_aggregates,
)

# A bin whose exit rate equals its mean probability within floating-point error counts as under-confident.
DIRECTION_TOLERANCE = 1e-12


def bin_totals(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    n_bins: int = 10,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate per group and non-empty probability bin. The sums are additive, so they also work as streaming state."""
    return (
        to_label_counts(scored)
        .groupBy(*by, probability_bin("probability", n_bins).alias("bin_no"))
        .agg(
            *label_count_aggregates(),
            expr("sum(n * probability) AS expected"),
            F.sum(squared_error()).alias("squared_error"),
            *more,
        )
    )


def calibration_from_bins(
    bins: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS, more: Sequence[Column] = ()
) -> DataFrame:
    """Compute row count, exit rate, mean probability, ``brier`` and ``ece`` per group from :func:`bin_totals`."""
    return bins.groupBy(*by).agg(
        expr("sum(n) AS n_rows"),
        expr("sum(pos) / sum(n) AS base_rate"),
        expr("sum(expected) / sum(n) AS mean_probability"),
        expr("sum(squared_error) / sum(n) AS brier"),
        expr("sum(abs(expected - pos)) / sum(n) AS ece"),
        *more,
    )


def calibration_metrics(
    scored: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS, n_bins: int = 10
) -> DataFrame:
    """Compute the :func:`calibration_from_bins` metrics directly from scored rows or score counts."""
    return calibration_from_bins(bin_totals(scored, by, n_bins), by)


def reliability_table(
    bins: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Return the predicted and observed exit rate for each bin of :func:`bin_totals`, with the group's ``ece``."""
    group_window = Window.partitionBy(*by)
    return bins.select(
        *by,
        "bin_no",
        expr("n AS n_rows"),
        expr("expected / n AS mean_probability"),
        expr("pos / n AS exit_rate"),
        expr(
            f"IF(pos / n >= expected / n - {DIRECTION_TOLERANCE}, 'under', 'over') AS direction"
        ),
        (
            expr("sum(abs(expected - pos))").over(group_window)
            / F.sum("n").over(group_window)
        ).alias("ece"),
    )


def base_rate_brier(base_rate: Column | float) -> Column | float:
    """Return the Brier score of always predicting the base rate, the baseline a useful model must meet."""
    return base_rate * (1 - base_rate)


def with_brier_gate(metrics: DataFrame) -> DataFrame:
    """Add ``passed_gate``, true when a group's ``brier`` is no worse than the baseline for its ``base_rate``."""
    return metrics.withColumn(
        "passed_gate", col("brier") <= base_rate_brier(col("base_rate"))
    )
