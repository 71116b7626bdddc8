"""Champion selection: gate model-cohort pairs on Brier score, then rank them by average precision."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr, isnotnull

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.functions.numeric import round_for_comparison
from scorelab.operators.calibration import base_rate_brier, calibration_metrics
from scorelab.operators.ranking import (
    COMPARISON_METRICS,
    compute_curve_metrics,
    build_score_curve,
    compute_top_k_metrics,
)
from scorelab.operators.relational import top_n_per_group, null_safe_join, melt
from scorelab.operators.thresholds import operating_points, sweep
from scorelab.operators.value import DEFAULT_EFFECTIVENESS, CostModel
from scorelab.session import collect_bounded, materialize

CONFIRMATION_METRICS = ("auc_pr", "prec_at_10", "ece", "brier")
SELECTION_COLUMNS = (*MODEL_COHORT_COLS, "auc_pr", "brier", "ece", "threshold")
MAX_CELLS = 100_000


def complexity_order() -> list[Column]:
    """Return the tie-breaking order for model-cohort pairs: hris_only before hybrid, then LR, GBM, EBM."""
    return [asc("cohort"), desc("model_name")]


def select_best_per_metric(comparison_df: DataFrame) -> DataFrame:
    """Return the best model-cohort pair per comparison metric: lowest for Brier score, highest for the others."""
    metric_cols = {metric: col(metric) for metric in COMPARISON_METRICS}
    unpivoted_df = melt(
        comparison_df, MODEL_COHORT_COLS, metric_cols, "metric", "best_value"
    ).filter(isnotnull("best_value"))
    loss = round_for_comparison(expr("IF(metric = 'brier', best_value, -best_value)"))
    return top_n_per_group(
        unpivoted_df, ["metric"], [loss, *complexity_order()]
    ).select("metric", *MODEL_COHORT_COLS, "best_value")


def compute_quality_metrics(
    curve_df: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Compute the ranking metrics and expected calibration error (``ece``) of a materialized score curve."""
    return null_safe_join(
        compute_curve_metrics(curve_df, by),
        calibration_metrics(curve_df, by).select(*by, "ece"),
        by,
    )


def compute_confirmation_metrics(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    tie_break: Sequence[str] = ("score_id",),
    curve_df: DataFrame | None = None,
) -> DataFrame:
    """Extend :func:`compute_quality_metrics` with ``prec_at_10`` to cover all :data:`CONFIRMATION_METRICS`."""
    curve_df = (
        materialize(build_score_curve(scored, by)) if curve_df is None else curve_df
    )
    top_k_df = compute_top_k_metrics(scored, by, [0.1], tie_break, curve_df).selectExpr(
        *by, "prec AS prec_at_10"
    )
    return null_safe_join(compute_quality_metrics(curve_df, by), top_k_df, by)


def with_operating_point(
    metrics_df: DataFrame,
    curve_df: DataFrame,
    criterion: str = "f2",
    costs: CostModel = CostModel(),
    effectiveness: float = DEFAULT_EFFECTIVENESS,
) -> DataFrame:
    """Add each model-cohort pair's best ``threshold`` with its ``expected_value`` and ``breakeven``.

    Pairs without positives are dropped.
    """
    points_df = operating_points(
        sweep(curve_df), MODEL_COHORT_COLS, [criterion]
    ).select(
        *MODEL_COHORT_COLS,
        "threshold",
        costs.expected_value(effectiveness).alias("expected_value"),
        costs.breakeven().alias("breakeven"),
    )
    return null_safe_join(metrics_df, points_df, MODEL_COHORT_COLS)


def summarize_cells(
    scored: DataFrame,
    tie_break: Sequence[str] = ("score_id",),
    criterion: str = "f2",
    costs: CostModel = CostModel(),
) -> DataFrame:
    """Summarize each model-cohort pair's ranking, calibration, threshold and expected value from one score curve."""
    curve_df = materialize(build_score_curve(scored))
    return with_operating_point(
        compute_confirmation_metrics(scored, MODEL_COHORT_COLS, tie_break, curve_df),
        curve_df,
        criterion,
        costs,
    )


@dataclass(frozen=True)
class ChampionSelection:
    """The selected model-cohort pair, with its metrics and Brier score gate result."""

    model_name: str
    cohort: str
    auc_pr: float
    brier: float
    ece: float
    threshold: float
    base_rate: float
    gate_brier: float
    n_eligible: int
    passed_gate: bool
    criterion: str

    @property
    def rationale(self) -> str:
        gate_description = f"a Brier score of at most {self.gate_brier:.4f}"
        if self.passed_gate:
            return f"Best average precision of the {self.n_eligible} cell(s) with {gate_description}."
        return f"Best average precision, but no cell has {gate_description}: recalibrate before pricing its flags."


def select_champion(
    summary_df: DataFrame, base_rate: float | None, criterion: str = "f2"
) -> ChampionSelection:
    """Select the model-cohort pair with the highest ``auc_pr`` among those that pass the Brier score gate.

    A pair passes if its Brier score is no worse than always predicting ``base_rate``. If none passes, the highest
    ``auc_pr`` overall is selected with ``passed_gate=False``. ``criterion`` records how the thresholds were chosen.
    """
    missing_cols = sorted(set(SELECTION_COLUMNS) - set(summary_df.columns))
    if missing_cols:
        raise ValueError(f"the summary lacks the columns {missing_cols}")
    if base_rate is None or not 0.0 < base_rate < 1.0:
        raise ValueError(
            f"selection needs rows of both classes, but the base rate is {base_rate}"
        )
    ranked_df = summary_df.select(*SELECTION_COLUMNS).orderBy(
        round_for_comparison("auc_pr").desc(), *complexity_order()
    )
    candidates = collect_bounded(ranked_df, MAX_CELLS, "cells")
    if not candidates:
        raise ValueError("there is no cell to choose from")
    baseline_brier = base_rate_brier(base_rate)
    eligible = [
        candidate for candidate in candidates if candidate.brier <= baseline_brier
    ]
    return ChampionSelection(
        *(eligible or candidates)[0],
        base_rate,
        baseline_brier,
        len(eligible),
        bool(eligible),
        criterion,
    )


def select_champion_from_scores(
    scored: DataFrame, criterion: str = "f2"
) -> ChampionSelection:
    """Run :func:`select_champion` on scored rows, using their overall exit rate as the base rate."""
    curve_df = materialize(build_score_curve(scored))
    base_rate = curve_df.agg(expr("sum(pos) / sum(n)")).first()[0]
    return select_champion(
        with_operating_point(compute_quality_metrics(curve_df), curve_df, criterion),
        base_rate,
        criterion,
    )
