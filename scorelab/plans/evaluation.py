"""Jobs that evaluate precomputed model scores.

Unless stated otherwise, they use validation rows with a non-null label and a probability in [0, 1].
Rows are not deduplicated and results are not rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from scorelab.defaults import MODEL_COHORT_COLS, SEED, SNAPSHOT_KEY_COLS
from scorelab.models.platt import MAX_CURVES, apply_platt, fit_platt
from scorelab.operators.bootstrap import (
    N_RESAMPLES,
    cohort_lifts,
    lift_uncertainty,
    percentile_interval,
    resampled_average_precision,
    compute_win_rates,
)
from scorelab.operators.calibration import (
    bin_totals,
    calibration_from_bins,
    calibration_metrics,
    reliability_table,
    with_brier_gate,
)
from scorelab.operators.fairness import MIN_EVALUATED_GROUP_SIZE, to_group_name
from scorelab.operators.isotonic import apply_isotonic, fit_isotonic
from scorelab.operators.ranking import (
    compute_comparison_metrics,
    estimate_ranking_metrics,
    precision_recall_points,
    ranking_metrics,
    build_top_risk_lists,
    count_by_score,
    compute_top_k_metrics,
)
from scorelab.operators.relational import melt
from scorelab.operators.scores import count_invalid_scores, usable
from scorelab.operators.selection import select_best_per_metric
from scorelab.plans.common import filter_cell, read_test, read_validation
from scorelab.session import run_concurrently, materialize
from scorelab.sources.inputs import read_input
from scorelab.sources.outputs import JobOutput


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all model/cohort pairs on exact ranking metrics and Brier score, and against a no-skill baseline."""
    return compute_comparison_metrics(usable(read_validation(spark, data_dir)))


def best_cell_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model/cohort pair for each metric in :func:`comparison_table`."""
    return select_best_per_metric(comparison_table(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model/cohort pair."""
    return precision_recall_points(usable(read_validation(spark, data_dir)))


def top_k_metrics(
    spark: SparkSession, data_dir: str, *, shares: Sequence[float] = (0.1, 0.2)
) -> DataFrame:
    """Compute precision, recall and lift in the top-scoring ``shares`` of rows per model/cohort pair and split."""
    by = [*MODEL_COHORT_COLS, "split_name"]
    return compute_top_k_metrics(
        usable(read_input(spark, data_dir, "model_scores")), by, shares
    ).selectExpr(
        *by,
        "int(rint(top_share * 100)) AS top_pct",
        "n_top",
        "cutoff_probability",
        "n_hits",
        "prec",
        "recall",
        "lift",
    )


def top_risk_list(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """List the ``n`` highest-risk employees by the serving model's latest scores, per department and overall."""
    top_risk_df = build_top_risk_lists(
        filter_cell(read_input(spark, data_dir, "model_scores")),
        to_group_name("dept_id"),
        n,
    )
    return top_risk_df.select(
        "list_name", "risk_rank", *SNAPSHOT_KEY_COLS, "probability", "exit_label"
    )


def department_metrics(
    spark: SparkSession, data_dir: str, *, min_rows: int = MIN_EVALUATED_GROUP_SIZE
) -> DataFrame:
    """Evaluate each model/cohort pair per department. AUC and Brier scores are null for groups below ``min_rows``."""
    metrics_df = ranking_metrics(
        usable(read_validation(spark, data_dir)), [*MODEL_COHORT_COLS, "dept_id"]
    )
    masked_metric_cols = [
        when(col("n_rows") >= min_rows, col(m)).alias(m)
        for m in ("auc_pr", "auc_roc", "brier")
    ]
    enriched_df = metrics_df.join(
        read_input(spark, data_dir, "departments"), "dept_id", "left"
    )
    return enriched_df.select(
        *MODEL_COHORT_COLS,
        "dept_id",
        "dept_name",
        "n_rows",
        "base_rate",
        *masked_metric_cols,
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.005
) -> DataFrame:
    """Estimate ranking metrics and the top-decile cutoff per model/cohort pair and split, within ``tolerance``."""
    scores_df = usable(read_input(spark, data_dir, "model_scores"))
    return estimate_ranking_metrics(
        scores_df, [*MODEL_COHORT_COLS, "split_name"], tolerance=tolerance
    )


def calibration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_bins: int = 10,
) -> DataFrame:
    """Compute the reliability table for each model/cohort pair and write it along with the calibration errors."""
    scores_df = read_validation(spark, data_dir)
    bins_df = materialize(bin_totals(usable(scores_df), MODEL_COHORT_COLS, n_bins))
    return JobOutput(spark, output_dir).write_all(
        reliability=reliability_table(bins_df),
        calibration_errors=calibration_from_bins(bins_df),
        left_out=count_invalid_scores(scores_df),
    )["reliability"]


def isotonic_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write an isotonic mapping from scores to observed exit rates for each model/cohort pair."""
    isotonic_blocks = fit_isotonic(usable(read_validation(spark, data_dir)))
    return JobOutput(spark, output_dir).write("isotonic_maps", isotonic_blocks)


def platt_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_curves: int = MAX_CURVES,
) -> DataFrame:
    """Fit Platt scaling per model/cohort pair on validation data and compare test Brier scores before and after."""
    output = JobOutput(spark, output_dir)
    platt_curves = fit_platt(
        usable(read_validation(spark, data_dir)), max_curves=max_curves
    )
    test_df = usable(read_test(spark, data_dir))
    output_tables = output.write_all(
        platt_curves=platt_curves,
        calibrated_test_scores=apply_platt(test_df, platt_curves),
    )
    brier_df = (
        output_tables["calibrated_test_scores"]
        .groupBy(*MODEL_COHORT_COLS)
        .agg(
            expr("count(*) AS n_test"),
            expr("avg(pow(probability - int(exit_label), 2)) AS brier_before"),
            expr("avg(pow(calibrated - int(exit_label), 2)) AS brier_after"),
        )
    )
    coefficients_df = platt_curves.selectExpr(
        *MODEL_COHORT_COLS, "slope", "exp(intercept) AS odds_factor"
    )
    return coefficients_df.join(brier_df, list(MODEL_COHORT_COLS), "left").fillna(
        0, ["n_test"]
    )


def recalibration_comparison(
    spark: SparkSession, data_dir: str, *, max_curves: int = MAX_CURVES
) -> DataFrame:
    """Fit Platt and isotonic calibration on validation data and compare both with the raw scores on test data."""
    val_df = materialize(count_by_score(usable(read_validation(spark, data_dir))))
    platt_curves, isotonic_blocks = run_concurrently(
        spark,
        lambda: fit_platt(val_df, max_curves=max_curves),
        lambda: fit_isotonic(val_df),
    )
    test_df = count_by_score(usable(read_test(spark, data_dir)))
    test_df = apply_isotonic(
        apply_platt(test_df, platt_curves).withColumnRenamed("calibrated", "platt"),
        isotonic_blocks,
    )
    method_cols = {
        "raw": col("probability"),
        "platt": col("platt"),
        "isotonic": col("calibrated"),
    }
    recalibrated_df = melt(
        test_df, [*MODEL_COHORT_COLS, "n", "pos"], method_cols, "method", "probability"
    ).filter("probability IS NOT NULL")
    return with_brier_gate(
        calibration_metrics(recalibrated_df, [*MODEL_COHORT_COLS, "method"])
    )


def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_resamples: int = N_RESAMPLES,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each model/cohort pair's average precision and write per-resample values."""
    scores_df = usable(read_validation(spark, data_dir))
    output = JobOutput(spark, output_dir)
    point_estimates_df, resamples_df = run_concurrently(
        spark,
        lambda: ranking_metrics(scores_df).select(*MODEL_COHORT_COLS, "auc_pr"),
        lambda: output.write(
            "resamples",
            resampled_average_precision(
                scores_df, MODEL_COHORT_COLS, SNAPSHOT_KEY_COLS, n_resamples, seed
            ),
        ),
    )
    return point_estimates_df.join(
        resamples_df.groupBy(*MODEL_COHORT_COLS).agg(
            *percentile_interval("auc_pr", level)
        ),
        list(MODEL_COHORT_COLS),
    )


def bootstrap_winner_share(
    spark: SparkSession,
    data_dir: str,
    *,
    n_resamples: int = N_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute bootstrap win rates on average precision for each model/cohort pair, cohort and model family."""
    scores_df = usable(read_validation(spark, data_dir))
    return compute_win_rates(
        materialize(
            resampled_average_precision(
                scores_df, MODEL_COHORT_COLS, SNAPSHOT_KEY_COLS, n_resamples, seed
            )
        )
    )


def bootstrap_survey_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    n_resamples: int = N_RESAMPLES,
    level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Test whether the survey features improve each model's average precision, using a paired bootstrap."""
    scores_df = usable(read_validation(spark, data_dir))
    point_estimates_df, intervals_df = run_concurrently(
        spark,
        lambda: cohort_lifts(ranking_metrics(scores_df), ["model_name"]),
        lambda: lift_uncertainty(
            resampled_average_precision(
                scores_df, MODEL_COHORT_COLS, SNAPSHOT_KEY_COLS, n_resamples, seed
            ),
            level,
        ),
    )
    return point_estimates_df.join(intervals_df, "model_name").selectExpr(
        "model_name",
        "lift AS point_lift",
        "n_resamples",
        "positive_share",
        "ci_low",
        "ci_high",
    )
