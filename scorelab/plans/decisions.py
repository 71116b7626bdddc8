"""Jobs for threshold tuning, expected value analysis and champion selection on precomputed validation scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorelab.defaults import MODEL_COHORT_COLS, FLAG_THRESHOLD
from scorelab.operators.relational import melt
from scorelab.operators.scores import count_invalid_scores, usable
from scorelab.operators.selection import (
    CONFIRMATION_METRICS,
    select_champion_from_scores,
    compute_confirmation_metrics,
    summarize_cells,
)
from scorelab.operators.thresholds import (
    CRITERIA,
    ThresholdGrid,
    compute_confusion_counts,
    operating_points,
    sweep,
    filter_groups_with_positives,
)
from scorelab.operators.value import (
    DEFAULT_EFFECTIVENESS,
    EFFECTIVENESS_GRID,
    CostModel,
    compute_decision_ranges,
    effectiveness_sweep,
    select_max_value_thresholds,
    compute_salary_weighted_value,
)
from scorelab.plans.common import (
    filter_cell,
    read_serving_validation_scores,
    read_validation,
)
from scorelab.session import materialize, create_small_df
from scorelab.sources.inputs import read_input
from scorelab.sources.outputs import JobOutput

PRICED_CRITERIA = ("f1", "f2")


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Compute confusion counts and metrics at every threshold for each model/cohort pair with positive labels."""
    return filter_groups_with_positives(
        sweep(usable(read_validation(spark, data_dir)), MODEL_COHORT_COLS, grid)
    ).selectExpr(
        *MODEL_COHORT_COLS,
        "int(rint(threshold * 100)) AS threshold_pct",
        "tp",
        "fp",
        "fn",
        "tn",
        "prec",
        "recall",
        "specificity",
        "f1",
        "f2",
        "youden_j",
    )


def threshold_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    criteria: Sequence[str] = tuple(CRITERIA),
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Report the best threshold and its metrics per model/cohort pair and criterion, and write the full sweep."""
    scores_df = read_validation(spark, data_dir)
    sweep_df = materialize(sweep(usable(scores_df), MODEL_COHORT_COLS, grid))
    points_df = operating_points(sweep_df, MODEL_COHORT_COLS, criteria).select(
        *MODEL_COHORT_COLS,
        "criterion",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "prec",
        "recall",
        "f1",
        "f2",
        "flagged_share",
        "lift",
    )
    return JobOutput(spark, output_dir).write_all(
        operating_points=points_df,
        threshold_sweep=filter_groups_with_positives(sweep_df),
        cells_without_positives=sweep_df.filter("tp + fn = 0")
        .select(*MODEL_COHORT_COLS)
        .distinct(),
        left_out=count_invalid_scores(scores_df),
    )["operating_points"]


def expected_value_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    costs: CostModel = CostModel(),
    effectiveness: Sequence[float] = EFFECTIVENESS_GRID,
) -> DataFrame:
    """Compute expected value by effectiveness, and breakeven, for each model/cohort pair's F1 and F2 operating points."""
    scores_df = read_validation(spark, data_dir)
    key_cols = [*MODEL_COHORT_COLS, "criterion"]
    points_df = operating_points(
        sweep(usable(scores_df)), MODEL_COHORT_COLS, PRICED_CRITERIA
    )
    expected_value_df = materialize(
        effectiveness_sweep(points_df, costs, effectiveness).select(
            *key_cols,
            "p_eff_pct",
            "threshold",
            "tp",
            "fp",
            "expected_value",
            "is_profitable",
            "breakeven",
            "breakeven_zone",
        )
    )
    return JobOutput(spark, output_dir).write_all(
        effectiveness_sweep=expected_value_df,
        breakeven=expected_value_df.select(
            *key_cols, "threshold", "breakeven", "breakeven_zone"
        ).distinct(),
        left_out=count_invalid_scores(scores_df),
    )["effectiveness_sweep"]


def value_at_given_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = FLAG_THRESHOLD,
    costs: CostModel = CostModel(),
    effectiveness: Sequence[float] = EFFECTIVENESS_GRID,
) -> DataFrame:
    """Compute expected value at a fixed threshold for each model/cohort pair, split and effectiveness.

    Nothing is tuned, so it is safe to include the test split. Invalid scores are excluded and counted separately.
    """
    scores_df = read_input(spark, data_dir, "model_scores")
    by = [*MODEL_COHORT_COLS, "split_name"]
    expected_value_df = effectiveness_sweep(
        compute_confusion_counts(usable(scores_df), threshold, by), costs, effectiveness
    )
    expected_value_df = expected_value_df.select(
        *by,
        "p_eff_pct",
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "expected_value",
        "breakeven",
    )
    return JobOutput(spark, output_dir).write_all(
        priced=expected_value_df, left_out=count_invalid_scores(scores_df, by)
    )["priced"]


def value_optimal_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    costs: CostModel = CostModel(),
    effectiveness: Sequence[float] = EFFECTIVENESS_GRID,
) -> DataFrame:
    """Find the threshold that maximises expected value for each model/cohort pair and assumed effectiveness."""
    best_df = select_max_value_thresholds(
        sweep(usable(read_validation(spark, data_dir))),
        MODEL_COHORT_COLS,
        costs,
        effectiveness,
    )
    return best_df.select(
        *MODEL_COHORT_COLS,
        "p_eff_pct",
        "threshold",
        "tp",
        "fp",
        "expected_value",
        "marginal_bar",
    )


def salary_weighted_value(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = FLAG_THRESHOLD,
    costs: CostModel = CostModel(),
    effectiveness: float = DEFAULT_EFFECTIVENESS,
) -> DataFrame:
    """Compute the serving model's expected value per department using salary-based replacement costs."""
    scores_df = read_serving_validation_scores(spark, data_dir)
    employees_df = read_input(spark, data_dir, "employees")
    return compute_salary_weighted_value(
        scores_df, employees_df, ["dept_id"], threshold, costs, effectiveness
    )


def decision_map(
    spark: SparkSession,
    data_dir: str,
    *,
    costs: CostModel = CostModel(),
    effectiveness: float = DEFAULT_EFFECTIVENESS,
) -> DataFrame:
    """Report the effectiveness at which each operating point breaks even, and the range in which none is profitable."""
    points_df = operating_points(
        sweep(usable(read_validation(spark, data_dir))),
        MODEL_COHORT_COLS,
        PRICED_CRITERIA,
    )
    return compute_decision_ranges(
        materialize(points_df), MODEL_COHORT_COLS, costs, effectiveness
    )


def cell_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    criterion: str = "f2",
    costs: CostModel = CostModel(),
) -> DataFrame:
    """Summarise ranking metrics, calibration, operating point and expected value for each model/cohort pair."""
    summary_df = summarize_cells(
        usable(read_validation(spark, data_dir)), criterion=criterion, costs=costs
    )
    return summary_df.select(
        *MODEL_COHORT_COLS,
        *CONFIRMATION_METRICS,
        "threshold",
        "expected_value",
        "breakeven",
    )


def champion_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    criterion: str = "f2",
) -> DataFrame:
    """Select the champion by AUC-PR among model/cohort pairs that pass the base-rate Brier gate, and record why."""
    selection = select_champion_from_scores(
        usable(read_validation(spark, data_dir)), criterion
    )
    JobOutput(spark, output_dir).report(
        "selection", **asdict(selection), rationale=selection.rationale
    )
    return create_small_df(
        spark,
        [astuple(selection)],
        "model_name string, cohort string, auc_pr double, brier double, ece double, threshold double, "
        "base_rate double, gate_brier double, n_eligible bigint, passed_gate boolean, criterion string",
    ).drop("criterion")


def optimism_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the champion on validation data only, then report the gap between its validation and test metrics."""
    champion = select_champion_from_scores(usable(read_validation(spark, data_dir)))
    scores_df = filter_cell(
        usable(read_input(spark, data_dir, "model_scores")),
        champion.model_name,
        champion.cohort,
    )
    by = [*MODEL_COHORT_COLS, "split_name"]
    metrics_df = melt(
        compute_confirmation_metrics(scores_df, by),
        by,
        {name: col(name) for name in CONFIRMATION_METRICS},
        "metric",
    )
    pivoted_df = (
        metrics_df.groupBy("metric", *MODEL_COHORT_COLS)
        .pivot("split_name", ["val", "test"])
        .max("value")
    )
    return pivoted_df.selectExpr(
        "metric",
        *MODEL_COHORT_COLS,
        "val AS val_value",
        "test AS test_value",
        "val - test AS gap",
    )
