"""Decision thresholds: single-pass confusion counts over a threshold grid, and optimal threshold selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, get, lit, posexplode

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.functions.numeric import double_array_lit, floor_edge_index
from scorelab.functions.probability import is_flagged
from scorelab.operators.relational import top_n_per_group, melt
from scorelab.operators.scores import to_label_counts, label_count_aggregates

# Maps each selection criterion to the sweep column it maximises.
CRITERIA = {"f1": "f1", "f2": "f2", "youden": "youden_j"}

# Round grid values to this many decimal places to remove floating-point drift.
GRID_DIGITS = 10


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced candidate thresholds, including both endpoints."""

    start: float = 0.05
    stop: float = 0.95
    step: float = 0.01

    def __post_init__(self) -> None:
        if not (0.0 <= self.start < self.stop <= 1.0 and self.step > 0.0):
            raise ValueError(
                f"a grid needs 0 <= start < stop <= 1 and a positive step, got {self}"
            )

    @property
    def values(self) -> list[float]:
        n_steps = int(round((self.stop - self.start) / self.step, GRID_DIGITS))
        return [
            round(self.start + self.step * index, GRID_DIGITS)
            for index in range(n_steps + 1)
        ]


def compute_confusion_counts(
    scored: DataFrame, threshold: float, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per group at a single threshold."""
    flagged_df = to_label_counts(scored).withColumn(
        "flagged", is_flagged("probability", threshold)
    )
    return flagged_df.groupBy(*by).agg(
        lit(float(threshold)).alias("threshold"),
        expr("sum(IF(flagged, pos, 0)) AS tp"),
        expr("sum(IF(flagged, n - pos, 0)) AS fp"),
        expr("sum(IF(flagged, 0, pos)) AS fn"),
        expr("sum(IF(flagged, 0, n - pos)) AS tn"),
    )


def sweep(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Compute confusion counts and metrics per group at every threshold. Undefined ratios default to 0.

    Each row is bucketed once, by the highest threshold it meets. The confusion counts are then a
    cumulative sum over one row per threshold.
    """
    n_thresholds = len(grid.values)
    thresholds = double_array_lit(grid.values)
    bucket_index = floor_edge_index(
        col("probability"),
        grid.start,
        grid.step,
        n_thresholds,
        lambda index: get(thresholds, index),
    )
    bucket_counts_df = (
        to_label_counts(scored)
        .groupBy(*by, bucket_index.alias("reached"))
        .agg(*label_count_aggregates())
    )
    group_counts_df = bucket_counts_df.groupBy(*by).agg(
        expr(
            "map_from_entries(collect_list(struct(reached, struct(n, pos)))) AS counts"
        ),
        expr("sum(pos) AS positives"),
        expr("sum(n - pos) AS negatives"),
    )
    descending_window = Window.partitionBy(*by).orderBy(desc("arm_no"))
    cumulative_df = group_counts_df.select(
        "*", posexplode(thresholds).alias("arm_no", "threshold")
    ).select(
        *by,
        "threshold",
        "positives",
        "negatives",
        expr("sum(coalesce(counts[arm_no].pos, 0))")
        .over(descending_window)
        .alias("tp"),
        expr("sum(coalesce(counts[arm_no].n - counts[arm_no].pos, 0))")
        .over(descending_window)
        .alias("fp"),
    )
    confusion_df = cumulative_df.selectExpr(
        *by, "threshold", "tp", "fp", "positives - tp AS fn", "negatives - fp AS tn"
    )
    # Compute each metric as a single division of counts so that floating-point error cannot break ties.
    return confusion_df.selectExpr(
        "*",
        "tp / greatest(tp + fp, 1) AS prec",
        "tp / greatest(tp + fn, 1) AS recall",
        "tn / greatest(tn + fp, 1) AS specificity",
        "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1",
        "5 * tp / greatest(5 * tp + fp + 4 * fn, 1) AS f2",
    ).selectExpr(
        "*",
        """coalesce(try_divide(double(tp) * tn - double(fp) * fn, double(tp + fn) * (tn + fp)),
                    recall + specificity - 1) AS youden_j""",
    )


def filter_groups_with_positives(sweep_df: DataFrame) -> DataFrame:
    """Keep groups with at least one positive label; without one, thresholds cannot be meaningfully ranked."""
    return sweep_df.filter("tp + fn > 0")


def operating_points(
    sweep_df: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    criteria: Sequence[str] = tuple(CRITERIA),
) -> DataFrame:
    """Select the best sweep row per group and ``criterion``, breaking ties by lowest threshold.

    Groups with no positive labels are excluded.
    """
    if not criteria or not set(criteria) <= CRITERIA.keys():
        raise ValueError(
            f"criteria must be among {list(CRITERIA)}, got {list(criteria)}"
        )
    metric_cols = {criterion: col(CRITERIA[criterion]) for criterion in criteria}
    candidates_df = melt(
        filter_groups_with_positives(sweep_df), ["*"], metric_cols, "criterion", "score"
    )
    best_df = top_n_per_group(
        candidates_df, [*by, "criterion"], [desc("score"), "threshold"]
    )
    return best_df.drop("score").selectExpr(
        "*",
        "(tp + fp) / (tp + fp + fn + tn) AS flagged_share",
        "prec / ((tp + fn) / (tp + fp + fn + tn)) AS lift",
    )
