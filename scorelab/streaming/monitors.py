"""Streaming monitors for model calibration and the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from scorelab.defaults import MODEL_COHORT_COLS, FLAG_THRESHOLD, SNAPSHOT_COL
from scorelab.functions.dates import utc_date
from scorelab.functions.probability import exit_probability, is_flagged
from scorelab.operators.calibration import (
    bin_totals,
    calibration_from_bins,
    with_brier_gate,
)
from scorelab.operators.scores import usable
from scorelab.session import materialize
from scorelab.sources.outputs import JobOutput
from scorelab.streaming.runner import start_foreach_batch

DAILY_KEYS = ("written_day", "feed_mode")
DAILY_SUM_COLUMNS = ("n_rows", "n_invalid", "n_late", "n_flagged", "expected_exits")


def start_calibration_monitor(scores: DataFrame, output: JobOutput) -> StreamingQuery:
    """Keep ``calibration_monitor`` up to date. State holds totals for ten bins per model cohort and snapshot."""
    group_cols = [*MODEL_COHORT_COLS, SNAPSHOT_COL]

    def write_calibration(bins_df: DataFrame, _: int) -> None:
        output.table("calibration_monitor").write(
            with_brier_gate(calibration_from_bins(bins_df, group_cols))
        )

    return start_foreach_batch(
        bin_totals(usable(scores), group_cols),
        output,
        write_calibration,
        mode="complete",
    )


def start_prediction_monitor(
    feed: DataFrame, output: JobOutput, threshold: float = FLAG_THRESHOLD
) -> StreamingQuery:
    """Deduplicate predictions and add them to the daily totals in ``prediction_monitor``.

    The state store holds every prediction ID seen so far; each micro-batch looks up only its own IDs.
    """
    monitor_table = output.table("prediction_monitor")
    probability = exit_probability("proba")
    agg_exprs = [
        count("*").alias("n_rows"),
        count_if(probability.isNull()).alias("n_invalid"),
        expr("count_if(written_day > prediction_date) AS n_late"),
        count_if(is_flagged(probability, threshold)).alias("n_flagged"),
        F.sum(probability).alias("expected_exits"),
    ]

    def sum_daily_totals(combined_df: DataFrame) -> DataFrame:
        return combined_df.groupBy(*DAILY_KEYS).agg(
            *(F.sum(name).alias(name) for name in DAILY_SUM_COLUMNS)
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        monitor_table.merge(
            materialize(batch_df.groupBy(*DAILY_KEYS).agg(*agg_exprs)),
            sum_daily_totals,
            batch_id,
        )

    deduplicated_df = feed.dropDuplicates(["prediction_id"]).withColumn(
        "written_day", utc_date("written_at")
    )
    return start_foreach_batch(deduplicated_df, output, merge_batch)


def compute_daily_rates(monitor_df: DataFrame) -> DataFrame:
    """Return the daily counts, plus the mean probability and flagged share of valid predictions."""
    return monitor_df.selectExpr(
        *DAILY_KEYS,
        "n_rows",
        "n_invalid",
        "n_late",
        "try_divide(expected_exits, n_rows - n_invalid) AS mean_probability",
        "try_divide(n_flagged, n_rows - n_invalid) AS flagged_share",
    )
