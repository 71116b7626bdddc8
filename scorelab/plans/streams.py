"""Backfill jobs that replay a stored table through a streaming query and report on its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, count_if

from scorelab.defaults import EMPLOYEE_COL, FLAG_THRESHOLD, LABEL_COL, SNAPSHOT_COL
from scorelab.functions.probability import TierThresholds
from scorelab.plans.common import read_champion
from scorelab.sources.inputs import read_catalog, read_input, read_mart
from scorelab.sources.outputs import JobOutput
from scorelab.streaming.ingest import start_snapshot_ingest
from scorelab.streaming.monitors import (
    compute_daily_rates,
    start_calibration_monitor,
    start_prediction_monitor,
)
from scorelab.streaming.runner import replay_as_stream
from scorelab.streaming.serving import (
    latest_predictions,
    start_latest_predictions,
    start_scoring,
)


def stream_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Ingest all CSV exports file by file into one typed table, and summarise each export."""
    output = JobOutput(spark, output_dir)
    start_query = partial(start_snapshot_ingest, catalog=read_catalog(spark, data_dir))
    replay_as_stream(
        read_input(spark, data_dir, "snapshot_lines"),
        output,
        start_query,
        n_batches,
        together=["file_name"],
    )
    return (
        output.read("snapshot_rows")
        .groupBy("export_date")
        .agg(
            count_distinct("file_name").alias("n_files"),
            count("*").alias("n_rows"),
            count_distinct(EMPLOYEE_COL).alias("n_employees"),
            count_if(LABEL_COL).alias("n_exits"),
            avg("compa_ratio").alias("mean_compa_ratio"),
        )
    )


def stream_champion_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
    champion_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Deduplicate and score mart rows as they arrive, and summarise the scores per snapshot."""
    output = JobOutput(spark, output_dir)
    champion = read_champion(spark, data_dir, champion_dir, threshold)
    replay_as_stream(
        read_mart(spark, data_dir),
        output,
        partial(start_scoring, champion=champion),
        n_batches,
    )
    return (
        output.read("scores")
        .groupBy(SNAPSHOT_COL)
        .agg(
            count("*").alias("n_scored"),
            count_if("flagged").alias("n_flagged"),
            avg("exit_probability").alias("mean_probability"),
            F.max("exit_probability").alias("max_probability"),
        )
    )


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
    cuts: TierThresholds = TierThresholds(),
) -> DataFrame:
    """Upsert the latest prediction for each employee, handling late, duplicate and corrected records."""
    output = JobOutput(spark, output_dir)
    feed_df = read_input(spark, data_dir, "prediction_feed")
    replay_as_stream(
        feed_df, output, partial(start_latest_predictions, cuts=cuts), n_batches
    )
    return (
        latest_predictions(output)
        .read()
        .select(
            EMPLOYEE_COL,
            "prediction_id",
            "prediction_date",
            "predicted_probability",
            "predicted_tier",
        )
    )


def stream_calibration_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Monitor calibration per model, cohort and snapshot as labelled scores arrive."""
    output = JobOutput(spark, output_dir)
    replay_as_stream(
        read_input(spark, data_dir, "model_scores"),
        output,
        start_calibration_monitor,
        n_batches,
    )
    return output.read("calibration_monitor")


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Compute daily scoring service metrics: volume, invalid and late records, mean probability and flag rate."""
    output = JobOutput(spark, output_dir)
    feed_df = read_input(spark, data_dir, "prediction_feed")
    replay_as_stream(
        feed_df,
        output,
        partial(start_prediction_monitor, threshold=threshold),
        n_batches,
    )
    return compute_daily_rates(output.read("prediction_monitor"))
