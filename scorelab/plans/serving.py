"""Jobs that score with the production model and publish its predictions."""

from __future__ import annotations

import datetime
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from scorelab.defaults import (
    EMPLOYEE_COL,
    FLAG_THRESHOLD,
    REGISTERED_MODEL_NAME,
    SERVING_FEATURE_SET,
    SNAPSHOT_COL,
    SNAPSHOT_KEY_COLS,
)
from scorelab.functions.probability import TierThresholds
from scorelab.models.champion import Champion
from scorelab.models.classifier import score
from scorelab.operators.predictions import (
    decisions,
    split_by_month,
    newest_predictions,
    risk_histogram,
    risk_rollup,
    compare_shadow_predictions,
)
from scorelab.operators.splits import get_current_employees
from scorelab.plans.common import read_champion, register_champion
from scorelab.session import materialize
from scorelab.sources.inputs import read_input, read_mart
from scorelab.sources.marts import MartSource
from scorelab.sources.outputs import JobOutput
from scorelab.sources.predictions import (
    SERVED_SCHEMA,
    PredictionHistory,
    publish_predictions,
    require_publishable,
)
from scorelab.sources.tracking import ModelRegistry

DASHBOARD_BINS = 20
DASHBOARD_LIST_LENGTH = 20


def champion_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    champion_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Compute an exit probability and a flag for every mart row, and write them partitioned by snapshot date.

    Uses the champion saved in ``champion_dir`` if given, else the production model. ``threshold`` defaults to that
    model's own threshold.
    """
    champion = read_champion(spark, data_dir, champion_dir, threshold)
    scored_df = champion.decide(read_mart(spark, data_dir), "exit_probability")
    scored_df = scored_df.select(*SNAPSHOT_KEY_COLS, "exit_probability", "flagged")
    return JobOutput(spark, output_dir).write(
        "scores", scored_df, partition_by=SNAPSHOT_COL
    )


def predict_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    registered_name: str = REGISTERED_MODEL_NAME,
    source: MartSource = MartSource(),
    prediction_date: datetime.date = datetime.date(2026, 1, 5),
    table_name: str = "predictions",
    cuts: TierThresholds = TierThresholds(),
) -> DataFrame:
    """Score current employees with the model version in the Production stage, and overwrite the published table.

    The registry is read from ``registry_dir``. If that is omitted, a registry in ``output_dir`` is used, and is
    initialised with the default champion if it does not exist yet. Rows with a null id and employees with
    conflicting rows are quarantined.
    """
    output = JobOutput(spark, output_dir)
    registry = ModelRegistry(JobOutput(spark, registry_dir) if registry_dir else output)
    if not registry_dir and not registry.registered.exists():
        default_champion = replace(
            read_champion(spark, data_dir),
            run_id="imported",
            feature_set_version=SERVING_FEATURE_SET,
        )
        register_champion(default_champion, output, registered_name)
    version = registry.served_version(registered_name)
    champion = Champion.load(registry.location_of(version.run_id))

    employees_df = get_current_employees(source.load(data_dir, output).rows)
    output.write("set_aside_rows", employees_df.filter("reason IS NOT NULL"))
    predictions_df = score(
        champion.model, employees_df.filter("reason IS NULL"), "predicted_probability"
    ).select(
        *SNAPSHOT_KEY_COLS,
        lit(prediction_date).alias("prediction_date"),
        "predicted_probability",
        cuts.tier("predicted_probability").alias("predicted_tier"),
        lit(champion.model_name).alias("champion_model"),
        lit(champion.cohort).alias("champion_cohort"),
        lit(champion.feature_set_version).cast("string").alias("feature_set_version"),
        lit(version.model_version).cast("bigint").alias("model_version"),
    )
    output.table(table_name).write(
        predictions_df, check=partial(require_publishable, schema=SERVED_SCHEMA)
    )
    return output.read(table_name)


def flag_decisions(
    spark: SparkSession, data_dir: str, *, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Parse each raw scoring service output into a probability and a flag, or report why it is invalid."""
    return decisions(read_input(spark, data_dir, "prediction_feed"), threshold)


def predictions_writeback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table_name: str = "predictions",
    cuts: TierThresholds = TierThresholds(),
) -> DataFrame:
    """Publish the latest live predictions with their risk tiers, overwriting the dashboard table.

    The rows are staged and validated first; readers see the previous table until validation passes.
    """
    feed_df = read_input(spark, data_dir, "prediction_feed")
    output = JobOutput(spark, output_dir)
    publish_predictions(
        feed_df, output.table(table_name), output.table("invalid_predictions"), cuts
    )
    return output.read(table_name)


def prediction_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: TierThresholds = TierThresholds(),
) -> DataFrame:
    """Merge the prediction feed into each employee's SCD Type 2 tier history, in monthly batches by write time."""
    feed_df = read_input(spark, data_dir, "prediction_feed")
    history = PredictionHistory(JobOutput(spark, output_dir), cuts)
    for batch_df in split_by_month(feed_df) or [feed_df]:
        history.merge(batch_df)
    return history.periods.read()


def shadow_comparison(
    spark: SparkSession, data_dir: str, *, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compare a challenger in shadow mode with the live model on the employees that both have scored."""
    return compare_shadow_predictions(
        read_input(spark, data_dir, "prediction_feed"), threshold
    )


def department_risk_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: TierThresholds = TierThresholds(),
) -> DataFrame:
    """Write the dashboard tables for the latest predictions, and return the risk summary by organisational unit."""
    predictions_df = materialize(
        newest_predictions(read_input(spark, data_dir, "prediction_feed"), cuts)
    )
    employees_df, departments_df = (
        read_input(spark, data_dir, name) for name in ("employees", "departments")
    )
    return JobOutput(spark, output_dir).write_all(
        risk_summary=risk_rollup(predictions_df, employees_df, departments_df),
        probability_histogram=risk_histogram(predictions_df, DASHBOARD_BINS),
        highest_risks=predictions_df.orderBy(
            desc("predicted_probability"), EMPLOYEE_COL
        ).limit(DASHBOARD_LIST_LENGTH),
    )["risk_summary"]
