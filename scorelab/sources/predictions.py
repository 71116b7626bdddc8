"""Prediction outputs: the table published to dashboards and each employee's risk tier history."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from scorelab.defaults import EMPLOYEE_COL
from scorelab.errors import SchemaContractError
from scorelab.functions.probability import TierThresholds, is_probability
from scorelab.operators.predictions import (
    CORRECTION_ORDER,
    invalid_predictions,
    live,
    newest_predictions,
    require_consistent_periods,
    build_tier_history,
    filter_valid_predictions,
)
from scorelab.operators.quality import require_no_failures
from scorelab.operators.relational import latest, union_all
from scorelab.session import run_concurrently, materialize
from scorelab.sources.outputs import JobOutput, Table

# Schema that dashboards expect of the published table.
PUBLISHED_SCHEMA = """
    employee_id string, prediction_date date, predicted_probability double, predicted_tier string,
    champion_model string, champion_cohort string, feature_set_version string"""

# Equivalent schema for predictions scored directly from the mart with a registered model.
SERVED_SCHEMA = """
    employee_id string, snapshot_date date, prediction_date date, predicted_probability double, predicted_tier string,
    champion_model string, champion_cohort string, feature_set_version string, model_version bigint"""


def publish_predictions(
    feed_df: DataFrame,
    target: Table,
    quarantine: Table,
    cuts: TierThresholds = TierThresholds(),
) -> None:
    """Overwrite ``target`` with the latest live predictions if they pass validation, and quarantine invalid rows."""
    run_concurrently(
        feed_df.sparkSession,
        lambda: target.write(
            newest_predictions(feed_df, cuts), check=require_publishable
        ),
        lambda: quarantine.write(invalid_predictions(live(feed_df))),
    )


def require_publishable(staged: DataFrame, schema: str = PUBLISHED_SCHEMA) -> None:
    """Raise unless ``staged`` matches ``schema``, has valid probabilities and has one row per employee."""
    if staged.schema.simpleString() != StructType.fromDDL(schema).simpleString():
        raise SchemaContractError(
            f"dashboards cannot read {staged.schema.simpleString()}"
        )
    invalid_df = staged.filter(
        ~is_probability("predicted_probability").eqNullSafe(True)
    )
    require_no_failures(
        invalid_df, col(EMPLOYEE_COL), "employees have no probability between 0 and 1"
    )
    duplicates_df = staged.groupBy(EMPLOYEE_COL).count().filter("count > 1")
    require_no_failures(
        duplicates_df, col(EMPLOYEE_COL), "employees have more than one prediction"
    )


class PredictionHistory:
    """Risk tier validity periods (SCD Type 2), backed by the latest prediction for each employee and date.

    Daily predictions are kept because a late-arriving row can split a period, and rebuilding it needs the later rows.
    """

    def __init__(
        self, output: JobOutput, cuts: TierThresholds = TierThresholds()
    ) -> None:
        self.spark, self.cuts = output.spark, cuts
        self.periods = output.table("prediction_history", partition_by="valid_to")
        self.daily = output.table("daily_predictions", partition_by="prediction_date")
        self.invalid = output.table("invalid_predictions")

    def merge(self, feed_df: DataFrame) -> None:
        """Merge a feed batch into the history. Batches may arrive out of order; an interrupted one must be retried."""
        batch_df = materialize(live(feed_df))
        run_concurrently(
            self.spark,
            lambda: self._merge_valid(filter_valid_predictions(batch_df)),
            lambda: self.invalid.append_unseen(
                invalid_predictions(batch_df), ["prediction_id"]
            ),
        )

    def _merge_valid(self, valid_df: DataFrame) -> None:
        """Upsert the daily predictions and rebuild the affected validity periods.

        Periods that ended before the batch's earliest date cannot change, so they are neither read nor written.
        """
        min_date = (
            valid_df.agg(F.min("prediction_date")).first()[0] or datetime.date.max
        )
        self.daily.merge(
            valid_df,
            lambda union_df: latest(
                union_df, [EMPLOYEE_COL, "prediction_date"], CORRECTION_ORDER
            ),
        )
        timeline_dfs = [self.daily.read().filter(col("prediction_date") >= min_date)]
        if self.periods.exists():
            affected_periods_df = self.periods.read().filter(
                isnull("valid_to") | (col("valid_to") >= min_date)
            )
            timeline_dfs += [
                affected_periods_df.filter(
                    col("valid_from") < min_date
                ).withColumnRenamed("valid_from", "prediction_date")
            ]
        self.periods.write(
            build_tier_history(union_all(timeline_dfs), self.cuts),
            "replace_partitions",
            also_replace=lambda valid_to: valid_to is None
            or valid_to >= min_date.isoformat(),
            check=require_consistent_periods,
        )
