"""Streaming jobs that score mart rows and maintain each employee's latest risk prediction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import StreamingQuery

from scorelab.defaults import EMPLOYEE_COL, SNAPSHOT_COL
from scorelab.functions.probability import TierThresholds
from scorelab.models.champion import Champion
from scorelab.models.classifier import require_fitted
from scorelab.operators.predictions import (
    CORRECTION_ORDER,
    invalid_predictions,
    live,
    filter_valid_predictions,
)
from scorelab.operators.relational import latest
from scorelab.session import run_concurrently, materialize
from scorelab.sources.outputs import JobOutput, Table
from scorelab.streaming.runner import deduplicate_stream, start_foreach_batch


def start_scoring(
    mart: DataFrame, output: JobOutput, champion: Champion
) -> StreamingQuery:
    """Deduplicate mart rows and append them to ``scores`` with their probability and flag.

    Duplicates can arrive arbitrarily late, so the deduplication state never expires. Each micro-batch looks up
    only its own rows in the state store and never reads the scores table.
    """
    require_fitted(champion.model, mart)
    scores_table = output.table("scores", partition_by=SNAPSHOT_COL)
    quarantine_table = output.table("rows_without_key")
    reject_reason = when(isnull(EMPLOYEE_COL), "no_employee_id").when(
        isnull(SNAPSHOT_COL), "no_snapshot_date"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        scored_df = champion.decide(
            materialized_df.filter(reject_reason.isNull()), "exit_probability"
        )
        rejected_df = materialized_df.withColumn("reason", reject_reason).filter(
            "reason IS NOT NULL"
        )
        run_concurrently(
            output.spark,
            lambda: scores_table.write(scored_df, "append", batch_id=batch_id),
            lambda: quarantine_table.write(rejected_df, "append", batch_id=batch_id),
        )

    return start_foreach_batch(deduplicate_stream(mart), output, score_batch)


def latest_predictions(output: JobOutput) -> Table:
    """Return the serving table, which is deduplicated on read to the latest row per employee."""
    keep_latest = partial(
        latest, keys=[EMPLOYEE_COL], order=["prediction_date", *CORRECTION_ORDER]
    )
    return Table(output.location / "latest_predictions", resolve=keep_latest)


def start_latest_predictions(
    feed: DataFrame, output: JobOutput, cuts: TierThresholds = TierThresholds()
) -> StreamingQuery:
    """Upsert each employee's latest live prediction into :func:`latest_predictions`.

    Each micro-batch only appends its own latest rows; superseded rows are dropped on read and during compaction.
    """
    serving_table = latest_predictions(output)
    invalid_table = output.table("invalid_predictions")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_predictions(batch_df).withColumn(
            "predicted_tier", cuts.tier("predicted_probability")
        )
        run_concurrently(
            output.spark,
            lambda: serving_table.write(
                serving_table.resolve(valid_df), "append", batch_id=batch_id
            ),
            lambda: invalid_table.write(
                invalid_predictions(batch_df), "append", batch_id=batch_id
            ),
        )

    return start_foreach_batch(live(feed), output, upsert_batch)
