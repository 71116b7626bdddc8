"""Validation and reporting for training run logs and model registry requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from scorelab.functions.text import matches_keyword, parse_double
from scorelab.operators.ordering import with_row_number
from scorelab.operators.ranking import COMPARISON_METRICS
from scorelab.operators.relational import materialize_lookup

ENTRY_KEY_PATTERN = r"\A[A-Za-z0-9 ._/-]++\z"

# The first stage is the default.
STAGES = ("Production", "Staging", "Archived")


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, n_batches: int
) -> list[DataFrame]:
    """Split the rows into consecutive batches of equal duration, oldest first."""
    if n_batches < 1:
        raise ValueError(f"at least one batch is needed, got {n_batches}")
    micros = unix_micros(timestamp_col)
    min_micros, max_micros = (
        bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first()
    )
    boundaries = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * i // n_batches)
        )
        for i in range(n_batches + 1)
    ]
    return [
        df.filter((col(timestamp_col) >= start) & (col(timestamp_col) < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def validate_log_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate by ``entry_id`` and add a rejection ``reason``, which is null for valid entries."""
    reason = (
        when(~col("entry_kind").isin("param", "metric"), "unknown_kind")
        .when(~col("entry_key").rlike(ENTRY_KEY_PATTERN), "illegal_key")
        .when(isnull("entry_value"), "no_value")
        .when(
            (col("entry_kind") == "metric") & parse_double("entry_value").isNull(),
            "not_a_number",
        )
    )
    return entries_df.dropDuplicates(["entry_id"]).withColumn("reason", reason)


def build_leaderboard(entries_df: DataFrame) -> DataFrame:
    """Pivot each run's latest model, cohort and comparison metrics, and rank runs by ``auc_pr`` per experiment."""
    pivot_cols = {
        "model_name": ("param", "model"),
        "cohort": ("param", "cohort"),
        **{metric: ("metric", metric) for metric in COMPARISON_METRICS},
    }
    entry_struct = "struct(logged_at, entry_id, entry_value)"
    runs_df = entries_df.groupBy("experiment", "run_id").agg(
        *(
            expr(
                f"max(IF(entry_kind = '{kind}' AND entry_key = '{key}', {entry_struct}, NULL)).entry_value AS {col_name}"
            )
            for col_name, (kind, key) in pivot_cols.items()
        )
    )
    runs_df = runs_df.withColumns(
        {metric: parse_double(metric) for metric in COMPARISON_METRICS}
    )
    runs_df = runs_df.withColumn("shortfall", expr("coalesce(-auc_pr, double('inf'))"))
    return with_row_number(
        runs_df, ["experiment"], ["shortfall", "run_id"], "run_rank"
    ).drop("shortfall")


def validate_registry_requests(requests_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` and add the normalized ``stage_name`` and the rejection ``reason``, if any."""
    requested_stage = coalesce("target_stage", lit(STAGES[0]))
    stage_name = coalesce(
        *(when(matches_keyword(requested_stage, stage), stage) for stage in STAGES)
    )
    known_runs_df = runs_df.select("run_id", lit(True).alias("is_known")).distinct()
    reason = when(isnull("is_known"), "unknown_run").when(
        stage_name.isNull(), "unknown_stage"
    )
    return (
        requests_df.dropDuplicates(["request_id"])
        .join(materialize_lookup(known_runs_df), "run_id", "left")
        .select(
            *requests_df.columns, stage_name.alias("stage_name"), reason.alias("reason")
        )
    )


def assign_next_versions(
    accepted_df: DataFrame, registry_df: DataFrame | None
) -> DataFrame:
    """Assign versions to accepted requests in request order, continuing from each model's highest version."""
    versioned_df = with_row_number(
        accepted_df,
        ["registered_name"],
        ["requested_at", "request_id"],
        "model_version",
    )
    if registry_df is not None:
        max_versions_df = registry_df.groupBy("registered_name").agg(
            F.max("model_version").alias("highest")
        )
        versioned_df = versioned_df.join(
            materialize_lookup(max_versions_df), "registered_name", "left"
        ).withColumn("model_version", expr("model_version + coalesce(highest, 0)"))
    return versioned_df.select(
        "registered_name", "model_version", "request_id", "run_id", "stage_name"
    )


def with_current_flag(registry_df: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for the highest version of each registered model and stage."""
    key_cols = ["registered_name", "stage_name"]
    max_versions_df = registry_df.groupBy(*key_cols).agg(
        F.max("model_version").alias("highest")
    )
    joined_df = registry_df.join(materialize_lookup(max_versions_df), key_cols)
    return joined_df.selectExpr(
        *registry_df.columns, "model_version = highest AS is_current"
    )
