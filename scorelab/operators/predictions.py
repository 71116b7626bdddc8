"""Operators for the scoring service's feed: decisions, corrections, tier history, shadow models and rollups."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from scorelab.defaults import EMPLOYEE_COL
from scorelab.functions.dates import utc_date
from scorelab.functions.probability import (
    TIERS,
    TierThresholds,
    exit_probability,
    has_probability_shape,
    is_flagged,
    probability_bin,
)
from scorelab.operators.fairness import to_group_name
from scorelab.operators.quality import require_no_failures
from scorelab.operators.relational import filter_latest_date, latest, melt
from scorelab.session import collect_bounded

MAX_MONTHS = 10_000

# Deduplication order: for each employee and date, keep the prediction that sorts last by these columns.
CORRECTION_ORDER = ("written_at", "prediction_id")
PROVENANCE_COLS = ("champion_model", "champion_cohort", "feature_set_version")


def outcome() -> Column:
    """Return the validation status of ``proba``: ``ok``, ``bad_width`` or ``bad_value``."""
    return (
        when(~has_probability_shape("proba"), "bad_width")
        .when(exit_probability("proba").isNull(), "bad_value")
        .otherwise("ok")
    )


def decisions(feed_df: DataFrame, threshold: float) -> DataFrame:
    """Return the validation outcome, probability and 0/1 flag of each distinct prediction."""
    parsed_df = feed_df.select(
        "prediction_id",
        EMPLOYEE_COL,
        outcome().alias("outcome"),
        exit_probability("proba").alias("probability"),
    )
    return parsed_df.distinct().withColumn(
        "flagged", is_flagged("probability", threshold).cast("int")
    )


def live(feed_df: DataFrame) -> DataFrame:
    """Filter the feed to predictions from the live model."""
    return feed_df.filter("feed_mode = 'live'")


def filter_valid_predictions(feed_df: DataFrame) -> DataFrame:
    """Return the valid rows, replacing the raw ``proba`` output with ``predicted_probability``."""
    parsed_df = feed_df.withColumn(
        "predicted_probability", exit_probability("proba")
    ).drop("proba")
    return parsed_df.filter("predicted_probability IS NOT NULL")


def invalid_predictions(feed_df: DataFrame) -> DataFrame:
    """Return the distinct malformed rows, with the validation failure in ``reason``."""
    return feed_df.withColumn("reason", outcome()).filter("reason != 'ok'").distinct()


def newest_predictions(
    feed_df: DataFrame, cuts: TierThresholds = TierThresholds()
) -> DataFrame:
    """Return each employee's live prediction and tier for the latest date with any valid live prediction."""
    latest_date_df = filter_latest_date(
        filter_valid_predictions(live(feed_df)), "prediction_date"
    )
    return latest(latest_date_df, [EMPLOYEE_COL], CORRECTION_ORDER).select(
        EMPLOYEE_COL,
        "prediction_date",
        "predicted_probability",
        cuts.tier("predicted_probability").alias("predicted_tier"),
        *PROVENANCE_COLS,
    )


def split_by_month(feed_df: DataFrame) -> list[DataFrame]:
    """Split the feed by UTC month of ``written_at``, oldest first, using range filters that allow scan pruning."""
    month = trunc(utc_date("written_at"), "month")
    batches = []
    month_ranges = collect_bounded(
        feed_df.select(month, add_months(month, 1)).distinct(), MAX_MONTHS, "months"
    )
    for month_range in sorted(month_ranges):
        start, end = (
            datetime.datetime.combine(day, datetime.time(), datetime.UTC)
            for day in month_range
        )
        batches.append(
            feed_df.filter((col("written_at") >= start) & (col("written_at") < end))
        )
    return batches


def build_tier_history(
    daily_df: DataFrame, cuts: TierThresholds = TierThresholds()
) -> DataFrame:
    """Build an SCD Type 2 history of tier and provenance from one prediction per employee and date."""
    employee_window = Window.partitionBy(EMPLOYEE_COL).orderBy("prediction_date")
    state = struct("predicted_tier", *PROVENANCE_COLS)
    changes_df = (
        daily_df.withColumn("predicted_tier", cuts.tier("predicted_probability"))
        .withColumn("is_start", ~state.eqNullSafe(lag(state).over(employee_window)))
        .filter("is_start")
        .withColumn("valid_to", lead("prediction_date").over(employee_window))
    )
    return changes_df.selectExpr(
        EMPLOYEE_COL,
        "prediction_date AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "predicted_tier",
        "predicted_probability",
        *PROVENANCE_COLS,
    )


def require_consistent_periods(history: DataFrame) -> None:
    """Raise unless each employee's validity periods have no gaps or overlaps and only the last is current."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(EMPLOYEE_COL).orderBy("valid_from")
    )
    invalid_df = history.withColumn("following", next_valid_from).filter(
        "NOT valid_to <=> following OR valid_to <= valid_from OR is_current != (following IS NULL)"
    )
    require_no_failures(
        invalid_df,
        col(EMPLOYEE_COL),
        "periods overlap or lack a single current version",
    )


def compare_shadow_predictions(feed_df: DataFrame, threshold: float) -> DataFrame:
    """Compare the shadow and live models' probabilities and flags for each date with shadow predictions."""
    versioned_prediction = struct(*CORRECTION_ORDER, "predicted_probability")
    latest_by_mode = [
        F.max(when(col("feed_mode") == mode, versioned_prediction))[
            "predicted_probability"
        ].alias(mode)
        for mode in ("live", "shadow")
    ]
    valid_df = filter_valid_predictions(feed_df)
    # Small enough to broadcast: at most one row per calendar day.
    shadow_dates_df = (
        valid_df.filter("feed_mode = 'shadow'").select("prediction_date").distinct()
    )
    pairs_df = (
        valid_df.join(broadcast(shadow_dates_df), "prediction_date")
        .groupBy("prediction_date", EMPLOYEE_COL)
        .agg(*latest_by_mode)
    )
    flagged_live = is_flagged("live", threshold)
    flagged_shadow = is_flagged("shadow", threshold)
    return pairs_df.groupBy("prediction_date").agg(
        expr("count(live, shadow) AS n_pairs"),
        expr("count(live) - count(live, shadow) AS n_live_only"),
        expr("count(shadow) - count(live, shadow) AS n_shadow_only"),
        expr("avg(shadow - live) AS mean_shift"),
        expr("avg(abs(shadow - live)) AS mean_abs_shift"),
        expr("max(abs(shadow - live)) AS max_abs_shift"),
        count_if(flagged_shadow & ~flagged_live).alias("n_newly_flagged"),
        count_if(flagged_live & ~flagged_shadow).alias("n_unflagged"),
    )


def risk_histogram(predictions_df: DataFrame, n_bins: int) -> DataFrame:
    """Count the employees in each non-empty probability bin."""
    bins = predictions_df.groupBy(
        probability_bin("predicted_probability", n_bins).alias("bin_no")
    )
    return bins.agg(count("*").alias("n_employees")).withColumn(
        "lower_edge", col("bin_no") / n_bins
    )


def risk_rollup(
    predictions_df: DataFrame, employees_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Aggregate headcount, risk and tier counts by department, division and company.

    Predictions with no matching employee or department are counted under ``unknown`` rather than dropped.
    """
    tier_count_cols = [f"n_{tier}" for tier in TIERS]
    department_totals_df = (
        predictions_df.join(
            employees_df.select(EMPLOYEE_COL, "dept_id"), EMPLOYEE_COL, "left"
        )
        .groupBy("dept_id")
        .agg(
            count("*").alias("n"),
            F.sum("predicted_probability").alias("expected"),
            *(
                count_if(col("predicted_tier") == tier).alias(f"n_{tier}")
                for tier in TIERS
            ),
        )
        .join(
            departments_df.selectExpr(
                "dept_id", "dept_id AS known_id", "division_name"
            ),
            "dept_id",
            "left",
        )
    )
    grains = {
        "department": to_group_name("known_id"),
        "division": to_group_name("division_name"),
        "company": lit("all"),
    }
    return (
        melt(
            department_totals_df,
            ["n", "expected", *tier_count_cols],
            grains,
            "grain",
            "group_name",
        )
        .groupBy("grain", "group_name")
        .agg(
            expr("sum(n) AS n_employees"),
            expr("sum(expected) / sum(n) AS mean_probability"),
            expr("sum(expected) AS expected_exits"),
            *(F.sum(name).alias(name) for name in tier_count_cols),
        )
    )
