"""Row-level validation and sanity checks for model scores.

A *scored* DataFrame has a boolean ``exit_label`` and a ``probability``. Metrics take the grouping columns
``by`` and compute all groups in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.errors import QualityGateError
from scorelab.functions.numeric import finite_or_null
from scorelab.functions.probability import exit_probability, is_probability

# Scores are degenerate if they are all equal to this many decimals, or if their mean is outside this range.
DISTINCT_SCORE_DIGITS = 6
PLAUSIBLE_MEAN_RANGE = (0.01, 0.99)


def with_probability(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``probability`` from model output stored as a number, an array or a Spark ML vector."""
    data_type = df.schema[output_col].dataType
    probability = (
        vector_to_array(col(output_col))
        if isinstance(data_type, VectorUDT)
        else col(output_col)
    )
    if isinstance(data_type, (VectorUDT, ArrayType)):
        probability = exit_probability(probability)
    return df.withColumn("probability", probability.cast("double"))


def usable(scores: DataFrame) -> DataFrame:
    """The rows with a label and a probability within [0, 1]."""
    return scores.filter(isnotnull("exit_label") & is_probability("probability"))


def get_invalid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that :func:`usable` filters out, with the rejection ``reason``."""
    # Parquet statistics ignore NaN, so a plain range filter pushed down to the scan would drop those rows.
    reason = (
        when(finite_or_null("probability").isNull(), "non_finite_probability")
        .when(~is_probability("probability"), "probability_out_of_range")
        .when(isnull("exit_label"), "no_label")
    )
    return scores.withColumn("reason", reason).filter("reason IS NOT NULL")


def count_invalid_scores(
    scores: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Count invalid rows per group and rejection reason."""
    return (
        get_invalid_scores(scores)
        .groupBy(*by, "reason")
        .agg(count("*").alias("n_rows"))
    )


def to_label_counts(scored: DataFrame) -> DataFrame:
    """Add a row count ``n`` and a positive count ``pos`` to each row; pre-aggregated input is returned unchanged.

    Every metric calls this first, so rows that are not :func:`usable` fail the query here. Spark would
    otherwise sort NaN above every number and rank it as the highest risk.
    """
    if {"n", "pos"} <= set(scored.columns):
        return scored
    error_expr = "raise_error('metrics need a label and a probability within [0, 1]')"
    count_expr = f"IF(exit_label IS NOT NULL AND probability >= 0 AND probability <= 1, 1L, {error_expr})"
    return scored.selectExpr(
        "*", f"{count_expr} AS n", "CAST(exit_label AS bigint) AS pos"
    )


def label_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum the label counts ``n`` and ``pos``."""
    return [expr("sum(n) AS n"), expr("sum(pos) AS pos")]


def squared_error() -> Column:
    """Return the sum of squared errors between probability and label for one row of label counts."""
    return expr(
        "pos * (1 - probability) * (1 - probability) + (n - pos) * probability * probability"
    )


def check_score_sanity(
    scores: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Check that each group's probabilities are all valid, are not constant, and have a plausible mean."""
    valid_probability = when(is_probability("probability"), col("probability"))
    stats_df = scores.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(isnull("exit_label")).alias("n_unlabelled"),
        count_if(finite_or_null("probability").isNull()).alias("n_non_finite"),
        count_if(~is_probability(finite_or_null("probability"))).alias(
            "n_out_of_range"
        ),
        F.min(valid_probability).alias("min_probability"),
        F.max(valid_probability).alias("max_probability"),
        avg(valid_probability).alias("mean_probability"),
    )
    # Rounding is monotonic, so comparing the min and max is enough to detect two distinct rounded values.
    is_varied = F.round("min_probability", DISTINCT_SCORE_DIGITS) < F.round(
        "max_probability", DISTINCT_SCORE_DIGITS
    )
    has_plausible_mean = col("mean_probability").between(*PLAUSIBLE_MEAN_RANGE)
    return stats_df.withColumn("is_varied", coalesce(is_varied, lit(False))).withColumn(
        "passed",
        expr("n_non_finite = 0 AND n_out_of_range = 0 AND is_varied")
        & has_plausible_mean,
    )


def count_duplicates(df: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Count duplicate rows per group as ``n_copies``, excluding the first occurrence of each ID."""
    id_counts_df = df.groupBy(*by, id_col).count()
    return id_counts_df.groupBy(*by).agg(expr("sum(count - 1) AS n_copies"))


def require_sane_scores(
    scores: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> None:
    """Raise if the input is empty or any group has invalid or constant probabilities."""
    is_invalid = expr(
        "n_non_finite > 0 OR n_out_of_range > 0 OR NOT is_varied AS broken"
    )
    worst_group = (
        check_score_sanity(scores, by)
        .select("*", is_invalid)
        .orderBy(desc("broken"), *by)
        .first()
    )
    if worst_group is None:
        raise QualityGateError("there are no scores")
    if worst_group.broken:
        raise QualityGateError(
            f"probabilities are invalid or constant: {worst_group.asDict()}"
        )
