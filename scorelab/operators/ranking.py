"""Ranking metrics: precision-recall curve, average precision, ROC AUC and top-k metrics.

The metrics build on :func:`build_score_curve`, which has one row per group and distinct probability.
Tied probabilities therefore share a threshold, and large ties are aggregated map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
)

from scorelab.defaults import MODEL_COHORT_COLS, EMPLOYEE_COL, SNAPSHOT_COL
from scorelab.functions.numeric import double_array_lit, ratio
from scorelab.functions.probability import is_probability
from scorelab.operators.ordering import with_running_totals
from scorelab.operators.relational import (
    materialize_lookup,
    filter_latest_date,
    broadcast_if_small,
    top_n_per_group,
    null_safe_join,
    latest,
)
from scorelab.operators.scores import (
    squared_error,
    to_label_counts,
    label_count_aggregates,
)
from scorelab.session import materialize, materialize_with_count

COMPARISON_METRICS = (
    "auc_pr",
    "auc_roc",
    "prec_at_10",
    "prec_at_20",
    "rec_at_10",
    "brier",
)

# A model is degenerate unless its average precision exceeds this multiple of the base rate.
MIN_SKILL_RATIO = 0.9


def count_by_score(
    scored: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Count rows (``n``) and positives (``pos``) per group and distinct probability."""
    return (
        to_label_counts(scored)
        .groupBy(*by, "probability")
        .agg(*label_count_aggregates())
    )


def build_score_curve(
    scored: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Return score counts with group totals and running ``cum_n`` and ``cum_pos`` by descending probability."""
    return with_running_totals(
        count_by_score(scored, by), by, ["probability"], ["n", "pos"], descending=True
    )


def precision_recall_points(
    scored: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Compute confusion counts, precision and recall using each distinct probability as the threshold."""
    counts_df = count_by_score(scored, by).withColumn("point", lit(1))
    points_df = with_running_totals(
        counts_df, by, ["probability"], ["n", "pos", "point"], descending=True
    )
    return points_df.selectExpr(
        *by,
        "cum_point AS point_no",
        "probability AS threshold",
        "cum_pos AS tp",
        "cum_n - cum_pos AS fp",
        "cum_pos / cum_n AS prec",
        "coalesce(try_divide(cum_pos, total_pos), 0D) AS recall",
    )


def compute_curve_metrics(
    curve_df: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Compute the row count, base rate, ``auc_pr``, ``auc_roc`` and ``brier`` for each group of a score curve.

    ``auc_pr`` is step-wise average precision, or 0 without positives. Spark ML's evaluator interpolates and bins
    instead, which overestimates it. ``auc_roc`` gives ties half credit and is null if only one class is present.
    """
    return curve_df.groupBy(*by).agg(
        expr("sum(n) AS n_rows"),
        expr("sum(pos) AS n_positives"),
        expr("sum(pos) / sum(n) AS base_rate"),
        expr("sum(n * probability) / sum(n) AS mean_probability"),
        expr(
            "coalesce(try_divide(sum(pos * (cum_pos / cum_n)), sum(pos)), 0D) AS auc_pr"
        ),
        expr(
            "try_divide(sum((n - pos) * (cum_pos - pos / 2)), double(sum(pos)) * sum(n - pos)) AS auc_roc"
        ),
        (F.sum(squared_error()) / F.sum("n")).alias("brier"),
    )


def ranking_metrics(
    scored: DataFrame, by: Sequence[str] = MODEL_COHORT_COLS
) -> DataFrame:
    """Build the score curve from scored rows and apply :func:`compute_curve_metrics`."""
    return compute_curve_metrics(build_score_curve(scored, by), by)


def with_skill_ratio(metrics_df: DataFrame) -> DataFrame:
    """Add ``skill_ratio`` (average precision divided by the base rate) and the ``is_degenerate`` flag."""
    skill_ratio = ratio("auc_pr", "base_rate")
    return metrics_df.withColumns(
        {"skill_ratio": skill_ratio, "is_degenerate": skill_ratio <= MIN_SKILL_RATIO}
    )


def find_top_k_cutoffs(curve_df: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return the score curve row at the top-k cutoff for each group and ``top_share``.

    ``n_top`` is k (at least 1), and ``slots`` is the number of top-k rows at the cutoff probability.
    """
    if not all(0.0 < top_share <= 1.0 for top_share in shares):
        raise ValueError(f"top shares must lie within (0, 1], got {list(shares)}")
    return (
        curve_df.withColumn("top_share", explode(double_array_lit(shares)))
        .withColumn("n_top", expr("greatest(1L, ceil(total_n * top_share))"))
        .filter("cum_n - n < n_top AND n_top <= cum_n")
        .withColumn("slots", expr("n_top - (cum_n - n)"))
    )


def break_cutoff_ties(
    scored: DataFrame,
    cutoffs_df: DataFrame,
    by: Sequence[str],
    tie_break: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Break ties at each cutoff probability, giving top-k slots to the rows with the greatest ``tie_break``.

    Rows with equal ``tie_break`` and ``passthrough_cols`` values are aggregated; ``taken`` counts those in the top k.
    Only rows tied at a cutoff are ranked individually.
    """
    key_cols = [*by, "probability"]
    order_cols = [*tie_break, *passthrough_cols]
    tied_df = (
        null_safe_join(scored, cutoffs_df, key_cols, "semi")
        .groupBy(*key_cols, *order_cols)
        .agg(count("*").alias("copies"))
    )
    ranked_df = with_running_totals(
        tied_df, key_cols, order_cols, ["copies"], descending=True
    )
    return null_safe_join(ranked_df, cutoffs_df, key_cols).withColumn(
        "taken", expr("greatest(0L, least(copies, slots - (cum_copies - copies)))")
    )


def compute_top_k_metrics(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    shares: Sequence[float] = (0.1, 0.2),
    tie_break: Sequence[str] = ("score_id",),
    curve_df: DataFrame | None = None,
) -> DataFrame:
    """Compute precision, recall and lift for exactly the ``ceil(n * share)`` highest-risk rows of each group."""
    curve_df = build_score_curve(scored, by) if curve_df is None else curve_df
    cutoffs_df = materialize_lookup(find_top_k_cutoffs(curve_df, shares))
    hits_df = (
        break_cutoff_ties(scored, cutoffs_df, by, tie_break, ["exit_label"])
        .groupBy(*by, "top_share", "n_top", "probability", "total_n", "total_pos")
        .agg(expr("max(cum_pos - pos) + sum(taken * int(exit_label)) AS n_hits"))
    )
    return hits_df.selectExpr(
        *by,
        "top_share",
        "n_top",
        "probability AS cutoff_probability",
        "n_hits",
        "n_hits / n_top AS prec",
        "coalesce(try_divide(n_hits, total_pos), 0D) AS recall",
        "coalesce(try_divide(n_hits / n_top, total_pos / total_n), 0D) AS lift",
    )


def compute_comparison_metrics(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    tie_break: Sequence[str] = ("score_id",),
    curve_df: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's :data:`COMPARISON_METRICS` and its skill ratio against the base rate."""
    curve_df = (
        materialize(build_score_curve(scored, by)) if curve_df is None else curve_df
    )
    top_k_metrics = compute_top_k_metrics(
        scored, by, (0.1, 0.2), tie_break, curve_df
    ).groupBy(*by)
    top_k_metrics = top_k_metrics.agg(
        expr("min_by(prec, top_share) AS prec_at_10"),
        expr("max_by(prec, top_share) AS prec_at_20"),
        expr("min_by(recall, top_share) AS rec_at_10"),
    )
    metrics_df = null_safe_join(compute_curve_metrics(curve_df, by), top_k_metrics, by)
    return with_skill_ratio(
        metrics_df.select(*by, "n_rows", "base_rate", *COMPARISON_METRICS)
    )


def build_top_risk_lists(
    scores: DataFrame, group_col: Column, n: int = 10
) -> DataFrame:
    """Return the ``n`` highest-risk employees in the latest snapshot, per ``group_col`` value and overall (``all``).

    Employees with multiple valid scores are deduplicated to the one with the greatest ``score_id``.
    """
    valid_df = scores.filter(is_probability("probability"))
    latest_df = latest(
        filter_latest_date(valid_df, SNAPSHOT_COL), [EMPLOYEE_COL], ["score_id"]
    )
    exploded_df = latest_df.withColumn(
        "list_name", explode(array(group_col, lit("all")))
    )
    return top_n_per_group(
        exploded_df,
        ["list_name"],
        [desc("probability"), desc("score_id")],
        n,
        "risk_rank",
    )


def estimate_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str] = MODEL_COHORT_COLS,
    top_share: float = 0.1,
    tolerance: float = 0.005,
    n_bins: int = 4096,
) -> DataFrame:
    """Approximate ``auc_pr``, ``auc_roc`` and the top-k cutoff from a single-pass, fixed-width histogram.

    The histogram also bounds the error caused by the unknown row order within each bin. Groups whose bound
    exceeds ``tolerance``, because their scores are concentrated in a few bins, fall back to exact computation.
    """
    estimates_df, n_groups = materialize_with_count(
        _estimate_from_histogram(scored, by, top_share, n_bins)
    )
    output_cols = [
        *by,
        "n_rows",
        "n_positives",
        "auc_pr",
        "auc_roc",
        "cutoff_probability",
    ]
    within_tolerance_df = estimates_df.filter(col("error_bound") <= tolerance).select(
        *output_cols
    )
    over_tolerance_df = estimates_df.filter(col("error_bound") > tolerance)
    if over_tolerance_df.isEmpty():
        return within_tolerance_df
    fallback_scores_df = null_safe_join(
        scored, broadcast_if_small(over_tolerance_df, n_groups), by, "semi"
    )
    curve_df = materialize(build_score_curve(fallback_scores_df, by))
    cutoffs_df = find_top_k_cutoffs(curve_df, [top_share]).selectExpr(
        *by, "probability AS cutoff_probability"
    )
    return within_tolerance_df.unionByName(
        null_safe_join(compute_curve_metrics(curve_df, by), cutoffs_df, by).select(
            *output_cols
        )
    )


def _estimate_from_histogram(
    scored: DataFrame, by: Sequence[str], top_share: float, n_bins: int
) -> DataFrame:
    bins_df = (
        to_label_counts(scored)
        .groupBy(*by, floor(col("probability") * n_bins).alias("bin_no"))
        .agg(
            *label_count_aggregates(),
            F.min("probability").alias("lowest"),
            expr("min(probability) < max(probability) AS is_mixed"),
        )
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("bin_no"))
    bins_df = bins_df.select(
        "*",
        F.sum("n").over(cumulative_window).alias("cum_n"),
        F.sum("pos").over(cumulative_window).alias("cum_pos"),
        ceil(F.sum("n").over(group_window) * top_share).alias("n_top"),
    ).selectExpr(
        "*",
        # Precision at a positive is highest if all negatives in its bin rank below it, lowest if all rank above.
        "cum_pos / IF(is_mixed AND pos > 0, cum_n - (n - pos), cum_n) AS best",
        "IF(is_mixed, (cum_pos - pos + 1) / (cum_n - pos + 1), cum_pos / cum_n) AS worst",
        "cum_n - n < n_top AND n_top <= cum_n AS has_cutoff",
    )
    totals_df = bins_df.groupBy(*by).agg(
        expr("sum(n) AS n_rows"),
        expr("sum(pos) AS n_positives"),
        expr("double(sum(pos)) * sum(n - pos) AS n_pairs"),
        expr("sum(pos * (best + worst) / 2) AS precision_sum"),
        expr("sum(pos * (best - worst) / 2) AS precision_doubt"),
        expr("sum((n - pos) * (cum_pos - pos / 2)) AS ordered_pairs"),
        expr("sum(IF(is_mixed, (n - pos) * (pos / 2), 0)) AS pair_doubt"),
        expr("max(IF(has_cutoff, lowest, NULL)) AS cutoff_probability"),
        expr("max(IF(has_cutoff AND is_mixed, cum_n - 1 - n_top, 0)) AS cutoff_doubt"),
    )
    return totals_df.selectExpr(
        "*",
        "coalesce(try_divide(precision_sum, n_positives), 0D) AS auc_pr",
        "try_divide(ordered_pairs, n_pairs) AS auc_roc",
        """greatest(try_divide(precision_doubt, n_positives), try_divide(pair_doubt, n_pairs),
                    cutoff_doubt / n_rows) AS error_bound""",
    )
