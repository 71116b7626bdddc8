"""Fairness audits of scored rows across individual and intersectional protected groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
)

from scorelab.defaults import MODEL_COHORT_COLS, EMPLOYEE_COL, SNAPSHOT_COL
from scorelab.functions.dates import completed_years
from scorelab.functions.numeric import (
    ColumnOrNumber,
    column,
    round_for_comparison,
    ratio,
)
from scorelab.functions.probability import TIERS, TierThresholds, is_flagged
from scorelab.operators.calibration import bin_totals, calibration_from_bins
from scorelab.operators.ranking import (
    break_cutoff_ties,
    build_score_curve,
    find_top_k_cutoffs,
)
from scorelab.operators.relational import materialize_lookup, null_safe_join, melt
from scorelab.session import materialize, create_small_df

SINGLE_ATTRIBUTES = ("gender", "age_band", "tenure_band")
ATTRIBUTES = (*SINGLE_ATTRIBUTES, "compound")
GROUP = ("attribute_name", "group_name")
FAIRNESS_METRICS = ("selection_rate", "tpr", "fpr", "ece")
UNKNOWN = "unknown"

# Inclusive bounds of each band, in completed years.
AGE_BANDS = {"22-30": (22, 30), "31-40": (31, 40), "41-50": (41, 50), "51-65": (51, 65)}
TENURE_BANDS = {"0-1": (0, 0), "1-3": (1, 2), "3-7": (3, 6), "7+": (7, float("inf"))}

# Minimum row counts for a group to be evaluated, reported, or disclosed by name.
MIN_EVALUATED_GROUP_SIZE = 30
MIN_REPORTED_GROUP_SIZE = 20
MIN_DISCLOSED_GROUP_SIZE = 5

# Maximum allowed difference between any two groups, per metric.
DISPARITY_THRESHOLDS = {"selection_rate": 0.10, "ece": 0.05}


def to_group_name(value: ColumnOrNumber) -> Column:
    """Cast a value to a string group name, mapping null to :data:`UNKNOWN`."""
    return coalesce(column(value).cast("string"), lit(UNKNOWN))


def _assign_band(years: Column, bands: dict[str, tuple[float, float]]) -> Column:
    return to_group_name(
        coalesce(
            *(when(years.between(*bounds), name) for name, bounds in bands.items())
        )
    )


def protected_groups(
    gender: Column, age_years: Column, tenure_years: Column
) -> dict[str, Column]:
    """Return the group name expression for each of :data:`ATTRIBUTES`."""
    group_cols = [
        to_group_name(gender),
        _assign_band(age_years, AGE_BANDS),
        _assign_band(tenure_years, TENURE_BANDS),
    ]
    return dict(
        zip(ATTRIBUTES, [*group_cols, concat_ws("|", *group_cols)], strict=True)
    )


def with_protected_groups(scored_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Add a column per protected attribute from employee records, as of each row's snapshot date."""
    demographics_df = employees_df.select(
        EMPLOYEE_COL, "gender", "birth_date", "hire_date"
    )
    group_cols = protected_groups(
        col("gender"),
        completed_years("birth_date", SNAPSHOT_COL),
        completed_years("hire_date", SNAPSHOT_COL),
    )
    return (
        scored_df.join(demographics_df, EMPLOYEE_COL, "left")
        .withColumns(group_cols)
        .drop("birth_date", "hire_date")
    )


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Unpivot the attribute columns into ``attribute_name`` and ``group_name``, one row per attribute."""
    id_cols = [name for name in df.columns if name not in ATTRIBUTES]
    return melt(df, id_cols, {name: col(name) for name in attributes}, *GROUP)


def group_sizes(df: DataFrame) -> DataFrame:
    """Return the size and status of each group. Groups too small to disclose are pooled per attribute."""
    counts_df = unpivot_attributes(df).groupBy(*GROUP).count()
    size = col("count")
    status = (
        when(size >= MIN_EVALUATED_GROUP_SIZE, "ok")
        .when(size >= MIN_REPORTED_GROUP_SIZE, "insufficient")
        .when(size >= MIN_DISCLOSED_GROUP_SIZE, "skipped")
        .otherwise("suppressed")
    )
    group_name = when(size >= MIN_DISCLOSED_GROUP_SIZE, col("group_name")).otherwise(
        "(pooled)"
    )
    return (
        counts_df.groupBy(
            "attribute_name",
            group_name.alias("group_name"),
            status.alias("group_status"),
        )
        .agg(F.sum(size).alias("n_rows"))
        .select(*GROUP, "n_rows", "group_status")
    )


def decision_bins(
    scored_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Build calibration bins with flagged-row counts, so one aggregation covers all :data:`FAIRNESS_METRICS`."""
    flagged = is_flagged("probability", threshold).cast("int")
    flagged_counts = [
        F.sum(flagged * col(name)).alias(f"flagged_{name}") for name in ("n", "pos")
    ]
    return bin_totals(scored_df, by, more=flagged_counts)


def group_measures(bins_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's size, base rate and :data:`FAIRNESS_METRICS` from :func:`decision_bins` output."""
    rates = [
        expr("sum(flagged_n) / sum(n) AS selection_rate"),
        expr("try_divide(sum(flagged_pos), sum(pos)) AS tpr"),
        expr("try_divide(sum(flagged_n - flagged_pos), sum(n - pos)) AS fpr"),
    ]
    return calibration_from_bins(bins_df, by, more=rates).select(
        *by, "n_rows", "base_rate", *FAIRNESS_METRICS
    )


def suppress_small_groups(metrics_df: DataFrame) -> DataFrame:
    """Drop groups too small to disclose, and null out the metrics of groups too small to evaluate."""
    is_sufficient = col("n_rows") >= MIN_EVALUATED_GROUP_SIZE
    return metrics_df.filter(col("n_rows") >= MIN_DISCLOSED_GROUP_SIZE).select(
        *GROUP,
        "n_rows",
        is_sufficient.alias("is_sufficient"),
        *(when(is_sufficient, col(name)).alias(name) for name in FAIRNESS_METRICS),
    )


def compute_disparities(metrics_df: DataFrame) -> DataFrame:
    """Compute each metric's range over an attribute's evaluated groups and check it against its threshold, if any."""
    values_df = melt(
        metrics_df,
        ["attribute_name"],
        {name: col(name) for name in FAIRNESS_METRICS},
        "metric",
    )
    placeholders = [
        (attribute, metric, None)
        for attribute in ATTRIBUTES
        for metric in FAIRNESS_METRICS
    ]
    placeholders = create_small_df(
        metrics_df.sparkSession,
        placeholders,
        "attribute_name string, metric string, value double",
    )
    ranges_df = (
        values_df.unionByName(placeholders)
        .groupBy("attribute_name", "metric")
        .agg(
            expr("count(value) AS n_groups"),
            expr("IF(count(value) > 1, min(value), NULL) AS min_value"),
            expr("IF(count(value) > 1, max(value), NULL) AS max_value"),
        )
    )
    threshold = coalesce(
        *(
            when(col("metric") == name, gap)
            for name, gap in DISPARITY_THRESHOLDS.items()
        )
    )
    return ranges_df.withColumns(
        {
            "difference": expr("max_value - min_value"),
            "ratio": ratio("min_value", "max_value"),
        }
    ).withColumn("passed", round_for_comparison("difference") <= threshold)


def odds_gaps(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize the disparity between the groups of :func:`group_measures` for each ``by`` key.

    ``<metric>_gap`` is the range over groups, which the smallest groups dominate. ``tpr_spread`` and
    ``fpr_spread`` are standard deviations weighted by each group's positives and negatives, respectively.
    """
    weighted_stddevs = []
    for rate, weight in (
        ("tpr", "n_rows * base_rate"),
        ("fpr", "n_rows * (1 - base_rate)"),
    ):
        mean, mean_square = (
            f"try_divide(sum({weight} * pow({rate}, {n})), sum({weight}))"
            for n in (1, 2)
        )
        weighted_stddevs.append(
            expr(f"sqrt(abs({mean_square} - pow({mean}, 2))) AS {rate}_spread")
        )
    gaps = [
        expr(f"max({name}) - min({name}) AS {name}_gap") for name in FAIRNESS_METRICS
    ]
    return metrics_df.groupBy(*by).agg(
        count("*").alias("n_groups"), *gaps, *weighted_stddevs
    )


def with_impact_ratio(
    groups_df: DataFrame, by: Sequence[str], selected_col: str, size_col: str
) -> DataFrame:
    """Add ``impact_ratio``, each group's selection rate relative to the highest, and ``passed`` (four-fifths rule).

    The rule is evaluated in integer arithmetic, since a ratio of doubles can fall just short of exactly 4/5.
    """
    max_rate_df = groups_df.groupBy(*by).agg(
        expr(
            f"max(struct({selected_col} / {size_col} AS rate, {selected_col} AS chosen, {size_col} AS size)) AS top"
        )
    )
    rule_sql = f"5 * CAST({selected_col} AS decimal(18)) * top.size >= 4 * CAST(top.chosen AS decimal(18)) * {size_col}"
    return groups_df.join(max_rate_df, list(by)).selectExpr(
        *groups_df.columns,
        f"try_divide({selected_col} / {size_col}, top.rate) AS impact_ratio",
        f"IF(top.chosen > 0, {rule_sql}, NULL) AS passed",
    )


def top_share_impact(
    df: DataFrame, top_share: float = 0.1, tie_break_cols: Sequence[str] = ("score_id",)
) -> DataFrame:
    """Compute evaluated groups' selection rates and impact ratios for the riskiest rows per model and cohort."""
    df = materialize(
        df.select(
            *MODEL_COHORT_COLS,
            *tie_break_cols,
            *ATTRIBUTES,
            "exit_label",
            "probability",
        )
    )
    cutoffs_df = materialize_lookup(
        find_top_k_cutoffs(build_score_curve(df), [top_share])
    )
    selection_df = null_safe_join(
        df,
        cutoffs_df.selectExpr(*MODEL_COHORT_COLS, "probability AS cutoff"),
        MODEL_COHORT_COLS,
    )
    selection_df = selection_df.selectExpr(
        *ATTRIBUTES, "1L AS n", "bigint(probability > cutoff) AS taken"
    )
    ties_df = break_cutoff_ties(
        df, cutoffs_df, MODEL_COHORT_COLS, tie_break_cols, ATTRIBUTES
    )
    groups_df = (
        unpivot_attributes(
            selection_df.unionByName(
                ties_df.selectExpr(*ATTRIBUTES, "0L AS n", "taken")
            )
        )
        .groupBy(*GROUP)
        .agg(expr("sum(n) AS n_rows"), expr("sum(taken) AS n_selected"))
        .filter(col("n_rows") >= MIN_EVALUATED_GROUP_SIZE)
        .withColumn("selection_rate", expr("n_selected / n_rows"))
    )
    return with_impact_ratio(
        materialize(groups_df), ["attribute_name"], "n_selected", "n_rows"
    )


def tier_impact(df: DataFrame, cuts: TierThresholds = TierThresholds()) -> DataFrame:
    """Compute each evaluated group's distribution over the intervention tiers, with an impact ratio per tier."""
    unpivoted_df = unpivot_attributes(
        df.withColumn("tier", cuts.tier("probability")), SINGLE_ATTRIBUTES
    )
    tier_counts = [count_if(col("tier") == tier).alias(tier) for tier in TIERS]
    groups_df = unpivoted_df.groupBy(*GROUP).agg(
        count("*").alias("n_group"), *tier_counts
    )
    counts_df = materialize(
        melt(
            groups_df,
            [*GROUP, "n_group"],
            {tier: col(tier) for tier in TIERS},
            "tier",
            "n_rows",
        )
    )
    key_cols = ["attribute_name", "tier"]
    evaluated_df = counts_df.filter(col("n_group") >= MIN_EVALUATED_GROUP_SIZE)
    evaluated_df = evaluated_df.join(
        counts_df.groupBy(*key_cols).agg(F.sum("n_rows").alias("n_tier")), key_cols
    )
    return with_impact_ratio(evaluated_df, key_cols, "n_rows", "n_group").select(
        *GROUP,
        "tier",
        "n_rows",
        expr("n_rows / n_group AS tier_rate"),
        ratio("n_rows", "n_tier").alias("tier_share"),
        "impact_ratio",
        "passed",
    )
