"""Dependence between columns: Spearman's rank correlation and mutual information."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from scorelab.defaults import LABEL_COL
from scorelab.functions.numeric import (
    round_for_comparison,
    count_edges_below,
    finite_or_null,
)
from scorelab.operators import relational
from scorelab.operators.margins import ROW_COUNT_COL, copies
from scorelab.operators.ordering import with_running_totals
from scorelab.operators.profiling import ValueCounts, get_quantile_values
from scorelab.operators.relational import salted_left_join, melt, global_rank
from scorelab.session import materialize, create_small_df
from scorelab.sources.catalog import FEATURES

# Ordinal encoding order. Unlisted genders rank lowest; unlisted tiers become null.
TIER_ORDER = ["1", "2", "3", "4", "5"]
GENDER_ORDER = ["M", "F", "NB"]

# A correlation with the label this strong suggests leakage. With too few pairs, the check is inconclusive.
LEAKAGE_CORRELATION_THRESHOLD = 0.70
MIN_LEAKAGE_PAIRS = 50


def gender_rank() -> Column:
    """Return the ordinal encoding of ``gender``, with -1 for null or unlisted values."""
    return coalesce(array_position(lit(GENDER_ORDER), col("gender")), lit(0)) - 1


def encode_for_ranking(mart: DataFrame, **overrides: Column) -> DataFrame:
    """Encode the features and label as doubles, with null for unrankable values. Keywords override an encoding."""
    tier = array_position(lit(TIER_ORDER), col("performance_tier"))
    encodings = {
        "performance_tier": when(tier > 0, tier),
        "gender": gender_rank(),
        **overrides,
    }
    numeric_cols = (
        finite_or_null(encodings.get(name, name)).alias(name)
        for name in (*FEATURES, LABEL_COL)
    )
    return mart.select(*numeric_cols, *{ROW_COUNT_COL}.intersection(mart.columns))


def _centred_rank(count: str) -> str:
    """Build SQL for a value's average rank minus the overall mean rank, from the running totals of ``count``."""
    return f"(cum_{count} - ({count} + total_{count}) / 2)"


def label_correlations(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Compute ``n_pairs`` and Spearman's ``rho`` between each feature and a 0/1 label.

    The ranks of a binary column are a linear function of its values, so counts per feature value are enough
    and ranks do not need to be joined back to the rows.
    """
    features = [name for name in df.columns if name not in (label_col, ROW_COUNT_COL)]
    id_cols = [label_col, copies(df).alias("n")]
    counts = (
        melt(
            df.filter(isnotnull(label_col)),
            id_cols,
            {name: col(name) for name in features},
            "feature",
        )
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"), F.sum(col("n") * col(label_col)).alias("pos"))
    )
    ranks = with_running_totals(counts, ["feature"], ["value"], ["n"]).withColumn(
        "r", expr(_centred_rank("n"))
    )
    correlations = ranks.groupBy("feature").agg(
        expr("sum(n) AS n_pairs"),
        expr(
            "try_divide(sum(pos * r), sqrt(sum(n * r * r) * sum(pos) * sum(n - pos) / sum(n))) AS rho"
        ),
    )
    features_df = create_small_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(correlations, "feature", "left").fillna(0, ["n_pairs"])


def detect_label_leakage(
    correlations: DataFrame,
    threshold: float = LEAKAGE_CORRELATION_THRESHOLD,
    min_pairs: int = MIN_LEAKAGE_PAIRS,
) -> DataFrame:
    """Flag likely leakage in :func:`label_correlations` output and rank features by descending absolute ``rho``."""
    abs_rho = F.abs("rho")
    verdict = (
        when(abs_rho.isNull(), "skipped")
        .when(abs_rho >= threshold, "leak")
        .otherwise("ok")
    )
    return correlations.withColumn(
        "rho", when(col("n_pairs") >= min_pairs, col("rho"))
    ).withColumns(
        {
            "verdict": verdict,
            "strength_rank": global_rank(
                round_for_comparison(abs_rho).desc_nulls_last(), "feature"
            ),
        }
    )


def pairwise_spearman(df: DataFrame) -> DataFrame:
    """Compute Spearman's ``rho`` for every ordered column pair, ranking only the rows where both are non-null.

    A single table of value counts gives each column value one rank per paired column. These rank vectors are
    joined back to the rows, and one aggregation sums the rank products for all pairs.
    """
    names = df.columns
    count_cols = [f"n{index}" for index in range(len(names))]
    not_null_flags = [
        isnotnull(name).alias(count_col)
        for name, count_col in zip(names, count_cols, strict=True)
    ]
    counts = (
        melt(df, not_null_flags, {name: col(name) for name in names}, "column_name")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(*(count_if(count_col).alias(count_col) for count_col in count_cols))
    )
    ranks = materialize(
        with_running_totals(counts, ["column_name"], ["value"], count_cols).selectExpr(
            "column_name",
            "value",
            *count_cols,
            f"array({', '.join(map(_centred_rank, count_cols))}) AS ranks",
        )
    )
    column_stats = ranks.groupBy("column_name").agg(
        F.count("*").alias("n_values"),
        array(*map(F.sum, count_cols)).alias("n_pairs"),
        array(
            *(expr(f"sum({n} * pow(ranks[{b}], 2))") for b, n in enumerate(count_cols))
        ).alias("squares"),
    )
    column_stats = {names.index(row.column_name): row for row in column_stats.collect()}

    # High-cardinality columns need a shuffle join, so join them first while the rows are still narrow.
    ranked_df = df
    for a, stats in sorted(column_stats.items(), key=lambda item: -item[1].n_values):
        lookup_df = ranks.filter(col("column_name") == names[a])
        lookup_df = lookup_df.select(
            col("value").alias(names[a]), col("ranks").alias(f"ranks{a}")
        )
        if stats.n_values <= relational.MAX_BROADCAST_ROWS:
            ranked_df = ranked_df.join(broadcast(lookup_df), names[a], "left")
        else:
            ranked_df = salted_left_join(ranked_df, lookup_df, names[a])
    pairs = list(combinations(sorted(column_stats), 2))
    sums_sql = ", ".join(f"sum(ranks{a}[{b}] * ranks{b}[{a}])" for a, b in pairs)
    products = dict(
        zip(pairs, ranked_df.agg(expr(f"array({sums_sql})")).first()[0], strict=True)
    )

    def correlate(a: int, b: int) -> tuple[int, float | None]:
        if a not in column_stats or b not in column_stats:
            return 0, None
        denominator = (column_stats[a].squares[b] * column_stats[b].squares[a]) ** 0.5
        if not denominator:
            return column_stats[a].n_pairs[b], None
        return column_stats[a].n_pairs[b], (
            1.0 if a == b else products[min(a, b), max(a, b)] / denominator
        )

    matrix = [
        (name_a, name_b, *correlate(a, b))
        for a, name_a in enumerate(names)
        for b, name_b in enumerate(names)
    ]
    return create_small_df(
        df.sparkSession,
        matrix,
        "column_a string, column_b string, n_pairs bigint, rho double",
    )


def discretize(
    df: DataFrame, continuous_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Cast all columns to string categories, binning ``continuous_cols`` by exact quantile. Ties share a bin."""
    summaries = ValueCounts.of(df, continuous_cols).number_summary({}, n_bins).collect()
    edges = {
        summary.column_name: get_quantile_values(summary)[:-1] for summary in summaries
    }
    bins = {
        name: count_edges_below(name, edges.get(name, [])) for name in continuous_cols
    }
    return df.select(
        *(bins.get(name, col(name)).cast("string").alias(name) for name in df.columns)
    )


def mutual_information(categorical_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Compute mutual information, in nats, between each ``target`` and every other ``feature``.

    Null is treated as a category. The result is the sum of the marginal entropies minus the joint entropy,
    so it only requires aggregating the joint counts.
    """
    stack_args = [
        f"'{a}', '{b}', `{a}`, `{b}`"
        for a in targets
        for b in categorical_df.columns
        if a != b
    ]
    stacked = categorical_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target, feature, a, b)"
    )
    joint_counts = stacked.groupBy("target", "feature", "a", "b").count()
    keys = ["target", "feature"]
    signed_counts = joint_counts.groupingSets(
        [[*keys, "a", "b"], [*keys, "a"], [*keys, "b"], keys], *keys, "a", "b"
    ).agg(expr("sum(count) AS n"), expr("IF(grouping(a) = grouping(b), 1, -1) AS sign"))
    return signed_counts.groupBy(*keys).agg(
        expr("greatest(0D, sum(sign * n * ln(n)) / max(n)) AS mutual_information")
    )
