"""Histograms, and Hellinger distances between groups of rows or between consecutive snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    create_map,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
)

from scorelab.defaults import LABEL_COL, SNAPSHOT_COL
from scorelab.functions.numeric import (
    double_array_lit,
    equal_width_bin,
    finite_or_null,
    ratio,
)
from scorelab.operators.margins import copies
from scorelab.operators.profiling import numeric_columns
from scorelab.operators.relational import melt, explode_entries
from scorelab.session import materialize, create_small_df

DISTANCE_BINS = 24

# Two distributions are considered different at or above this Hellinger distance.
DISTANCE_THRESHOLD = 0.10


def unpivot_and_bin(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str], n_bins: int
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with the category in ``bin_no`` or ``level``.

    Numeric values go into equal-width bins between their finite minimum and maximum; other values are used
    directly as ``level``. Both columns are null for a missing value.
    """
    numeric_features = [name for name in features if name in numeric_columns(df)]
    bound_exprs = (
        array(F.min(finite_or_null(name)), F.max(finite_or_null(name))).alias(name)
        for name in numeric_features
    )
    bounds = df.agg(count("*"), *bound_exprs).first()

    def build_entry(name: str) -> list[Column]:
        if name in numeric_features:
            return [
                col(name).cast("double"),
                double_array_lit(bound or 0.0 for bound in bounds[name]),
                expr("string(NULL)"),
            ]
        return [
            expr("double(NULL)"),
            double_array_lit([0.0, 0.0]),
            col(name).cast("string"),
        ]

    entries = explode_entries({name: build_entry(name) for name in features})
    long_df = df.select(*id_cols, entries.alias("feature", "x", "span", "level"))
    bin_no = equal_width_bin(
        finite_or_null("x"), expr("span[0]"), expr("span[1]"), n_bins
    )
    return long_df.select(*id_cols, "feature", bin_no.alias("bin_no"), "level")


def _hellinger(p_col: str, q_col: str) -> Column:
    return expr(f"sqrt(sum(pow(sqrt({p_col}) - sqrt({q_col}), 2)) / 2) AS hellinger")


def group_distance(
    df: DataFrame,
    features: Sequence[str],
    in_group: Column,
    n_bins: int = DISTANCE_BINS,
) -> DataFrame:
    """Compute the Hellinger distance per numeric feature between rows matching ``in_group`` and the rest.

    The distance is null when either side has no values.
    """
    counts = (
        unpivot_and_bin(
            df.withColumns({"inside": in_group, "n": copies(df)}),
            ["inside", "n"],
            features,
            n_bins,
        )
        .filter("bin_no IS NOT NULL")
        .groupBy("feature", "bin_no")
        .agg(
            expr("sum(IF(inside, n, 0)) AS n_inside"),
            expr("sum(IF(NOT inside, n, 0)) AS n_outside"),
        )
    )
    feature_window = Window.partitionBy("feature")
    proportions = counts.withColumns(
        {
            side: ratio(f"n_{side}", F.sum(f"n_{side}").over(feature_window))
            for side in ("inside", "outside")
        }
    )
    distances = proportions.groupBy("feature").agg(
        F.sum("n_inside").alias("n_inside"),
        F.sum("n_outside").alias("n_outside"),
        _hellinger("inside", "outside"),
    )
    features_df = create_small_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(distances, "feature", "left").fillna(
        0, ["n_inside", "n_outside"]
    )


def snapshot_drift(
    df: DataFrame, features: Sequence[str], n_bins: int = DISTANCE_BINS
) -> DataFrame:
    """Compute each feature's Hellinger distance between consecutive snapshots, treating missing as a category."""
    dated_df = df.filter(isnotnull(SNAPSHOT_COL))
    category_cols = ["feature", "bin_no", "level"]
    counts = materialize(
        unpivot_and_bin(dated_df, [SNAPSHOT_COL], features, n_bins)
        .groupBy(SNAPSHOT_COL, *category_cols)
        .count()
    )
    snapshot_stats = (
        counts.groupBy("feature", SNAPSHOT_COL)
        .agg(
            expr("sum(count) AS n_rows"),
            expr(
                "sum(IF(bin_no IS NULL AND level IS NULL, count, 0)) / sum(count) AS missing_share"
            ),
        )
        .withColumns(
            {
                "previous_date": lag(SNAPSHOT_COL).over(
                    Window.partitionBy("feature").orderBy(SNAPSHOT_COL)
                ),
                "next_date": lead(SNAPSHOT_COL).over(
                    Window.partitionBy("feature").orderBy(SNAPSHOT_COL)
                ),
            }
        )
    )
    # Emit each proportion twice: as "now" for its own snapshot and as "before" for the next one.
    proportions = counts.join(snapshot_stats, ["feature", SNAPSHOT_COL]).selectExpr(
        *category_cols,
        f"stack(2, {SNAPSHOT_COL}, count / n_rows, 0D, next_date, 0D, count / n_rows) AS ({SNAPSHOT_COL}, now, before)",
    )
    distances = (
        proportions.groupBy(SNAPSHOT_COL, *category_cols)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("feature", SNAPSHOT_COL)
        .agg(_hellinger("now", "before"))
    )
    return (
        snapshot_stats.filter("previous_date IS NOT NULL")
        .join(distances, ["feature", SNAPSHOT_COL])
        .select(
            "feature",
            SNAPSHOT_COL,
            "previous_date",
            "n_rows",
            "missing_share",
            "hellinger",
        )
        .withColumn("has_drifted", col("hellinger") >= DISTANCE_THRESHOLD)
    )


def histograms_by_class(
    df: DataFrame, bin_counts: Mapping[str, Sequence[int]], label_col: str = LABEL_COL
) -> DataFrame:
    """Compute a density histogram per feature, class and bin count listed in ``bin_counts``.

    Bins span each class's own minimum and maximum, padded by 0.5 on both sides when the two are equal.
    """
    labelled_df = df.filter(isnotnull(label_col))
    id_cols = [col(label_col).alias("actual_exit"), copies(df).alias("n")]
    long_df = melt(
        labelled_df,
        id_cols,
        {name: finite_or_null(name) for name in bin_counts},
        "feature",
    ).filter("value IS NOT NULL")
    bin_count_map = create_map(
        *(lit(item) for name, n in bin_counts.items() for item in (name, list(n)))
    )
    bin_specs = materialize(
        long_df.groupBy("feature", "actual_exit")
        .agg(F.min("value").alias("least"), F.max("value").alias("most"))
        .select(
            "feature",
            "actual_exit",
            explode(bin_count_map[col("feature")]).alias("n_bins"),
            expr("IF(least = most, least - 0.5D, least) AS low"),
            expr("IF(least = most, most + 0.5D, most) AS high"),
        )
    )
    keys = ["feature", "n_bins", "actual_exit"]
    # Safe to broadcast: there are two bin specs per requested histogram, regardless of input size.
    counts = (
        long_df.join(broadcast(bin_specs), ["feature", "actual_exit"])
        .groupBy(
            *keys,
            equal_width_bin("value", "low", "high", col("n_bins")).alias("bin_no"),
        )
        .agg(F.sum("n").alias("n_rows"))
    )
    bins = bin_specs.withColumn(
        "bin_no", expr("explode(sequence(0, n_bins - 1))")
    ).selectExpr(
        *keys,
        "bin_no",
        "low + bin_no * ((high - low) / n_bins) AS lower_edge",
        "IF(bin_no + 1 = n_bins, high, low + (bin_no + 1) * ((high - low) / n_bins)) AS upper_edge",
    )
    area = F.sum("n_rows").over(Window.partitionBy(*keys)) * expr(
        "upper_edge - lower_edge"
    )
    histograms = bins.join(counts, [*keys, "bin_no"], "left").fillna(0, ["n_rows"])
    return histograms.withColumn("density", ratio("n_rows", area))
