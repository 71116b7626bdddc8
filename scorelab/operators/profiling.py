"""Column profiling: counts, moments, exact and approximate quantiles, coverage and class balance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lead,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from scorelab.defaults import LABEL_COL
from scorelab.functions.numeric import finite_or_null, ratio
from scorelab.operators.margins import copies, marginal_weight, weighted_count_if
from scorelab.operators.ordering import with_row_number, with_running_totals
from scorelab.operators.relational import melt, global_rank, explode_entries, union_all
from scorelab.session import materialize_with_count, create_small_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Thresholds for the data quality checks.
CENSORING_RANGE = (0.55, 0.75)
MIN_SURVEY_COVERAGE = 0.60
MAX_MISSING_SHARE = 0.40

# Sketch sizes for a standard error of 0.8% in distinct counts and at most 0.1% in quantile ranks.
HLL_LOG_BUCKETS = 14
QUANTILE_ACCURACY = 1_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def null_if_non_finite(df: DataFrame, col_name: str) -> Column:
    """Return the column, replacing NaN and infinite values with null if it is numeric."""
    return (
        finite_or_null(col_name) if col_name in numeric_columns(df) else col(col_name)
    )


def aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Column]],
    key_col: str = "column_name",
) -> DataFrame:
    """Run all aggregates in one pass and return one row per key of ``aggregates``, even for empty input."""
    entries = [
        struct(
            lit(key).alias(key_col),
            *(agg_expr.alias(alias) for alias, agg_expr in agg_exprs.items()),
        )
        for key, agg_exprs in aggregates.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


@dataclass(frozen=True)
class ValueCounts:
    """Checkpointed frequency ``n`` of each value in each column, so all exact statistics share one scan.

    Values are stored in ``number`` or ``text``, depending on the column type. Missing values are excluded.
    """

    rows: DataFrame
    n_rows: int
    by: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> ValueCounts:
        numeric_cols = numeric_columns(df)
        null_number = expr("double(NULL)")
        null_text = expr("string(NULL)")
        values = {
            name: (
                (col(name).cast("double"), null_text)
                if name in numeric_cols
                else (null_number, col(name).cast("string"))
            )
            for name in columns
        }
        weighted_values = {
            name: (*value, marginal_weight(df, name)) for name, value in values.items()
        }
        counts_df = (
            df.select(
                *by,
                explode_entries(weighted_values).alias(
                    "column_name", "number", "text", "n"
                ),
            )
            .filter(finite_or_null("number").isNotNull() | isnotnull("text"))
            .groupBy(*by, "column_name", "number", "text")
            .agg(F.sum("n").alias("n"))
        )
        return cls(*materialize_with_count(counts_df), tuple(by))

    def united(self, unions: Sequence[Sequence[int]], union_col: str) -> ValueCounts:
        """Combine counts keyed by one integer group column into counts per union of groups, indexed by ``union_col``.

        Each union is computed incrementally from the previous one, by adding the counts of the groups that
        enter and subtracting those of the groups that leave.
        """
        (group_col,), value_cols = self.by, ["column_name", "number", "text"]
        membership_changes = [
            (group_id, union_id, 1 if group_id in current else -1)
            for union_id, (previous, current) in enumerate(
                pairwise(map(set, [(), *unions, ()]))
            )
            for group_id in previous ^ current
        ]
        signs_df = broadcast(
            create_small_df(
                self.rows.sparkSession,
                membership_changes,
                f"{group_col} int, {union_col} int, sign int",
            )
        )
        deltas_df = (
            self.rows.join(signs_df, group_col)
            .groupBy(*value_cols, union_col)
            .agg(expr("sum(sign * n) AS change"))
        )
        value_window = Window.partitionBy(*value_cols).orderBy(union_col)
        intervals_df = deltas_df.withColumns(
            {
                "n": F.sum("change").over(value_window),
                "until": lead(union_col).over(value_window),
            }
        )
        counts_df = intervals_df.filter("n > 0").selectExpr(
            f"explode(sequence({union_col}, until - 1)) AS {union_col}",
            *value_cols,
            "n",
        )
        return ValueCounts(*materialize_with_count(counts_df), (union_col,))

    def texts(self) -> DataFrame:
        return self.rows.filter("text IS NOT NULL").drop("number")

    def text_summary(self) -> DataFrame:
        """Return the distinct count and mode of each non-numeric column; ties go to the value that sorts first."""
        summary = self.texts().groupBy(*self.by, "column_name")
        summary = summary.agg(
            expr("count(*) AS n_distinct"),
            expr("min(struct(-n AS rarity, text)) AS top"),
        )
        return summary.selectExpr(
            "* EXCEPT (top)", "top.text AS top_value", "-top.rarity AS top_count"
        )

    def number_summary(
        self, quantiles: Mapping[str, float] = QUARTILES, n_steps: int = 1
    ) -> DataFrame:
        """Return the counts, moments, min, max and linearly interpolated ``quantiles`` of each numeric column.

        Uses running totals because Spark's exact ``percentile`` collects all distinct values of a group in one
        task. ``squares`` is the sum of squared deviations, and ``steps`` is read by :func:`get_quantile_values`.
        """
        group_cols = [*self.by, "column_name"]
        numeric_df = self.rows.filter("number IS NOT NULL").selectExpr(
            *group_cols, "number", "n", "n * number AS mass"
        )
        cumulative_df = with_running_totals(
            numeric_df, group_cols, ["number"], ["n", "mass"], n_rows=self.n_rows
        )

        def build_quantile_sql(fraction: float) -> str:
            position = f"{fraction}D * (total_n - 1)"
            lower = f"min(IF(cum_n > floor({position}), number, NULL))"
            upper = f"min(IF(cum_n > ceil({position}), number, NULL))"
            return (
                f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
            )

        step = f"cum_n * {n_steps} DIV total_n"
        previous_step = f"(cum_n - n) * {n_steps} DIV total_n"
        step_entry = f"IF({step} > {previous_step}, struct(number, {step} - {previous_step} AS repeats), NULL)"
        return cumulative_df.groupBy(*group_cols).agg(
            expr("sum(n) AS n_present"),
            expr("count(*) AS n_distinct"),
            expr("sum(mass) / sum(n) AS mean_value"),
            expr(
                "IF(count(*) > 1, sum(n * pow(number - total_mass / total_n, 2)), 0D) AS squares"
            ),
            expr("min(number) AS min_value"),
            *(
                expr(build_quantile_sql(fraction)).alias(name)
                for name, fraction in quantiles.items()
            ),
            expr("max(number) AS max_value"),
            expr(f"sort_array(collect_list({step_entry})) AS steps"),
        )


def get_quantile_values(summary: Row) -> list[float]:
    """Return the values at positions ``ceil(i * m / n_steps)`` of a column's m sorted values, for i in 1..n_steps."""
    return [entry.number for entry in summary.steps for _ in range(entry.repeats)]


def compute_exact_profile(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column with counts, plus the mode (non-numeric) or moments and quartiles (numeric)."""
    columns, n_rows = columns or df.columns, weighted_count_if(
        copies(df, of_whole_rows=True)
    )
    value_counts = ValueCounts.of(df, columns)
    numeric_stats_df = value_counts.number_summary().withColumn(
        "std_value", sqrt(ratio("squares", col("n_present") - 1))
    )
    row_counts_df = aggregate_per_column(
        df, {name: {"n_rows": n_rows} for name in columns}
    )
    present_counts_df = value_counts.rows.groupBy("column_name").agg(
        F.sum("n").alias("n_present")
    )
    stats_df = union_all(
        [value_counts.text_summary(), numeric_stats_df.drop("n_present")]
    ).join(present_counts_df, "column_name")
    return (
        row_counts_df.join(stats_df, "column_name", "left")
        .fillna(0, ["n_present", "n_distinct"])
        .select(
            "column_name",
            "n_rows",
            "n_present",
            "n_distinct",
            "top_value",
            "top_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def compute_approx_profile(
    df: DataFrame, columns: Sequence[str], group_expr: Column, group_col: str
) -> DataFrame:
    """Estimate distinct counts and quartiles per group and overall (``'all'``), in one fixed-memory pass."""
    numeric_cols = numeric_columns(df)

    def build_approx_stats(column: str) -> Column:
        hashed = when(isnotnull(column), xxhash64(column))
        quartiles = percentile_approx(
            column, list(QUARTILES.values()), QUANTILE_ACCURACY
        )
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("n_present"),
            hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LOG_BUCKETS)).alias(
                "n_distinct"
            ),
            (
                quartiles if column in numeric_cols else lit(None).cast("array<double>")
            ).alias("quartiles"),
        )

    rollup_df = (
        df.select(
            group_expr.alias(group_col),
            *(null_if_non_finite(df, column).alias(column) for column in columns),
        )
        .rollup(group_col)
        .agg(array(*map(build_approx_stats, columns)).alias("entries"))
    )
    return rollup_df.select(
        coalesce(group_col, lit("all")).alias(group_col), inline("entries")
    ).selectExpr(
        group_col,
        "column_name",
        "n_present",
        "least(n_distinct, n_present) AS n_distinct",
        *(f"quartiles[{index}] AS {alias}" for index, alias in enumerate(QUARTILES)),
    )


def compute_missing_rates(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count and rate of null, NaN and infinite values in each column."""
    n_rows = weighted_count_if(copies(df, of_whole_rows=True))
    missing_counts = {
        name: n_rows
        - weighted_count_if(
            marginal_weight(df, name), null_if_non_finite(df, name).isNotNull()
        )
        for name in columns or df.columns
    }
    rates_df = aggregate_per_column(
        df,
        {
            name: {"n_missing": n, "missing_share": ratio(n, n_rows)}
            for name, n in missing_counts.items()
        },
    )
    return rates_df.withColumn("over_limit", col("missing_share") > MAX_MISSING_SHARE)


def rank_by_missing_rate(rates_df: DataFrame) -> DataFrame:
    """Rank the columns with missing values in :func:`compute_missing_rates` output, highest rate first."""
    return rates_df.filter("n_missing > 0").withColumn(
        "missing_rank", global_rank(desc("n_missing"), "column_name")
    )


def compute_column_coverage(
    df: DataFrame, columns: Sequence[str], label_col: str = LABEL_COL
) -> DataFrame:
    """Compute each column's coverage over all rows and over employees who stayed, plus its min, max and median."""
    stayed = ~col(label_col)
    value_weight = copies(df)
    row_weight = copies(df, of_whole_rows=True)
    n_rows = weighted_count_if(row_weight)
    n_stayed = weighted_count_if(row_weight, stayed)
    coverage_df = aggregate_per_column(
        df,
        {
            name: {
                "n_missing": n_rows
                - weighted_count_if(value_weight, finite_or_null(name).isNotNull()),
                "coverage_all": ratio(
                    weighted_count_if(value_weight, finite_or_null(name).isNotNull()),
                    n_rows,
                ),
                "coverage_active": ratio(
                    weighted_count_if(
                        value_weight, stayed & finite_or_null(name).isNotNull()
                    ),
                    n_stayed,
                ),
            }
            for name in columns
        },
    )
    stats_df = ValueCounts.of(df, columns).number_summary({"median_value": 0.5})
    return coverage_df.withColumn(
        "passed", col("coverage_active") >= MIN_SURVEY_COVERAGE
    ).join(
        stats_df.select("column_name", "min_value", "max_value", "median_value"),
        "column_name",
        "left",
    )


def class_balance_by_segment(
    df: DataFrame, segments: Mapping[str, Column], label_col: str = LABEL_COL
) -> DataFrame:
    """Count exited, retained and unlabelled rows per segment, and check that the censoring rate is in range."""
    exited = col(label_col)
    weight = copies(df, of_whole_rows=True)
    class_counts = {
        name: {
            "n_exits": weighted_count_if(weight, in_segment & exited),
            "n_stayed": weighted_count_if(weight, in_segment & ~exited),
            "n_unlabelled": weighted_count_if(weight, in_segment & exited.isNull()),
        }
        for name, in_segment in segments.items()
    }
    n_labelled = expr("n_exits + n_stayed")
    return (
        aggregate_per_column(df, class_counts, "segment")
        .withColumns(
            {
                "exit_rate": ratio("n_exits", n_labelled),
                "censoring_rate": ratio("n_stayed", n_labelled),
            }
        )
        .withColumn("censoring_ok", col("censoring_rate").between(*CENSORING_RANGE))
    )


def exit_rates_by_level(
    df: DataFrame, features: Sequence[str], label_col: str = LABEL_COL
) -> DataFrame:
    """Compute the exit rate of each feature level over labelled rows, ranked in ascending order per feature."""
    levels = {name: col(name).cast("string") for name in features}
    rates_df = (
        melt(
            df.filter(isnotnull(label_col)),
            [label_col, copies(df).alias("n")],
            levels,
            "feature",
            "level_text",
        )
        .filter("level_text IS NOT NULL")
        .groupBy("feature", "level_text")
        .agg(
            F.sum("n").alias("n_rows"),
            weighted_count_if(col("n"), col(label_col)).alias("n_exits"),
        )
        .withColumn("exit_rate", expr("n_exits / n_rows"))
    )
    return with_row_number(
        rates_df, ["feature"], ["exit_rate", "level_text"], "rate_rank"
    )
