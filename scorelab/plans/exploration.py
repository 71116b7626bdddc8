"""Exploratory data analysis jobs that run on the mart before model training. Rows are not deduplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from scorelab.defaults import COHORTS, EMPLOYEE_COL, LABEL_COL, SNAPSHOT_COL
from scorelab.errors import NoTrainingRowsError
from scorelab.operators.cohorts import select_cohort_features, require_same_rows
from scorelab.operators.correlation import (
    gender_rank,
    label_correlations,
    detect_label_leakage,
    pairwise_spearman,
    encode_for_ranking,
)
from scorelab.operators.distributions import (
    DISTANCE_THRESHOLD,
    group_distance,
    histograms_by_class,
    snapshot_drift,
)
from scorelab.operators.fairness import to_group_name
from scorelab.operators.margins import marginal_counts
from scorelab.operators.profiling import (
    class_balance_by_segment,
    compute_column_coverage,
    compute_exact_profile,
    exit_rates_by_level,
    compute_missing_rates,
    rank_by_missing_rate,
    compute_approx_profile,
)
from scorelab.operators.relational import union_all
from scorelab.operators.splits import describe_splits, split_by_time
from scorelab.operators.survival import kaplan_meier, with_median_months
from scorelab.session import run_concurrently
from scorelab.sources.catalog import FEATURES, MART, NUMERIC_FEATURES, SURVEY_FEATURES
from scorelab.sources.inputs import read_mart
from scorelab.sources.outputs import JobOutput

FEATURE_BINS = 30
SURVEY_BINS = 25
BIN_COUNTS = {
    **dict.fromkeys(NUMERIC_FEATURES, (FEATURE_BINS,)),
    **dict.fromkeys(SURVEY_FEATURES, (FEATURE_BINS, SURVEY_BINS)),
}
CATEGORIES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

_OF_ALL = "max({}) FILTER (WHERE segment = 'all')"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column: counts, mode, moments and quartiles."""
    return compute_exact_profile(read_mart(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile employee IDs and numeric features per snapshot and overall, using sketches in a single pass."""
    mart_df = read_mart(spark, data_dir)
    return compute_approx_profile(
        mart_df,
        [EMPLOYEE_COL, *NUMERIC_FEATURES],
        to_group_name(SNAPSHOT_COL),
        "snapshot_name",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exit and censoring rates overall and for survey responders and non-responders."""
    return _class_balance_by_response(_read_mart_with_response_flag(spark, data_dir))


def kaplan_meier_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over tenure, treating each labelled row as a subject."""
    return _compute_survival_curve(read_mart(spark, data_dir))


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each survey question meets the minimum response rate among retained employees."""
    return compute_column_coverage(read_mart(spark, data_dir), SURVEY_FEATURES)


def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that have missing values by missing rate."""
    return rank_by_missing_rate(compute_missing_rates(read_mart(spark, data_dir)))


def survey_selection_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hellinger distance between survey responders and non-responders for each numeric HR feature."""
    return _measure_selection_bias(_read_mart_with_response_flag(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations across all features and the label, using pairwise-complete rows."""
    return pairwise_spearman(encode_for_ranking(read_mart(spark, data_dir)))


def category_exit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exit rate for each level of the categorical and boolean features."""
    return exit_rates_by_level(read_mart(spark, data_dir), CATEGORIES)


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of each numeric feature for each label class."""
    return histograms_by_class(read_mart(spark, data_dir), BIN_COUNTS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between consecutive snapshots."""
    return snapshot_drift(read_mart(spark, data_dir), FEATURES)


# Maps each data quality check to its source table and the SQL expressions for subject, observed and passed.
GATES = {
    "censoring": (
        "class_balance",
        "'all'",
        _OF_ALL.format("censoring_rate"),
        _OF_ALL.format("censoring_ok"),
    ),
    "median_survival_years": (
        "kaplan_meier_curve",
        "'all'",
        "max(median_months) / 12",
        "max(median_ok)",
    ),
    "survey_coverage": ("survey_coverage", "column_name", "coverage_active", "passed"),
    "selection_bias": (
        "survey_selection_bias",
        "feature",
        "hellinger",
        "NOT is_biased",
    ),
    "label_correlation": (
        "label_leak_gate",
        "feature",
        "abs(rho)",
        "nullif(verdict, 'skipped') = 'ok'",
    ),
    "missing_share": ("missingness", "column_name", "missing_share", "NOT over_limit"),
}


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return the results of the data quality checks derived from them.

    Failed or undefined checks are reported without failing the job. All univariate tables are derived from
    one shared aggregation of value counts by label and survey response.
    """
    mart_df = _read_mart_with_response_flag(spark, data_dir)
    output = JobOutput(spark, output_dir)
    # Null gender has its own rank, so encode it before aggregating to count it as a value.
    counts_df = marginal_counts(
        mart_df.withColumn("gender_rank", gender_rank()), [LABEL_COL, "responded"]
    )
    encoded_df = encode_for_ranking(counts_df, gender=col("gender_rank"))
    table_builders = {
        "spearman_matrix": lambda: pairwise_spearman(encode_for_ranking(mart_df)),
        "split_base_rates": lambda: describe_splits(
            split_by_time(mart_df.drop("responded"))
        ),
        "kaplan_meier_curve": lambda: _compute_survival_curve(counts_df),
        "column_profile": lambda: compute_exact_profile(counts_df, MART.names),
        "label_leak_gate": lambda: detect_label_leakage(label_correlations(encoded_df)),
        "survey_coverage": lambda: compute_column_coverage(counts_df, SURVEY_FEATURES),
        "class_histograms": lambda: histograms_by_class(counts_df, BIN_COUNTS),
        "category_exit_rates": lambda: exit_rates_by_level(counts_df, CATEGORIES),
        "survey_selection_bias": lambda: _measure_selection_bias(counts_df),
        "class_balance": lambda: _class_balance_by_response(counts_df),
        "missingness": lambda: compute_missing_rates(counts_df, MART.names),
    }

    def write_table(name: str) -> None:
        try:
            output.write(name, table_builders[name]())
        except NoTrainingRowsError as error:
            output.report("skipped_tables", table=name, reason=str(error))

    run_concurrently(
        spark,
        *(partial(write_table, name) for name in table_builders),
        lambda: require_same_rows(
            *(select_cohort_features(mart_df, cohort) for cohort in COHORTS)
        ),
    )
    return union_all(
        output.read(table)
        .selectExpr(f"'{name}'", *exprs)
        .toDF("check_name", "subject", "observed", "passed")
        for name, (table, *exprs) in GATES.items()
    )


def _read_mart_with_response_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mart(spark, data_dir).withColumn("responded", isnotnull("enps"))


def _class_balance_by_response(rows: DataFrame) -> DataFrame:
    responded = col("responded")
    return class_balance_by_segment(
        rows, {"all": lit(True), "responder": responded, "non_responder": ~responded}
    )


def _compute_survival_curve(rows: DataFrame) -> DataFrame:
    subjects_df = rows.filter(isnotnull(LABEL_COL) & (col("tenure_months") >= 0))
    return with_median_months(
        kaplan_meier(subjects_df, "tenure_months", LABEL_COL), "tenure_months"
    )


def _measure_selection_bias(rows: DataFrame) -> DataFrame:
    distances_df = group_distance(
        rows, MART.features("hris_only", type_family="numeric"), col("responded")
    )
    renamed_df = distances_df.withColumnsRenamed(
        {"n_inside": "n_responders", "n_outside": "n_non_responders"}
    )
    return renamed_df.withColumn("is_biased", col("hellinger") >= DISTANCE_THRESHOLD)
