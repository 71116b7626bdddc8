"""Feature engineering jobs that build splits, folds, cohorts, design matrices and class weights from the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorelab.defaults import COHORTS, LABEL_COL, SEED, SNAPSHOT_KEY_COLS
from scorelab.models.preparation import TrainingSets, fit_imputer
from scorelab.operators.cohorts import select_cohort_features
from scorelab.operators.relational import melt, union_all
from scorelab.operators.splits import (
    describe_splits,
    require_time_order,
    set_aside_rows,
    split_by_time,
    with_folds,
)
from scorelab.operators.weights import with_class_weights
from scorelab.plans.common import read_split
from scorelab.sources.inputs import read_catalog, read_mart
from scorelab.sources.outputs import JobOutput


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    val_share: float = 0.15,
    test_share: float = 0.15,
) -> DataFrame:
    """Split employee snapshots chronologically into train, val and test, and write the assignments for downstream jobs.

    Exact duplicates are dropped. Rows with a null id, date or label, and conflicting rows for a key, are quarantined.
    """
    mart_df = read_mart(spark, data_dir)
    output = JobOutput(spark, output_dir)
    split = split_by_time(mart_df, val_share, test_share)
    require_time_order(split.rows)
    assignments_df = split.rows.select(*SNAPSHOT_KEY_COLS, "split_name")
    return output.write_all(
        splits=assignments_df, set_aside_rows=set_aside_rows(mart_df, split)
    )["splits"]


def split_base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each temporal split, including the number of employees who also appear in an earlier split."""
    return describe_splits(read_split(spark, data_dir))


def stratified_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the train and validation rows to shuffled folds, stratified by label."""
    split = read_split(spark, data_dir)
    folds_df = with_folds(
        split.part("train", "val"), n_folds, seed, n_rows=split.size("train", "val")
    )
    return folds_df.select(
        *SNAPSHOT_KEY_COLS, "split_name", col(LABEL_COL).alias("actual_exit"), "fold_no"
    )


def cohort_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per cohort with only the features the catalog allows for it, and return their union."""
    catalog = read_catalog(spark, data_dir)
    catalog.check_leakage()
    mart_df = read_mart(spark, data_dir, catalog)
    cohort_dfs = JobOutput(spark, output_dir).write_all(
        **{name: select_cohort_features(mart_df, name, catalog) for name in COHORTS}
    )
    combined_df = union_all(
        df.withColumn("cohort", lit(name)) for name, df in cohort_dfs.items()
    )
    return combined_df.select("cohort", *SNAPSHOT_KEY_COLS, *catalog.features(), "y")


def linear_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, scale and one-hot encode every row for both cohorts, fitting on the train split only.

    Each cohort's fitted preprocessor is saved along with the feature names of its output vector.
    """
    split = read_split(spark, data_dir)
    output = JobOutput(spark, output_dir)
    training_sets = TrainingSets.learn(split.part("train"))
    for cohort in COHORTS:
        (output.location / f"preparation_{cohort}").save_document(
            training_sets.preparation(cohort).to_document()
        )
    vectors = {
        cohort: training_sets.preparation(cohort).linear_vector() for cohort in COHORTS
    }
    encoded_df = melt(
        split.rows, [*SNAPSHOT_KEY_COLS, "split_name"], vectors, "cohort", "features"
    )
    return encoded_df.select("cohort", *SNAPSHOT_KEY_COLS, "split_name", "features")


def additive_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in every row using train split statistics, without scaling or one-hot encoding."""
    split = read_split(spark, data_dir)
    imputer = fit_imputer(split.part("train"))
    (JobOutput(spark, output_dir).location / "preparation").save_document(
        imputer.to_document()
    )
    return split.rows.select(
        *SNAPSHOT_KEY_COLS,
        "split_name",
        *(imputer.filled(f).alias(f) for f in imputer.features),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights for the train rows so that both classes have the same total weight."""
    weighted_df = with_class_weights(read_split(spark, data_dir).part("train"))
    return weighted_df.select(
        *SNAPSHOT_KEY_COLS,
        col(LABEL_COL).alias("actual_exit"),
        "balanced_weight",
        "pos_weight",
    )
