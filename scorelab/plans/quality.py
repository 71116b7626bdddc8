"""Data quality jobs that validate schemas, scores, holdout sets and labels before downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorelab.defaults import MODEL_COHORT_COLS
from scorelab.errors import QualityGateError, SchemaContractError
from scorelab.operators.correlation import (
    LEAKAGE_CORRELATION_THRESHOLD,
    label_correlations,
    detect_label_leakage,
    encode_for_ranking,
)
from scorelab.operators.quality import (
    summarize_timing_findings,
    check_holdout_overlap,
    find_misaligned_units,
    require_no_failures,
    schema_drift,
    with_label_timing_finding,
)
from scorelab.operators.scores import (
    count_duplicates,
    check_score_sanity,
    get_invalid_scores,
)
from scorelab.session import materialize
from scorelab.sources.inputs import read_catalog, read_input, read_mart
from scorelab.sources.outputs import JobOutput


def schema_drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List the columns in each live schema dump that differ from the schema contract.

    With ``strict``, any drift fails the job after the report has been written.
    """
    drift_df = schema_drift(
        read_input(spark, data_dir, "schema_dumps"), read_catalog(spark, data_dir)
    )
    drift_df = JobOutput(spark, output_dir).write("schema_drift", drift_df)
    if strict:
        require_no_failures(
            drift_df,
            col("column_name"),
            "columns have drifted from the contract",
            SchemaContractError,
        )
    return drift_df


def score_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check per model, cohort and split that probabilities are valid, non-constant and not collapsed to 0 or 1.

    Rows that are invalid for computing metrics are quarantined. Only an empty input fails the job.
    """
    scores_df = read_input(spark, data_dir, "model_scores")
    group_cols = [*MODEL_COHORT_COLS, "split_name"]
    if scores_df.isEmpty():
        raise QualityGateError("there are no scores to validate")
    JobOutput(spark, output_dir).write("unusable_scores", get_invalid_scores(scores_df))
    checks_df = check_score_sanity(scores_df, group_cols)
    return checks_df.join(
        count_duplicates(scores_df, group_cols, "score_id"), group_cols
    ).select(
        *group_cols,
        "n_rows",
        "n_copies",
        *checks_df.drop(*group_cols, "n_rows").columns,
    )


def holdout_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per model and cohort that the validation and test sets are disjoint, complete and in time order."""
    return check_holdout_overlap(read_input(spark, data_dir, "model_scores"))


def cohort_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employee snapshots whose score counts differ between a model's cohorts; a fair comparison requires none."""
    return find_misaligned_units(read_input(spark, data_dir, "model_scores"))


def label_leak_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: float = LEAKAGE_CORRELATION_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Flag features as label leakage when their absolute rank correlation with the label is at least ``limit``.

    With ``strict``, any flagged feature fails the job.
    """
    leakage_df = detect_label_leakage(
        label_correlations(encode_for_ranking(read_mart(spark, data_dir))), limit
    )
    if strict:
        require_no_failures(
            leakage_df.filter("verdict = 'leak'"),
            col("feature"),
            "features leak the label",
        )
    return leakage_df


def label_timing_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart rows that are inconsistent with employee records, and count the findings per snapshot."""
    audited_df = materialize(
        with_label_timing_finding(
            read_mart(spark, data_dir), read_input(spark, data_dir, "employees")
        )
    )
    JobOutput(spark, output_dir).write(
        "contradicted_rows", audited_df.filter("finding != 'ok'")
    )
    return summarize_timing_findings(audited_df)
