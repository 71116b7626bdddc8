"""Data quality checks for schemas, holdout splits and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from scorelab.defaults import (
    MODEL_COHORT_COLS,
    COHORTS,
    EMPLOYEE_COL,
    LABEL_COL,
    SNAPSHOT_COL,
    SNAPSHOT_KEY_COLS,
)
from scorelab.errors import QualityGateError
from scorelab.functions.text import matches_keyword
from scorelab.operators.relational import distinct_by, salted_left_join
from scorelab.sources.catalog import LEGACY_TYPE_NAMES, Catalog

LABEL_WINDOW_MONTHS = 12
MAX_REPORTED_FAILURES = 100


def require_no_failures(
    failures_df: DataFrame,
    name_col: Column,
    message: str,
    error_cls: type[Exception] = QualityGateError,
) -> None:
    """Raise if ``failures_df`` is not empty, listing the distinct values of ``name_col`` in sorted order."""
    failures = (
        failures_df.select(name_col.alias("name"))
        .distinct()
        .orderBy("name")
        .take(MAX_REPORTED_FAILURES + 1)
    )
    if failures:
        suffix = " and more" if len(failures) > MAX_REPORTED_FAILURES else ""
        raise error_cls(
            f"{message}: {[row.name for row in failures[:MAX_REPORTED_FAILURES]]}{suffix}"
        )


def _string_map_literal(mapping: dict[str, str]) -> Column:
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))


def schema_drift(dumps_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the missing, extra and type-mismatched columns of each schema dump, ignoring order and nullability."""
    expected_types = _string_map_literal(
        {spec.column_name: spec.data_type for spec in catalog.columns}
    )
    type_name = upper("data_type")
    columns_df = dumps_df.select(
        "dump_id",
        "column_name",
        expected_types[col("column_name")].alias("expected_type"),
        coalesce(_string_map_literal(LEGACY_TYPE_NAMES)[type_name], type_name).alias(
            "actual_type"
        ),
    )
    mismatched_df = columns_df.filter("NOT expected_type <=> actual_type").distinct()
    # Collect only catalog column names, so the set stays small regardless of the size of the dump.
    present_df = columns_df.groupBy("dump_id").agg(
        expr("collect_set(IF(expected_type IS NULL, NULL, column_name)) AS names")
    )
    missing_df = present_df.select(
        "*", explode(expected_types).alias("column_name", "expected_type")
    )
    missing_df = missing_df.filter("NOT array_contains(names, column_name)").drop(
        "names"
    )
    issue = (
        when(isnull("actual_type"), "missing")
        .when(isnull("expected_type"), "extra")
        .otherwise("type_mismatch")
    )
    return mismatched_df.unionByName(missing_df, allowMissingColumns=True).select(
        "dump_id", "column_name", issue.alias("issue"), "expected_type", "actual_type"
    )


def check_holdout_overlap(scores: DataFrame) -> DataFrame:
    """Check each model-cohort pair for val/test overlap, temporal leakage and missing employee snapshots."""
    n_units = distinct_by(scores.select(*SNAPSHOT_KEY_COLS), SNAPSHOT_KEY_COLS).count()
    units_df = (
        distinct_by(
            scores.select(*MODEL_COHORT_COLS, *SNAPSHOT_KEY_COLS, "split_name"),
            [*MODEL_COHORT_COLS, EMPLOYEE_COL],
        )
        .groupBy(*MODEL_COHORT_COLS, *SNAPSHOT_KEY_COLS)
        .agg(
            expr("bool_or(split_name = 'val') AS in_val"),
            expr("bool_or(split_name = 'test') AS in_test"),
        )
    )
    employee_stats_df = units_df.groupBy(*MODEL_COHORT_COLS, EMPLOYEE_COL).agg(
        expr("count_if(in_val) AS n_val"),
        expr("count_if(in_test) AS n_test"),
        expr("count_if(in_val AND in_test) AS n_shared"),
        expr(f"max(IF(in_val, {SNAPSHOT_COL}, NULL)) AS last_val"),
        expr(f"min(IF(in_test, {SNAPSHOT_COL}, NULL)) AS first_test"),
    )
    overlap_df = employee_stats_df.groupBy(*MODEL_COHORT_COLS).agg(
        expr("sum(n_val) AS n_val"),
        expr("sum(n_test) AS n_test"),
        expr("sum(n_shared) AS n_shared_units"),
        expr("count_if(n_val > 0 AND n_test > 0) AS n_shared_employees"),
        expr(f"{n_units}L - sum(n_val + n_test - n_shared) AS n_lost_units"),
        expr("max(last_val) AS last_val_date"),
        expr("min(first_test) AS first_test_date"),
        expr("coalesce(max(last_val) > min(first_test), false) AS has_time_leak"),
    )
    return overlap_df.withColumn(
        "passed", expr("NOT has_time_leak AND n_shared_units = 0 AND n_lost_units = 0")
    )


def find_misaligned_units(scores: DataFrame) -> DataFrame:
    """Return the employee snapshots whose score count for a model differs between cohorts, ignoring duplicates."""
    key_cols = ["model_name", "split_name", *SNAPSHOT_KEY_COLS]
    deduped_df = distinct_by(
        scores.filter(col("cohort").isin(*COHORTS)).select(
            *key_cols, "cohort", "score_id"
        ),
        key_cols,
    )
    counts_df = deduped_df.groupBy(*key_cols).agg(
        *(count_if(col("cohort") == cohort).alias(f"n_{cohort}") for cohort in COHORTS)
    )
    return counts_df.filter("n_hris_only != n_hybrid")


def with_label_timing_finding(mart_df: DataFrame, employees_df: DataFrame) -> DataFrame:
    """Validate mart rows against employee records and add the first failed check, or ``ok``, as ``finding``.

    Rows without a snapshot date or a label are dropped.
    """
    lookup_df = employees_df.select(
        EMPLOYEE_COL, "hire_date", "exit_date", "exit_type", lit(True).alias("is_known")
    )
    snapshot_date = col(SNAPSHOT_COL)
    exit_date = col("exit_date")
    resigned_in_window = matches_keyword("exit_type", "voluntary") & (
        exit_date <= add_months(snapshot_date, LABEL_WINDOW_MONTHS)
    )
    finding = (
        when(isnull("is_known"), "unknown_employee")
        .when(snapshot_date < col("hire_date"), "before_hire")
        .when(exit_date <= snapshot_date, "after_exit")
        .when(
            col(LABEL_COL) != coalesce(resigned_in_window, lit(False)), "label_mismatch"
        )
        .otherwise("ok")
    )
    labelled_df = mart_df.filter(snapshot_date.isNotNull() & isnotnull(LABEL_COL))
    return salted_left_join(labelled_df, lookup_df, EMPLOYEE_COL).select(
        *mart_df.columns, finding.alias("finding")
    )


def summarize_timing_findings(findings_df: DataFrame) -> DataFrame:
    """Return the row count per snapshot date and finding, and its share of that date's rows."""
    counts_df = findings_df.groupBy(SNAPSHOT_COL, "finding").agg(
        count("*").alias("n_rows")
    )
    return counts_df.withColumn(
        "row_share",
        col("n_rows") / F.sum("n_rows").over(Window.partitionBy(SNAPSHOT_COL)),
    )
