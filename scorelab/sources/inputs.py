"""Schemas and readers for the input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelab.sources.catalog import MART, Catalog

SCHEMAS = {
    "model_scores": """
        score_id bigint, employee_id string, snapshot_date date, dept_id bigint, model_name string,
        cohort string, split_name string, exit_label boolean, probability double, scored_at timestamp""",
    "prediction_feed": """
        prediction_id bigint, employee_id string, prediction_date date, feed_mode string,
        proba array<double>, champion_model string, champion_cohort string, feature_set_version string,
        written_at timestamp""",
    "employees": """
        employee_id string, dept_id bigint, manager_id string, gender string, birth_date date,
        hire_date date, exit_date date, exit_type string, annual_salary decimal(12,2),
        pay_change_dates array<date>""",
    "survival_scores": """
        employee_id string, model_name string, risk_score double, stay_3m double, stay_6m double,
        stay_12m double""",
    "snapshot_lines": "file_name string, line_no bigint, line_text string",
    "schema_dumps": """
        dump_id bigint, mart_name string, dumped_at timestamp, ordinal_position int, column_name string,
        data_type string, is_nullable string""",
    "run_log": """
        entry_id bigint, run_id string, experiment string, run_name string, entry_kind string,
        entry_key string, entry_value string, logged_at timestamp""",
    "registry_requests": """
        request_id bigint, registered_name string, run_id string, target_stage string,
        requested_at timestamp""",
    "departments": "dept_id bigint, dept_name string, division_name string",
    "feature_catalog": """
        column_name string, ordinal_position int, data_type string, column_role string,
        type_family string, source_system string, is_mutable boolean, is_protected boolean,
        cohort string, offset_months int""",
    "action_limits": "column_name string, may_fall boolean, allowed_values array<double>, max_steps int",
    "champion_trees": """
        node_id bigint, tree_no int, node_depth int, node_kind string, feature string, cut_value double,
        cut_text string, yes_id bigint, no_id bigint, missing_id bigint, leaf_value double,
        cover bigint""",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the schema contract from the ``feature_catalog`` table in ``data_dir``."""
    return Catalog.from_frame(read_input(spark, data_dir, "feature_catalog"))


def validate_mart(df: DataFrame, catalog: Catalog = MART) -> DataFrame:
    """Validate the schema of a mart from any source, such as a warehouse table, and return it in catalog order."""
    catalog.check_schema(df.schema)
    return df.select(*catalog.names)


def read_mart(spark: SparkSession, data_dir: str, catalog: Catalog = MART) -> DataFrame:
    """Read the feature mart. The schema is inferred from the files so that schema drift raises rather than reading as null."""
    return validate_mart(
        spark.read.parquet(input_path(data_dir, "feature_mart")), catalog
    )
