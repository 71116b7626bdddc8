"""DuckDB reference queries for the feature engineering jobs."""

from scorelab.defaults import COHORTS
from scorelab.plans.common_sql import SPLIT_ROWS, TRAIN_ROWS, finite_or_null
from scorelab.sources.catalog import MART, NUMERIC_FEATURES, SURVEY_FEATURES

TEMPORAL_SPLIT = f"SELECT employee_id, snapshot_date, split_name FROM {SPLIT_ROWS}"

SPLIT_BASE_RATES = f"""
    SELECT split_name, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
           avg(voluntary_exit_label::INT) AS exit_rate, count(DISTINCT snapshot_date) AS n_dates,
           min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           count(DISTINCT employee_id) AS n_employees,
           count(DISTINCT employee_id) FILTER (first_split != split_name) AS n_seen_earlier
    FROM (SELECT *, arg_min(split_name, snapshot_date) OVER (PARTITION BY employee_id) AS first_split
          FROM {SPLIT_ROWS})
    GROUP BY split_name"""

COHORT_FEATURE_SETS = f"""
    WITH coded AS (SELECT * EXCLUDE (voluntary_exit_label), voluntary_exit_label::INT AS y FROM feature_mart)
    SELECT 'hybrid' AS cohort, * FROM coded
    UNION ALL BY NAME
    SELECT 'hris_only' AS cohort, * EXCLUDE ({", ".join(SURVEY_FEATURES)}) FROM coded"""


def _train_aggregate(agg_expr: str, table: str) -> str:
    return f"(SELECT {agg_expr} FROM {table} WHERE split_name = 'train')"


def _impute_median(name: str) -> str:
    return f"coalesce({finite_or_null(name)}, {_train_aggregate(f'median({finite_or_null(name)})', 'units')}, 0) AS {name}"


def _standardize(name: str) -> str:
    scale = _train_aggregate(
        f"if(min({name}) = max({name}), 1, stddev_pop({name}))", "filled"
    )
    return f"({name} - {_train_aggregate(f'avg({name})', 'filled')}) / {scale}"


def _design_matrix_sql(cohort: str) -> str:
    return f"""
    SELECT '{cohort}' AS cohort, employee_id, snapshot_date, split_name,
           [{", ".join(map(_standardize, MART.features(cohort, type_family="numeric")))}]
               || [(level = performance_tier)::DOUBLE FOR level IN tiers]
               || [(level = gender)::DOUBLE FOR level IN genders] || [is_critical_role] AS features
    FROM with_levels"""


ADDITIVE_DESIGN_MATRIX = f"""
    WITH units AS {SPLIT_ROWS}
    SELECT employee_id, snapshot_date, split_name, {", ".join(map(_impute_median, NUMERIC_FEATURES))},
           coalesce(performance_tier, '__missing__') AS performance_tier,
           coalesce(gender, '__missing__') AS gender, coalesce(is_critical_role::DOUBLE, 0) AS is_critical_role
    FROM units"""

LINEAR_DESIGN_MATRIX = f"""
    WITH filled AS ({ADDITIVE_DESIGN_MATRIX}),
    with_levels AS (
        SELECT *, {_train_aggregate("list_sort(list(DISTINCT performance_tier))", "filled")} AS tiers,
               {_train_aggregate("list_sort(list(DISTINCT gender))", "filled")} AS genders
        FROM filled)
    {" UNION ALL ".join(map(_design_matrix_sql, COHORTS))}"""

CLASS_WEIGHTS = f"""
    SELECT employee_id, snapshot_date, actual_exit, n / (2 * n_class) AS balanced_weight,
           if(actual_exit, (n - n_class) / n_class, 1) AS pos_weight
    FROM (SELECT *, voluntary_exit_label AS actual_exit, count(*) OVER () AS n,
                 count(*) OVER (PARTITION BY voluntary_exit_label) AS n_class
          FROM {TRAIN_ROWS})"""
