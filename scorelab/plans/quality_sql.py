"""DuckDB reference queries for the data quality jobs."""

from scorelab.defaults import LABEL_COL
from scorelab.plans.common_sql import union_per_column
from scorelab.sources.catalog import FEATURES

SCHEMA_DRIFT_REPORT = """
    WITH actual AS (
        SELECT DISTINCT dump_id, column_name,
               CASE upper(data_type) WHEN 'INTEGER' THEN 'INT64' WHEN 'FLOAT' THEN 'FLOAT64'
                    WHEN 'BOOLEAN' THEN 'BOOL' ELSE upper(data_type) END AS actual_type
        FROM schema_dumps),
    wanted AS (
        SELECT dump_id, unnest((SELECT list(column_name) FROM feature_catalog)) AS column_name
        FROM (SELECT DISTINCT dump_id FROM schema_dumps)),
    expected AS (
        SELECT dump_id, column_name, data_type AS expected_type
        FROM wanted JOIN feature_catalog USING (column_name))
    SELECT dump_id, column_name,
           CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
                ELSE 'type_mismatch' END AS issue,
           expected_type, actual_type
    FROM actual FULL JOIN expected USING (dump_id, column_name)
    WHERE actual_type IS DISTINCT FROM expected_type"""

SCORE_VALIDATION = """
    SELECT model_name, cohort, split_name, count(*) AS n_rows,
           count(*) - count(DISTINCT score_id) AS n_copies,
           count(*) FILTER (exit_label IS NULL) AS n_unlabelled,
           count(*) FILTER (probability IS NULL OR NOT isfinite(probability)) AS n_non_finite,
           count(*) FILTER (isfinite(probability) AND p IS NULL) AS n_out_of_range,
           min(p) AS min_probability, max(p) AS max_probability, avg(p) AS mean_probability,
           count(DISTINCT round(p, 6)) > 1 AS is_varied,
           n_non_finite + n_out_of_range = 0 AND is_varied AND avg(p) BETWEEN 0.01 AND 0.99 AS passed
    FROM (SELECT *, if(probability BETWEEN 0 AND 1, probability, NULL) AS p FROM model_scores)
    GROUP BY model_name, cohort, split_name"""

HOLDOUT_LEAK_CHECK = """
    WITH s AS (
        SELECT *, (employee_id, snapshot_date) AS unit, split_name = 'val' AS v, split_name = 'test' AS t
        FROM model_scores),
    cells AS (
        SELECT model_name, cohort, count(DISTINCT unit) FILTER (v) AS n_val,
               count(DISTINCT unit) FILTER (t) AS n_test,
               n_val + n_test - count(DISTINCT unit) FILTER (v OR t) AS n_shared_units,
               count(DISTINCT employee_id) FILTER (v) + count(DISTINCT employee_id) FILTER (t)
                   - count(DISTINCT employee_id) FILTER (v OR t) AS n_shared_employees,
               (SELECT count(DISTINCT unit) FROM s) - count(DISTINCT unit) FILTER (v OR t) AS n_lost_units,
               max(snapshot_date) FILTER (v) AS last_val_date,
               min(snapshot_date) FILTER (t) AS first_test_date,
               coalesce(last_val_date > first_test_date, false) AS has_time_leak
        FROM s GROUP BY model_name, cohort)
    SELECT *, NOT has_time_leak AND n_shared_units + n_lost_units = 0 AS passed FROM cells"""

COHORT_ALIGNMENT_CHECK = """
    SELECT model_name, split_name, employee_id, snapshot_date,
           count(DISTINCT score_id) FILTER (cohort = 'hris_only') AS n_hris_only,
           count(DISTINCT score_id) FILTER (cohort = 'hybrid') AS n_hybrid
    FROM model_scores GROUP BY ALL HAVING n_hris_only != n_hybrid"""

_CORRELATION_COLUMNS = list((*FEATURES, LABEL_COL))

RANK_CORRELATIONS = f"""
    WITH coded AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, * REPLACE (
            list_position(['1', '2', '3', '4', '5'], performance_tier) AS performance_tier,
            CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 WHEN 'NB' THEN 2 ELSE -1 END AS gender)
        FROM feature_mart),
    cells AS (
        FROM {union_per_column(_CORRELATION_COLUMNS, "SELECT row_no, '{name}' AS name, ({value})::DOUBLE AS x FROM coded")}
        WHERE x IS NOT NULL),
    ranks AS (
        SELECT a.name AS column_a, b.name AS column_b,
               rank() OVER (pair ORDER BY a.x) + count(*) OVER (pair ORDER BY a.x) AS rank_a,
               rank() OVER (pair ORDER BY b.x) + count(*) OVER (pair ORDER BY b.x) AS rank_b
        FROM cells a JOIN cells b USING (row_no) WINDOW pair AS (PARTITION BY a.name, b.name))
    SELECT column_a, column_b, count(rank_a) AS n_pairs,
           CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b)
                THEN corr(rank_a, rank_b) END AS rho
    FROM (SELECT *, unnest({_CORRELATION_COLUMNS}) AS column_b FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS column_a))
    LEFT JOIN ranks USING (column_a, column_b) GROUP BY ALL"""

LABEL_LEAK_GATE = f"""
    SELECT *, CASE WHEN rho IS NULL THEN 'skipped' WHEN abs(rho) >= 0.7 THEN 'leak' ELSE 'ok' END AS verdict,
           row_number() OVER (ORDER BY abs(rho) DESC NULLS LAST, feature)::INT AS strength_rank
    FROM (SELECT column_a AS feature, n_pairs, if(n_pairs >= 50, rho, NULL) AS rho FROM ({RANK_CORRELATIONS})
          WHERE column_b = '{LABEL_COL}' AND column_a != column_b)"""

LABEL_TIMING_AUDIT = """
    WITH audited AS (
        SELECT snapshot_date,
               CASE WHEN e.employee_id IS NULL THEN 'unknown_employee'
                    WHEN snapshot_date < hire_date THEN 'before_hire'
                    WHEN exit_date <= snapshot_date THEN 'after_exit'
                    WHEN voluntary_exit_label != coalesce(lower(trim(exit_type, ' ')) = 'voluntary'
                         AND exit_date <= snapshot_date + INTERVAL 12 MONTH, false) THEN 'label_mismatch'
                    ELSE 'ok' END AS finding
        FROM feature_mart m LEFT JOIN employees e ON m.employee_id = e.employee_id
        WHERE snapshot_date IS NOT NULL AND voluntary_exit_label IS NOT NULL)
    SELECT snapshot_date, finding, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS row_share
    FROM audited GROUP BY snapshot_date, finding"""
