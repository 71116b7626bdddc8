"""DuckDB SQL reference queries for the evaluation jobs."""

from scorelab.plans.common_sql import (
    VALID_SCORES,
    VALIDATION_SCORES,
    score_metrics_sql,
    probability_bin,
)

COMPARISON_TABLE = f"""
    SELECT * EXCLUDE (ece, mean_probability), auc_pr / nullif(base_rate, 0) AS skill_ratio,
           skill_ratio <= 0.9 AS is_degenerate
    FROM {score_metrics_sql(VALIDATION_SCORES, "model_name, cohort")}"""

BEST_CELL_PER_METRIC = f"""
    SELECT metric, model_name, cohort, best_value FROM ({COMPARISON_TABLE})
    UNPIVOT (best_value FOR metric IN (auc_pr, auc_roc, prec_at_10, prec_at_20, rec_at_10, brier))
    QUALIFY row_number() OVER (
        PARTITION BY metric ORDER BY if(metric = 'brier', best_value, -best_value), cohort, model_name DESC) = 1"""

PRECISION_RECALL_CURVE = f"""
    SELECT DISTINCT model_name, cohort, dense_rank() OVER above AS point_no, probability AS threshold,
           (sum(y) OVER above)::BIGINT AS tp, (sum(1 - y) OVER above)::BIGINT AS fp, avg(y) OVER above AS prec,
           sum(y) OVER above / greatest(sum(y) OVER (PARTITION BY model_name, cohort), 1) AS recall
    FROM {VALIDATION_SCORES} WINDOW above AS (PARTITION BY model_name, cohort ORDER BY probability DESC)"""

TOP_K_METRICS = f"""
    WITH placed AS (
        SELECT *, count(*) OVER whole AS n, sum(y) OVER whole AS positives,
               row_number() OVER (whole ORDER BY probability DESC, score_id DESC) AS position
        FROM {VALID_SCORES} WINDOW whole AS (PARTITION BY model_name, cohort, split_name))
    SELECT model_name, cohort, split_name, top_pct, count(*) AS n_top, min(probability) AS cutoff_probability,
           sum(y)::BIGINT AS n_hits, avg(y) AS prec, sum(y) / greatest(positives, 1) AS recall,
           avg(y) * n / greatest(positives, 1) AS lift
    FROM (SELECT *, unnest([10, 20]) AS top_pct FROM placed) WHERE position <= ceil(n * (top_pct / 100))
    GROUP BY model_name, cohort, split_name, top_pct, n, positives"""

TOP_RISK_LIST = """
    WITH newest AS (
        SELECT * FROM model_scores WHERE model_name = 'GBM' AND cohort = 'hybrid' AND probability BETWEEN 0 AND 1
        QUALIFY snapshot_date = max(snapshot_date) OVER ()),
    last_scores AS (
        SELECT * FROM newest QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY score_id DESC) = 1)
    SELECT list_name,
           row_number() OVER (PARTITION BY list_name ORDER BY probability DESC, score_id DESC)::INT AS risk_rank,
           employee_id, snapshot_date, probability, exit_label
    FROM (SELECT *, unnest(['all', coalesce(dept_id::VARCHAR, 'unknown')]) AS list_name FROM last_scores)
    QUALIFY risk_rank <= 10"""

DEPARTMENT_METRICS = f"""
    SELECT model_name, cohort, dept_id, dept_name, n_rows, base_rate, if(n_rows >= 30, auc_pr, NULL) AS auc_pr,
           if(n_rows >= 30, auc_roc, NULL) AS auc_roc, if(n_rows >= 30, brier, NULL) AS brier
    FROM {score_metrics_sql(VALIDATION_SCORES, "model_name, cohort, dept_id")} LEFT JOIN departments USING (dept_id)"""

CALIBRATION_REPORT = f"""
    WITH bins AS (
        SELECT model_name, cohort, {probability_bin("probability")}::INT AS bin_no, count(*) AS n_rows,
               avg(probability) AS mean_probability, avg(y) AS exit_rate
        FROM {VALIDATION_SCORES} GROUP BY ALL)
    SELECT *, if(exit_rate >= mean_probability - 1e-12, 'under', 'over') AS direction,
           sum(n_rows * abs(mean_probability - exit_rate)) OVER cell / sum(n_rows) OVER cell AS ece
    FROM bins WINDOW cell AS (PARTITION BY model_name, cohort)"""
