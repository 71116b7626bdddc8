"""DuckDB reference queries for the serving jobs."""

from scorelab.plans.common_sql import PREDICTIONS, RISK_TIER, tree_scoring_sql

EFFECTIVE_PREDICTIONS = f"""(
    SELECT *, probability AS predicted_probability, {RISK_TIER} AS predicted_tier
    FROM {PREDICTIONS} WHERE probability IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, prediction_date, feed_mode ORDER BY written_at DESC, prediction_id DESC) = 1)"""

CHAMPION_BATCH_SCORING = f"""
    SELECT employee_id, snapshot_date, probability AS exit_probability, probability >= 0.18 AS flagged
    FROM {tree_scoring_sql("feature_mart")}"""

FLAG_DECISIONS = f"""
    SELECT prediction_id, employee_id,
           CASE WHEN probability IS NOT NULL THEN 'ok' WHEN len(proba) IN (1, 2) THEN 'bad_value'
                ELSE 'bad_width' END AS outcome,
           probability, (probability >= 0.18)::INT AS flagged
    FROM {PREDICTIONS}"""

PREDICTIONS_WRITEBACK = f"""
    SELECT employee_id, prediction_date, predicted_probability, predicted_tier,
           champion_model, champion_cohort, feature_set_version
    FROM {EFFECTIVE_PREDICTIONS} WHERE feed_mode = 'live' QUALIFY prediction_date = max(prediction_date) OVER ()"""

PREDICTION_HISTORY_MERGE = f"""
    WITH starts AS (
        SELECT *, [predicted_tier, champion_model, champion_cohort, feature_set_version] AS state
        FROM {EFFECTIVE_PREDICTIONS} WHERE feed_mode = 'live'
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY prediction_date))
    SELECT employee_id, prediction_date AS valid_from,
           lead(prediction_date) OVER (PARTITION BY employee_id ORDER BY prediction_date) AS valid_to,
           valid_to IS NULL AS is_current, predicted_tier, predicted_probability,
           champion_model, champion_cohort, feature_set_version
    FROM starts"""

SHADOW_COMPARISON = f"""
    WITH pairs AS (
        SELECT prediction_date, max(probability) FILTER (feed_mode = 'live') AS a,
               max(probability) FILTER (feed_mode = 'shadow') AS b
        FROM {EFFECTIVE_PREDICTIONS} GROUP BY prediction_date, employee_id)
    SELECT prediction_date, count(a + b) AS n_pairs, count(a) FILTER (b IS NULL) AS n_live_only,
           count(b) FILTER (a IS NULL) AS n_shadow_only, avg(b - a) AS mean_shift, avg(abs(b - a)) AS mean_abs_shift,
           max(abs(b - a)) AS max_abs_shift, count(*) FILTER (a < 0.18 AND b >= 0.18) AS n_newly_flagged,
           count(*) FILTER (a >= 0.18 AND b < 0.18) AS n_unflagged
    FROM pairs GROUP BY prediction_date HAVING count(b) > 0"""

DEPARTMENT_RISK_DASHBOARD = f"""
    WITH placed AS (
        SELECT predicted_probability AS p, predicted_tier AS tier,
               unnest(['department', 'division', 'company']) AS grain,
               unnest([d.dept_id::VARCHAR, division_name, 'all']) AS name
        FROM ({PREDICTIONS_WRITEBACK}) LEFT JOIN employees e USING (employee_id)
        LEFT JOIN departments d ON e.dept_id = d.dept_id)
    SELECT grain, coalesce(name, 'unknown') AS group_name, count(*) AS n_employees, avg(p) AS mean_probability,
           sum(p) AS expected_exits, count(*) FILTER (tier = 'immediate') AS n_immediate,
           count(*) FILTER (tier = 'quarterly') AS n_quarterly, count(*) FILTER (tier = 'passive') AS n_passive,
           count(*) FILTER (tier = 'none') AS n_none
    FROM placed GROUP BY ALL"""

_CURRENT_EMPLOYEES = """(
    SELECT * FROM (
        SELECT DISTINCT * FROM feature_mart
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM feature_mart) AND employee_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY employee_id) = 1)"""

PREDICT_AND_PUBLISH = f"""
    SELECT employee_id, snapshot_date, DATE '2026-01-05' AS prediction_date, probability AS predicted_probability,
           {RISK_TIER} AS predicted_tier, 'GBM' AS champion_model, 'hybrid' AS champion_cohort,
           'fs-8' AS feature_set_version, 1::BIGINT AS model_version
    FROM {tree_scoring_sql(_CURRENT_EMPLOYEES)}"""
