"""DuckDB reference queries for the decision jobs."""

from scorelab.plans.common_sql import (
    SERVING_SCORES,
    VALID_SCORES,
    VALIDATION_SCORES,
    score_metrics_sql,
)

_SWEEP = f"""(
    WITH counts AS (
        SELECT model_name, cohort, threshold_pct, threshold_pct / 100 AS threshold,
               count(*) FILTER (y = 1 AND probability >= threshold_pct / 100) AS tp,
               count(*) FILTER (y = 0 AND probability >= threshold_pct / 100) AS fp,
               count(*) FILTER (y = 1) - tp AS fn, count(*) FILTER (y = 0) - fp AS tn
        FROM (SELECT *, unnest(range(5, 96))::INT AS threshold_pct FROM {VALIDATION_SCORES})
        GROUP BY model_name, cohort, threshold_pct)
    SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS prec, if(tp = 0, 0, tp / (tp + fn)) AS recall,
           if(tn = 0, 0, tn / (tn + fp)) AS specificity, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
           if(tp = 0, 0, 5 * tp / (5 * tp + fp + 4 * fn)) AS f2, recall + specificity - 1 AS youden_j,
           if(tp = 0, 'inf'::DOUBLE, 2000 * (tp + fp) / (90000 * tp)) AS breakeven
    FROM counts)"""

_OPERATING_POINTS = f"""(
    SELECT * FROM (SELECT *, unnest(['f1', 'f2', 'youden']) AS criterion, unnest([f1, f2, youden_j]) AS score
                   FROM {_SWEEP} WHERE tp + fn > 0)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, cohort, criterion ORDER BY round(score, 13) DESC, threshold) = 1)"""

THRESHOLD_SWEEP = (
    f"SELECT * EXCLUDE (threshold, breakeven) FROM {_SWEEP} WHERE tp + fn > 0"
)

THRESHOLD_REPORT = f"""
    SELECT model_name, cohort, criterion, threshold, tp, fp, fn, tn, prec, recall, f1, f2,
           (tp + fp) / (tp + fp + fn + tn) AS flagged_share, prec * (tp + fp + fn + tn) / (tp + fn) AS lift
    FROM {_OPERATING_POINTS}"""

EXPECTED_VALUE_REPORT = f"""
    SELECT model_name, cohort, criterion, p_eff_pct, threshold, tp, fp,
           900 * p_eff_pct * tp - 2000 * (tp + fp) AS expected_value, expected_value > 0 AS is_profitable,
           breakeven,
           CASE WHEN breakeven < 0.1 THEN 'below' WHEN breakeven > 0.9 THEN 'above' ELSE 'within' END
               AS breakeven_zone
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS p_eff_pct FROM {_OPERATING_POINTS})
    WHERE criterion != 'youden'"""

VALUE_OPTIMAL_THRESHOLD = f"""
    SELECT model_name, cohort, p_eff_pct, threshold, tp, fp,
           900 * p_eff_pct * tp - 2000 * (tp + fp) AS expected_value, 2000 / (900 * p_eff_pct) AS marginal_bar
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS p_eff_pct FROM {_SWEEP})
    QUALIFY row_number() OVER (
        PARTITION BY model_name, cohort, p_eff_pct ORDER BY expected_value DESC, threshold) = 1"""

SALARY_WEIGHTED_VALUE = f"""
    WITH priced AS (
        SELECT s.dept_id, y, probability >= 0.18 AS flagged, coalesce(1.5 * annual_salary, 90000) AS cost
        FROM {SERVING_SCORES} s LEFT JOIN employees USING (employee_id))
    SELECT dept_id, count(*) FILTER (cost < 0) AS n_rejected, count(*) FILTER (cost >= 0 AND flagged) AS n_flagged,
           count(*) FILTER (cost >= 0 AND flagged AND y = 1) AS tp,
           sum(if(cost >= 0 AND flagged, y * cost, 0))::DOUBLE AS cost_at_stake,
           0.3 * cost_at_stake - 2000 * n_flagged AS expected_value,
           if(cost_at_stake = 0, 'inf'::DOUBLE, 2000 * n_flagged / cost_at_stake) AS breakeven
    FROM priced GROUP BY dept_id"""

DECISION_MAP = f"""
    WITH points AS {_OPERATING_POINTS},
    arms AS (
        SELECT model_name, cohort, criterion AS arm, threshold, breakeven AS p_eff_from,
               27000 * tp - 2000 * (tp + fp) AS expected_value
        FROM points WHERE criterion != 'youden'
        UNION SELECT model_name, cohort, 'none', NULL, 0, 0 FROM points)
    SELECT * EXCLUDE (expected_value),
           lead(p_eff_from) OVER (PARTITION BY model_name, cohort ORDER BY p_eff_from, arm) AS p_eff_to,
           expected_value, expected_value > 0 AS clears_bar
    FROM arms"""

CELL_SUMMARY = f"""
    SELECT model_name, cohort, auc_pr, prec_at_10, ece, brier, threshold,
           27000 * tp - 2000 * (tp + fp) AS expected_value, breakeven
    FROM {score_metrics_sql(VALIDATION_SCORES, "model_name, cohort")}
    JOIN {_OPERATING_POINTS} USING (model_name, cohort) WHERE criterion = 'f2'"""

CHAMPION_SELECTION = f"""
    WITH cells AS (SELECT *, (SELECT avg(y) FROM {VALIDATION_SCORES}) AS base_rate FROM ({CELL_SUMMARY})),
    gated AS (SELECT *, base_rate * (1 - base_rate) AS gate_brier, brier <= gate_brier AS passed_gate FROM cells)
    SELECT model_name, cohort, auc_pr, brier, ece, threshold, base_rate, gate_brier,
           count(*) FILTER (passed_gate) OVER () AS n_eligible, passed_gate
    FROM gated ORDER BY passed_gate DESC, auc_pr DESC, cohort, model_name DESC LIMIT 1"""

OPTIMISM_GAP = f"""
    SELECT metric, model_name, cohort, max(x) FILTER (split_name = 'val') AS val_value,
           max(x) FILTER (split_name = 'test') AS test_value, val_value - test_value AS gap
    FROM (FROM {score_metrics_sql(VALID_SCORES, "model_name, cohort, split_name")}
          UNPIVOT (x FOR metric IN (auc_pr, prec_at_10, ece, brier)))
    SEMI JOIN ({CHAMPION_SELECTION}) USING (model_name, cohort) GROUP BY metric, model_name, cohort"""

VALUE_AT_GIVEN_THRESHOLD = f"""
    SELECT model_name, cohort, split_name, p_eff_pct, 0.18::DOUBLE AS threshold,
           count(*) FILTER (y = 1 AND probability >= 0.18) AS tp, count(*) FILTER (y = 0 AND probability >= 0.18) AS fp,
           count(*) FILTER (y = 1) - tp AS fn, count(*) FILTER (y = 0) - fp AS tn,
           900 * p_eff_pct * tp - 2000 * (tp + fp) AS expected_value,
           CASE WHEN tp = 0 THEN 'inf'::DOUBLE ELSE 2000 * (tp + fp) / (90000 * tp) END AS breakeven
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS p_eff_pct FROM {VALID_SCORES})
    GROUP BY model_name, cohort, split_name, p_eff_pct"""
