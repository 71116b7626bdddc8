"""DuckDB reference queries for the survival analysis jobs."""

from scorelab.plans.common_sql import probability_bin

SURVIVAL_RECORDS = """
    SELECT employee_id, (least(exit_date, DATE '2025-12-31') - hire_date)::INT AS duration_days,
           duration_days / 30.4375::DOUBLE AS duration_months,
           coalesce(exit_date <= DATE '2025-12-31' AND lower(trim(exit_type, ' ')) = 'voluntary', false)
               AS event_observed
    FROM employees WHERE hire_date <= least(exit_date, DATE '2025-12-31')"""

_SUBJECTS = (
    f"(SELECT * FROM survival_scores JOIN ({SURVIVAL_RECORDS}) USING (employee_id))"
)

_HORIZONS = f"""(
    SELECT *, unnest([3, 6, 12]) AS horizon_months, unnest([stay_3m, stay_6m, stay_12m]) AS stay
    FROM {_SUBJECTS})"""

SURVIVAL_BRIER = f"""
    WITH subjects AS (
        FROM {_HORIZONS} WHERE stay_3m BETWEEN 0 AND 1 AND stay_6m BETWEEN 0 AND 1 AND stay_12m BETWEEN 0 AND 1),
    life AS (
        SELECT model_name, duration_months AS t, count(*) FILTER (NOT event_observed) AS c,
               sum(count(*)) OVER (PARTITION BY model_name ORDER BY t DESC) - count(*) FILTER (event_observed)
                   AS exposed
        FROM subjects WHERE horizon_months = 3 GROUP BY model_name, t),
    censoring AS (
        SELECT *, product(if(c = 0, 1, 1 - c / exposed)) OVER (PARTITION BY model_name ORDER BY t) AS g FROM life),
    scores AS (
        SELECT s.model_name, horizon_months, count(*) AS n_rows,
               avg(CASE WHEN g = 0 THEN 0 WHEN duration_months > horizon_months THEN (1 - stay) ** 2 / coalesce(g, 1)
                        WHEN event_observed THEN stay ** 2 / g ELSE 0 END) AS brier
        FROM subjects s ASOF LEFT JOIN censoring c
             ON s.model_name = c.model_name AND least(duration_months, horizon_months) >= t
        GROUP BY ALL)
    SELECT *, sum(brier * CASE horizon_months WHEN 3 THEN 1.5 WHEN 6 THEN 4.5 ELSE 3 END)
                  OVER (PARTITION BY model_name) / 9 AS integrated_brier
    FROM scores"""

SURVIVAL_CALIBRATION = f"""
    WITH life AS (
        SELECT model_name, horizon_months, bin_no, count(*) AS n, sum(stay) AS stays,
               count(*) FILTER (event_observed AND duration_months <= horizon_months) AS d,
               sum(count(*)) OVER (PARTITION BY model_name, horizon_months, bin_no ORDER BY duration_months DESC) AS r
        FROM (SELECT *, {probability_bin("stay")}::INT AS bin_no FROM {_HORIZONS} WHERE stay BETWEEN 0 AND 1)
        GROUP BY model_name, horizon_months, bin_no, duration_months),
    bins AS (
        SELECT model_name, horizon_months, bin_no, sum(n)::BIGINT AS n_rows,
               sum(stays) / sum(n) AS predicted_survival, product(1 - d / r) AS observed_survival
        FROM life GROUP BY ALL)
    SELECT *, sum(n_rows * abs(predicted_survival - observed_survival)) OVER horizon / sum(n_rows) OVER horizon
                  AS calibration_error
    FROM bins WINDOW horizon AS (PARTITION BY model_name, horizon_months)"""
