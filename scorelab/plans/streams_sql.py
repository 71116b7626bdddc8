"""DuckDB reference queries that compute the expected results of the streaming jobs in batch."""

from scorelab.plans.common_sql import (
    PREDICTIONS,
    VALID_SCORES,
    score_metrics_sql,
    tree_scoring_sql,
)
from scorelab.plans.ingestion_sql import PARSED_LINES
from scorelab.plans.serving_sql import EFFECTIVE_PREDICTIONS

_KEYED_ROWS = "(SELECT DISTINCT * FROM feature_mart WHERE employee_id IS NOT NULL AND snapshot_date IS NOT NULL)"

STREAM_SNAPSHOT_INGEST = f"""
    SELECT export_date, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
           count(DISTINCT employee_id) AS n_employees, count(*) FILTER (voluntary_exit_label) AS n_exits,
           avg(compa_ratio) AS mean_compa_ratio
    FROM {PARSED_LINES} WHERE is_good GROUP BY export_date"""

STREAM_CHAMPION_SCORING = f"""
    SELECT snapshot_date, count(*) AS n_scored, count(*) FILTER (probability >= 0.18) AS n_flagged,
           avg(probability) AS mean_probability, max(probability) AS max_probability
    FROM {tree_scoring_sql(_KEYED_ROWS)} GROUP BY snapshot_date"""

STREAM_LATEST_PREDICTIONS = f"""
    SELECT employee_id, prediction_id, prediction_date, predicted_probability, predicted_tier
    FROM {EFFECTIVE_PREDICTIONS} WHERE feed_mode = 'live'
    QUALIFY prediction_date = max(prediction_date) OVER (PARTITION BY employee_id)"""

STREAM_CALIBRATION_MONITOR = f"""
    SELECT model_name, cohort, snapshot_date, n_rows, base_rate, mean_probability, brier, ece,
           brier <= base_rate * (1 - base_rate) AS passed_gate
    FROM {score_metrics_sql(VALID_SCORES, "model_name, cohort, snapshot_date")}"""

STREAM_PREDICTION_MONITOR = f"""
    SELECT written_day, feed_mode, count(*) AS n_rows, count(*) - count(probability) AS n_invalid,
           count(*) FILTER (written_day > prediction_date) AS n_late, avg(probability) AS mean_probability,
           avg((probability >= 0.18)::INT) AS flagged_share
    FROM (SELECT *, make_timestamp(epoch_us(written_at))::DATE AS written_day FROM {PREDICTIONS}) GROUP BY ALL"""
