"""DuckDB reference queries for the experiment tracking jobs."""

from scorelab.operators.ranking import COMPARISON_METRICS
from scorelab.plans.common_sql import parse_decimal

_ENTRIES = f"(SELECT DISTINCT *, {parse_decimal('entry_value')} AS number FROM run_log)"
_METRIC_AGGREGATES = ", ".join(
    f"max(number) FILTER (entry_kind = 'metric' AND entry_key = '{name}') AS {name}"
    for name in COMPARISON_METRICS
)

RUN_LOG_APPEND = f"""
    SELECT run_id, count(entry_value) FILTER (is_legal AND entry_kind = 'param') AS n_params,
           count(number) FILTER (is_legal AND entry_kind = 'metric') AS n_metrics,
           count(*) - n_params - n_metrics AS n_rejected
    FROM (SELECT *, regexp_full_match(entry_key, '[A-Za-z0-9 ._/-]+') AS is_legal FROM {_ENTRIES})
    GROUP BY run_id"""

RUN_LEADERBOARD = f"""
    WITH holding AS (
        FROM {_ENTRIES} QUALIFY row_number() OVER (
            PARTITION BY experiment, run_id, entry_kind, entry_key ORDER BY logged_at DESC, entry_id DESC) = 1),
    runs AS (
        SELECT experiment, run_id,
               max(entry_value) FILTER (entry_kind = 'param' AND entry_key = 'model') AS model_name,
               max(entry_value) FILTER (entry_kind = 'param' AND entry_key = 'cohort') AS cohort, {_METRIC_AGGREGATES}
        FROM holding GROUP BY experiment, run_id)
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY auc_pr DESC NULLS LAST, run_id) AS run_rank
    FROM runs"""

REGISTRY_VERSIONS = """
    WITH staged AS (
        SELECT DISTINCT *,
               CASE lower(trim(coalesce(target_stage, 'production'), ' ')) WHEN 'production' THEN 'Production'
                    WHEN 'staging' THEN 'Staging' WHEN 'archived' THEN 'Archived' END AS stage_name
        FROM registry_requests WHERE run_id IN (SELECT run_id FROM run_log)),
    numbered AS (
        SELECT registered_name,
               row_number() OVER (PARTITION BY registered_name ORDER BY requested_at, request_id) AS model_version,
               request_id, run_id, stage_name
        FROM staged WHERE stage_name IS NOT NULL)
    SELECT *, model_version = max(model_version) OVER (PARTITION BY registered_name, stage_name) AS is_current
    FROM numbered"""
