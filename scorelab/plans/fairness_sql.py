"""DuckDB SQL reference queries for the fairness audit jobs."""

from scorelab.plans.common_sql import (
    SERVING_SCORES,
    RISK_TIER,
    TRAIN_ROWS,
    union_per_column,
    probability_bin,
)
from scorelab.sources.catalog import NUMERIC_FEATURES


def _years_since(date_col: str) -> str:
    return f"floor((strftime(snapshot_date, '%Y%m%d')::INT - strftime({date_col}, '%Y%m%d')::INT) / 10000)"


_PROTECTED_GROUP_SCORES = f"""(
    WITH people AS (
        SELECT s.*, coalesce(gender, 'unknown') AS gender, {_years_since("birth_date")} AS age,
               {_years_since("hire_date")} AS tenure,
               row_number() OVER (ORDER BY probability DESC, score_id DESC)
                   <= ceil(count(*) OVER () * 0.1::DOUBLE) AS is_top
        FROM {SERVING_SCORES} s LEFT JOIN employees USING (employee_id)),
    banded AS (
        SELECT *, CASE WHEN age BETWEEN 22 AND 30 THEN '22-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
                       WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 65 THEN '51-65'
                       ELSE 'unknown' END AS age_band,
               CASE WHEN tenure >= 7 THEN '7+' WHEN tenure >= 3 THEN '3-7' WHEN tenure >= 1 THEN '1-3'
                    WHEN tenure = 0 THEN '0-1' ELSE 'unknown' END AS tenure_band
        FROM people)
    SELECT y, probability, is_top, unnest(['gender', 'age_band', 'tenure_band', 'compound']) AS attribute_name,
           unnest([gender, age_band, tenure_band, concat_ws('|', gender, age_band, tenure_band)]) AS group_name
    FROM banded)"""

COMPOUND_GROUP_SIZES = f"""
    SELECT attribute_name, if(n >= 5, name, '(pooled)') AS group_name, sum(n)::BIGINT AS n_rows,
           CASE WHEN n >= 30 THEN 'ok' WHEN n >= 20 THEN 'insufficient' WHEN n >= 5 THEN 'skipped'
                ELSE 'suppressed' END AS group_status
    FROM (SELECT attribute_name, group_name AS name, count(*) AS n FROM {_PROTECTED_GROUP_SCORES} GROUP BY ALL) GROUP BY ALL"""

FAIRNESS_GROUP_AUDIT = f"""
    WITH decided AS (
        SELECT *, (probability >= 0.18)::INT AS flagged,
               abs(avg(probability - y) OVER (PARTITION BY attribute_name, group_name, {probability_bin("probability")}))
                   AS bin_gap
        FROM {_PROTECTED_GROUP_SCORES})
    SELECT attribute_name, group_name, count(*) AS n_rows, count(*) >= 30 AS is_sufficient,
           if(is_sufficient, avg(flagged), NULL) AS selection_rate,
           if(is_sufficient, avg(flagged) FILTER (y = 1), NULL) AS tpr,
           if(is_sufficient, avg(flagged) FILTER (y = 0), NULL) AS fpr, if(is_sufficient, avg(bin_gap), NULL) AS ece
    FROM decided GROUP BY attribute_name, group_name HAVING count(*) >= 5"""

FAIRNESS_GATE = f"""
    SELECT attribute_name, metric, count(x) AS n_groups, if(n_groups > 1, min(x), NULL) AS min_value,
           if(n_groups > 1, max(x), NULL) AS max_value, max_value - min_value AS difference,
           min_value / nullif(max_value, 0) AS ratio,
           difference <= CASE metric WHEN 'ece' THEN 0.05 WHEN 'selection_rate' THEN 0.1 END AS passed
    FROM (FROM (SELECT unnest(['gender', 'age_band', 'tenure_band', 'compound']) AS attribute_name)
          LEFT JOIN ({FAIRNESS_GROUP_AUDIT}) USING (attribute_name))
    UNPIVOT INCLUDE NULLS (x FOR metric IN (selection_rate, tpr, fpr, ece))
    GROUP BY attribute_name, metric"""

FOUR_FIFTHS_TOP_K = f"""
    SELECT *, selection_rate / nullif(max(selection_rate) OVER (PARTITION BY attribute_name), 0) AS impact_ratio,
           round(impact_ratio, 13) >= 0.8 AS passed
    FROM (SELECT attribute_name, group_name, count(*) AS n_rows, count(*) FILTER (is_top) AS n_selected,
                 avg(is_top::INT) AS selection_rate
          FROM {_PROTECTED_GROUP_SCORES} GROUP BY ALL HAVING count(*) >= 30)"""

INTERVENTION_TIER_AUDIT = f"""
    WITH counts AS (
        SELECT attribute_name, group_name, tier, count(*) AS n_group, count(*) FILTER (tier = {RISK_TIER}) AS n_rows
        FROM (SELECT *, unnest(['immediate', 'quarterly', 'passive', 'none']) AS tier FROM {_PROTECTED_GROUP_SCORES})
        WHERE attribute_name != 'compound' GROUP BY ALL),
    shares AS (
        SELECT *, n_rows / n_group AS tier_rate,
               n_rows / nullif(sum(n_rows) OVER (PARTITION BY attribute_name, tier), 0) AS tier_share
        FROM counts)
    SELECT * EXCLUDE (n_group),
           tier_rate / nullif(max(tier_rate) OVER (PARTITION BY attribute_name, tier), 0) AS impact_ratio,
           round(impact_ratio, 13) >= 0.8 AS passed
    FROM shares WHERE n_group >= 30"""

REWEIGHING_WEIGHTS = f"""
    SELECT *, count(*) OVER (PARTITION BY actual_exit) * count(*) OVER (PARTITION BY group_name)
                  / (count(*) OVER () * count(*) OVER (PARTITION BY actual_exit, group_name)) AS sample_weight
    FROM (SELECT employee_id, snapshot_date, coalesce(gender, 'unknown') AS group_name,
                 voluntary_exit_label AS actual_exit
          FROM {TRAIN_ROWS})"""

_DECILES = union_per_column(
    NUMERIC_FEATURES,
    """SELECT unit, '{name}' AS feature,
              if({value} IS NULL, NULL,
                 10 * (rank() OVER (ORDER BY {value} NULLS LAST) - 1) // count({value}) OVER ())::VARCHAR AS x
       FROM train""",
)
_LEVELS = union_per_column(
    ["performance_tier", "gender", "is_critical_role", "dept_id"],
    "SELECT unit, '{name}' AS feature, {value}::VARCHAR AS x FROM train",
)

PROXY_FEATURE_DETECTION = f"""
    WITH train AS (
        SELECT t.*, dept_id, (employee_id, snapshot_date) AS unit
        FROM {TRAIN_ROWS} t LEFT JOIN employees USING (employee_id)),
    categories AS (FROM {_DECILES} UNION ALL FROM {_LEVELS}),
    joint AS (
        SELECT a.feature AS protected_column, b.feature, a.x AS u, b.x AS v,
               count(*) / (SELECT count(*) FROM train) AS p
        FROM categories a JOIN categories b USING (unit)
        WHERE a.feature IN ('gender', 'age_at_window_close') AND a.feature != b.feature GROUP BY 1, 2, 3, 4),
    terms AS (
        SELECT *, p * ln(p / sum(p) OVER (PARTITION BY protected_column, feature, u)
                           / sum(p) OVER (PARTITION BY protected_column, feature, v)) AS term
        FROM joint)
    SELECT protected_column, feature, sum(term) AS mutual_information,
           row_number() OVER (PARTITION BY protected_column ORDER BY round(sum(term), 12) DESC, feature)::INT
               AS proxy_rank,
           proxy_rank <= 5 AS is_top_five
    FROM terms GROUP BY protected_column, feature"""
