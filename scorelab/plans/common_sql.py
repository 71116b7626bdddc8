"""Subqueries and expressions shared by the DuckDB reference queries."""

from collections.abc import Iterable

from scorelab.sources.catalog import FEATURES, NUMERIC_FEATURES

VALID_SCORES = """(
    SELECT *, exit_label::INT AS y FROM model_scores
    WHERE exit_label IS NOT NULL AND probability BETWEEN 0 AND 1)"""

VALIDATION_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE split_name = 'val')"

SERVING_SCORES = f"(SELECT * FROM {VALIDATION_SCORES} WHERE model_name = 'GBM' AND cohort = 'hybrid')"

SPLIT_ROWS = """(
    WITH kept AS (
        SELECT * FROM (SELECT DISTINCT * FROM feature_mart)
        WHERE employee_id IS NOT NULL AND snapshot_date IS NOT NULL AND voluntary_exit_label IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY employee_id, snapshot_date) = 1),
    placed AS (
        SELECT *, row_number() OVER (ORDER BY snapshot_date DESC, employee_id DESC) AS from_end,
               round_even(count(*) OVER () * 0.15::DOUBLE, 0) AS held
        FROM kept)
    SELECT * EXCLUDE (from_end, held),
           CASE WHEN from_end <= held THEN 'test' WHEN from_end <= 2 * held THEN 'val' ELSE 'train' END
               AS split_name
    FROM placed)"""

TRAIN_ROWS = f"(SELECT * FROM {SPLIT_ROWS} WHERE split_name = 'train')"

PREDICTIONS = """(
    SELECT DISTINCT *,
           CASE WHEN len(proba) IN (1, 2) AND proba[-1] BETWEEN 0 AND 1 THEN proba[-1] END AS probability
    FROM prediction_feed)"""

RISK_TIER = """CASE WHEN probability >= 0.5 THEN 'immediate' WHEN probability >= 0.3 THEN 'quarterly'
               WHEN probability >= 0.2 THEN 'passive' ELSE 'none' END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, with NaN and infinite values replaced by null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is malformed or not finite."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     THEN {finite_or_null(f"try_cast({expr} AS DOUBLE)")} END"""


def probability_bin(expr: str) -> str:
    """Return SQL for a probability's zero-based index among ten equal-width bins."""
    return f"len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE <= {expr}])"


def union_per_column(columns: Iterable[str], select_template: str) -> str:
    """Return a UNION ALL of one SELECT per column, substituting its ``{name}`` and cleaned ``{value}``."""
    queries = (
        select_template.format(
            name=c, value=finite_or_null(c) if c in NUMERIC_FEATURES else c
        )
        for c in columns
    )
    return f"({' UNION ALL '.join(f'({query})' for query in queries)})"


def score_metrics_sql(relation: str, by: str) -> str:
    """Return SQL that computes ranking metrics, Brier score and calibration error per group from row-level scores."""
    return f"""(
    WITH placed AS (
        SELECT *, count(*) OVER whole AS n,
               row_number() OVER (whole ORDER BY probability DESC, score_id DESC) AS position,
               avg(y) OVER (whole ORDER BY probability DESC) AS precision_here,
               rank() OVER (whole ORDER BY probability)
                   + (count(*) OVER (PARTITION BY {by}, probability) - 1) / 2 AS mean_rank,
               abs(avg(probability - y) OVER (PARTITION BY {by}, {probability_bin("probability")})) AS bin_gap
        FROM {relation} WINDOW whole AS (PARTITION BY {by}))
    SELECT {by}, count(*) AS n_rows, avg(y) AS base_rate,
           coalesce(avg(precision_here) FILTER (y = 1), 0) AS auc_pr,
           (avg(mean_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS auc_roc,
           avg(y) FILTER (position <= ceil(n * 0.1::DOUBLE)) AS prec_at_10,
           avg(y) FILTER (position <= ceil(n * 0.2::DOUBLE)) AS prec_at_20,
           sum(y) FILTER (position <= ceil(n * 0.1::DOUBLE)) / greatest(sum(y), 1) AS rec_at_10,
           avg((probability - y) ** 2) AS brier, avg(bin_gap) AS ece, avg(probability) AS mean_probability
    FROM placed GROUP BY {by})"""


def tree_scoring_sql(relation: str) -> str:
    """Return SQL that adds the serving model's ``probability`` to each row by recursively traversing every tree."""
    numeric_feature_cases = " ".join(
        f"WHEN '{name}' THEN {finite_or_null(f'r.{name}')}"
        for name in (*NUMERIC_FEATURES, "is_critical_role")
    )
    feature_cols = ", ".join(FEATURES)
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY {feature_cols}) AS row_no FROM {relation}),
    walk AS (
        SELECT row_no, unnest((SELECT list(node_id) FROM champion_trees WHERE node_depth = 0)) AS node_id
        FROM inputs
        UNION ALL
        SELECT row_no,
               CASE CASE node_kind
                        WHEN 'less' THEN CASE t.feature {numeric_feature_cases} END < cut_value
                        ELSE if(t.feature = 'gender', r.gender, r.performance_tier) = cut_text END
                   WHEN true THEN yes_id WHEN false THEN no_id ELSE missing_id END
        FROM walk JOIN champion_trees t USING (node_id) JOIN inputs r USING (row_no)
        WHERE node_kind != 'leaf'),
    sums AS (
        SELECT row_no, 1 / (1 + exp(-sum(leaf_value))) AS probability
        FROM walk JOIN champion_trees USING (node_id) WHERE node_kind = 'leaf' GROUP BY row_no)
    SELECT * FROM inputs JOIN sums USING (row_no))"""
