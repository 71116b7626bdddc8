"""DuckDB SQL reference queries for the exploration jobs."""

from scorelab.plans.common_sql import union_per_column
from scorelab.plans.quality_sql import LABEL_LEAK_GATE, RANK_CORRELATIONS
from scorelab.sources.catalog import FEATURES, MART, NUMERIC_FEATURES, SURVEY_FEATURES

_OTHER_COLUMNS = [name for name in MART.names if name not in NUMERIC_FEATURES]
_OTHER_FEATURES = [name for name in FEATURES if name not in NUMERIC_FEATURES]
_ROW = "SELECT '{name}' AS feature, snapshot_date, voluntary_exit_label AS label, enps IS NOT NULL AS answered"
_NUMBERS = union_per_column(NUMERIC_FEATURES, _ROW + ", {value} AS x FROM feature_mart")
_TEXTS = union_per_column(
    _OTHER_COLUMNS, _ROW + ", {value}::VARCHAR AS x FROM feature_mart"
)

_BINNED = """(
    SELECT *, if(x IS NULL, NULL, len([i FOR i IN range(1, 24) IF lo + i * ((hi - lo) / 24) <= x])) AS bin_no
    FROM (SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
          FROM {numbers} WHERE {rows}))"""
_BINNED_NUMBERS = _BINNED.format(numbers=_NUMBERS, rows="true")
_BINNED_DATED_NUMBERS = _BINNED.format(
    numbers=_NUMBERS, rows="snapshot_date IS NOT NULL"
)

_MISSING_SHARES = union_per_column(
    MART.names,
    """SELECT '{name}' AS column_name, count(*) - count({value}) AS n_missing,
              n_missing / nullif(count(*), 0) AS missing_share FROM feature_mart""",
)

COLUMN_PROFILE = f"""
    WITH tops AS (
        SELECT feature, x AS top_value, count(*) AS top_count FROM {_TEXTS} WHERE x IS NOT NULL
        GROUP BY feature, x QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) = 1)
    SELECT feature AS column_name, count(*) AS n_rows, count(x) AS n_present, count(DISTINCT x) AS n_distinct,
           top_value, top_count
    FROM {_TEXTS} LEFT JOIN tops USING (feature) GROUP BY ALL
    UNION ALL BY NAME
    SELECT feature AS column_name, count(*) AS n_rows, count(x) AS n_present, count(DISTINCT x) AS n_distinct,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM {_NUMBERS} GROUP BY ALL"""

CLASS_BALANCE = f"""
    WITH labels AS (
        SELECT unnest(['all', if(answered, 'responder', 'non_responder')]) AS segment, feature, label
        FROM {_NUMBERS} WHERE feature = 'enps')
    SELECT segment, count(*) FILTER (label) AS n_exits, count(*) FILTER (NOT label) AS n_stayed,
           count(feature) - count(label) AS n_unlabelled, avg(label::INT) AS exit_rate,
           avg(1 - label::INT) AS censoring_rate, censoring_rate BETWEEN 0.55 AND 0.75 AS censoring_ok
    FROM (SELECT unnest(['all', 'responder', 'non_responder']) AS segment) LEFT JOIN labels USING (segment)
    GROUP BY segment"""

KAPLAN_MEIER_CURVE = """
    WITH life AS (
        SELECT tenure_months, (sum(count(*)) OVER (ORDER BY tenure_months DESC))::BIGINT AS n_at_risk,
               count(*) FILTER (voluntary_exit_label) AS n_events, count(*) - n_events AS n_censored
        FROM feature_mart WHERE voluntary_exit_label IS NOT NULL AND tenure_months >= 0 GROUP BY tenure_months),
    curve AS (
        SELECT *, product(1 - n_events / n_at_risk) OVER (ORDER BY tenure_months) AS s,
               sum(n_events / nullif(n_at_risk * (n_at_risk - n_events), 0)) OVER (ORDER BY tenure_months) AS v
        FROM life),
    band AS (
        SELECT *, if(s IN (0, 1), 0, 1.959963985 * sqrt(v) / abs(ln(nullif(s, 0)))) AS w,
               coalesce(min(if(s <= 0.5, tenure_months, NULL)) OVER (), 'inf'::DOUBLE) AS median_months
        FROM curve)
    SELECT tenure_months, n_at_risk, n_events, n_censored, s AS survival, s ** exp(w) AS ci_low,
           s ** exp(-w) AS ci_high, median_months, median_months / 12 BETWEEN 1.8 AND 3.0 AS median_ok
    FROM band"""

SURVEY_COVERAGE = f"""
    SELECT feature AS column_name, count(*) - count(x) AS n_missing, count(x) / count(*) AS coverage_all,
           avg((x IS NOT NULL)::INT) FILTER (NOT label) AS coverage_active, coverage_active >= 0.6 AS passed,
           min(x) AS min_value, max(x) AS max_value, median(x) AS median_value
    FROM {_NUMBERS} WHERE feature IN {SURVEY_FEATURES} GROUP BY feature"""

MISSINGNESS_REPORT = f"""
    SELECT *, missing_share > 0.4 AS over_limit,
           row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank
    FROM {_MISSING_SHARES} WHERE n_missing > 0"""

SURVEY_SELECTION_BIAS = f"""
    WITH bins AS (
        SELECT feature, count(x) FILTER (answered) AS a, count(x) FILTER (NOT answered) AS b
        FROM {_BINNED_NUMBERS} WHERE feature NOT IN {SURVEY_FEATURES} GROUP BY feature, bin_no),
    shares AS (
        SELECT *, a / nullif(sum(a) OVER (PARTITION BY feature), 0) AS p,
               b / nullif(sum(b) OVER (PARTITION BY feature), 0) AS q
        FROM bins)
    SELECT feature, sum(a)::BIGINT AS n_responders, sum(b)::BIGINT AS n_non_responders,
           sqrt(sum((sqrt(p) - sqrt(q)) ** 2) / 2) AS hellinger, hellinger >= 0.1 AS is_biased
    FROM shares GROUP BY feature"""

SPEARMAN_MATRIX = RANK_CORRELATIONS

CATEGORY_EXIT_RATES = f"""
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY exit_rate, level_text) AS rate_rank
    FROM (SELECT feature, x AS level_text, count(*) AS n_rows, count(*) FILTER (label) AS n_exits,
                 n_exits / n_rows AS exit_rate
          FROM {_TEXTS} WHERE feature IN {_OTHER_FEATURES} AND label IS NOT NULL AND x IS NOT NULL
          GROUP BY feature, x)"""

CLASS_HISTOGRAMS = f"""
    WITH numbers AS (SELECT * FROM {_NUMBERS} WHERE label IS NOT NULL AND x IS NOT NULL),
    spans AS (
        SELECT feature, label, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS pad,
               min(x) - pad AS lo, max(x) + pad AS hi
        FROM numbers GROUP BY feature, label),
    sized AS (SELECT *, unnest(if(feature IN {SURVEY_FEATURES}, [30, 25], [30])) AS n_bins FROM spans),
    bins AS (
        SELECT *, lo + bin_no * ((hi - lo) / n_bins) AS lower_edge,
               if(bin_no = n_bins - 1, hi, lo + (bin_no + 1) * ((hi - lo) / n_bins)) AS upper_edge
        FROM (SELECT *, unnest(range(n_bins))::INT AS bin_no FROM sized))
    SELECT b.feature, n_bins, b.label AS actual_exit, bin_no, lower_edge, upper_edge, count(x) AS n_rows,
           count(x) / any_value(total * (upper_edge - lower_edge)) AS density
    FROM bins b LEFT JOIN numbers n ON n.feature = b.feature AND n.label = b.label
         AND x >= lower_edge AND x < if(bin_no = n_bins - 1, 'inf'::DOUBLE, upper_edge)
    GROUP BY ALL"""

FEATURE_DRIFT = f"""
    WITH categories AS (
        SELECT feature, snapshot_date, bin_no::VARCHAR AS x FROM {_BINNED_DATED_NUMBERS}
        UNION ALL
        SELECT feature, snapshot_date, x FROM {_TEXTS}
        WHERE feature IN {_OTHER_FEATURES} AND snapshot_date IS NOT NULL),
    dates AS (
        SELECT feature, snapshot_date, lag(snapshot_date) OVER earlier AS previous_date, count(*) AS n_rows,
               lag(count(*)) OVER earlier AS n_previous, avg((x IS NULL)::INT) AS missing_share
        FROM categories GROUP BY feature, snapshot_date
        WINDOW earlier AS (PARTITION BY feature ORDER BY snapshot_date)),
    shares AS (
        SELECT d.*, x, count(*) FILTER (c.snapshot_date = d.snapshot_date) AS a,
               count(*) FILTER (c.snapshot_date = previous_date) AS b
        FROM dates d JOIN categories c USING (feature) WHERE previous_date IS NOT NULL GROUP BY ALL)
    SELECT feature, snapshot_date, previous_date, n_rows, missing_share,
           sqrt(sum((sqrt(a / n_rows) - sqrt(b / n_previous)) ** 2) / 2) AS hellinger,
           hellinger >= 0.1 AS has_drifted
    FROM shares GROUP BY feature, snapshot_date, previous_date, n_rows, missing_share"""

EXPLORATION_REPORT = f"""
    SELECT 'censoring' AS check_name, segment AS subject, censoring_rate AS observed, censoring_ok AS passed
    FROM ({CLASS_BALANCE}) WHERE segment = 'all'
    UNION ALL SELECT 'median_survival_years', 'all', min(median_months) / 12, min(median_ok)
    FROM ({KAPLAN_MEIER_CURVE})
    UNION ALL SELECT 'survey_coverage', column_name, coverage_active, passed FROM ({SURVEY_COVERAGE})
    UNION ALL SELECT 'selection_bias', feature, hellinger, hellinger < 0.1 FROM ({SURVEY_SELECTION_BIAS})
    UNION ALL SELECT 'label_correlation', feature, abs(rho), abs(rho) < 0.7 FROM ({LABEL_LEAK_GATE})
    UNION ALL SELECT 'missing_share', column_name, missing_share, missing_share <= 0.4 FROM {_MISSING_SHARES}"""
