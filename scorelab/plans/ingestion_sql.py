"""DuckDB reference queries for the ingestion jobs."""

from scorelab.plans.common_sql import parse_decimal
from scorelab.sources.catalog import MART

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_LINES = rf"""(
    WITH trimmed AS (
        SELECT *, regexp_replace(if(line_no = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text),
                                 '\r$', '') AS record
        FROM snapshot_lines)
    SELECT *, try_cast(regexp_extract(file_name, '^features_(\d{{4}}-\d\d-\d\d)_\d+\.csv$', 1) AS DATE)
                  AS export_date,
           CASE WHEN regexp_full_match(record || ',', '({_CSV_FIELD_PATTERN},)*')
                THEN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(record || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM trimmed)"""

_FILES = f"""(
    SELECT file_name, export_date, sum(strlen(line_text) + 1)::BIGINT AS n_bytes,
           any_value(fields) FILTER (line_no = 1) AS header,
           CASE WHEN export_date IS NULL THEN 'ignored'
                WHEN list_sort(any_value(fields) FILTER (line_no = 1))
                     = (SELECT list(column_name ORDER BY column_name) FROM feature_catalog) THEN 'accepted'
                ELSE 'refused' END AS file_status
    FROM {_LINES} GROUP BY file_name, export_date)"""

_TYPE_PARSERS = {
    "STRING": "#",
    "DATE": r"CASE WHEN regexp_full_match(#, '\d{4}-\d\d-\d\d') THEN try_cast(# AS DATE) END",
    "INT64": r"CASE WHEN regexp_full_match(#, '[+-]?\d+(\.0)?') THEN try_cast(# AS BIGINT) END",
    "FLOAT64": parse_decimal("#"),
    "BOOL": "CASE lower(#) WHEN 'true' THEN true WHEN 'false' THEN false END",
}
_RAW_FIELDS = {
    name: f"nullif(fields[list_position(header, '{name}')], '')" for name in MART.names
}
_TYPED_FIELDS = {
    name: _TYPE_PARSERS[MART[name].data_type].replace("#", raw_expr)
    for name, raw_expr in _RAW_FIELDS.items()
}

PARSED_LINES = f"""(
    SELECT file_name, line_no, export_date, {", ".join(f"{_TYPED_FIELDS[name]} AS {name}" for name in _TYPED_FIELDS)},
           coalesce(len(fields) = len(header), false)
               AND {" AND ".join(f"({_RAW_FIELDS[name]} IS NULL OR {_TYPED_FIELDS[name]} IS NOT NULL)" for name in _TYPED_FIELDS)}
               AS is_good
    FROM {_LINES} JOIN {_FILES} USING (file_name, export_date)
    WHERE file_status = 'accepted' AND line_no != 1 AND record != '')"""

MART_SNAPSHOT_EXPORT = "SELECT * FROM feature_mart"

SNAPSHOT_REPLAY_LATEST = f"""
    SELECT * EXCLUDE (export_date, is_good) FROM {PARSED_LINES}
    WHERE is_good AND export_date = (SELECT max(export_date) FROM {_FILES})"""

SNAPSHOT_FILE_AUDIT = f"""
    WITH counts AS (
        SELECT file_name, count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good) AS n_bad
        FROM {PARSED_LINES} GROUP BY file_name)
    SELECT file_name, file_status, export_date, n_bytes, coalesce(n_good, 0) AS n_good,
           coalesce(n_bad, 0) AS n_bad,
           if(export_date IS NULL, NULL, sum(n_bytes) OVER (PARTITION BY export_date) > 52428800) AS over_cap
    FROM {_FILES} LEFT JOIN counts USING (file_name)"""
