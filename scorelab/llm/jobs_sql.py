"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""

URL_VERDICTS_SQL = """
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, site, prefix, is_glob) AS (
    VALUES ('allow', 'org', '/', false), ('block', 'example.org', '/es/', false),
           ('block', 'example.org', '/en/1', false), ('allow', 'com', '/fr/', false), ('block', 'com', '/de/', false)
    UNION ALL
    SELECT 'block', unnest(['*casino*', '*-bets.*', '*-pills.*', 'adult-*', '*porn*', 'xxx']), '', true
    UNION ALL
    SELECT 'block', unnest(['ads.*', 'ads-*', 'spam-*']), '', true
    UNION ALL
    SELECT 'block', '*', unnest(['*/wp-admin/', '*/wp-login.php', '*/cgi-bin/', '*/cart/']), true
)
SELECT page_id, host, path, CASE WHEN NOT is_glob THEN site || prefix END AS rule,
       coalesce(verdict, 'allow') AS verdict, CASE WHEN is_glob THEN site || prefix END AS "glob"
FROM urls LEFT JOIN rules ON ('.' || host) GLOB ('*.' || site) AND path GLOB (prefix || '*')
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY is_glob, length(site || prefix) DESC) = 1
"""
