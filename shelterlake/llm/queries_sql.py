"""DuckDB reference queries for the results, or result columns, that can be expressed in SQL."""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

EXACT_DUPLICATES = f"""
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), {_LOWER_CASE})) AS text_sha256
    FROM documents)
SELECT doc_id,
    max(doc_id) OVER equal AS keep_id,
    count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    text_sha256
FROM texts
WINDOW equal AS (PARTITION BY text_sha256)
"""

URL_RULE_MATCHES = f"""
WITH rules(host, path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_CASE}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path,
    (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
     WHERE ends_with('.' || urls.host, '.' || r.host) AND starts_with(urls.path, r.path)) AS rule
FROM urls
"""

ARCHIVED_PAGE_RECORDS = """
WITH ranked AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        row_number() OVER equal AS place, first_value(page_id) OVER equal AS original
    FROM pages
    WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST))
SELECT page_id, payload_bytes,
    CASE place WHEN 1 THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN place > 1 THEN original END AS refers_to
FROM ranked
"""
