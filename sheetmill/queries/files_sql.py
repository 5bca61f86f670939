"""DuckDB SQL equivalents of the queries in `sheetmill.queries.files` that do not open files."""

CHANGED_SOURCES_SQL = """
WITH good AS (
    SELECT download_id, body AS good_body,
           body IS DISTINCT FROM lag(body) OVER in_order AS is_change,
           lead(download_id) OVER in_order IS NULL AS is_last
    FROM downloads WHERE http_status = 200 AND body IS NOT NULL
    WINDOW in_order AS (PARTITION BY url ORDER BY fetched_at, download_id)
)
SELECT url, count(*) AS fetches, count(good_body) AS good_fetches, count(DISTINCT good_body) AS versions,
       count(*) FILTER (is_change) AS changes, max(fetched_at) FILTER (is_change) AS last_changed_at,
       count(*) FILTER (is_change AND is_last) > 0 AS needs_reload
FROM downloads LEFT JOIN good USING (download_id) GROUP BY url
"""
