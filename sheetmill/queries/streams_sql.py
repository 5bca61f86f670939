"""DuckDB SQL equivalents of `sheetmill.queries.streams`, computing the final results in a single batch."""

from sheetmill.queries.register_sql import COMPANIES
from sheetmill.queries.runs_sql import EVENTS_CTE

LANDED_VERSIONS_SQL = """
SELECT url, sha256(body) AS sha256, octet_length(body) AS size_bytes, count(*) AS fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM downloads WHERE http_status = 200 AND body IS NOT NULL GROUP BY url, body
"""

CURRENT_COMPANIES_SQL = f"WITH {COMPANIES} SELECT * FROM companies"

LISTING_ALERTS_SQL = f"""
WITH {COMPANIES}
SELECT bin, list_name, entries.snapshot_date AS first_listed, entry_id, full_name_ru, head_fio
FROM listed_taxpayers AS entries JOIN companies USING (bin)
QUALIFY row_number() OVER (PARTITION BY bin, list_name ORDER BY entries.snapshot_date, entry_id) = 1
"""

CONFIRMED_COUNTS_SQL = f"""
WITH {EVENTS_CTE},
counts AS (SELECT * FROM events WHERE table_name IS NOT NULL AND row_total IS NOT NULL)
SELECT own.log_id, own.run_id, own.table_name, own.row_total AS rows_prepared, later.row_total AS rows_stored,
       CASE WHEN rows_stored = rows_prepared THEN 'success'
            WHEN rows_stored <> rows_prepared THEN 'mismatch' ELSE 'unconfirmed' END AS status
FROM counts AS own LEFT JOIN counts AS later
    ON later.stage = 'verify' AND later.run_id = own.run_id AND later.table_name = own.table_name
    AND later.ts BETWEEN own.ts AND own.ts + INTERVAL 15 MINUTES
WHERE own.stage = 'prepare'
QUALIFY row_number() OVER (PARTITION BY own.log_id ORDER BY later.ts, later.log_id) = 1
"""

HOURLY_ERRORS_SQL = f"""
WITH {EVENTS_CTE}
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start, coalesce(events.stage, '') AS stage,
       count(*) AS event_total, count(*) FILTER (severity = 'ERROR') AS errors,
       count(*) FILTER (severity = 'WARNING') AS warnings,
       count(DISTINCT table_name) FILTER (severity = 'ERROR') AS failing_tables
FROM events GROUP BY ALL
"""
