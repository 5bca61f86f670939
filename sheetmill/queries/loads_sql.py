"""DuckDB SQL equivalents of the queries in `sheetmill.queries.loads` that do not open files."""

from sheetmill.queries.sheets_sql import PREPARED_CTES

STORED_COUNTS_SQL = f"""
WITH {PREPARED_CTES}
SELECT table_name, count(row_no) AS rows_stored
FROM verdicts LEFT JOIN prepared USING (table_name) GROUP BY table_name
"""

RESUMED_LOAD_SQL = f"""
WITH {PREPARED_CTES}
SELECT table_name, if(row_number() OVER (ORDER BY table_name) <= count(*) OVER () // 2, 1, 2) AS finished_by,
       count(row_no) AS rows_stored
FROM verdicts LEFT JOIN prepared USING (table_name) WHERE status = 'ok' GROUP BY table_name
"""

REFRESHED_LISTS_SQL = """
SELECT entry_id, nullif(list_name, '') AS list_name, snapshot_date,
       nullif(COLUMNS(* EXCLUDE (entry_id, list_name, snapshot_date)), '')
FROM listed_taxpayers AS entries
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY entries.list_name)
"""
