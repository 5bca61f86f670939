"""DuckDB SQL equivalents of the queries in `sheetmill.queries.runs`."""

EVENTS_CTE = "events AS (SELECT DISTINCT * FROM run_log)"

RECONCILED_COUNTS_SQL = """
WITH last_counts AS (
    SELECT * FROM run_log
    WHERE table_name IS NOT NULL AND row_total IS NOT NULL AND stage IN ('prepare', 'verify')
    QUALIFY row_number() OVER (PARTITION BY run_id, table_name, stage ORDER BY ts DESC, log_id DESC) = 1
)
SELECT run_id, table_name, coalesce(max(row_total) FILTER (stage = 'prepare'), 0) AS rows_prepared,
       coalesce(max(row_total) FILTER (stage = 'verify'), 0) AS rows_stored, count(*) = 2 AS both_seen,
       if(rows_prepared = rows_stored, 'success', 'mismatch') AS status
FROM last_counts GROUP BY run_id, table_name
"""

SEVERITY_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT run_id, severity, count(*) AS event_total, count(DISTINCT table_name) AS table_total
FROM events GROUP BY run_id, severity
"""

RUN_SUMMARIES_SQL = f"""
WITH {EVENTS_CTE}
SELECT run_id, min(ts) AS started_at, epoch_us(max(ts)) - epoch_us(min(ts)) AS runtime_us,
       count(*) FILTER (severity = 'ERROR') AS errors, count(*) FILTER (severity = 'WARNING') AS warnings,
       concat_ws(chr(10), 'ERROR: ' || nullif(errors, 0), 'WARNING: ' || nullif(warnings, 0)) AS summary,
       count(*) FILTER (stage = 'finish') > 0 AS finished
FROM events GROUP BY run_id
"""

STAGE_DURATIONS_SQL = f"""
WITH {EVENTS_CTE},
timed AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts, 1, ts) OVER (PARTITION BY run_id ORDER BY ts, log_id)) AS took
    FROM events
),
sums AS (
    SELECT table_name, stage, sum(took)::BIGINT AS spent
    FROM timed WHERE table_name IS NOT NULL AND stage IS NOT NULL GROUP BY run_id, table_name, stage
)
SELECT table_name, stage, count(*) AS runs, sum(spent)::BIGINT AS total_us,
       list(spent ORDER BY spent)[(count(*) + 1) // 2] AS median_us, max(spent) AS max_us
FROM sums GROUP BY table_name, stage
"""

TABLE_FRESHNESS_SQL = f"""
WITH attempts AS (
    SELECT table_name, max(ts) AS ended_at,
           bool_and(coalesce(status = 'success' AND both_seen, false) AND severity NOT IN ('ERROR', 'CRITICAL'))
               AS succeeded,
           row_number() OVER (PARTITION BY table_name ORDER BY max(ts), run_id) AS attempt_no
    FROM run_log LEFT JOIN ({RECONCILED_COUNTS_SQL}) USING (run_id, table_name)
    WHERE table_name IS NOT NULL GROUP BY table_name, run_id
)
SELECT table_name, count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
       max(ended_at) FILTER (succeeded) AS last_success_at,
       count(*) - coalesce(max(attempt_no) FILTER (succeeded), 0) AS failures_since,
       coalesce(last_success_at + INTERVAL 168 HOURS < (SELECT max(ts) FROM run_log), true) AS is_stale
FROM attempts GROUP BY table_name
"""

ROW_COUNT_DROPS_SQL = """
WITH loads AS (
    SELECT * FROM run_log WHERE stage = 'prepare' AND table_name IS NOT NULL AND row_total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, table_name ORDER BY ts DESC, log_id DESC) = 1
),
compared AS (
    SELECT *, list_sort(list(row_total) OVER (
        PARTITION BY table_name ORDER BY ts, log_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS history
    FROM loads
)
SELECT table_name, run_id, ts, row_total, history[(len(history) + 1) // 2] AS baseline
FROM compared WHERE len(history) >= 3 AND 2 * row_total::HUGEINT < baseline
"""
