"""DuckDB SQL equivalents of the queries in `sheetmill.queries.quality`."""

from sheetmill.queries.sheets_sql import BODY_CTES, PREPARED_CTES

_TIME_PATTERN = " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_CELLS_CTE = """cells AS (
    SELECT table_name, unnest(range(len(fields)))::INT AS col_idx, unnest(structure) AS column_name,
           unnest(fields) AS cell
    FROM prepared
)"""


def parse_amount_sql(text_expr: str) -> str:
    """Build a SQL expression that parses text as a decimal amount, or yields NULL if it is invalid."""
    normalized_expr = (
        f"replace(replace(replace({text_expr}, ' ', ''), chr(160), ''), ',', '.')"
    )
    return rf"if(regexp_full_match({normalized_expr}, '-?[0-9]{{1,15}}(\.[0-9]{{1,2}})?'), {normalized_expr}, NULL)::DECIMAL(17, 2)"


def _parse_date_sql(text_expr: str, time_pattern: str) -> str:
    return rf"""CASE
        WHEN regexp_matches({text_expr}, '^0000|\.0000$') THEN NULL
        WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d{time_pattern}') THEN try_strptime({text_expr}[:10], '%Y-%m-%d')
        WHEN regexp_full_match({text_expr}, '\d\d\.\d\d\.\d{{4}}') THEN try_strptime({text_expr}, '%d.%m.%Y') END::DATE"""


DUPLICATE_KEYS_SQL = f"""
WITH {PREPARED_CTES}
SELECT table_name, key_text, count(*) AS copies, count(DISTINCT fields) AS variants,
       count(DISTINCT source_idx) AS sources, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM prepared GROUP BY table_name, key_text HAVING count(*) > 1
"""

KEY_GAPS_SQL = f"""
WITH {PREPARED_CTES},
numbers AS (
    SELECT DISTINCT table_name, try_cast(key_text AS BIGINT) AS n
    FROM prepared WHERE index_col = 'Num' AND regexp_full_match(key_text, '[0-9]{{1,18}}')
)
SELECT table_name, lag(n, 1, 0) OVER (PARTITION BY table_name ORDER BY n) + 1 AS gap_from, n - 1 AS gap_to,
       gap_to - gap_from + 1 AS missing
FROM numbers QUALIFY missing > 0
"""

HEADER_DRIFT_SQL = rf"""
WITH {BODY_CTES},
padded AS (
    SELECT table_name, source_idx, member_idx, sheet_idx,
           [trim(regexp_replace(lower(coalesce(cell, '')), '[ \t\r\n\x{{A0}}]+', ' ', 'g'), ' ')
            FOR cell IN coalesce(cells, [])] AS headings
    FROM sourced WHERE picked AND row_idx = skip_row - 1
),
headers AS (
    SELECT * EXCLUDE (headings),
           headings[:coalesce(list_max([i + 1 FOR i IN range(len(headings)) IF headings[i + 1] <> '']), 0)] AS header
    FROM padded
),
voted AS (SELECT *, count(*) OVER (PARTITION BY table_name, header) AS votes FROM headers),
compared AS (
    SELECT *, first_value(header)
              OVER (PARTITION BY table_name ORDER BY votes DESC, source_idx, member_idx, sheet_idx) AS usual
    FROM voted
)
SELECT table_name, source_idx, member_idx, sheet_idx, header,
       CASE WHEN header = usual THEN 'none'
            WHEN len(header) <> len(usual) THEN if(len(header) > len(usual), 'wider', 'narrower')
            WHEN list_sort(header) = list_sort(usual) THEN 'reordered' ELSE 'renamed' END AS drift
FROM compared
"""

COLUMN_PROFILES_SQL = f"""
WITH {PREPARED_CTES}, {_CELLS_CTE},
counted AS (
    SELECT *, nullif(cell, '') AS filled, count(nullif(cell, '')) OVER (PARTITION BY table_name, col_idx, cell) AS uses
    FROM cells
)
SELECT table_name, col_idx, column_name, count(*) AS row_total, count(*) - count(filled) AS blanks,
       count(DISTINCT filled) AS distinct_values, max(length(cell))::INT AS max_chars,
       max(strlen(cell))::INT AS max_bytes, first(filled ORDER BY uses DESC, cell) AS top_value,
       max(uses) AS top_total
FROM counted GROUP BY table_name, col_idx, column_name
"""

COLUMN_TYPES_SQL = rf"""
WITH {PREPARED_CTES}, {_CELLS_CTE},
counted AS (
    SELECT table_name, col_idx, column_name, count(*) FILTER (cell <> '') AS filled,
           bool_or(regexp_full_match(cell, '0[0-9]+')) AS has_leading_zero,
           [count(*) FILTER (cell IN ('True', 'False')),
            count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9][0-9]{{0,17}})')),
            count(*) FILTER (regexp_full_match(cell, '-?(0|[1-9][0-9]{{0,17}})(\.[0-9]+)?')),
            count({_parse_date_sql("cell", _TIME_PATTERN)})] AS fits
    FROM cells GROUP BY table_name, col_idx, column_name
),
chosen AS (
    SELECT *, if(filled = 0 OR has_leading_zero, NULL,
                 list_position([fit >= 0.95 * filled FOR fit IN fits], true)) AS choice
    FROM counted
)
SELECT table_name, col_idx, column_name, filled,
       coalesce(['boolean', 'integer', 'decimal', 'timestamp'][choice], 'text') AS suggested_type,
       coalesce(filled - fits[choice], 0) AS misfits
FROM chosen
"""

REGISTER_PROBLEMS_SQL = f"""
WITH trimmed AS (
    SELECT record_id, snapshot_date, trim(COLUMNS(['bin', 'registration_date', 'full_name_ru', 'oked_1', 'kato']), ' ')
    FROM register_rows
),
typed AS (
    SELECT *, if(regexp_full_match(bin, '[0-9]{{12}}'), bin, NULL) AS clean_bin,
           {_parse_date_sql("registration_date", f"({_TIME_PATTERN})?")} AS registered_on
    FROM trimmed
)
SELECT record_id, clean_bin, registered_on, flatten([
    if(clean_bin IS NOT NULL, [], ['bin']),
    if(registered_on <= snapshot_date, [], ['date']),
    if(full_name_ru <> '', [], ['name']),
    if(regexp_full_match(oked_1, '[0-9]{{5}}'), [], ['oked']),
    if(regexp_full_match(kato, '[0-9]{{9}}'), [], ['kato']),
    if(clean_bin IS NULL OR record_id = max(record_id) OVER (PARTITION BY snapshot_date, clean_bin),
       [], ['superseded'])
]) AS problems
FROM typed
"""

CHECKED_AMOUNTS_SQL = f"""
SELECT arrear_id, {parse_amount_sql("total_due")} AS due, {parse_amount_sql("sub_total_main")} AS main,
       {parse_amount_sql("sub_total_late_fee")} AS late_fee, {parse_amount_sql("sub_total_fine")} AS fine,
       (due - main - late_fee - fine)::DECIMAL(18, 2) AS difference,
       CASE WHEN difference IS NULL THEN 'unreadable'
            WHEN due < 0 OR main < 0 OR late_fee < 0 OR fine < 0 THEN 'negative'
            WHEN difference <> 0 THEN 'unbalanced' ELSE 'ok' END AS status
FROM tax_arrears
"""

UNKNOWN_CODES_SQL = """
WITH pieces AS (
    SELECT record_id, bin, snapshot_date, 'oked_1' AS column_name, oked_1 AS piece FROM register_rows
    UNION ALL SELECT record_id, bin, snapshot_date, 'oked_2', unnest(split(oked_2, ',')) FROM register_rows
    UNION ALL SELECT record_id, bin, snapshot_date, 'kato', kato FROM register_rows
),
used AS (SELECT *, trim(piece, ' ') AS code FROM pieces)
SELECT column_name, code, count(DISTINCT record_id) AS row_total, count(DISTINCT bin) AS companies,
       min(snapshot_date) AS first_seen
FROM used
WHERE code <> '' AND NOT if(
    column_name = 'kato',
    EXISTS (FROM territories WHERE te = used.code),
    EXISTS (FROM classifier_codes AS known WHERE classifier = 'OKED' AND replace(known.code, '.', '') = used.code))
GROUP BY column_name, code
"""
