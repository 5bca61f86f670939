"""DuckDB SQL equivalents of `sheetmill.queries.sheets`, implemented with row-level window functions."""

from sheetmill.layouts import REGISTER

POSITION_COLUMNS = "table_name, source_idx, member_idx, sheet_idx, row_idx"
_ROW_ORDER = "source_idx, member_idx, sheet_idx, row_idx"
_SCRUB_TEMPLATE = "replace(replace(coalesce({}, ''), 'nan', ''), 'None', '')"

BODY_CTES = f"""
sourced AS (
    SELECT *, coalesce(CASE WHEN sheet IS NULL THEN true
                            WHEN regexp_full_match(sheet, '[0-9]+') THEN sheet_idx = try_cast(sheet AS BIGINT)
                            ELSE sheet = sheet_name END, false) AS picked
    FROM sheet_rows JOIN sheet_sources USING (table_name, source_idx)
),
body AS (
    SELECT *, list_position(structure, index_col) AS key_no,
           [{_SCRUB_TEMPLATE.format("cells[i + 1]")} FOR i IN range(len(structure))] AS fields
    FROM sourced WHERE picked AND row_idx >= coalesce(skip_row, 0)
),
keyed AS (
    SELECT *, fields[key_no] AS key_text,
           count(*) FILTER (fields[key_no] = '') OVER whole_table AS table_blanks,
           count(*) FILTER (fields[key_no] = '') OVER own_sheet AS sheet_blanks,
           row_number() OVER whole_table - 1 AS row_no
    FROM body WHERE key_no > 0
    WINDOW whole_table AS (PARTITION BY table_name ORDER BY {_ROW_ORDER}),
           own_sheet AS (PARTITION BY table_name, source_idx, member_idx, sheet_idx ORDER BY row_idx)
)"""

PREPARED_CTES = f"""{BODY_CTES},
verdicts AS (
    SELECT table_name, CASE
               WHEN count(DISTINCT (structure, index_col)) > 1
                    OR NOT bool_and(list_contains(structure, index_col)) THEN 'bad_settings'
               WHEN count(read_error) > 0 THEN 'read_error'
               WHEN table_name IN (SELECT table_name FROM sourced GROUP BY table_name, source_idx, member_idx
                                   HAVING NOT bool_or(picked)) THEN 'missing_sheet'
               WHEN table_name NOT IN (SELECT table_name FROM body) THEN 'no_rows'
               WHEN table_name NOT IN (SELECT table_name FROM body WHERE len(cells) >= len(structure))
                    THEN 'too_narrow'
               ELSE 'ok' END AS status,
           count(*) AS sources
    FROM sheet_sources GROUP BY table_name
),
prepared AS (
    SELECT * FROM keyed
    WHERE table_blanks = 0 AND table_name IN (SELECT table_name FROM verdicts WHERE status = 'ok')
)"""

PREPARED_ROWS_SQL = (
    f"WITH {PREPARED_CTES} SELECT {POSITION_COLUMNS}, row_no, fields FROM prepared"
)

TABLE_VERDICTS_SQL = f"""
WITH {PREPARED_CTES}
SELECT *, (SELECT count(*) FROM body WHERE body.table_name = verdicts.table_name) AS body_rows FROM verdicts
"""

ROW_NUMBERS_SQL = f"""
SELECT {POSITION_COLUMNS},
       dense_rank() OVER (PARTITION BY table_name ORDER BY source_idx, member_idx, sheet_idx) - 1 AS sheet_no,
       row_number() OVER (PARTITION BY table_name ORDER BY {_ROW_ORDER}) - 1 AS row_no
FROM sheet_rows
"""

SELECTED_SHEETS_SQL = f"WITH {BODY_CTES} SELECT {POSITION_COLUMNS}, sheet_name, cells FROM sourced WHERE picked"

ROWS_BELOW_TITLES_SQL = f"""
WITH {BODY_CTES} SELECT {POSITION_COLUMNS}, sheet_name, cells FROM sourced WHERE row_idx >= coalesce(skip_row, 0)
"""

FITTED_ROWS_SQL = f"""
WITH {BODY_CTES}
SELECT {POSITION_COLUMNS}, [cells[i + 1] FOR i IN range(len(structure))] AS fields,
       (coalesce(len(cells), 0) - len(structure))::INT AS surplus
FROM sourced
"""

NAMED_REGISTERS_SQL = f"""
WITH {PREPARED_CTES}
SELECT table_name, row_no, {", ".join(f"fields[{idx}] AS {name}" for idx, name in enumerate(REGISTER.columns, 1))}
FROM prepared WHERE structure = {list(REGISTER.structure)}
"""

CONFIGURED_WINDOWS_SQL = f"""
WITH {BODY_CTES} SELECT {POSITION_COLUMNS}, sheet_name, cells FROM body WHERE last_row IS NULL OR row_idx < last_row
"""

ROWS_BEFORE_TABLE_CUT_SQL = f"WITH {BODY_CTES} SELECT {POSITION_COLUMNS}, fields FROM keyed WHERE table_blanks = 0"

ROWS_BEFORE_SHEET_CUT_SQL = f"""
WITH {BODY_CTES},
cleaned AS (
    SELECT {POSITION_COLUMNS}, key_no,
           [if(cells[i + 1] NOT IN ('nan', 'None'), cells[i + 1], '') FOR i IN range(len(structure))] AS fields
    FROM body WHERE key_no > 0
)
SELECT {POSITION_COLUMNS}, fields FROM cleaned
QUALIFY bool_and(fields[key_no] <> '')
        OVER (PARTITION BY table_name, source_idx, member_idx, sheet_idx ORDER BY row_idx)
"""

CUT_STATISTICS_SQL = f"""
WITH {BODY_CTES},
totals AS (
    SELECT table_name, count(row_no) AS rows_before, count(*) FILTER (table_blanks = 0) AS rows_after
    FROM (SELECT DISTINCT table_name FROM sheet_sources) LEFT JOIN keyed USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rows_before, rows_after, source_idx AS cut_source_idx, member_idx AS cut_member_idx,
       sheet_idx AS cut_sheet_idx, row_idx AS cut_row_idx, rows_before > 0 AND rows_after = 0 AS emptied
FROM totals LEFT JOIN (SELECT * FROM keyed WHERE key_text = '' AND table_blanks = 1) USING (table_name)
"""

LOST_ROWS_SQL = f"""
WITH {BODY_CTES}
SELECT {POSITION_COLUMNS}, key_text, if(sheet_blanks > 0, 'own_sheet', 'earlier_sheet') AS cause
FROM keyed WHERE key_text <> '' AND table_blanks > 0
"""

LAST_ROWS_SQL = f"""
WITH {PREPARED_CTES}
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY row_no DESC)::INT AS from_end,
       row_no, fields
FROM prepared QUALIFY from_end <= 5
"""
