"""DuckDB SQL equivalents of `sheetmill.queries.text`, processing text character by character."""

from sheetmill.layouts import REGISTER
from sheetmill.queries.sheets_sql import POSITION_COLUMNS

# Matches characters that cannot be encoded in ISO-8859-5.
_UNSAFE_CHAR_PATTERN = r"[^\x{00}-\x{A0}\x{A7}\x{AD}\x{401}-\x{40C}\x{40E}-\x{44F}\x{451}-\x{45C}\x{45E}\x{45F}\x{2116}]"
_ESCAPE_CHAR_EXPR = r"""if(unicode(symbol) < 65536, printf('\%04x', unicode(symbol)),
    printf('\%04x\%04x', 55296 + (unicode(symbol) - 65536) // 1024, 56320 + (unicode(symbol) & 1023)))"""
_REGISTER_COLUMNS_LEFT_ESCAPED = (
    "bin",
    "registration_date",
    "oked_1",
    "oked_2",
    "krp",
    "kato",
    "settlement_ru",
)
_NAME_COLUMNS = ("full_name_kz", "full_name_ru", "legal_address", "head_fio")


def _sanitize_sql(expr: str) -> str:
    return rf"replace(replace({expr}, '\', '//'), 'nan', '')"


def _escape_sql(expr: str) -> str:
    escaped_chars = f"[if(regexp_matches(symbol, '{_UNSAFE_CHAR_PATTERN}'), {_ESCAPE_CHAR_EXPR}, symbol) FOR symbol IN split({expr}, '')]"
    return f"array_to_string({escaped_chars}, '')"


def _stored_column_sql(name: str) -> str:
    sanitized = _sanitize_sql(name)
    return f"nullif({_escape_sql(sanitized) if name in _REGISTER_COLUMNS_LEFT_ESCAPED else sanitized}, '') AS {name}"


SCRUBBED_CELLS_SQL = f"""
SELECT {POSITION_COLUMNS},
       [replace(replace(coalesce(cell, ''), 'nan', ''), 'None', '') FOR cell IN coalesce(cells, [])] AS by_substring,
       [if(cell NOT IN ('nan', 'None'), cell, '') FOR cell IN coalesce(cells, [])] AS by_cell,
       len([cell FOR cell IN coalesce(cells, [])
            IF regexp_matches(cell, 'nan|None') AND cell NOT IN ('nan', 'None')])::INT AS damaged
FROM sheet_rows
"""

SANITIZED_CELLS_SQL = f"""
SELECT *, {_sanitize_sql("published")} AS sanitized
FROM (SELECT {POSITION_COLUMNS}, unnest(range(len(cells)))::INT AS col_idx, unnest(cells) AS published FROM sheet_rows)
WHERE sanitized <> published
"""

ESCAPED_CELLS_SQL = f"SELECT {POSITION_COLUMNS}, [{_escape_sql(_sanitize_sql('cell'))} FOR cell IN cells] AS escaped FROM sheet_rows"

REPAIRED_NAMES_SQL = r"""
WITH tokenized AS (
    SELECT entry_id, regexp_extract_all(
        taxpayer_organization,
        '(?is)\\d[89ab][0-9a-f]{2}\\d[c-f][0-9a-f]{2}|\\[0-9a-ce-f][0-9a-f]{3}|\\d[0-7][0-9a-f]{2}|.'
    ) AS tokens
    FROM listed_taxpayers
)
SELECT entry_id,
       if(tokens = [], '', array_to_string([
           CASE length(token)
               WHEN 5 THEN chr(('0x' || token[2:5])::INT)
               WHEN 10 THEN chr(65536 + (('0x' || token[2:5])::INT - 55296) * 1024 + ('0x' || token[7:10])::INT - 56320)
               ELSE token END
           FOR token IN tokens], '')) AS repaired,
       coalesce(len([token FOR token IN tokens IF length(token) > 1]), 0)::INT AS decoded
FROM tokenized
"""

STORED_REGISTER_SQL = f"SELECT record_id, {', '.join(map(_stored_column_sql, REGISTER.columns))} FROM register_rows"

UNSAFE_CHARACTERS_SQL = f"""
WITH cells AS (
    SELECT *, row_number() OVER () AS cell_no FROM (SELECT table_name, unnest(cells) AS cell FROM sheet_rows)
),
symbols AS (SELECT table_name, cell_no, unnest(regexp_extract_all(cell, '{_UNSAFE_CHAR_PATTERN}')) AS symbol FROM cells)
SELECT table_name, unicode(symbol) AS code_point, symbol, {_ESCAPE_CHAR_EXPR} AS escape_text,
       count(*) AS occurrences, count(DISTINCT cell_no) AS cell_total
FROM symbols GROUP BY table_name, symbol
"""

FORCED_CHARSET_SQL = f"""
SELECT record_id, {", ".join(f"regexp_replace(r.{name}, '{_UNSAFE_CHAR_PATTERN}', '?', 'g') AS {name}" for name in _NAME_COLUMNS)},
       len(regexp_extract_all(concat({", ".join(f"r.{name}" for name in _NAME_COLUMNS)}), '{_UNSAFE_CHAR_PATTERN}'))::INT AS replaced
FROM register_rows AS r
"""
