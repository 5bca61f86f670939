"""DuckDB SQL equivalents of `sheetmill.queries.taxpayers`, using brute force where that is simplest."""

from sheetmill.queries.quality_sql import parse_amount_sql
from sheetmill.queries.register_sql import COMPANIES, NORMALIZE_NAME_TEMPLATE
from sheetmill.queries.text_sql import REPAIRED_NAMES_SQL

_DEBTS_CTE = f"""debts AS (
    SELECT list_name, snapshot_date, bin, {parse_amount_sql("total_due")} AS amount,
           lower(trim(coalesce(region, ''), ' ')) AS area, lower(trim(coalesce(economic_sector, ''), ' ')) AS sector,
           snapshot_date = max(snapshot_date) OVER (PARTITION BY list_name) AS is_latest
    FROM (SELECT DISTINCT * EXCLUDE (arrear_id) FROM tax_arrears)
)"""

_NEIGHBOURS_CTES = """
holdings AS (
    SELECT DISTINCT bin, if(regexp_full_match(owner_iin, '[0-9]{12}'), owner_iin, NULL) AS holder
    FROM listed_taxpayers WHERE regexp_full_match(bin, '[0-9]{12}')
),
neighbours AS (SELECT DISTINCT a.bin, b.bin AS neighbour FROM holdings AS a JOIN holdings AS b USING (holder))"""

LIST_MOVEMENTS_SQL = """
WITH publications AS (
    SELECT list_name, snapshot_date, coalesce(list(DISTINCT bin) FILTER (bin IS NOT NULL), []) AS bins
    FROM listed_taxpayers GROUP BY list_name, snapshot_date
),
compared AS (
    SELECT *, lag(bins, 1, []) OVER in_order AS last_time,
           coalesce(flatten(list(bins) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS ever
    FROM publications WINDOW in_order AS (PARTITION BY list_name ORDER BY snapshot_date)
)
SELECT list_name, snapshot_date, len(bins) AS members, len(list_intersect(bins, last_time)) AS stayed,
       len([bin FOR bin IN bins IF NOT list_contains(last_time, bin)]) AS entered,
       len([bin FOR bin IN last_time IF NOT list_contains(bins, bin)]) AS departed,
       len([bin FOR bin IN bins IF NOT list_contains(last_time, bin) AND list_contains(ever, bin)]) AS returned
FROM compared
"""

SCREENED_COMPANIES_SQL = f"""
WITH {COMPANIES}, {_DEBTS_CTE},
findings AS (
    SELECT bin, list_name, amount FROM debts WHERE is_latest
    UNION ALL
    SELECT bin, list_name, NULL FROM listed_taxpayers
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY list_name)
)
SELECT bin, full_name_ru, list_sort(list_distinct(list(list_name))) AS lists, sum(amount)::DECIMAL(27, 2) AS due,
       count(list_name) > 0 AS flagged
FROM companies LEFT JOIN findings USING (bin) GROUP BY bin, full_name_ru
"""

NAME_MATCHES_SQL = f"""
WITH {COMPANIES},
names AS (SELECT bin, {NORMALIZE_NAME_TEMPLATE.format("full_name_ru")} AS b FROM companies WHERE length(b) >= 5),
entries AS (
    SELECT entry_id, {NORMALIZE_NAME_TEMPLATE.format("repaired")} AS a
    FROM listed_taxpayers JOIN ({REPAIRED_NAMES_SQL}) USING (entry_id) ANTI JOIN companies USING (bin)
    WHERE length(a) >= 5
),
near AS (
    SELECT entry_id, bin, (a <> b)::INT AS distance
    FROM entries JOIN names ON (a[:2] = b[:2] OR a[-2:] = b[-2:]) AND abs(length(a) - length(b)) <= 1
    WHERE list_bool_or([a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
                        FOR i IN range(length(a) + 1)])
    QUALIFY distance = min(distance) OVER (PARTITION BY entry_id)
)
SELECT entry_id, min(bin) AS matched_bin, min(distance) AS distance, count(bin) AS candidates
FROM entries LEFT JOIN near USING (entry_id) GROUP BY entry_id
"""

OWNER_GROUPS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS_CTES},
reach(start, bin) AS (
    SELECT bin, bin FROM holdings
    UNION SELECT start, neighbour FROM reach JOIN neighbours USING (bin)
),
members AS (SELECT start AS bin, min(reach.bin) AS group_bin FROM reach GROUP BY start),
sizes AS (
    SELECT group_bin, count(DISTINCT bin) AS group_size, count(DISTINCT holder) AS group_owners
    FROM members JOIN holdings USING (bin) GROUP BY group_bin
)
SELECT bin, group_bin, group_size, group_owners FROM members JOIN sizes USING (group_bin)
"""

SHAM_COMPANY_DISTANCES_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS_CTES},
reached(bin, hops, nearest_bin) USING KEY (bin) AS (
    SELECT DISTINCT bin, 0, bin FROM listed_taxpayers WHERE list_name = 'PSEUDO_COMPANY'
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_bin) FROM reached JOIN neighbours USING (bin)
    WHERE neighbour NOT IN (SELECT bin FROM recurring.reached WHERE bin IS NOT NULL) GROUP BY neighbour
)
SELECT DISTINCT bin, hops, nearest_bin FROM holdings LEFT JOIN reached USING (bin)
"""

DEBT_TOTALS_SQL = f"""
WITH {_DEBTS_CTE},
grains AS (SELECT *, unnest(['both', 'region', 'sector', 'all']) AS grain FROM debts)
SELECT snapshot_date, grain, if(grain IN ('both', 'region'), area, '') AS region,
       if(grain IN ('both', 'sector'), sector, '') AS economic_sector,
       count(*) AS line_total, count(*) - count(amount) AS unreadable, count(DISTINCT bin) AS debtors,
       coalesce(sum(amount), 0)::DECIMAL(27, 2) AS due
FROM grains GROUP BY ALL
"""

TOP_DEBTORS_SQL = f"""
WITH {COMPANIES}, {_DEBTS_CTE},
totals AS (
    SELECT area AS region, bin, sum(amount)::DECIMAL(27, 2) AS due
    FROM debts WHERE is_latest AND bin IS NOT NULL AND amount IS NOT NULL GROUP BY area, bin
)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY due DESC, bin)::INT AS place, bin, due, full_name_ru
FROM totals LEFT JOIN companies USING (bin) QUALIFY place <= 10
"""
