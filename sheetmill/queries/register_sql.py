"""DuckDB SQL equivalents of the queries in `sheetmill.queries.register`."""

from sheetmill.reports.register import COMPANY_TEXT_COLUMNS

COMPANIES = """companies AS (
    SELECT * FROM register_rows WHERE bin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bin ORDER BY snapshot_date DESC, record_id DESC) = 1
)"""

NORMALIZE_NAME_TEMPLATE = r"regexp_replace(lower({}), '[^\pL\p{{Nd}}]', '', 'g')"

_WEEKLY_CTES = f"""
weeks AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS week_no
    FROM register_rows GROUP BY snapshot_date
),
weekly AS (
    SELECT *, to_json([{", ".join(COMPANY_TEXT_COLUMNS)}])::VARCHAR AS state
    FROM register_rows JOIN weeks USING (snapshot_date) WHERE bin IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY bin, snapshot_date)
)"""

_PLACES_CTE = "places AS (SELECT te, first(name_rus ORDER BY line_id) AS name FROM territories GROUP BY te)"

MERGED_REGISTER_SQL = f"""
WITH {COMPANIES}
SELECT * EXCLUDE (record_id, snapshot_date),
       (SELECT min(snapshot_date) FROM register_rows WHERE bin = companies.bin) AS first_seen,
       snapshot_date AS last_seen, snapshot_date = (SELECT max(snapshot_date) FROM register_rows) AS is_active
FROM companies
"""

COMPANY_VERSIONS_SQL = f"""
WITH {_WEEKLY_CTES},
runs AS (SELECT *, week_no - row_number() OVER (PARTITION BY bin, state ORDER BY week_no) AS run FROM weekly),
versions AS (
    SELECT *, max(week_no) OVER same_version + 1 AS week_after FROM runs
    WINDOW same_version AS (PARTITION BY bin, state, run)
    QUALIFY week_no = min(week_no) OVER same_version
)
SELECT bin, row_number() OVER (PARTITION BY bin ORDER BY versions.week_no)::INT AS version_no,
       versions.snapshot_date AS valid_from, weeks.snapshot_date AS valid_to,
       record_id, full_name_ru, legal_address, head_fio
FROM versions LEFT JOIN weeks ON weeks.week_no = week_after
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(now.{name} IS DISTINCT FROM was.{name}, ['{name}'], [])"
    for name in COMPANY_TEXT_COLUMNS
)

WEEKLY_CHANGES_SQL = f"""
WITH {_WEEKLY_CTES}
SELECT weeks.snapshot_date, coalesce(now.bin, was.bin) AS bin,
       CASE WHEN was.bin IS NULL THEN 'added' WHEN now.bin IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', flatten([{_CHANGED_COLUMN_EXPRS}]), []) AS changed_columns
FROM weekly AS now FULL JOIN weekly AS was ON now.bin = was.bin AND now.week_no = was.week_no + 1
JOIN weeks ON weeks.week_no = coalesce(now.week_no, was.week_no + 1)
WHERE weeks.week_no > 1 AND now.state IS DISTINCT FROM was.state
"""

ENRICHED_COMPANIES_SQL = f"""
WITH {COMPANIES}, {_PLACES_CTE},
activities AS (
    SELECT replace(code, '.', '') AS digits, first(name_rus ORDER BY line_id) AS name
    FROM classifier_codes WHERE classifier = 'OKED' GROUP BY digits
),
pieces AS (
    SELECT bin, trim(unnest(split(oked_2, ',')), ' ') AS digits, generate_subscripts(split(oked_2, ','), 1) AS nth
    FROM companies
),
others AS (
    SELECT bin, list(name ORDER BY nth) AS names
    FROM pieces LEFT JOIN activities USING (digits) WHERE digits <> '' GROUP BY bin
)
SELECT bin, record_id, (SELECT name FROM activities WHERE digits = oked_1) AS activity_name,
       coalesce(names, []) AS other_activities, (SELECT name FROM places WHERE te = kato) AS place_name,
       (SELECT name FROM places WHERE te = kato[:2] || '0000000') AS region_name
FROM companies LEFT JOIN others USING (bin)
"""

TERRITORY_COUNTS_SQL = f"""
WITH {COMPANIES}, {_PLACES_CTE},
levels AS (
    SELECT bin, unnest([1, 2, 3, 4]) AS depth, rpad(unnest([kato[:2], kato[:4], kato[:6], kato]), 9, '0') AS te
    FROM companies WHERE regexp_full_match(kato, '[0-9]{{9}}')
)
SELECT depth, te, name AS place_name, count(*) AS companies,
       count(*) FILTER (bin IN (SELECT bin FROM listed_taxpayers)) AS listed
FROM levels LEFT JOIN places USING (te) GROUP BY depth, te, name
"""

CODE_HIERARCHY_SQL = """
WITH codes AS (
    SELECT classifier, code, first(name_rus ORDER BY line_id) AS name_rus
    FROM classifier_codes WHERE code <> '' GROUP BY classifier, code
),
placed AS (
    SELECT *,
           (SELECT list(code ORDER BY length(code)) FROM codes
            WHERE classifier = own.classifier AND starts_with(own.code, code)) AS code_path,
           (SELECT count(*) - 1 FROM codes
            WHERE classifier = own.classifier AND starts_with(code, own.code)) AS descendants
    FROM codes AS own
)
SELECT classifier, code, name_rus, code_path[-2] AS parent_code, code_path, len(code_path)::INT - 1 AS depth,
       descendants
FROM placed
"""

SIMILAR_NAMES_SQL = f"""
WITH names AS (SELECT DISTINCT {NORMALIZE_NAME_TEMPLATE.format("full_name_ru")} AS name FROM register_rows),
sets AS (
    SELECT name, list_distinct([name[i + 1:i + 3] FOR i IN range(length(name) - 2)]) AS grams
    FROM names WHERE length(name) >= 5
),
uses AS (SELECT name, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses AS a JOIN uses AS b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
"""
