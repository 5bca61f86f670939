"""Independent DuckDB SQL reference implementations of selected corpus queries."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
window_words AS (SELECT item_id, size, phrase, unnest(phrase) AS word, unnest(range(size)) AS step FROM windows),
doc_words AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
occurrences AS (
    SELECT row_no, item_id, size, place - step AS first_place
    FROM doc_words JOIN (SELECT DISTINCT * FROM window_words) USING (word)
    GROUP BY row_no, item_id, size, hash(phrase), first_place
    HAVING count(*) = size
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (SELECT row_no, item_id, unnest(range(first_place, first_place + size)) AS place FROM occurrences)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""
