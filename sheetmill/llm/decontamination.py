"""Detect and drop training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from sheetmill.llm.frames import build_row_key, materialize_to_scratch, unused_name
from sheetmill.llm.phrase_index import build_index, find_phrases, get_indexed_documents

# Number of words covered by the sorted spans, counting overlaps once.
_COVERED_WORDS_EXPR = """aggregate(
    hit_spans, struct(0L AS words, 0L AS reach),
    (seen, span) -> struct(
        seen.words + greatest(span.end - greatest(span.start, seen.reach), 0L) AS words,
        greatest(seen.reach, span.end) AS reach),
    seen -> seen.words)"""


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark windows, as matched by `find_phrases`.

    Returns `doc_id`, `n_words`, `hit_spans` (matched word spans), `n_hit` (number of words covered), `item_ids`
    (matched items, sorted as strings) and `contaminated`. There is one output row per indexed row, even for null or
    duplicate ids. Null or empty text has no words. Benchmark items with a null id count towards matches but are omitted
    from `item_ids`, and duplicate ids are listed once. If the benchmark is empty, no document is contaminated.
    """
    hits = find_phrases(index, benchmark, window_words, slop).groupBy("row_key")
    hits = hits.agg(
        collect_set(struct("start", "end")).alias("spans"),
        collect_set("item_id").alias("items"),
    )
    report = get_indexed_documents(index).join(
        materialize_to_scratch(hits, "hits"), "row_key", "left"
    )
    report = report.selectExpr(
        "doc_id",
        "n_words",
        "sort_array(coalesce(spans, array())) AS hit_spans",
        "sort_array(coalesce(items, array())) AS item_ids",
    )
    return report.withColumn("n_hit", expr(_COVERED_WORDS_EXPR)).withColumn(
        "contaminated", col("n_hit") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark window, unchanged."""
    key_col = unused_name("row_key")
    matches = find_phrases(build_index(docs), benchmark, window_words, slop)
    contaminated_keys = materialize_to_scratch(
        matches.select(col("row_key").alias(key_col)).distinct(), "contaminated"
    )
    # The key set grows with the corpus, so it is not broadcast. A shuffle hash join avoids sorting the texts.
    return (
        docs.withColumn(key_col, build_row_key())
        .join(contaminated_keys.hint("shuffle_hash"), key_col, "left_anti")
        .drop(key_col)
    )
