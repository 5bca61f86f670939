"""Mine templates from log messages to group failures by cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    char_length,
    concat,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    md5,
    regexp_replace,
    startswith,
    substr,
    unhex,
    when,
)

from sheetmill.scratch import stage

# Placeholders and regexes for tokens that are always treated as parameters, applied in this order.
_PARAMETER_PATTERNS = {
    "<url>": r"\b[A-Za-z][A-Za-z0-9+]*+://\S+",
    "<file>": r"(?<!\S)\S+\.[A-Za-z][A-Za-z0-9]{1,4}(?=[,:;]?(?:\s|\z))",
    "<n>": r"(?<![\p{L}\p{N}_])-?\d++(?:[.,:-]\d++)*+(?![\p{L}_])",
}
_WILDCARD = "<*>"


def group_error_messages(log_df: DataFrame, min_variants: int = 4) -> DataFrame:
    """Aggregate the warnings and errors of all runs into one row per message template.

    Each message line is reduced to a template, and messages are grouped by the template of their first line.
    `usual_detail` holds the group's most frequent templated continuation lines, such as a stack trace.

    Args:
        min_variants: Minimum number of distinct words at one position in otherwise identical lines for that
            position to be treated as a parameter.
    """
    events = (
        log_df.filter("severity IN ('WARNING', 'ERROR', 'CRITICAL')")
        .drop("stage", "row_total")
        .distinct()
    )
    events = events.withColumn(
        "masked", _mask_parameters(events.message, events.table_name)
    )
    events = stage(events.withColumn("text_id", unhex(md5("masked"))), "messages")
    lines = (
        events.select("text_id", "masked")
        .distinct()
        .selectExpr("text_id", r"posexplode(split(masked, r'\R')) AS (line_no, line)")
        .selectExpr(
            "text_id", "line_no", r"regexp_extract_all(line, r'\S+', 0) AS words"
        )
    )
    templates = (
        _generalize_templates(lines, min_variants)
        .groupBy("text_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(line_no, array_join(words, ' ') AS line))).line AS lines"
            )
        )
        .withColumn("lines", expr("array_remove(array_distinct(lines), '')"))
        .selectExpr(
            "text_id",
            "coalesce(get(lines, 0), '') AS template",
            r"nullif(array_join(slice(lines, 2, size(lines)), '\n'), '') AS detail",
        )
    )
    templated_events = events.join(stage(templates, "templates"), "text_id")
    top_details = (
        templated_events.filter("detail IS NOT NULL")
        .groupBy("template", "detail")
        .count()
        .groupBy("template")
        .agg(expr("min(struct(-count, detail)).detail AS usual_detail"))
    )
    template_stats = templated_events.groupBy("template").agg(
        count("*").alias("event_total"),
        expr("count_if(severity <> 'WARNING') AS errors"),
        expr("count_if(severity = 'WARNING') AS warnings"),
        count_distinct("run_id").alias("run_total"),
        count_distinct("table_name").alias("table_total"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        expr("min(struct(char_length(message), message)).message AS example"),
    )
    return template_stats.join(top_details, "template", "left")


def _mask_parameters(message: Column, table_name: Column) -> Column:
    table_prefix = concat(table_name, lit(": "))
    message = when(
        startswith(message, table_prefix),
        substr(message, char_length(table_prefix) + 1),
    ).otherwise(message)
    for placeholder, pattern in _PARAMETER_PATTERNS.items():
        message = regexp_replace(message, pattern, placeholder)
    return message


def _generalize_templates(lines: DataFrame, min_variants: int) -> DataFrame:
    """Replace a word with a wildcard wherever enough lines differ only in that word, repeating until convergence.

    The first word of a line is never replaced, since it usually distinguishes one cause from another.
    """
    # The line hash is the XOR of its word hashes, so XORing a word's hash again gives the hash without that word.
    line_hash_expr = "aggregate(transform(words, (word, i) -> xxhash64(i, word)), 0L, (all, share) -> all ^ share)"
    context_hashes_expr = (
        "transform(words, (word, i) -> xxhash64(i, whole ^ xxhash64(i, word)))"
    )
    while True:
        lines = stage(lines, "lines")
        tokens = (
            lines.withColumn("whole", expr(line_hash_expr))
            .withColumn("contexts", expr(context_hashes_expr))
            .selectExpr(
                "text_id",
                "line_no",
                "posexplode_outer(arrays_zip(words, contexts)) AS (place, at)",
            )
            .selectExpr(
                "text_id",
                "line_no",
                "place",
                "at.words AS word",
                "at.contexts AS context",
            )
        )
        parameter_contexts = (
            tokens.filter("place > 0")
            .groupBy("context")
            .agg(
                count_distinct("word").alias("variants"),
                bool_or(tokens.word == _WILDCARD).alias("has_wildcard"),
            )
        )
        parameter_contexts = stage(
            parameter_contexts.filter(
                f"variants >= IF(has_wildcard, 2, {max(min_variants, 2):d})"
            ),
            "parameters",
        )
        if parameter_contexts.isEmpty():
            return lines
        lines = (
            tokens.join(parameter_contexts, "context", "left")
            .withColumn(
                "word", when(isnull("variants"), tokens.word).otherwise(_WILDCARD)
            )
            .groupBy("text_id", "line_no")
            .agg(
                expr(
                    "array_compact(sort_array(collect_list(struct(place, word))).word) AS words"
                )
            )
        )
