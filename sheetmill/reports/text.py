"""Reports on how null-token scrubbing and character set conversion alter text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    transform,
)

from sheetmill.functions.charset import (
    DATABASE_CHARSET,
    escape_first_char,
    replace_unencodable,
    extract_unencodable_chars,
)
from sheetmill.functions.text import scrub_null_tokens


def compare_scrubbing(rows: DataFrame) -> DataFrame:
    """Replace `cells` with its substring and whole-cell scrubbed versions, counting differing cells as `damaged`."""
    cells = coalesce("cells", array())
    return (
        rows.withColumn(
            "by_substring", transform(cells, lambda cell: scrub_null_tokens(cell))
        )
        .withColumn(
            "by_cell",
            transform(cells, lambda cell: scrub_null_tokens(cell, whole_cell=True)),
        )
        .withColumn(
            "damaged",
            expr("size(filter(by_cell, (text, place) -> text <> by_substring[place]))"),
        )
        .drop("cells")
    )


def find_unsafe_chars(rows: DataFrame, charset: str = DATABASE_CHARSET) -> DataFrame:
    """Return the characters in each table that `charset` cannot encode, with their escape sequences and counts."""
    return (
        rows.selectExpr("table_name", "explode(cells) AS text")
        .filter("octet_length(text) > char_length(text)")
        .select(
            "table_name", extract_unencodable_chars(col("text"), charset).alias("found")
        )
        .selectExpr(
            "table_name", "found", "posexplode_outer(split(found, '')) AS (nth, symbol)"
        )
        .filter("symbol <> ''")
        .groupBy("table_name", "symbol")
        .agg(
            count("*").alias("occurrences"),
            expr("count_if(instr(found, symbol) = nth + 1) AS cell_total"),
        )
        .select(
            "table_name",
            F.ascii("symbol").alias("code_point"),
            "symbol",
            escape_first_char(col("symbol")).alias("escape_text"),
            "occurrences",
            "cell_total",
        )
    )


def force_charset(
    df: DataFrame, columns: Sequence[str], charset: str = DATABASE_CHARSET
) -> DataFrame:
    """Replace unencodable characters in `columns` with question marks, and count them in `replaced`."""
    unencodable_chars = extract_unencodable_chars(concat_ws("", *columns), charset)
    sanitized_columns = {
        name: replace_unencodable(col(name), charset) for name in columns
    }
    return df.withColumns(
        {**sanitized_columns, "replaced": char_length(unencodable_chars)}
    )
