"""Queries for cleaning, escaping and repairing text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from sheetmill.functions import charset
from sheetmill.functions import text as cleaning
from sheetmill.operators import stored_text
from sheetmill.operators.sheets import ROW_POSITION_KEY
from sheetmill.reports import text
from sheetmill.sources.tables import read_table


def scrub_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove null tokens from each row by substring and by whole-cell match, and count the cells that differ."""
    return text.compare_scrubbing(
        read_table(spark, data_dir, "sheet_rows").select(*ROW_POSITION_KEY, "cells")
    )


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and sanitized values of cells that sanitization changes irreversibly."""
    cells_df = read_table(spark, data_dir, "sheet_rows").selectExpr(
        *ROW_POSITION_KEY, "posexplode(cells) AS (col_idx, published)"
    )
    return cells_df.withColumn(
        "sanitized", cleaning.sanitize_text(cells_df.published)
    ).filter("sanitized <> published")


def escape_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize and escape every row for writing to a database limited to ISO-8859-5."""
    escaped_cells = transform(
        transform("cells", cleaning.sanitize_text),
        lambda cell: charset.escape_unicode(cell),
    )
    return read_table(spark, data_dir, "sheet_rows").select(
        *ROW_POSITION_KEY, escaped_cells.alias("escaped")
    )


def unescape_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Unicode escapes that earlier loads left in the names of listed organizations."""
    name_col = col("taxpayer_organization")
    return read_table(spark, data_dir, "listed_taxpayers").select(
        "entry_id",
        charset.unescape_unicode(name_col).alias("repaired"),
        charset.count_escapes(name_col).alias("decoded"),
    )


def decode_keyword_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register as it would be stored in a database limited to ISO-8859-5."""
    return stored_text.decode_keyword_columns(
        read_table(spark, data_dir, "register_rows").drop("snapshot_date")
    )


def unsafe_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the characters in each table that cannot be encoded in ISO-8859-5."""
    return text.find_unsafe_chars(read_table(spark, data_dir, "sheet_rows"))


def replace_unencodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace and count the characters in register names and addresses that ISO-8859-5 cannot encode."""
    columns = ["full_name_kz", "full_name_ru", "legal_address", "head_fio"]
    return text.force_charset(
        read_table(spark, data_dir, "register_rows").select("record_id", *columns),
        columns,
    )
