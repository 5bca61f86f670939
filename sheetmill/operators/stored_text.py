"""Conversion of text to the format in which a target stores it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, transform, when, zip_with

from sheetmill.functions.charset import escape_unicode, is_unicode_column
from sheetmill.functions.text import blank_to_null, sanitize_text
from sheetmill.operators.sheets import quoted


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace '' with null in every string column, matching databases that do not distinguish the two."""
    return df.withColumns(
        {name: blank_to_null(col(quoted(name))) for name in _string_columns(df)}
    )


def flag_unicode_columns(column_names: Column, keywords: Sequence[str] = ()) -> Column:
    """Map an array of column names to booleans indicating which columns hold Unicode text."""
    return transform(column_names, lambda name: is_unicode_column(name, keywords))


def to_database_fields(fields: Column, is_unicode: Column) -> Column:
    """Convert fields to the values that a narrow-charset database stores, with '' as null.

    On load, every field is sanitized and escaped, and the database then decodes those flagged in `is_unicode`.
    Escaping and decoding cancel out for those fields, so both steps are skipped.
    """

    def to_stored_value(text: Column, is_unicode_field: Column) -> Column:
        return (
            when(text == "", None)
            .when(is_unicode_field, text)
            .otherwise(escape_unicode(text))
        )

    return zip_with(transform(fields, sanitize_text), is_unicode, to_stored_value)


def decode_keyword_columns(df: DataFrame, keywords: Sequence[str] = ()) -> DataFrame:
    """Apply `to_database_fields` to all string columns. If given, `keywords` overrides the default keywords."""
    names = _string_columns(df)
    if not names:
        return df
    # The flags are the same for every row, so compute them once.
    flags = (
        df.sparkSession.sql("VALUES (0)")
        .select(flag_unicode_columns(lit(names), keywords))
        .first()[0]
    )
    stored_df = df.withColumn(
        "_stored", to_database_fields(array(*map(quoted, names)), lit(flags))
    )
    return stored_df.withColumns(
        {name: get("_stored", idx) for idx, name in enumerate(names)}
    ).drop("_stored")


def _string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
