"""Row-level transformations for decoded sheets.

*Rows* have `member_idx`, `sheet_idx`, `sheet_name`, `row_idx` and `cells`, plus a key identifying their source.
Within each sheet, `row_idx` is zero-based and contiguous. *Sources* are the rows of a manifest.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)

from sheetmill.operators.ordering import with_running_aggregates
from sheetmill.scratch import stage

SOURCE_KEY = ("table_name", "source_idx")
SHEET_ORDER_COLUMNS = ("source_idx", "member_idx", "sheet_idx")
SHEET_KEY = ("table_name", *SHEET_ORDER_COLUMNS)
ROW_POSITION_KEY = (*SHEET_KEY, "row_idx")

_BLOCK_ROWS = 65_536


def join_source_options(
    df: DataFrame, sources: DataFrame, on: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Join files, or their rows, to the options of each source they came from."""
    return df.join(sources, list(on))


def is_sheet_selected() -> Column:
    """Return whether the `sheet` option selects a sheet: null matches all, digits an index, other text a name."""
    return expr(r"""coalesce(CASE
        WHEN sheet IS NULL THEN true
        WHEN sheet RLIKE r'^[0-9]+\z' THEN sheet_idx = try_cast(sheet AS int)
        ELSE sheet_name = sheet END, false)""")


def first_body_row() -> Column:
    """Return the `row_idx` of the first row after the header rows."""
    return expr("greatest(skip_row, 0L)")


def filter_selected_sheets(rows: DataFrame) -> DataFrame:
    """Keep only rows from the selected sheets. Expects rows joined to their source options."""
    return rows.filter(is_sheet_selected())


def skip_header_rows(rows: DataFrame) -> DataFrame:
    """Drop the first `skip_row` rows of each sheet. Expects rows joined to their source options."""
    return rows.filter(col("row_idx") >= first_body_row())


def limit_rows(rows: DataFrame) -> DataFrame:
    """Keep each sheet's rows up to and including the 1-based `last_row`. Expects rows joined to source options."""
    return rows.filter("last_row IS NULL OR row_idx < last_row")


def resize_cells(cells: Column, width: Column) -> Column:
    """Truncate or null-pad `cells` to exactly `width` elements."""
    padded = concat(
        coalesce(cells, array()), array_repeat(lit(None).cast("string"), width)
    )
    return when(array_size(cells) == width, cells).otherwise(F.slice(padded, 1, width))


def expand_fields_to_columns(
    rows: DataFrame, structure: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Expand `fields` by position into one string column per name in `structure`, after the `keep` columns."""
    return rows.selectExpr(
        *keep,
        *(
            f"get(fields, {idx}) AS {quoted(name)}"
            for idx, name in enumerate(structure)
        ),
    )


def quoted(name: str) -> str:
    """Quote a column name from a job file so that it is safe to use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def union_sheets(*scans: DataFrame) -> DataFrame:
    """Union several scans by column name, keeping duplicates. The position columns define the row order."""
    return reduce(DataFrame.unionByName, scans)


def join_rows_to_spans(
    rows: DataFrame, spans: DataFrame, on: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Join rows to their sheet's span, keeping those where `first_row <= row_idx < end_row`.

    Spans are split into blocks of rows, so a very long sheet is distributed across tasks even in a shuffle join.
    """
    block_ids = expr(
        f"sequence(first_row DIV {_BLOCK_ROWS}, (end_row - 1) DIV {_BLOCK_ROWS})"
    )
    span_blocks = stage(
        spans.filter("first_row < end_row").withColumn("_block", explode(block_ids)),
        "spans",
    )
    return (
        rows.withColumn("_block", expr(f"row_idx DIV {_BLOCK_ROWS}"))
        .join(span_blocks, [*on, "member_idx", "sheet_idx", "_block"])
        .filter("row_idx >= first_row AND row_idx < end_row")
        .drop("_block")
    )


def with_sheet_and_row_numbers(rows: DataFrame) -> DataFrame:
    """Add `sheet_no` and `row_no`, the zero-based, contiguous sheet and row numbers within each table.

    Only the sheets are sorted; a row's number is its sheet's offset plus its `row_idx`.
    """
    sheets = rows.groupBy(*SHEET_KEY).agg(count("*").alias("end_row"))
    sums = {"sheet_no": lit(1), "rows_above": col("end_row")}
    spans = with_running_aggregates(
        sheets, ["table_name"], SHEET_ORDER_COLUMNS, sums
    ).withColumn("first_row", lit(0))
    return join_rows_to_spans(rows, spans).selectExpr(
        *rows.columns, "sheet_no", "rows_above + row_idx AS row_no"
    )
