"""Footer detection and truncation for decoded sheets.

Published sheets end in footers, which begin at the first row whose key column is blank. Truncation takes two
passes. The first aggregates the rows into one *span* (row range) per sheet without shuffling any cell text.
The second selects the rows within those spans. Neither pass sorts the rows of a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    get,
    lit,
    transform,
    when,
)

from sheetmill.functions.text import scrub_null_tokens
from sheetmill.operators.ordering import with_running_aggregates
from sheetmill.operators.sheets import (
    ROW_POSITION_KEY,
    SHEET_KEY,
    SHEET_ORDER_COLUMNS,
    SOURCE_KEY,
    first_body_row,
    join_source_options,
    is_sheet_selected,
    join_rows_to_spans,
    resize_cells,
)
from sheetmill.rules import LEGACY, LOSSLESS, Rules


def compute_sheet_stats(
    sources: DataFrame, rows: DataFrame, rules: Rules, on: Sequence[str] = SOURCE_KEY
) -> DataFrame:
    """Compute statistics per source and sheet for the sheet's body: the selected rows below the header.

    The result has the sheet's position columns, the `on` columns, and:
        selected: Whether the source selects this sheet.
        width, key_pos: The length of `structure` and the index of `index_col` in it, or -1 if absent.
        body_rows, widest: The number of body rows and the maximum number of cells in any of them.
        blank_row: The first body row with a blank key, if any.
        first_row, end_row: The span of the body before that row, capped at `last_row` if that applies.
    """
    source_key = list(dict.fromkeys([*SOURCE_KEY, *on]))
    options = sources.withColumn("first_row", first_body_row()).selectExpr(
        *source_key,
        "sheet",
        "first_row",
        "last_row",
        "array_size(structure) AS width",
        "CAST(array_position(structure, index_col) AS int) - 1 AS key_pos",
    )
    end_bounds = [
        "first_row + body_rows",
        "blank_row",
        *(["last_row"] if rules.honour_last_row else []),
    ]
    body_filter = "FILTER (WHERE selected AND band >= first_row)"
    return (
        join_source_options(
            _aggregate_row_buckets(options, rows, rules, on), options, on
        )
        .withColumn("selected", is_sheet_selected())
        .groupBy(
            *source_key,
            "member_idx",
            "sheet_idx",
            "selected",
            "first_row",
            "last_row",
            "width",
            "key_pos",
        )
        .agg(
            expr(f"coalesce(sum(band_rows) {body_filter}, 0) AS body_rows"),
            expr(f"max(widest) {body_filter} AS widest"),
            expr(f"min(blank_rows[key_pos]) {body_filter} AS blank_row"),
        )
        .withColumn(
            "end_row", expr(f"greatest(first_row, least({', '.join(end_bounds)}))")
        )
        .drop("last_row")
    )


def with_span_offsets(sheet_stats: DataFrame, rules: Rules) -> DataFrame:
    """Add each sheet's row offset within its table and a truncation flag.

    `rows_above` is the total number of rows in the spans of earlier sheets. `cut_off` is true when an earlier
    sheet has a blank key and the rules truncate the whole table at that point.
    """
    sums = {
        "rows_above": expr("end_row - first_row"),
        "blanks_above": expr("int(blank_row IS NOT NULL)"),
    }
    offsets = with_running_aggregates(
        sheet_stats, ["table_name"], SHEET_ORDER_COLUMNS, sums
    )
    is_cut_off = lit(False) if rules.cut_per_sheet else expr("blanks_above > 0")
    return offsets.withColumn("cut_off", is_cut_off).drop("blanks_above")


def clean_fields(rules: Rules) -> Column:
    """Resize a row's `cells` to its span's `width` and scrub nulls and null tokens."""
    resized = resize_cells(col("cells"), col("width"))
    return transform(
        resized, lambda cell: scrub_null_tokens(cell, rules.whole_cell_tokens)
    )


def truncate_table_at_blank_key(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the body rows before each table's first blank key, dropping all later sheets and files too."""
    spans = with_span_offsets(
        _compute_keyed_sheet_stats(sources, rows, LEGACY), LEGACY
    ).filter("NOT cut_off")
    return join_rows_to_spans(rows, spans).select(
        *ROW_POSITION_KEY, clean_fields(LEGACY).alias("fields")
    )


def truncate_sheet_at_blank_key(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the body rows before the first blank key in each sheet, ignoring `last_row`."""
    unbounded_sources = sources.withColumn("last_row", lit(None).cast("int"))
    spans = _compute_keyed_sheet_stats(unbounded_sources, rows, LOSSLESS)
    return join_rows_to_spans(rows, spans).select(
        *ROW_POSITION_KEY, clean_fields(LOSSLESS).alias("fields")
    )


def compute_truncation_stats(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each table's body row counts before and after table-level truncation, and the cutoff position."""
    cutoff_expr = "struct(source_idx, member_idx, sheet_idx, blank_row AS row_idx)"
    totals = (
        with_span_offsets(_compute_keyed_sheet_stats(sources, rows, LEGACY), LEGACY)
        .groupBy("table_name")
        .agg(
            expr("sum(body_rows) AS rows_before"),
            expr("sum(end_row - first_row) FILTER (WHERE NOT cut_off) AS rows_after"),
            expr(f"min({cutoff_expr}) FILTER (WHERE blank_row IS NOT NULL) AS cut"),
        )
    )
    tables = sources.select("table_name").distinct()
    return tables.join(totals, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(rows_before, 0) AS rows_before",
        "coalesce(rows_after, 0) AS rows_after",
        *(f"cut.{name} AS cut_{name}" for name in (*SHEET_ORDER_COLUMNS, "row_idx")),
        "coalesce(rows_before > 0 AND rows_after = 0, false) AS emptied",
    )


def find_truncated_rows(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows with a non-blank key that table-level truncation drops.

    `cause` is `own_sheet` if a blank key precedes the row in the same sheet, and `earlier_sheet` otherwise.
    Per-sheet truncation would have kept the latter.
    """
    spans = with_span_offsets(_compute_keyed_sheet_stats(sources, rows, LEGACY), LEGACY)
    truncated_spans = spans.selectExpr(
        *SHEET_KEY,
        "key_pos",
        "blank_row",
        "first_row + body_rows AS end_row",
        "IF(cut_off, first_row, blank_row) AS first_row",
    )
    return (
        join_rows_to_spans(rows, truncated_spans)
        .withColumn("key_text", scrub_null_tokens(get("cells", "key_pos")))
        .filter("key_text <> ''")
        .selectExpr(
            *ROW_POSITION_KEY,
            "key_text",
            "IF(row_idx > blank_row, 'own_sheet', 'earlier_sheet') AS cause",
        )
    )


def _compute_keyed_sheet_stats(
    sources: DataFrame, rows: DataFrame, rules: Rules
) -> DataFrame:
    return compute_sheet_stats(
        sources.filter("array_contains(structure, index_col)"), rows, rules
    )


def _aggregate_row_buckets(
    options: DataFrame, rows: DataFrame, rules: Rules, on: Sequence[str]
) -> DataFrame:
    """Pre-aggregate rows into buckets before they are joined to their source options.

    A bucket (`band`) runs from one distinct `skip_row` value to the next and is identified by its first row.
    Blank keys are checked at every key position in use; the number of positions is bounded by the table width.
    """
    first_rows, key_positions = options.selectExpr(
        "collect_set(first_row)", "collect_set(key_pos)"
    ).first()
    blank_row_entries = [lit(-1), lit(None).cast("bigint")]
    for key_pos in sorted(set(key_positions) - {-1}):
        key = scrub_null_tokens(get("cells", key_pos), rules.whole_cell_tokens)
        blank_row_entries += [lit(key_pos), F.min(when(key == "", col("row_idx")))]
    bucket = expr(_build_row_bucket_expr([-1, *sorted(first_rows)])).alias("band")
    return rows.groupBy(*on, "member_idx", "sheet_idx", "sheet_name", bucket).agg(
        count("*").alias("band_rows"),
        expr("max(array_size(cells)) AS widest"),
        create_map(*blank_row_entries).alias("blank_rows"),
    )


def _build_row_bucket_expr(starts: list[int]) -> str:
    """Build a SQL expression that binary searches the sorted `starts` for the largest value <= `row_idx`."""
    if len(starts) == 1:
        return f"{starts[0]}L"
    lower = starts[: len(starts) // 2]
    upper = starts[len(starts) // 2 :]
    return f"IF(row_idx < {upper[0]}, {_build_row_bucket_expr(lower)}, {_build_row_bucket_expr(upper)})"
