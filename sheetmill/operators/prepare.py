"""The transform stage: converts decoded sheets into table rows, for any number of tables at once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, struct, transform

from sheetmill.functions.text import blank_to_null, scrub_null_tokens
from sheetmill.operators.cuts import (
    clean_fields,
    compute_sheet_stats,
    with_span_offsets,
)
from sheetmill.operators.sheets import (
    ROW_POSITION_KEY,
    SHEET_KEY,
    SOURCE_KEY,
    expand_fields_to_columns,
    join_rows_to_spans,
)
from sheetmill.operators.stored_text import to_database_fields, flag_unicode_columns
from sheetmill.rules import LEGACY, Rules
from sheetmill.scratch import stage


@dataclass(frozen=True)
class PreparedTables:
    """Tables with a precomputed status and row count, whose rows are retrieved on demand with one join.

    Attributes:
        tables: One row per table: `table_name`, `status` (see `validate_tables`), `sources`,
            `body_rows`, `rows_prepared`, `structure`, `index_col` and the minimum `read_error`.
    """

    tables: DataFrame
    _spans: DataFrame
    _sheet_rows: DataFrame
    _on: Sequence[str]
    _rules: Rules

    def loadable(self) -> DataFrame:
        """Return the rows of `tables` with status `ok`."""
        return self.tables.filter("status = 'ok'")

    def rows(self, tables: DataFrame | None = None) -> DataFrame:
        """Return each row's position, `row_no` and `fields`, for a subset of `loadable()` (all by default)."""
        return self._read(self._spans_of(tables)).drop("cells")

    def keyed_rows(self, tables: DataFrame | None = None) -> DataFrame:
        """Like `rows`, with the `index_col` field also exposed as `key_text`."""
        key_text = scrub_null_tokens(
            get("cells", "key_pos"), self._rules.whole_cell_tokens
        )
        return (
            self._read(self._spans_of(tables), "key_pos")
            .withColumn("key_text", key_text)
            .drop("cells", "key_pos")
        )

    def stored_rows(self) -> DataFrame:
        """Like `rows`, with the fields converted to the target's storage format."""
        if not self._rules.escape_text:
            return self.rows().withColumn("fields", transform("fields", blank_to_null))
        unicode_flags = flag_unicode_columns(
            col("structure"), self._rules.unicode_keywords
        )
        rows = self._read(
            self._spans_of(self.loadable().withColumn("is_unicode", unicode_flags)),
            "is_unicode",
        )
        return rows.withColumn(
            "fields", to_database_fields(rows.fields, rows.is_unicode)
        ).drop("cells", "is_unicode")

    def tail(self, count: int = 5) -> DataFrame:
        """Return the last `count` rows of each table, with `from_end` equal to 1 for the final row."""
        offset = expr(f"greatest(rows_prepared - {count:d} - rows_above, 0)")
        spans = self._spans_of(None).withColumns(
            {name: col(name) + offset for name in ("first_row", "rows_above")}
        )
        return self._read(spans, "rows_prepared").selectExpr(
            "table_name",
            "CAST(rows_prepared - row_no AS int) AS from_end",
            "row_no",
            "fields",
        )

    def table(self, name: str) -> DataFrame:
        """Return a single table, with one string column per name in its `structure`."""
        table_df = self.loadable().filter(col("table_name") == name)
        metadata = table_df.select("structure").first()
        if metadata is None:
            raise KeyError(f"{name} is not a loadable table")
        return expand_fields_to_columns(self.rows(table_df), metadata.structure)

    def _spans_of(self, tables: DataFrame | None) -> DataFrame:
        tables = self.loadable() if tables is None else tables
        return (
            self._spans.filter("NOT cut_off")
            .drop("body_rows")
            .join(tables, "table_name")
        )

    def _read(self, spans: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the rows within `spans`, including their raw `cells` and their span's `passthrough_cols`."""
        extra_keys = [name for name in self._on if name not in SOURCE_KEY]
        spans = spans.select(
            *SHEET_KEY,
            *extra_keys,
            "first_row",
            "end_row",
            "rows_above",
            "width",
            *passthrough_cols,
        )
        return join_rows_to_spans(self._sheet_rows, spans, self._on).select(
            *ROW_POSITION_KEY,
            *extra_keys,
            expr("rows_above + row_idx - first_row AS row_no"),
            clean_fields(self._rules).alias("fields"),
            "cells",
            *passthrough_cols,
        )


def prepare_tables(
    sources: DataFrame,
    rows: DataFrame,
    rules: Rules = LEGACY,
    on: Sequence[str] = SOURCE_KEY,
    faults: DataFrame | None = None,
) -> PreparedTables:
    """Prepare decoded sheets for loading.

    Selects sheets, skips header rows, unions the sheets, resizes rows to the declared columns, scrubs null
    tokens and truncates at the first blank key.

    Args:
        sources: A manifest, with a `read_error` for each source whose files could not be decoded.
        on: The join keys between rows and sources. With `["url"]`, one decoded file can feed many tables.
        faults: Additional errors, as `table_name` and `read_error` pairs.
    """
    spans = with_span_offsets(compute_sheet_stats(sources, rows, rules, on), rules)
    return PreparedTables(
        stage(_compute_table_status(sources, spans, faults), "tables"),
        spans,
        rows,
        on,
        rules,
    )


def validate_tables(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Check each table independently to determine whether it can be loaded.

    `status` is the first of the following that applies:
        bad_settings: The sources declare conflicting columns or keys, or the key is not a declared column.
        read_error: A source could not be decoded.
        missing_sheet: A workbook lacks the sheet that its source selects.
        no_rows: There are no rows below the header rows.
        too_narrow: Every row has fewer cells than there are declared columns.
        ok: All checks passed.
    """
    sheet_stats = compute_sheet_stats(sources, rows, LEGACY).withColumn(
        "cut_off", lit(False)
    )
    return _compute_table_status(sources, sheet_stats).select(
        "table_name", "status", "sources", "body_rows"
    )


def _compute_table_status(
    sources: DataFrame, spans: DataFrame, faults: DataFrame | None = None
) -> DataFrame:
    workbooks = spans.groupBy(*SOURCE_KEY, "member_idx").agg(
        expr("bool_or(selected) AS has_sheet"),
        expr("sum(body_rows) AS body_rows"),
        expr("sum(IF(cut_off, 0, end_row - first_row)) AS rows_prepared"),
        expr("max(widest) AS widest"),
    )
    # Union the source settings, workbook statistics and errors so that one aggregation combines them without a join.
    inputs = [
        sources.withColumn("layout", struct("structure", "index_col")),
        workbooks.drop("source_idx"),
        faults,
    ]
    inputs = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), filter(None, inputs)
    )
    tables = inputs.groupBy("table_name").agg(
        F.count("layout").alias("sources"),
        F.min("layout").alias("layout"),
        F.max("layout").alias("other_layout"),
        F.min("read_error").alias("read_error"),
        expr("bool_and(has_sheet) AS has_sheets"),
        expr("sum(body_rows) AS body_rows"),
        expr("sum(rows_prepared) AS rows_prepared"),
        expr("max(widest) AS widest"),
    )
    status_expr = """CASE
        WHEN layout <> other_layout OR NOT array_contains(layout.structure, layout.index_col) THEN 'bad_settings'
        WHEN read_error IS NOT NULL THEN 'read_error'
        WHEN NOT has_sheets THEN 'missing_sheet'
        WHEN body_rows = 0 THEN 'no_rows'
        WHEN widest < array_size(layout.structure) THEN 'too_narrow'
        ELSE 'ok' END AS status"""
    return tables.fillna(0, ["body_rows", "rows_prepared", "widest"]).selectExpr(
        "table_name",
        status_expr,
        "sources",
        "body_rows",
        "rows_prepared",
        "layout.*",
        "read_error",
    )
