"""Queries that transform decoded sheets into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, size

from sheetmill.layouts import REGISTER
from sheetmill.operators import cuts, prepare, sheets
from sheetmill.operators.sheets import ROW_POSITION_KEY
from sheetmill.queries.inputs import read_decoded_sheets, prepare_sheets
from sheetmill.scratch import stage
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.tables import read_table

_RAW_ROW_COLUMNS = (*ROW_POSITION_KEY, "sheet_name", "cells")


def prepare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, numbered rows of every loadable table."""
    return prepare_sheets(spark, data_dir).rows()


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's validation status and write an ERROR to the audit log for each failed table."""
    with Warehouse.temporary(spark).audit.start_run() as run:
        table_status_df = stage(
            prepare.validate_tables(*read_decoded_sheets(spark, data_dir)), "tables"
        )
        run.record_failed_tables(table_status_df)
    return table_status_df


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the raw rows within each table."""
    return sheets.with_sheet_and_row_numbers(
        read_table(spark, data_dir, "sheet_rows").select(*ROW_POSITION_KEY)
    )


def select_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the sheets selected by each source, including header rows."""
    return sheets.filter_selected_sheets(
        _read_rows_with_options(spark, data_dir)
    ).select(*_RAW_ROW_COLUMNS)


def skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the header rows from every sheet of each source, without applying sheet selection."""
    return sheets.skip_header_rows(_read_rows_with_options(spark, data_dir)).select(
        *_RAW_ROW_COLUMNS
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each source's sheet selection, skip the header rows, and limit the result to `last_row`."""
    selected_df = sheets.filter_selected_sheets(
        _read_rows_with_options(spark, data_dir)
    )
    return sheets.limit_rows(sheets.skip_header_rows(selected_df)).select(
        *_RAW_ROW_COLUMNS
    )


def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate or pad each row to its declared column count, and report the number of extra or missing cells."""
    cells, width = col("cells"), col("width")
    return _read_rows_with_options(spark, data_dir).select(
        *ROW_POSITION_KEY,
        sheets.resize_cells(cells, width).alias("fields"),
        (coalesce(array_size(cells), lit(0)) - width).alias("surplus"),
    )


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand `fields` into named columns for all prepared tables declared with the register schema."""
    prepared = prepare_sheets(spark, data_dir)
    register_tables_df = prepared.loadable().filter(
        col("structure") == lit(list(REGISTER.structure))
    )
    return sheets.expand_fields_to_columns(
        prepared.rows(register_tables_df), REGISTER.columns, ["table_name", "row_no"]
    )


def cut_table_at_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each table at its first blank key, including tables that would fail to load."""
    return cuts.truncate_table_at_blank_key(*read_decoded_sheets(spark, data_dir))


def cut_sheet_at_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each sheet independently at the blank key that marks its footer."""
    return cuts.truncate_sheet_at_blank_key(*read_decoded_sheets(spark, data_dir))


def trim_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each table's first blank key and the number of rows dropped by truncation."""
    return cuts.compute_truncation_stats(*read_decoded_sheets(spark, data_dir))


def rows_lost_to_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with a non-blank key that are dropped by table-level truncation."""
    return cuts.find_truncated_rows(*read_decoded_sheets(spark, data_dir))


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows of each prepared table."""
    return prepare_sheets(spark, data_dir).tail(5)


def _read_rows_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    sources_df, rows_df = read_decoded_sheets(spark, data_dir)
    return sheets.join_source_options(
        rows_df, sources_df.withColumn("width", size("structure"))
    )
