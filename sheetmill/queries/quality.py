"""Data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.plans import validation
from sheetmill.queries.inputs import read_decoded_sheets, prepare_sheets
from sheetmill.reports import register, tables
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.tables import read_table, read_tables


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each table."""
    return tables.find_duplicate_keys(prepare_sheets(spark, data_dir))


def key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing ranges in each table's sequential keys."""
    return tables.find_key_gaps(prepare_sheets(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header drift by comparing each sheet's header with the most common header in its table."""
    return tables.detect_header_drift(*read_decoded_sheets(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the prepared tables."""
    return tables.profile_columns(prepare_sheets(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each column of the prepared tables."""
    return tables.infer_column_types(prepare_sheets(spark, data_dir))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count for each column of the raw tables."""
    return tables.approx_column_distincts(read_table(spark, data_dir, "sheet_rows"))


def validate_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the register columns, quarantine invalid rows, and return each row's validation errors."""
    return validation.validate_register(
        read_table(spark, data_dir, "register_rows"), Warehouse.temporary(spark)
    )


def validate_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the tax arrears amounts, quarantine rows that do not reconcile, and return each row's status."""
    return validation.validate_arrears(
        read_table(spark, data_dir, "tax_arrears"), Warehouse.temporary(spark)
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register codes that have no match in the classifier lookup tables."""
    return register.find_unknown_codes(
        *read_tables(
            spark, data_dir, "register_rows", "classifier_codes", "territories"
        )
    )
