"""Machine learning jobs. Each trains on a subset of its input and returns predictions for the full input."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.learning import companies, messages, sheets
from sheetmill.queries.inputs import read_decoded_sheets
from sheetmill.sources.tables import read_table, read_tables


def learn_skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of header rows to skip in each sheet."""
    return sheets.learn_skip_rows(*read_decoded_sheets(spark, data_dir))


def learn_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sheet as one of the known column layouts."""
    return sheets.learn_sheet_layout(*read_decoded_sheets(spark, data_dir))


def learn_activity_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's activity division from its name."""
    return companies.predict_activity_division(
        read_table(spark, data_dir, "register_rows")
    )


def learn_listing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each company appears on a list of unreliable taxpayers."""
    return companies.predict_listing_risk(
        *read_tables(spark, data_dir, "register_rows", "listed_taxpayers")
    )


def group_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error and warning messages from all runs by cause."""
    return messages.group_error_messages(read_table(spark, data_dir, "run_log"))
