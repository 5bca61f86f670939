"""Shared constants and helpers for building query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.layouts import (
    ARREARS_LIST_LAYOUTS,
    CLASSIFIER_LAYOUTS,
    TAXPAYER_LIST_LAYOUTS,
)
from sheetmill.operators.prepare import PreparedTables, prepare_tables
from sheetmill.scratch import stage
from sheetmill.sources.catalog import (
    expand_sources,
    merge_catalogs,
    parse_job_files,
    filter_valid_jobs,
)
from sheetmill.sources.links import Portal
from sheetmill.sources.tables import read_table, read_tables
from sheetmill.sources.web import RecordedWeb

# Base URLs of the two publishers.
STATISTICS_OFFICE_URL = "https://stat.example"
TAX_OFFICE_URL = "https://tax.example"
REGISTER_PORTAL = Portal(STATISTICS_OFFICE_URL)
# URL prefix of each predefined publication, keyed by layout.
TAXPAYER_PREFIXES = {
    layout: f"{TAX_OFFICE_URL}/lists/{layout.name}/" for layout in TAXPAYER_LIST_LAYOUTS
}
ARREARS_PREFIXES = dict.fromkeys(
    ARREARS_LIST_LAYOUTS, f"{TAX_OFFICE_URL}/lists/TAX_ARREARS/"
)
CLASSIFIER_PREFIXES = {
    layout: f"{STATISTICS_OFFICE_URL}/codes/{layout.name}/"
    for layout in CLASSIFIER_LAYOUTS
}


def read_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_catalogs(parse_job_files(read_table(spark, data_dir, "job_files")))


def build_job_manifest(
    spark: SparkSession, data_dir: str, sound_only: bool = False
) -> DataFrame:
    catalog_df = read_job_catalog(spark, data_dir)
    return stage(
        expand_sources(filter_valid_jobs(catalog_df) if sound_only else catalog_df),
        "manifest",
    )


def build_recorded_web(spark: SparkSession, data_dir: str) -> RecordedWeb:
    return RecordedWeb(read_table(spark, data_dir, "downloads"))


def read_decoded_sheets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the source manifest and the rows of the decoded sheets."""
    return read_tables(spark, data_dir, "sheet_sources", "sheet_rows")


def prepare_sheets(spark: SparkSession, data_dir: str) -> PreparedTables:
    return prepare_tables(*read_decoded_sheets(spark, data_dir))
