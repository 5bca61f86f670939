"""Streaming queries, each replaying a stored table through a job in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.queries.inputs import read_job_catalog
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.tables import read_table, read_tables
from sheetmill.streaming.companies import ListingAlerts, RegisterUpsert
from sheetmill.streaming.downloads import LandFiles, RefreshOnArrival, StageRows
from sheetmill.streaming.job import replay
from sheetmill.streaming.runs import ErrorWindows, ReconcileCounts


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the catalog's tables as their source downloads arrive."""
    job = RefreshOnArrival(
        Warehouse.temporary(spark), read_job_catalog(spark, data_dir)
    )
    return replay(read_table(spark, data_dir, "downloads"), job)


def stream_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each distinct version of every URL once."""
    return replay(
        read_table(spark, data_dir, "downloads"), LandFiles(Warehouse.temporary(spark))
    )


def stream_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load decoded rows into the staging table and report what each download added."""
    return replay(
        read_table(spark, data_dir, "downloads"), StageRows(Warehouse.temporary(spark))
    )


def stream_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert register rows and return the latest record for each company."""
    return replay(
        read_table(spark, data_dir, "register_rows"),
        RegisterUpsert(Warehouse.temporary(spark)),
    )


def stream_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each registered company and each list it appeared on."""
    listed_df, register_df = read_tables(
        spark, data_dir, "listed_taxpayers", "register_rows"
    )
    return replay(listed_df, ListingAlerts(Warehouse.temporary(spark), register_df))


def stream_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each prepared row count was confirmed within the time limit."""
    return replay(
        read_table(spark, data_dir, "run_log"),
        ReconcileCounts(Warehouse.temporary(spark)),
    )


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and warnings per hourly window and stage."""
    return replay(
        read_table(spark, data_dir, "run_log"), ErrorWindows(Warehouse.temporary(spark))
    )
