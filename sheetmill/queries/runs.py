"""Queries for monitoring load runs."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.reports import runs
from sheetmill.sources.tables import read_table


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prepared and stored row counts for each run and table."""
    return runs.reconcile_counts(read_table(spark, data_dir, "run_log"))


def count_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log events by run and severity."""
    return runs.count_levels(read_table(spark, data_dir, "run_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration, error and warning counts, and completion status."""
    return runs.summarize_runs(read_table(spark, data_dir, "run_log"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load duration statistics per table and stage."""
    return runs.compute_stage_durations(read_table(spark, data_dir, "run_log"))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's freshness, including consecutive failures and whether its weekly refresh is overdue."""
    return runs.compute_table_freshness(read_table(spark, data_dir, "run_log"))


def row_count_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loads whose row count dropped sharply compared with the table's recent baseline."""
    return runs.detect_row_count_drops(read_table(spark, data_dir, "run_log"))
