"""Queries on unreliable taxpayers, their owners and their tax arrears."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.reports import arrears, ownership, taxpayers
from sheetmill.sources.tables import read_table, read_tables


def list_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the taxpayers that enter, stay on, leave and return to each list."""
    return taxpayers.count_list_movements(
        read_table(spark, data_dir, "listed_taxpayers")
    )


def screen_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every company against the latest snapshot of each list."""
    return taxpayers.screen_companies(
        *read_tables(
            spark, data_dir, "register_rows", "listed_taxpayers", "tax_arrears"
        )
    )


def match_listed_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match list entries without a known BIN to the register by name."""
    return taxpayers.match_listed_by_name(
        *read_tables(spark, data_dir, "listed_taxpayers", "register_rows")
    )


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of listed taxpayers connected by shared owners."""
    return ownership.find_owner_groups(read_table(spark, data_dir, "listed_taxpayers"))


def pseudo_company_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-owner hops from each listed taxpayer to the nearest known sham company."""
    return ownership.compute_distance_to_list(
        read_table(spark, data_dir, "listed_taxpayers"), "PSEUDO_COMPANY"
    )


def arrears_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly tax arrears by region, by sector, by both and overall."""
    return arrears.arrears_rollup(read_table(spark, data_dir, "tax_arrears"))


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest debtors in each region."""
    return arrears.top_debtors(
        *read_tables(spark, data_dir, "tax_arrears", "register_rows")
    )


def approx_arrears_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of tax arrears per list snapshot and sector."""
    return arrears.approx_arrears_quantiles(read_table(spark, data_dir, "tax_arrears"))
