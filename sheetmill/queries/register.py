"""Queries for company register history and enrichment with classifier lookups."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.plans.snapshots import CompanyHistory, CompanyTable
from sheetmill.reports import classifiers, register
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.tables import read_table, read_tables


def upsert_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly snapshots in date order into a table of all companies ever seen in the register."""
    register_df = _read_register(spark, data_dir)
    company_table = CompanyTable(Warehouse.temporary(spark))
    for snapshot_date in register.collect_snapshot_dates(register_df):
        company_table.upsert(
            register_df.filter(register_df.snapshot_date == snapshot_date)
        )
    return company_table.read().drop("record_id")


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 company history from earlier snapshots, then apply the latest snapshot incrementally."""
    register_df = _read_register(spark, data_dir)
    history = CompanyHistory(Warehouse.temporary(spark))
    for snapshot_date in register.collect_snapshot_dates(register_df)[-2:]:
        history.extend(register_df.filter(register_df.snapshot_date <= snapshot_date))
    return history.read().select(
        "bin",
        "version_no",
        "valid_from",
        "valid_to",
        "record_id",
        "full_name_ru",
        "legal_address",
        "head_fio",
    )


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies added, removed or changed between consecutive weekly snapshots."""
    return register.diff_register_snapshots(_read_register(spark, data_dir))


def enrich_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each company with the official names of its activities, settlement and region."""
    return register.enrich_register(
        *read_tables(
            spark, data_dir, "register_rows", "classifier_codes", "territories"
        )
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies at each level of the territory hierarchy."""
    return register.territory_rollup(
        *read_tables(
            spark, data_dir, "register_rows", "listed_taxpayers", "territories"
        )
    )


def classifier_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a parent-child hierarchy from each flat code list."""
    return classifiers.build_classifier_tree(
        read_table(spark, data_dir, "classifier_codes")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent addresses, company heads and codes in the latest snapshot."""
    return register.mass_values(_read_register(spark, data_dir))


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate company names."""
    return register.find_similar_company_names(_read_register(spark, data_dir))


def _read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register_rows")
