"""End-to-end load jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from sheetmill.functions.text import blank_to_null
from sheetmill.layouts import Layout
from sheetmill.operators.sheets import ROW_POSITION_KEY
from sheetmill.plans import load, publications, resume, snapshots
from sheetmill.queries.inputs import (
    ARREARS_PREFIXES,
    CLASSIFIER_PREFIXES,
    REGISTER_PORTAL,
    TAXPAYER_PREFIXES,
    prepare_sheets,
    build_recorded_web,
)
from sheetmill.reports.register import collect_snapshot_dates
from sheetmill.reports.runs import get_run_progress
from sheetmill.rules import LEGACY, LOSSLESS, Rules
from sheetmill.sinks.targets import TargetStore
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.tables import read_table


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, prepare and reload every table in the job catalog, and return a per-table report."""
    job_files_df = read_table(spark, data_dir, "job_files")
    return load.run_all_jobs(
        job_files_df, build_recorded_web(spark, data_dir), Warehouse.temporary(spark)
    )


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalog tables using the legacy rules and return the stored rows."""
    return _load_stored_rows(spark, data_dir, LEGACY).select(
        "table_name", "row_no", "fields"
    )


def load_all_tables_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalog tables using the lossless rules and return the stored rows with their source positions."""
    return _load_stored_rows(spark, data_dir, LOSSLESS).select(
        *ROW_POSITION_KEY, "fields"
    )


def load_company_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every edition of the company register linked from the portal pages into the warehouse."""
    pages_df = read_table(spark, data_dir, "portal_pages")
    web_client = build_recorded_web(spark, data_dir)
    return publications.load_company_register(
        pages_df, REGISTER_PORTAL, web_client, Warehouse.temporary(spark)
    )


def load_taxpayer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six unreliable taxpayer tables and return the union of their rows."""
    dfs_by_layout = _load_publications(spark, data_dir, TAXPAYER_PREFIXES)
    taxpayer_dfs = (
        df.select(
            lit(layout.name).alias("list_name"),
            "url",
            "row_no",
            array(*layout.columns).alias("fields"),
        )
        for layout, df in dfs_by_layout.items()
    )
    return reduce(DataFrame.union, taxpayer_dfs)


def load_tax_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two tax arrears tables from separate sheets of the same workbooks and return the union of their rows."""
    dfs_by_layout = _load_publications(spark, data_dir, ARREARS_PREFIXES)
    arrears_dfs = (
        df.select(lit(layout.name).alias("list_name"), "*")
        for layout, df in dfs_by_layout.items()
    )
    return reduce(DataFrame.union, arrears_dfs)


def load_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six code lists and return the union of their rows. `territory_parts` is null except for territories."""
    dfs_by_layout = _load_publications(spark, data_dir, CLASSIFIER_PREFIXES)
    classifier_dfs = []
    for layout, df in dfs_by_layout.items():
        code_col, *other_cols = layout.columns
        part_cols = [name for name in other_cols if not name.startswith("name_")]
        classifier_dfs.append(
            df.select(
                lit(layout.name).alias("classifier"),
                "url",
                "row_no",
                df[code_col].alias("code"),
                "name_kaz",
                "name_rus",
                (
                    array(*part_cols) if part_cols else lit(None).cast("array<string>")
                ).alias("territory_parts"),
            )
        )
    return reduce(DataFrame.union, classifier_dfs)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted halfway, resume it, and report which run completed each table."""
    prepared = prepare_sheets(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    resume.simulate_partial_load(prepared, warehouse)
    # Resume twice to exercise idempotency: the first run completes the load and the second is a no-op.
    for _ in range(2):
        resume.resume_load(prepared, Warehouse(spark, warehouse.root))
    return resume.get_load_progress(warehouse)


def log_running_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before any table is stored, rerun the load, and report per-table progress from the audit log."""
    job_files_df = read_table(spark, data_dir, "job_files")
    web_client = build_recorded_web(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    resume.simulate_crash_before_store(job_files_df, web_client, warehouse)
    load.run_all_jobs(job_files_df, web_client, warehouse)
    return get_run_progress(warehouse.audit.read())


def count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prepared tables and return the stored row count of each table, or 0 for failed tables."""
    prepared = prepare_sheets(spark, data_dir)
    store = Warehouse.temporary(spark).targets
    store.reload(prepared.rows(), prepared.loadable().select(*load.TARGET_COLUMNS))
    return store.count(prepared.tables.select("table_name"))


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the unreliable taxpayer lists with each weekly snapshot in order and return the final state."""
    taxpayers_df = read_table(spark, data_dir, "listed_taxpayers")
    store = TargetStore(
        spark, Warehouse.temporary(spark).path("lists"), key="list_name"
    )
    for snapshot_date in collect_snapshot_dates(taxpayers_df):
        snapshots.refresh_lists(
            taxpayers_df.filter(taxpayers_df.snapshot_date == snapshot_date), store
        )
    stored_df = store.rows() if store.loads else taxpayers_df
    return stored_df.withColumn("list_name", blank_to_null(stored_df.list_name))


def _load_stored_rows(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load.run_all_jobs(
        read_table(spark, data_dir, "job_files"),
        build_recorded_web(spark, data_dir),
        warehouse,
        rules,
    )
    return warehouse.targets.rows()


def _load_publications(
    spark: SparkSession, data_dir: str, prefixes: dict[Layout, str]
) -> dict[Layout, DataFrame]:
    web_client = build_recorded_web(spark, data_dir)
    return publications.load_publications(
        prefixes,
        web_client.downloads,
        web_client,
        Warehouse.temporary(spark),
        keep_failed=False,
    )
