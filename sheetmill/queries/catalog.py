"""Queries for the job catalog and the portal pages used to generate it."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.layouts import REGISTER, Layout
from sheetmill.plans import job_updates
from sheetmill.plans.job_specs import TableSpec, get_linked_urls, regenerate_jobs
from sheetmill.queries.inputs import (
    ARREARS_PREFIXES,
    CLASSIFIER_PREFIXES,
    REGISTER_PORTAL,
    TAXPAYER_PREFIXES,
    read_job_catalog,
)
from sheetmill.scratch import stage
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources import catalog, links
from sheetmill.sources.tables import read_table


def merge_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the job files and return the highest-precedence definition of each table."""
    return read_job_catalog(spark, data_dir)


def validate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job files and table definitions that fail validation."""
    return catalog.validate_jobs(
        catalog.parse_job_files(read_table(spark, data_dir, "job_files"))
    )


def expand_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table and source URL, with the options for that URL."""
    return catalog.expand_sources(read_job_catalog(spark, data_dir))


def discover_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the download links from each page of the register portal."""
    return links.discover_links(
        read_table(spark, data_dir, "portal_pages"), REGISTER_PORTAL
    )


def update_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a job file for each page of the register portal, and return the jobs."""
    pages_df = read_table(spark, data_dir, "portal_pages")
    warehouse = Warehouse.temporary(spark)
    return job_updates.update_jobs(
        pages_df, REGISTER_PORTAL, warehouse.path("jobs"), warehouse.audit
    )


def regenerate_job_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the job files for all 15 publications, then read them back and return their sources."""
    pages_df = read_table(spark, data_dir, "portal_pages")
    jobs_dir = Warehouse.temporary(spark).path("jobs")
    urls_df = stage(
        read_table(spark, data_dir, "downloads").select("url").distinct(), "known-urls"
    )

    def build_table_specs(prefixes: dict[Layout, str]) -> list[TableSpec]:
        return [
            TableSpec(layout, urls_df.filter(urls_df.url.startswith(prefix)))
            for layout, prefix in prefixes.items()
        ]

    specs = {
        "register": [TableSpec(REGISTER, get_linked_urls(pages_df, REGISTER_PORTAL))],
        "taxpayers": build_table_specs(TAXPAYER_PREFIXES | ARREARS_PREFIXES),
        "classifiers": build_table_specs(CLASSIFIER_PREFIXES),
    }
    if failures := {
        name: reason
        for name, reason in regenerate_jobs(spark, specs, jobs_dir).items()
        if reason
    }:
        raise RuntimeError(f"job files could not be written: {failures}")
    jobs_df = catalog.merge_catalogs(
        catalog.parse_job_files(catalog.read_job_folder(spark, jobs_dir))
    )
    return catalog.expand_sources(jobs_df, "job_file").selectExpr(
        *(
            "table_name",
            "source_idx",
            "job_file",
            "url",
            "sheet",
            "skip_row",
            "last_row",
        ),
        "transform(structure, name -> lower(name)) AS structure",
        "lower(index_col) AS index_col",
        "store",
    )
