"""Queries for downloading files, extracting archives and reading workbooks."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.plans import extract
from sheetmill.queries.inputs import build_job_manifest, build_recorded_web
from sheetmill.reports import sources
from sheetmill.sinks.landing import LandingFolder
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources import archives, routing, workbooks
from sheetmill.sources.tables import read_table

_DOWNLOAD_KEY = ["download_id"]


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each URL in the catalog once and return the result of each request."""
    return extract.fetch_urls(
        build_job_manifest(spark, data_dir), build_recorded_web(spark, data_dir)
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, extension and processing route of each download."""
    return extract.route_downloads(
        _read_downloads(spark, data_dir), Warehouse.temporary(spark)
    )


def recover_attachment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a file name for each download, even if its HTTP header is malformed or missing."""
    return routing.recover_attachment_names(_read_downloads(spark, data_dir))


def land_and_scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source's payload to the landing folder, then scan the files and match them to the manifest."""
    landing = LandingFolder(spark, Warehouse.temporary(spark).path("landing"))
    return extract.land_and_scan_files(
        build_job_manifest(spark, data_dir),
        build_recorded_web(spark, data_dir),
        landing,
    )


def download_and_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the workbooks of every valid table definition, with their source options."""
    manifest_df = build_job_manifest(spark, data_dir, sound_only=True)
    return extract.download_and_extract(
        manifest_df, build_recorded_web(spark, data_dir), Warehouse.temporary(spark)
    )


def inherit_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks of every valid table definition with their source options (dry run, no files are staged)."""
    return extract.list_workbooks(
        build_job_manifest(spark, data_dir, sound_only=True),
        build_recorded_web(spark, data_dir),
    )


def staging_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks whose file names collide within the same table."""
    return sources.find_staging_collisions(inherit_options(spark, data_dir))


def changed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which URLs were republished with different content."""
    return sources.detect_source_changes(_read_downloads(spark, data_dir))


def republished_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that changed between consecutive versions of each URL."""
    return sources.diff_republished_rows(_read_downloads(spark, data_dir))


def expand_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each downloaded ZIP archive."""
    return archives.expand_archives(
        _read_downloads(spark, data_dir), _DOWNLOAD_KEY, ".zip"
    )


def expand_rar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each downloaded RAR archive."""
    return archives.expand_archives(
        _read_downloads(spark, data_dir), _DOWNLOAD_KEY, ".rar"
    )


def extract_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata for each downloaded workbook, whether standalone or inside an archive."""
    workbooks_df = archives.extract_workbooks(
        _read_downloads(spark, data_dir), _DOWNLOAD_KEY
    ).filter("problem IS NULL")
    return workbooks_df.select(
        "download_id",
        "member_idx",
        workbooks_df.member_name.alias("workbook_name"),
        workbooks.detect_content_format(workbooks_df.content).alias("content_format"),
        *archives.size_and_digest("content"),
    )


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive members by file extension and report whether a load keeps or silently drops them."""
    return sources.summarize_member_types(_read_downloads(spark, data_dir))


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable downloads and workbooks, and return the rejection reasons."""
    return extract.quarantine_files(
        _read_downloads(spark, data_dir), Warehouse.temporary(spark)
    )


def list_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets of each workbook with the dimensions of their used range."""
    return workbooks.list_sheets(_read_downloads(spark, data_dir), _DOWNLOAD_KEY)


def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all XLSX workbooks as text."""
    return workbooks.scan_workbooks(
        _read_downloads(spark, data_dir), _DOWNLOAD_KEY, "xlsx"
    )


def scan_xls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all legacy XLS workbooks as text."""
    return workbooks.scan_workbooks(
        _read_downloads(spark, data_dir), _DOWNLOAD_KEY, "xls"
    )


def stack_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and number the rows of all XLS and XLSX sheets in each download."""
    return sources.stack_downloads(_read_downloads(spark, data_dir))


def cells_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook cell with its stored type and text value."""
    return workbooks.cells_as_text(_read_downloads(spark, data_dir), _DOWNLOAD_KEY)


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "downloads")
