"""Generate job files, mainly for publications whose URLs change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    create_map,
    expr,
    lit,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from sheetmill.folders import HadoopDirectory
from sheetmill.functions.file_names import build_source_location
from sheetmill.layouts import REGISTER, Layout
from sheetmill.operators.latest import get_latest_rows
from sheetmill.plans.publications import edition_table_name
from sheetmill.scratch import stage
from sheetmill.sinks.audit import AuditLog
from sheetmill.sinks.landing import safe_file_name
from sheetmill.sources.catalog import parse_job_files
from sheetmill.sources.files import read_files, write_files
from sheetmill.sources.links import Portal, extract_page_links
from sheetmill.sources.web import IS_SUCCESSFUL_RESPONSE, Web


def fetch_pages(urls: DataFrame, web: Web) -> DataFrame:
    """Fetch UTF-8 portal pages. `page_id` is a hash of the URL, which keeps table names stable across runs.

    Raises:
        ConnectionError: If a page cannot be fetched, so that an outage is not mistaken for a page without links.
    """
    pages = web.fetch(urls).selectExpr(
        "shiftrightunsigned(xxhash64(url), 1) AS page_id",
        "url",
        "current_timestamp() AS fetched_at",
        f"IF({IS_SUCCESSFUL_RESPONSE}, make_valid_utf8(CAST(body AS string)), NULL) AS html",
    )
    pages = stage(pages, "pages")
    if failed_page := pages.filter("html IS NULL").first():
        raise ConnectionError(f"could not fetch {failed_page.url}")
    return pages


def update_jobs(
    pages: DataFrame,
    portal: Portal,
    job_folder: str,
    audit: AuditLog,
    table_name: Column | None = None,
    layout: Layout = REGISTER,
) -> DataFrame:
    """Write a JSON job file for each portal page's latest snapshot, and return the jobs parsed from those files.

    The file name is derived from the page URL, so a newer snapshot overwrites the previous definition. A page
    whose link container is missing is logged as an error, and its job file defines no table.

    Args:
        table_name: Expression over `page_id` and `url` for the target table name. Defaults to `edition_table_name`.
        layout: Layout of the files that the pages link to.
    """
    folder = HadoopDirectory(pages.sparkSession, job_folder)
    folder.create()
    with audit.start_run() as run:
        jobs = get_latest_page_links(pages, portal)
        name = (
            edition_table_name(jobs.page_id, layout)
            if table_name is None
            else table_name
        )
        has_container = jobs.hrefs.isNotNull()
        job_json = when(
            has_container,
            build_job_json(name, layout, transform("hrefs", portal.url_of)),
        ).otherwise("{}")
        files = jobs.select(
            jobs.url.alias("page_url"),
            has_container.alias("has_container"),
            *_job_file_columns(folder, jobs.url, job_json),
        )
        written = stage(write_files(files), "job-files")
        run.record(
            written.filter("NOT has_container"),
            "fetch",
            "ERROR",
            expr("'no link container: ' || page_url"),
        )

    job_files = read_files(
        written.withColumn("job_file", substring_index("path", "/", -1))
    )
    return parse_job_files(
        job_files.withColumn("content", col("content").cast("string")),
        keep=["page_url"],
    ).select(
        "page_url",
        "table_name",
        "store",
        "urls",
        "sheet",
        "skip_row",
        "last_row",
        "index_col",
        "structure",
    )


def get_latest_page_links(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return `page_id`, `url` and `hrefs` for the latest snapshot of each page."""
    latest_pages = get_latest_rows(
        pages, ["url"], ["fetched_at", "page_id"], ["page_id"]
    )
    return extract_page_links(
        pages.join(latest_pages, "page_id", "left_semi").select(
            "page_id", "url", "html"
        ),
        portal,
    )


def define_job(
    spark: SparkSession,
    job_folder: str,
    table_name: str,
    layout: Layout,
    urls: Sequence[str],
) -> None:
    """Create or overwrite the job file for a publication with a known layout and static URLs."""
    name = lit(table_name)
    job_json = build_job_json(name, layout, lit(list(urls)))
    write_files(
        spark.range(1).select(
            *_job_file_columns(HadoopDirectory(spark, job_folder), name, job_json)
        )
    ).count()


def build_job_json(table_name: Column, layout: Layout, urls: Column) -> Column:
    """Build the JSON job definition for a table whose URLs all share one layout."""

    def repeat_per_url(value: object, data_type: str) -> Column:
        return array_repeat(lit(value).cast(data_type), size(urls))

    settings = struct(
        urls.alias("urls"),
        lit(list(layout.structure)).alias("structure"),
        lit(layout.index_col).alias("index_col"),
        build_source_location(lit("data"), table_name, "/").alias("store"),
        repeat_per_url(layout.sheet, "string").alias("sheet"),
        repeat_per_url(layout.skip_row, "int").alias("skip_row"),
        repeat_per_url(None, "int").alias("last_row"),
    )
    return to_json(create_map(table_name, settings), {"pretty": "true"})


def _job_file_columns(
    folder: HadoopDirectory, base_name: Column, job_json: Column
) -> list[Column]:
    path = concat(lit(f"{folder.location}/"), safe_file_name(base_name), lit(".json"))
    return [path.alias("path"), job_json.cast("binary").alias("content")]
