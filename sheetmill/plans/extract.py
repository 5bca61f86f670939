"""Extract stage: fetch the sources in a manifest and persist the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when

from sheetmill.functions.file_names import attachment_name, build_source_location
from sheetmill.operators.ordering import with_row_index
from sheetmill.operators.sheets import SOURCE_KEY, join_source_options
from sheetmill.scratch import stage
from sheetmill.sinks.landing import LandingFolder
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.archives import extract_workbooks, size_and_digest
from sheetmill.sources.routing import route_detail, route_files
from sheetmill.sources.web import IS_SUCCESSFUL_RESPONSE, Web
from sheetmill.sources.workbooks import outline_workbooks


def fetch_urls(manifest: DataFrame, web: Web) -> DataFrame:
    """Request each distinct URL once and return its `outcome`: `ok`, `http_error` or `no_response`."""
    is_success = expr(IS_SUCCESSFUL_RESPONSE)
    outcomes = web.fetch(manifest).select(
        "url",
        when(is_success, "ok")
        .when(isnull("http_status"), "no_response")
        .otherwise("http_error")
        .alias("outcome"),
        "download_id",
        "http_status",
        when(is_success, attachment_name(col("content_disposition"))).alias(
            "file_name"
        ),
        *size_and_digest(when(is_success, col("body"))),
    )
    url_counts = manifest.groupBy("url").agg(count("*").alias("uses"))
    return url_counts.join(stage(outcomes, "outcomes"), "url")


def route_downloads(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign each download a file name and route, and log an audit ERROR for each failed or rejected one."""
    with warehouse.audit.start_run() as run:
        routed = stage(
            route_files(downloads).withColumn("detail", route_detail()).drop("body"),
            "routes",
        )
        run.record_file_problems(
            routed.filter("detail IS NOT NULL").withColumnRenamed("route", "problem")
        )
    return routed.select("download_id", "file_name", "extension", "route")


def land_and_scan_files(
    manifest: DataFrame, web: Web, landing: LandingFolder
) -> DataFrame:
    """Write each successfully fetched payload to the landing folder, then reconcile its files with the manifest."""
    payloads = route_files(web.fetch(manifest)).filter("route <> 'failed'")
    payloads = stage(
        payloads.selectExpr("url", "file_name", "body AS content"), "payloads"
    )
    landing.land_files(
        join_source_options(payloads, manifest.select(*SOURCE_KEY, "url"), ["url"]),
        ["source_idx"],
    )
    landed = (
        landing.scan_files()
        .filter("content IS NOT NULL")
        .select(*SOURCE_KEY, "file_name", *size_and_digest("content"))
    )
    return manifest.join(landed, list(SOURCE_KEY), "left").selectExpr(
        *SOURCE_KEY, "sha256 IS NOT NULL AS landed", "file_name", "size_bytes", "sha256"
    )


def download_and_extract(
    manifest: DataFrame, web: Web, warehouse: Warehouse
) -> DataFrame:
    """Extract each source's workbooks to the warehouse's `staging` folder and return the staged files' metadata."""
    staging = LandingFolder(warehouse.spark, warehouse.path("staging"))
    with warehouse.audit.start_run() as run:
        files = _join_source_metadata(
            stage(extract_workbooks(web.fetch(manifest), ["url"]), "workbooks"),
            manifest,
        )
        run.record_file_problems(files)
        workbooks = files.filter("problem IS NULL").drop("problem", "detail")
        staging.land_files(
            workbooks.withColumnRenamed("member_name", "file_name"),
            ["source_idx", "member_idx"],
        )
    staged_files = staging.scan_files()
    return _number_workbooks(
        stage(
            staged_files.select("*", *size_and_digest("content")).drop("content"),
            "staged",
        )
    )


def list_workbooks(manifest: DataFrame, web: Web) -> DataFrame:
    """List the workbooks that `download_and_extract` would stage, without writing the files."""
    workbooks = extract_workbooks(web.fetch(manifest), ["url"]).filter(
        "problem IS NULL"
    )
    digests = stage(
        workbooks.select(
            "url", "member_idx", "member_name", *size_and_digest("content")
        ),
        "digests",
    )
    return _number_workbooks(_join_source_metadata(digests, manifest))


def quarantine_files(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write every unusable download or workbook to `quarantined_files`, including its raw bytes."""
    bad_files = outline_workbooks(
        extract_workbooks(downloads, ["download_id", "url"])
    ).filter("problem IS NOT NULL")
    quarantine = warehouse.table("quarantined_files")
    quarantine.replace(
        bad_files.selectExpr(
            "download_id", "member_idx", "url", "problem AS reason", "detail", "content"
        )
    )
    return quarantine.read().drop("content")


def _join_source_metadata(workbooks: DataFrame, manifest: DataFrame) -> DataFrame:
    files = join_source_options(
        workbooks,
        manifest.select(*SOURCE_KEY, "url", "sheet", "skip_row", "store"),
        ["url"],
    )
    return files.withColumn(
        "staged_path", build_source_location(col("store"), col("member_name"), "/")
    ).drop("store")


def _number_workbooks(workbooks: DataFrame) -> DataFrame:
    return with_row_index(
        workbooks, ["table_name"], ["source_idx", "member_idx"], "workbook_no"
    ).select(
        *SOURCE_KEY,
        "member_idx",
        "workbook_no",
        "staged_path",
        "sheet",
        "skip_row",
        "size_bytes",
        "sha256",
    )
