"""Reports on the contents of source files, changes between downloads and staging path collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from sheetmill.functions.file_names import file_extension
from sheetmill.functions.text import hash_cells
from sheetmill.operators.ordering import with_running_aggregates
from sheetmill.operators.sheets import with_sheet_and_row_numbers
from sheetmill.scratch import stage
from sheetmill.sources.archives import expand_archives
from sheetmill.sources.routing import WORKBOOK_EXTENSIONS
from sheetmill.sources.web import IS_SUCCESSFUL_RESPONSE
from sheetmill.sources.workbooks import scan_workbooks

_ARRIVAL_ORDER = ["fetched_at", "download_id"]


def detect_source_changes(downloads: DataFrame) -> DataFrame:
    """Count content changes per URL, and set `needs_reload` if the latest successful fetch was a change."""
    digests = downloads.selectExpr(
        "url",
        *_ARRIVAL_ORDER,
        f"IF({IS_SUCCESSFUL_RESPONSE}, unhex(sha2(body, 256)), NULL) AS digest",
    )
    fetches = with_running_aggregates(
        stage(digests, "digests"),
        ["url"],
        _ARRIVAL_ORDER,
        lasts={"previous": col("digest")},
    )
    last_success_changed = "max_by(is_change, struct(fetched_at, download_id)) FILTER (WHERE digest IS NOT NULL)"
    return (
        fetches.withColumn(
            "is_change", expr("digest IS NOT NULL AND NOT digest <=> previous")
        )
        .groupBy("url")
        .agg(
            count("*").alias("fetches"),
            count("digest").alias("good_fetches"),
            count_distinct("digest").alias("versions"),
            count_if("is_change").alias("changes"),
            expr("max(IF(is_change, fetched_at, NULL)) AS last_changed_at"),
            expr(f"coalesce({last_success_changed}, false) AS needs_reload"),
        )
    )


def diff_republished_rows(downloads: DataFrame) -> DataFrame:
    """Count the rows kept, added and removed in each download relative to the previous download of the same URL.

    Rows are compared by content, as multisets, regardless of position or file format.
    """
    download_key = ["url", *_ARRIVAL_ORDER]
    rows = scan_workbooks(downloads, download_key).filter("size(cells) > 0")
    hash_counts = stage(
        rows.groupBy(*download_key, hash_cells(rows.cells).alias("row")).count(),
        "row-counts",
    )
    row_totals = hash_counts.groupBy(*download_key).agg(F.sum("count").alias("total"))
    lag_columns = {"previous_id": col("download_id"), "previous_total": col("total")}
    pairs = stage(
        with_running_aggregates(
            row_totals, ["url"], _ARRIVAL_ORDER, lasts=lag_columns
        ).filter("previous_id IS NOT NULL"),
        "pairs",
    )
    unchanged_counts = (
        hash_counts.join(pairs.select("download_id", "previous_id"), "download_id")
        .join(
            hash_counts.selectExpr(
                "download_id AS previous_id", "row", "count AS count_before"
            ),
            ["previous_id", "row"],
        )
        .groupBy("download_id")
        .agg(expr("sum(least(count, count_before)) AS rows_kept"))
    )
    return (
        pairs.join(unchanged_counts, "download_id", "left")
        .fillna(0, ["rows_kept"])
        .selectExpr(
            "download_id",
            "url",
            "previous_id",
            "rows_kept",
            "total - rows_kept AS rows_added",
            "previous_total - rows_kept AS rows_removed",
        )
    )


def summarize_member_types(downloads: DataFrame) -> DataFrame:
    """Summarize the files in readable archives by extension, and flag the extensions loaded as workbooks."""
    members = expand_archives(downloads, []).filter("NOT is_folder")
    return (
        members.groupBy(file_extension(members.member_name).alias("extension"))
        .agg(count("*").alias("members"), F.sum("size_bytes").alias("size_bytes"))
        .withColumn("kept", col("extension").isin(*WORKBOOK_EXTENSIONS))
    )


def stack_downloads(downloads: DataFrame) -> DataFrame:
    """Concatenate each download's sheets into rows of `row_no`, `sheet_no` and `cells`, applying no job settings."""
    rows = stage(scan_workbooks(downloads, ["download_id"]), "scanned")
    table_rows = rows.selectExpr("*", "download_id AS table_name", "0L AS source_idx")
    return with_sheet_and_row_numbers(table_rows).select(
        "download_id", "row_no", "sheet_no", "cells"
    )


def find_staging_collisions(workbooks: DataFrame) -> DataFrame:
    """Find workbooks of the same table that would overwrite each other if staged by file name."""
    versions = (
        workbooks.filter("staged_path IS NOT NULL")
        .groupBy("table_name", "staged_path", "sha256")
        .agg(count("*").alias("copies"), F.max("workbook_no").alias("last_no"))
    )
    return (
        versions.groupBy("table_name", "staged_path")
        .agg(
            F.sum("copies").alias("workbooks"),
            count("*").alias("contents"),
            F.max("last_no").alias("survivor_no"),
            expr("sum(copies) - max_by(copies, last_no) AS overwritten"),
        )
        .filter("workbooks > 1")
    )
