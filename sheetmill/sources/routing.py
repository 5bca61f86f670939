"""Classify downloads by file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, when

from sheetmill.functions.file_names import (
    attachment_name,
    file_extension,
    resolve_file_name,
)
from sheetmill.rules import LEGACY, Rules
from sheetmill.sources.web import IS_SUCCESSFUL_RESPONSE

# Supported file extensions.
WORKBOOK_EXTENSIONS = (".xls", ".xlsx")
ARCHIVE_EXTENSIONS = (".rar", ".zip")


def extension_of(file_name: Column, rules: Rules) -> Column:
    """Return the file extension, lowercased if `rules.recover_names` is set."""
    return (
        lower(file_extension(file_name))
        if rules.recover_names
        else file_extension(file_name)
    )


def route_files(responses: DataFrame, rules: Rules = LEGACY) -> DataFrame:
    """Add `file_name`, `extension` and a `route`: `workbook`, `archive`, `rejected` or `failed`.

    A successful response with no file name is routed to `failed`, or to `rejected` if `rules.recover_names` is set.
    """
    header = col("content_disposition")
    extension = col("extension")
    is_usable = expr(IS_SUCCESSFUL_RESPONSE)
    if rules.recover_names:
        file_name = resolve_file_name(header, col("url"))["file_name"]
    else:
        file_name = attachment_name(header)
        is_usable = is_usable & col("file_name").isNotNull()
    route = (
        when(~is_usable, "failed")
        .when(extension.isin(*WORKBOOK_EXTENSIONS), "workbook")
        .when(extension.isin(*ARCHIVE_EXTENSIONS), "archive")
        .otherwise("rejected")
    )
    return (
        responses.withColumn("file_name", file_name)
        .withColumn("extension", extension_of(col("file_name"), rules))
        .withColumn("route", route)
    )


def route_detail() -> Column:
    """Return the reason a routed download failed or was rejected, or null otherwise."""
    return expr("""CASE
        WHEN route = 'rejected' THEN 'not a workbook or archive: ' || coalesce(file_name, 'no file name')
        WHEN route <> 'failed' THEN NULL
        WHEN http_status IS NULL THEN 'no response'
        WHEN http_status <> 200 THEN 'HTTP status ' || CAST(http_status AS string)
        WHEN body IS NULL THEN 'no body'
        ELSE 'no file name in the response' END""")


def recover_attachment_names(downloads: DataFrame) -> DataFrame:
    """Resolve the best available file name for each download and flag whether it `differs` from strict parsing."""
    header = col("content_disposition")
    resolved_df = downloads.withColumn("name", resolve_file_name(header, col("url")))
    return resolved_df.select(
        "download_id",
        "name.file_name",
        "name.origin",
        lower(file_extension(col("name.file_name"))).alias("extension"),
        (~col("name.file_name").eqNullSafe(attachment_name(header))).alias("differs"),
    )
