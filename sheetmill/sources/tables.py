"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sheetmill.layouts import ARREARS_LIST_LAYOUTS, REGISTER
from sheetmill.session import apply_workload_settings


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "job_files": "job_file string, content string",
    "job_edits": "edit_id bigint, job_file string, content string",
    "portal_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "downloads": (
        "download_id bigint, url string, fetched_at timestamp, http_status int, "
        "content_disposition string, body binary"
    ),
    "sheet_sources": (
        "table_name string, source_idx bigint, url string, sheet string, skip_row int, last_row int, "
        "structure array<string>, index_col string, read_error string"
    ),
    "sheet_rows": (
        "table_name string, source_idx bigint, member_idx int, sheet_idx int, sheet_name string, "
        "row_idx bigint, cells array<string>"
    ),
    "register_rows": f"record_id bigint, snapshot_date date, {_string_columns_ddl(REGISTER.columns)}",
    "listed_taxpayers": (
        "entry_id bigint, list_name string, snapshot_date date, num string, bin string, rnn string, "
        "taxpayer_organization string, taxpayer_name string, owner_name string, owner_iin string, "
        "owner_rnn string, document_no string, document_date string, violation_type string"
    ),
    "tax_arrears": (
        f"arrear_id bigint, list_name string, snapshot_date date, {_string_columns_ddl(ARREARS_LIST_LAYOUTS[0].columns)}"
    ),
    "classifier_codes": "line_id bigint, classifier string, code string, name_kaz string, name_rus string",
    "territories": (
        "line_id bigint, te string, ab string, cd string, ef string, hij string, k string, "
        "name_kaz string, name_rus string, nn string"
    ),
    "run_log": (
        "log_id bigint, run_id bigint, ts timestamp, table_name string, stage string, severity string, "
        "message string, row_total bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids schema inference from the Parquet footers."""
    return (
        apply_workload_settings(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
