"""Main pipeline: fetch, prepare and reload every table in the job catalog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, size

from sheetmill.functions.text import blank_to_null
from sheetmill.operators.prepare import PreparedTables, prepare_tables
from sheetmill.operators.sheets import SOURCE_KEY
from sheetmill.rules import LEGACY, Rules
from sheetmill.scratch import stage
from sheetmill.sinks.audit import Run
from sheetmill.sinks.database import Database
from sheetmill.sinks.targets import TargetStore
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.archives import CONTAINER_IDX
from sheetmill.sources.catalog import (
    expand_sources,
    job_problems,
    list_problems,
    parse_job_files,
    filter_valid_jobs,
    resolve_definitions,
)
from sheetmill.sources.routing import route_detail, route_files
from sheetmill.sources.web import Web
from sheetmill.sources.workbooks import decode_downloads, collect_selected_sheets
from sheetmill.threads import run_concurrently

TARGET_COLUMNS = ("table_name", "structure", "rows_prepared")


def run_all_jobs(
    job_files: DataFrame,
    web: Web,
    warehouse: Warehouse,
    rules: Rules = LEGACY,
    database: Database | None = None,
) -> DataFrame:
    """Reload the tables defined in the job files into the warehouse, or into `database` if given.

    The number of Spark jobs is independent of the number of tables. Each URL is fetched and decoded once, even
    if several tables use it. Each table is validated before its target is modified; a failed table keeps its
    existing rows and does not affect the others. Audit events are flushed at the end of each stage.

    Returns:
        One row per table with its `status` and, for stored tables, `rows_read`, `rows_prepared` and `rows_stored`.
        The status is `invalid_job`, `fetch_failed`, `unreadable`, `bad_layout`, `store_failed` or `stored`.
    """
    with warehouse.audit.start_run() as run:
        catalog, manifest = read_catalog(job_files, warehouse, run)
        prepared = prepare_responses(
            manifest, fetch_and_store_responses(manifest, web, warehouse), run, rules
        )
        if database:
            counts = store_in_database(prepared, database, run)
        else:
            counts = store_tables(prepared, warehouse.targets, run)
    return _build_load_report(catalog, prepared.tables, counts)


def read_catalog(
    job_files: DataFrame, warehouse: Warehouse, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Run the start stage: log job file errors, and return the catalog and the source manifest of its valid jobs."""
    jobs = warehouse.table("jobs")
    jobs.replace(resolve_definitions(parse_job_files(job_files)))
    problems = list_problems(jobs.read()).withColumn(
        "table_name", blank_to_null(col("table_name"))
    )
    run.record(problems, "start", "ERROR", concat_ws(": ", "problem", "job_file"))
    run.flush()
    return jobs.read().filter("error IS NULL"), expand_sources(
        filter_valid_jobs(jobs.read())
    )


def fetch_and_store_responses(
    manifest: DataFrame, web: Web, warehouse: Warehouse
) -> DataFrame:
    """Fetch each URL in the manifest once and persist the responses for `read_raw_files`."""
    responses = warehouse.table("responses")
    responses.replace(web.fetch(manifest, collect_selected_sheets()))
    return responses.read()


def read_raw_files(warehouse: Warehouse) -> DataFrame:
    """Return the raw response for each source of each table, as fetched by the latest `run_all_jobs`."""
    sources = expand_sources(filter_valid_jobs(warehouse.table("jobs").read())).select(
        *SOURCE_KEY, "url"
    )
    return sources.join(warehouse.table("responses").read(), "url")


def prepare_responses(
    manifest: DataFrame, responses: DataFrame, run: Run, rules: Rules = LEGACY
) -> PreparedTables:
    """Log each source's fetch outcome, decode one response per URL and prepare the manifest's tables."""
    run.record_fetches(manifest.join(get_fetch_outcomes(responses, rules), "url"))
    decode = partial(stage, decode_downloads(responses, ["url"], rules), "decoded")
    _, decoded = run_concurrently(manifest.sparkSession, run.flush, decode)
    return prepare_decoded(manifest, decoded, run, rules)


def get_fetch_outcomes(
    responses: DataFrame, rules: Rules, *extra_cols: str
) -> DataFrame:
    """Return each response's `url` and `route`, with the reason for any failure or rejection in `detail`."""
    return route_files(responses, rules).select(
        "url", *extra_cols, "route", route_detail().alias("detail")
    )


def prepare_decoded(
    manifest: DataFrame, decoded: DataFrame, run: Run, rules: Rules = LEGACY
) -> PreparedTables:
    """Run the prepare stage on decoded rows keyed by URL, logging each bad file and each table's outcome.

    Rejected files and archives without workbooks are skipped. Any other problem, or a `read_error` in the
    manifest, fails the table.
    """
    problems = decoded.filter("problem IS NOT NULL").select("url", "problem", "detail")
    problems = stage(
        problems.join(manifest.select(*SOURCE_KEY, "url"), "url"), "file-problems"
    )
    read_errors = problems.filter(
        "problem NOT IN ('rejected', 'no_workbook')"
    ).selectExpr(
        "table_name",
        "IF(problem = 'failed', 'fetch_failed', 'unreadable') AS read_error",
    )
    rows = decoded.filter(col("member_idx") > CONTAINER_IDX).drop("problem", "detail")
    prepared = prepare_tables(manifest, rows, rules, on=["url"], faults=read_errors)

    # A table with a failed fetch never reached the prepare stage, so log its other file problems under fetch.
    decode_problems = problems.filter("problem NOT IN ('failed', 'rejected')").join(
        prepared.tables, "table_name"
    )
    run.record_file_problems(
        decode_problems, expr("IF(read_error <=> 'fetch_failed', 'fetch', 'prepare')")
    )
    run.record_failed_tables(prepared.tables)
    run.record_prepared(prepared.loadable())
    run.flush()
    return prepared


def store_rows(
    rows: DataFrame, tables: DataFrame, targets: TargetStore, run: Run
) -> DataFrame:
    """Run the store and verify stages. Equivalent to `TargetStore.reload` with audit logging."""
    pending_write = targets.write(rows)
    run.record(tables, "store", "INFO", "rows written")
    _, counts = run_concurrently(
        rows.sparkSession, run.flush, partial(targets.finish, pending_write, tables)
    )
    run.record_verified(counts)
    return counts


def store_tables(prepared: PreparedTables, targets: TargetStore, run: Run) -> DataFrame:
    """Overwrite every loadable table and log the result of its row count check."""
    return store_rows(
        prepared.stored_rows().drop("url"),
        prepared.loadable().select(*TARGET_COLUMNS),
        targets,
        run,
    )


def store_in_database(
    prepared: PreparedTables, database: Database, run: Run
) -> DataFrame:
    """Load the prepared tables like `store_tables`, but into existing database tables."""
    return record_outcomes(
        database.load(prepared.stored_rows(), prepared.loadable()), run
    )


def record_outcomes(outcomes: DataFrame, run: Run) -> DataFrame:
    """Log the store and verify events for a `Database.load` result, and return the result unchanged."""
    severity = expr("IF(error IS NULL, 'INFO', 'ERROR')")
    run.record(outcomes, "store", severity, expr("coalesce(error, 'rows written')"))
    run.record_verified(outcomes.filter("error IS NULL"))
    return outcomes


def _build_load_report(
    catalog: DataFrame, tables: DataFrame, counts: DataFrame
) -> DataFrame:
    status_expr = """CASE
        WHEN read_error IS NOT NULL THEN read_error
        WHEN status <> 'ok' THEN 'bad_layout'
        WHEN rows_stored = rows_prepared THEN 'stored'
        ELSE 'store_failed' END AS status"""
    attempted_jobs = tables.join(
        counts.select("table_name", "rows_stored"), "table_name", "left"
    ).selectExpr(
        "table_name",
        status_expr,
        "IF(status = 'ok', body_rows, NULL) AS rows_read",
        "IF(status = 'ok', rows_prepared, NULL) AS rows_prepared",
        "rows_stored",
    )
    invalid_jobs = catalog.filter(size(job_problems()) > 0).selectExpr(
        "table_name", "'invalid_job' AS status"
    )
    return attempted_jobs.unionByName(invalid_jobs, allowMissingColumns=True)
