"""Command-line interface. Run with `python -m sheetmill <command>` or through `spark-submit`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from configparser import ConfigParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetmill.layouts import LAYOUTS, REGISTER
from sheetmill.plans.job_updates import define_job, fetch_pages, update_jobs
from sheetmill.plans.load import run_all_jobs
from sheetmill.queries import (
    catalog,
    files,
    learning,
    loads,
    quality,
    register,
    runs,
    sheets,
    streams,
    taxpayers,
    text,
)
from sheetmill.rules import LEGACY, LOSSLESS
from sheetmill.session import build_session
from sheetmill.sinks.database import Database
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.catalog import (
    merge_catalogs,
    parse_job_files,
    read_job_folder,
    validate_jobs,
)
from sheetmill.sources.links import Portal
from sheetmill.sources.tables import SCHEMAS
from sheetmill.sources.web import LiveWeb, RecordedWeb, Web
from sheetmill.streaming.downloads import RefreshOnArrival
from sheetmill.streaming.job import watch_folder

_RULE_SETS = {"legacy": LEGACY, "lossless": LOSSLESS}
_QUERY_MODULES = (
    loads,
    catalog,
    files,
    sheets,
    text,
    quality,
    register,
    taxpayers,
    runs,
    streams,
    learning,
)
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any table or job file failed to load."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("sheetmill").setLevel(logging.INFO)
    return options.command(spark or build_session(), options) or 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch, prepare and reload every table of a job folder."""
    job_files_df = read_job_folder(spark, options.jobs)
    warehouse = Warehouse(spark, options.warehouse)
    report_df = run_all_jobs(
        job_files_df,
        _create_web_client(spark, options),
        warehouse,
        _RULE_SETS[options.rules],
        _database(spark, options),
    )
    return _report_problems(
        report_df.filter("status <> 'stored'").select("table_name", "status")
    )


def _check_jobs(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate the files in a job folder and list any errors, without fetching anything."""
    return _report_problems(
        validate_jobs(parse_job_files(read_job_folder(spark, options.jobs)))
    )


def _update_jobs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Scrape pages of a portal and write a job file for each."""
    portal = Portal(
        options.root_url,
        options.container_tag,
        options.container_id,
        options.link_pattern,
    )
    if options.pages:
        pages_df = spark.read.schema(SCHEMAS["portal_pages"]).parquet(options.pages)
    else:
        pages_df = fetch_pages(
            spark.createDataFrame(zip(options.page_url), "url string"),
            _create_web_client(spark, options),
        )
    table_name = lit(options.table_name) if options.table_name else None
    audit = Warehouse(spark, options.warehouse).audit
    jobs_df = update_jobs(
        pages_df, portal, options.jobs, audit, table_name, LAYOUTS[options.layout]
    )
    jobs_df.selectExpr("page_url", "table_name", "size(urls) AS sources").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _define_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a job file for a publication with a known layout."""
    define_job(
        spark,
        options.jobs,
        options.table_name or options.layout,
        LAYOUTS[options.layout],
        options.url,
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload the tables of a job folder as Parquet files of downloads arrive in an inbox."""
    warehouse = Warehouse(spark, options.warehouse)
    definitions_df = merge_catalogs(
        parse_job_files(read_job_folder(spark, options.jobs))
    )
    job = RefreshOnArrival(
        warehouse, definitions_df, _RULE_SETS[options.rules], _database(spark, options)
    )
    trigger = {"processingTime": options.every} if options.every else {}
    downloads_stream = watch_folder(spark, options.inbox, SCHEMAS["downloads"])
    job.start(
        downloads_stream, warehouse.path("checkpoints/watch"), **trigger
    ).awaitTermination()


def _table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or export one stored table, with its named columns."""
    _write_or_show(
        Warehouse(spark, options.warehouse).targets.table(options.name), options
    )


def _count(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the stored rows of every table in a job folder."""
    tables_df = merge_catalogs(
        parse_job_files(read_job_folder(spark, options.jobs))
    ).select("table_name")
    database = _database(spark, options)
    count_rows = (
        database.count_tables
        if database
        else Warehouse(spark, options.warehouse).targets.count
    )
    _write_or_show(count_rows(tables_df), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job or report over a folder of input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    shared_options = {
        "jobs": {"required": True, "help": "folder of JSON and INI job files"},
        "warehouse": {
            "required": True,
            "help": "folder for stored tables, raw files and the audit log",
        },
        "rules": {
            "choices": _RULE_SETS,
            "default": "legacy",
            "help": "how to clean the data (default: legacy)",
        },
        "recorded": {
            "help": "Parquet table of downloads that answers requests instead of the web"
        },
        "timeout": {
            "type": float,
            "default": LiveWeb.timeout,
            "help": "seconds to wait for a server",
        },
        "database": {
            "help": "INI file with a [database] section: use its tables instead of the warehouse's"
        },
        "output": {
            "help": "write the whole result here as Parquet, instead of showing its first rows"
        },
    }
    parser = argparse.ArgumentParser(prog="sheetmill")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    add_command(
        "run", _run, "jobs", "warehouse", "rules", "recorded", "timeout", "database"
    )
    add_command("check-jobs", _check_jobs, "jobs")
    update_parser = add_command(
        "update-jobs", _update_jobs, "jobs", "warehouse", "recorded", "timeout"
    )
    pages_group = update_parser.add_mutually_exclusive_group(required=True)
    pages_group.add_argument(
        "--page-url", action="append", help="a page to fetch; may be repeated"
    )
    pages_group.add_argument(
        "--pages", help="Parquet table of pages that were fetched earlier"
    )
    update_parser.add_argument(
        "--root-url", required=True, help="what to put in front of each link"
    )
    update_parser.add_argument(
        "--table-name",
        help="the target of a single page, instead of <layout>_<page id>",
    )
    update_parser.add_argument("--layout", default=REGISTER.name, choices=LAYOUTS)
    for setting in ("container_tag", "container_id", "link_pattern"):
        update_parser.add_argument(
            f"--{setting.replace('_', '-')}", default=getattr(Portal, setting)
        )
    define_parser = add_command("define-job", _define_job, "jobs")
    define_parser.add_argument("--layout", required=True, choices=LAYOUTS)
    define_parser.add_argument(
        "--url", required=True, action="append", help="a source; may be repeated"
    )
    define_parser.add_argument(
        "--table-name", help="the target, if not named like the layout"
    )
    watch_parser = add_command(
        "watch", _watch, "jobs", "warehouse", "rules", "database"
    )
    watch_parser.add_argument("--inbox", required=True)
    watch_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up once",
    )
    add_command("table", _table, "warehouse", "output").add_argument("name")
    add_command("count", _count, "jobs", "warehouse", "database", "output")
    query_parser = add_command("query", _query, "output")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="folder of input tables")
    return parser


def _create_web_client(spark: SparkSession, options: argparse.Namespace) -> Web:
    if options.recorded:
        return RecordedWeb(
            spark.read.schema(SCHEMAS["downloads"]).parquet(options.recorded)
        )
    return LiveWeb(timeout=options.timeout)


def _database(spark: SparkSession, options: argparse.Namespace) -> Database | None:
    """Build a `Database` from the INI file, if given. Extra settings such as `user` become JDBC properties."""
    if not options.database:
        return None
    config = ConfigParser(interpolation=None)
    config.optionxform = str
    with open(options.database, encoding="utf-8") as config_file:
        config.read_file(config_file)
    settings = dict(config["database"])
    converters = dict.fromkeys(
        ["url", "text_type", "large_text_type", "unicode_function"], str
    )
    converters |= dict.fromkeys(["max_text_size", "connections"], int)
    converters["truncate"] = lambda value: config.BOOLEAN_STATES[value.lower()]
    database_kwargs = {
        name: convert(settings.pop(name))
        for name, convert in converters.items()
        if name in settings
    }
    return Database(spark, properties=settings, **database_kwargs)


def _report_problems(errors_df: DataFrame) -> int:
    error_count = errors_df.count()
    if error_count:
        print(f"{error_count} could not be loaded:")
        errors_df.orderBy(*errors_df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    return int(error_count > 0)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
