"""Predefined load pipelines for the publications in `sheetmill.layouts`."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)

from sheetmill.layouts import REGISTER, Layout
from sheetmill.operators.counts import with_stored_row_counts
from sheetmill.operators.ordering import with_running_aggregates
from sheetmill.operators.prepare import PreparedTables
from sheetmill.operators.sheets import expand_fields_to_columns
from sheetmill.plans.load import (
    prepare_responses,
    record_outcomes,
    store_in_database,
    store_rows,
)
from sheetmill.rules import LEGACY, Rules
from sheetmill.scratch import stage
from sheetmill.sinks.database import Database
from sheetmill.sinks.tables import PendingWrite, StoredTable
from sheetmill.sinks.targets import TargetStore
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.links import Portal, extract_page_links
from sheetmill.sources.web import Web
from sheetmill.sources.workbooks import collect_selected_sheets
from sheetmill.threads import run_concurrently

# Each URL is prepared as a separate table named "<layout name> <url>".
_LAYOUT_NAME_EXPR = "substring_index(table_name, ' ', 1)"


def load_company_register(
    pages: DataFrame,
    portal: Portal,
    web: Web,
    warehouse: Warehouse,
    rules: Rules = LEGACY,
    database: Database | None = None,
) -> DataFrame:
    """Load the register edition that each portal page links to, and return all stored editions.

    The `company_register` table has `page_id`, `row_no` and the register's columns. A failed edition keeps its
    existing rows. If `database` is given, each edition instead overwrites the database table named by
    `edition_table_name`, and the result of `Database.load` is returned.
    """
    store = TargetStore(
        warehouse.spark, warehouse.path("company_register"), key="page_id"
    )
    with warehouse.audit.start_run() as run:
        editions = extract_page_links(pages.select("page_id", "html"), portal)
        editions = stage(
            editions.withColumn("table_name", edition_table_name(col("page_id"))),
            "editions",
        )
        run.record(
            editions.filter("coalesce(array_size(hrefs), 0) = 0"),
            "fetch",
            "ERROR",
            "the page has no links",
        )
        links = editions.select(
            "table_name", posexplode("hrefs").alias("source_idx", "href")
        )
        manifest = links.withColumns(
            {"url": portal.url_of(col("href")), **_layout_settings(REGISTER)}
        )
        prepared = prepare_responses(
            manifest, web.fetch(manifest, collect_selected_sheets()), run, rules
        )
        if database:
            return store_in_database(prepared, database, run)

        page_id = substring_index("table_name", "_", -1).cast("bigint")
        rows = prepared.stored_rows().withColumn("page_id", page_id)
        targets = prepared.loadable().select(
            page_id.alias("page_id"), "table_name", "rows_prepared"
        )
        store_rows(
            expand_fields_to_columns(rows, REGISTER.columns, ["page_id", "row_no"]),
            targets,
            store,
            run,
        )
    return store.rows()


def load_publications(
    prefixes: Mapping[Layout, str],
    urls: DataFrame,
    web: Web,
    warehouse: Warehouse,
    rules: Rules = LEGACY,
    keep_failed: bool = True,
    database: Database | None = None,
) -> dict[Layout, DataFrame]:
    """Overwrite each layout's table with the rows from all URLs that start with the layout's prefix.

    Each URL's rows are trimmed and numbered independently. A URL that is unreadable, or whose stored and prepared
    row counts differ, is logged and does not block the others.

    Args:
        keep_failed: Whether to keep the existing rows of a failed URL, so that an outage causes no data loss.
        database: If given, overwrite its tables, named after the layouts, instead of the warehouse tables. They have
            no `url` column, so `keep_failed` leaves the entire table unchanged if any of its URLs fails.

    Returns:
        The stored table for each layout. Warehouse tables have `url`, `row_no` and the layout's columns.
    """
    tables = {layout: warehouse.table(layout.name.lower()) for layout in prefixes}
    with warehouse.audit.start_run() as run:
        manifest = stage(_manifest(prefixes, urls), "manifest")
        prepared = prepare_responses(
            manifest, web.fetch(manifest, collect_selected_sheets()), run, rules
        )
        if database:
            record_outcomes(
                _load_layouts(prepared, list(prefixes), database, keep_failed), run
            )
            return {layout: database.read(layout.name) for layout in prefixes}
        pending_writes = _write_by_layout(prepared.stored_rows(), tables)
        written = reduce(
            DataFrame.union,
            (
                pending.rows.select(_url_table_name(layout))
                for layout, pending in pending_writes.items()
            ),
        )
        counts = stage(
            with_stored_row_counts(prepared.tables, written, "table_name"), "counts"
        )
        failed = counts.filter("status <> 'ok' OR rows_stored <> rows_prepared")
        count_mismatch_by_layout = dict(
            failed.groupBy(expr(_LAYOUT_NAME_EXPR))
            .agg(expr("bool_or(status = 'ok')"))
            .collect()
        )
        for layout, table in tables.items():
            pending, keep_existing = (
                pending_writes[layout],
                keep_failed
                and table.version > 0
                and layout.name in count_mismatch_by_layout,
            )
            if keep_existing or count_mismatch_by_layout.get(layout.name):
                is_failed_url = _url_table_name(layout) == failed.table_name
                rows = pending.rows.join(failed, is_failed_url, "left_anti")
                pending = table.write(
                    rows.union(table.read().join(failed, is_failed_url, "left_semi"))
                    if keep_existing
                    else rows
                )
            table.publish(pending, replace=True)
        run.record_verified(counts.filter("status = 'ok'"))
    return {layout: table.read() for layout, table in tables.items()}


def edition_table_name(page_id: Column, layout: Layout = REGISTER) -> Column:
    """Return the table name for a page's edition: `<layout name>_<page_id>`."""
    return concat_ws("_", lit(layout.name), page_id)


def _manifest(prefixes: Mapping[Layout, str], urls: DataFrame) -> DataFrame:
    """Build a manifest with one single-source table for each URL and each layout whose prefix it matches."""
    layout_configs = [
        when(
            col("url").startswith(prefix),
            struct(
                _url_table_name(layout),
                *(
                    value.alias(name)
                    for name, value in _layout_settings(layout).items()
                ),
            ),
        )
        for layout, prefix in prefixes.items()
    ]
    matching_configs = inline(array_compact(array(*layout_configs)))
    return (
        urls.select("url")
        .distinct()
        .select("url", lit(0).alias("source_idx"), matching_configs)
    )


def _write_by_layout(
    rows: DataFrame, tables: Mapping[Layout, StoredTable]
) -> dict[Layout, PendingWrite]:
    """Write each layout's rows, partitioning them in one pass first so that each writer scans only its partition."""
    rows_with_layout = rows.selectExpr(
        f"{_LAYOUT_NAME_EXPR} AS layout", "url", "row_no", "fields"
    )
    partitioned = stage(rows_with_layout, "publications", partition_by="layout")

    def write_layout(layout: Layout) -> PendingWrite:
        layout_rows = partitioned.filter(partitioned.layout == layout.name)
        return tables[layout].write(
            expand_fields_to_columns(layout_rows, layout.columns, ["url", "row_no"])
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                rows.sparkSession, *(partial(write_layout, layout) for layout in tables)
            ),
        )
    )


def _load_layouts(
    prepared: PreparedTables,
    layouts: list[Layout],
    database: Database,
    keep_failed: bool,
) -> DataFrame:
    """Overwrite each layout's database table with the rows from all its URLs, numbered consecutively across URLs."""
    url_tables = prepared.tables.withColumn("ok", col("status") == "ok")
    url_tables = url_tables.selectExpr(
        "table_name",
        f"{_LAYOUT_NAME_EXPR} AS layout",
        "ok",
        "IF(ok, rows_prepared, 0) AS rows",
    )
    url_tables = with_running_aggregates(
        url_tables, ["layout"], ["table_name"], sums={"rows_before": col("rows")}
    )
    rows = prepared.stored_rows().join(url_tables, "table_name")
    layout_structures = [(layout.name, list(layout.structure)) for layout in layouts]
    totals = url_tables.groupBy("layout").agg(
        F.sum("rows").alias("rows_prepared"), bool_and("ok").alias("ok")
    )
    targets = database.spark.createDataFrame(
        layout_structures, "layout string, structure array<string>"
    )
    targets = targets.join(totals, "layout", "left").fillna(
        {"rows_prepared": 0, "ok": True}
    )
    return database.load(
        rows.selectExpr(
            "layout AS table_name", "rows_before + row_no AS row_no", "fields"
        ),
        targets.filter("ok" if keep_failed else "true").withColumnRenamed(
            "layout", "table_name"
        ),
    )


def _url_table_name(layout: Layout) -> Column:
    return concat(lit(f"{layout.name} "), "url").alias("table_name")


def _layout_settings(layout: Layout) -> dict[str, Column]:
    return {
        "sheet": lit(layout.sheet).cast("string"),
        "skip_row": lit(layout.skip_row),
        "last_row": lit(None).cast("int"),
        "structure": lit(list(layout.structure)),
        "index_col": lit(layout.index_col),
    }
