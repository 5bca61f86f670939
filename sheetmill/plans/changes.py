"""Incremental load: reload only the tables whose definition or source files changed since their last load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from sheetmill.operators.latest import get_latest_rows
from sheetmill.plans.load import (
    fetch_and_store_responses,
    prepare_responses,
    read_catalog,
    store_tables,
)
from sheetmill.rules import LEGACY, Rules
from sheetmill.scratch import stage
from sheetmill.sinks.tables import MergeOnReadTable
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.routing import route_files
from sheetmill.sources.web import Web

_LINEAGE_SCHEMA = "table_name string, definition string, files array<bigint>, load_no int, loaded_by int"
_OUTCOME_EXPR = """CASE
    WHEN definition IS NULL THEN 'retired'
    WHEN files IS NULL THEN 'failed'
    WHEN load_no IS NULL THEN 'new'
    WHEN NOT definition <=> last.definition THEN 'redefined'
    WHEN files <> last.files THEN 'republished'
    ELSE 'unchanged' END AS outcome"""
_NEEDS_RELOAD = "outcome IN ('new', 'redefined', 'republished')"


def reload_changed_tables(
    job_files: DataFrame, web: Web, warehouse: Warehouse, rules: Rules = LEGACY
) -> DataFrame:
    """Run the load like `run_all_jobs`, but skip tables whose inputs have not changed.

    All URLs are fetched, but only the files of changed tables are decoded. Digests of each table's last loaded inputs
    are stored in the warehouse. A table that another job has since reloaded is treated as redefined.

    Returns:
        One row per table this job has ever seen, with its `outcome` and `loaded_by`, the 1-based number of the run
        that last loaded it. The outcome is `retired`, `failed`, `new`, `redefined`, `republished` or `unchanged`.
        Retired and failed tables keep their existing rows.
    """
    outcomes_table = warehouse.table(
        "change_outcomes", "table_name string, outcome string, loaded_by int"
    )
    lineage_table = MergeOnReadTable(
        warehouse.spark,
        warehouse.path("load_origins"),
        _get_latest_lineage,
        _LINEAGE_SCHEMA,
    )
    run_no = lit(outcomes_table.version + 1)
    with warehouse.audit.start_run() as run:
        catalog, manifest = read_catalog(job_files, warehouse, run)
        responses = fetch_and_store_responses(manifest, web, warehouse)
        tables = _compute_input_digests(catalog, manifest, responses, rules)
        tables = tables.join(
            outcomes_table.read().select("table_name"), "table_name", "full"
        )
        tables = tables.join(
            _get_last_loads(warehouse, lineage_table.read()), "table_name", "left"
        )
        tables = stage(
            tables.selectExpr(
                "table_name", "definition", "files", "last.loaded_by", _OUTCOME_EXPR
            ),
            "changes",
        )
        if not tables.filter(_NEEDS_RELOAD).isEmpty():
            reload_manifest = stage(
                manifest.join(tables.filter(_NEEDS_RELOAD), "table_name", "left_semi"),
                "due-sources",
            )
            prepared = prepare_responses(
                reload_manifest,
                responses.join(reload_manifest, "url", "left_semi"),
                run,
                rules,
            )
            stored = store_tables(prepared, warehouse.targets, run).filter(
                "rows_stored = rows_prepared"
            )
            stored = stored.select(
                "table_name", lit(warehouse.targets.loads).alias("load_no")
            )
            tables = tables.join(stored, "table_name", "left").withColumns(
                {
                    "outcome": expr(
                        f"IF({_NEEDS_RELOAD} AND load_no IS NULL, 'failed', outcome)"
                    ),
                    "loaded_by": when(isnull("load_no"), col("loaded_by")).otherwise(
                        run_no
                    ),
                }
            )
            lineage_table.upsert(tables.filter("load_no IS NOT NULL").drop("outcome"))
        outcomes_table.replace(tables.select(*outcomes_table.schema.names))
    return outcomes_table.read()


def add_target_stats(tables: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `rows_stored` and `checksum`, computed from each table's stored rows. Both are null for tables not stored.

    The checksum is the sum of the CRC-32 of each row's UTF-8 fields, joined by U+001F, with nulls as empty strings.
    """
    store = warehouse.targets
    if not store.loads:
        return tables.withColumns(
            dict.fromkeys(["rows_stored", "checksum"], lit(None).cast("bigint"))
        )
    rows = store.rows().selectExpr(
        "table_name",
        "1 AS rows",
        "crc32(binary(array_join(fields, chr(31), ''))) AS crc",
    )
    rows_by_table = rows.union(
        store.ledger().selectExpr("table_name", "0", "0")
    ).groupBy("table_name")
    stats = rows_by_table.agg(
        F.sum("rows").alias("rows_stored"), F.sum("crc").alias("checksum")
    )
    return tables.join(stats, "table_name", "left")


def _compute_input_digests(
    catalog: DataFrame, manifest: DataFrame, responses: DataFrame, rules: Rules
) -> DataFrame:
    """Hash all inputs of each table: its `definition` and, if the definition is valid, its source `files`."""
    config_cols = [
        "urls",
        "structure",
        "index_col",
        "sheet",
        "skip_row",
        *(["last_row"] if rules.honour_last_row else []),
    ]
    definition_hash = sha2(
        to_json(struct(*config_cols, lit(repr(rules)).alias("rules"))), 256
    )
    file_hashes = route_files(responses, rules).select(
        "url", "route", "extension", sha2("body", 256).alias("sha256")
    )
    # XOR is order-independent, so the hashes of a table with many sources can be aggregated across many tasks.
    hash_aggs = (
        bit_xor(xxhash64(lit(salt), "source_idx", "route", "extension", "sha256"))
        for salt in range(2)
    )
    table_hashes = (
        manifest.join(file_hashes, "url")
        .groupBy("table_name")
        .agg(array(*hash_aggs).alias("files"))
    )
    return catalog.select("table_name", definition_hash.alias("definition")).join(
        table_hashes, "table_name", "left"
    )


def _get_last_loads(warehouse: Warehouse, origins: DataFrame) -> DataFrame:
    """Return each stored table's current `load_no`, with that load's lineage, if recorded, in the `last` struct."""
    current_loads = (
        warehouse.targets.ledger() if warehouse.targets.loads else origins
    ).select("table_name", "load_no")
    lineage = origins.select(
        "table_name",
        "load_no",
        struct("definition", "files", "loaded_by").alias("last"),
    )
    return current_loads.join(lineage, ["table_name", "load_no"], "left")


def _get_latest_lineage(origins: DataFrame) -> DataFrame:
    return get_latest_rows(origins, ["table_name"], ["load_no"])
