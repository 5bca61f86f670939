"""Resume an interrupted load."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheetmill.operators.ordering import with_row_index
from sheetmill.operators.prepare import PreparedTables
from sheetmill.plans.load import TARGET_COLUMNS, run_all_jobs
from sheetmill.scratch import stage
from sheetmill.sinks.tables import PendingWrite
from sheetmill.sinks.targets import TargetStore
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.web import Web


def resume_load(
    prepared: PreparedTables, warehouse: Warehouse, since_load: int = 1
) -> None:
    """Store the prepared tables that are not yet committed in the warehouse's ledger.

    Uncommitted output from the interrupted run is ignored, and committed tables are not rewritten.

    Args:
        since_load: The `load_no` at which the interrupted run started. Tables last loaded before it are also reloaded.
    """
    store = warehouse.targets
    pending = prepared.loadable()
    if store.loads:
        committed = store.ledger().filter(col("load_no") >= since_load)
        pending = stage(pending.join(committed, "table_name", "left_anti"), "pending")
        if pending.isEmpty():
            return
    with warehouse.audit.start_run() as run:
        run.record_failed_tables(prepared.tables)
        run.record_counts(
            store.reload(prepared.rows(pending), pending.select(*TARGET_COLUMNS))
        )


def simulate_partial_load(prepared: PreparedTables, warehouse: Warehouse) -> None:
    """Write all tables but commit only the first half, ordered by name. Used for recovery testing."""
    tables = prepared.loadable()
    first_half = with_row_index(tables, ["status"], ["table_name"], "nth").filter(
        col("nth") < tables.count() // 2
    )
    warehouse.targets.finish(
        warehouse.targets.write(prepared.rows()), first_half.select(*TARGET_COLUMNS)
    )


def simulate_crash_before_store(
    job_files: DataFrame, web: Web, warehouse: Warehouse
) -> None:
    """Run `run_all_jobs` and simulate a process kill once all tables are prepared. Used for recovery testing."""
    crashing_warehouse = Warehouse(warehouse.spark, warehouse.root)
    crashing_warehouse.targets = _CrashingStore(
        warehouse.spark, warehouse.path("targets")
    )
    with suppress(_SimulatedCrash):
        run_all_jobs(job_files, web, crashing_warehouse)


def get_load_progress(warehouse: Warehouse) -> DataFrame:
    """Return each committed table's load number as `finished_by`, with a recomputed `rows_stored` count."""
    store = warehouse.targets
    return store.count(
        store.ledger().selectExpr("table_name", "load_no AS finished_by")
    )


class _SimulatedCrash(BaseException):
    """Extends `BaseException` to bypass `except Exception` handlers, as a process kill would."""


class _CrashingStore(TargetStore):
    def write(self, rows: DataFrame) -> PendingWrite:
        raise _SimulatedCrash
