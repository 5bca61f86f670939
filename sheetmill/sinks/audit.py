"""The audit log. It uses the `run_log` schema, so all run reports also work on sheetmill's own runs."""

import logging
import time
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from sheetmill.reports.runs import summarize_runs
from sheetmill.sinks.tables import StoredTable
from sheetmill.sources.tables import SCHEMAS

_logger = logging.getLogger(__name__)


class AuditLog(StoredTable):
    """A table of audit events for all runs against one warehouse."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMAS["run_log"])

    def start_run(self) -> "Run":
        return Run(self)


class Run:
    """Buffers the audit events of one run as DataFrames. Call `flush` after a stage to commit its events.

    Use it as a context manager. A run that raises is logged with a CRITICAL event and no `finish` event. If a run is
    killed, its log ends at the last flush. Earlier events are preserved in both cases.
    """

    def __init__(self, audit_log: AuditLog):
        self._log = audit_log
        self._events: list[DataFrame] = []
        self._folders: list[str] = []
        self.run_id = _now_micros()
        self._say("start", "INFO", "run begins")

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, _exc_type, error: BaseException | None, _traceback) -> None:
        if error is None:
            self._say("finish", "INFO", "run ends")
        elif isinstance(error, Exception):
            self._salvage()
            self._say(None, "CRITICAL", f"{type(error).__name__}: {error}")
        else:
            return
        self.flush()
        if _logger.isEnabledFor(logging.INFO):
            _logger.info(format_run_summary(self._log.read_folders(self._folders)))

    def flush(self) -> None:
        """Atomically append the buffered events to the log."""
        if not self._events:
            return
        log_id = xxhash64(
            lit(self.run_id), lit(len(self._folders)), monotonically_increasing_id()
        )
        events = reduce(DataFrame.union, self._events).withColumns(
            {"run_id": lit(self.run_id), "log_id": log_id}
        )
        pending_write = self._log.write(events)
        self._log.publish(pending_write, replace=False)
        self._events, self._folders = [], [*self._folders, pending_write.folder]

    def _salvage(self) -> None:
        """Flush each buffered DataFrame separately, since some may depend on the step that failed."""
        for events in self._events:
            self._events = [events]
            try:
                self.flush()
            except Exception as error:
                _logger.warning(
                    "some events of run %s could not be written: %s", self.run_id, error
                )
        self._events = []

    def record(
        self,
        df: DataFrame,
        stage: Column | str | None,
        severity: Column | str,
        message: Column | str,
        row_total: str | None = None,
    ) -> None:
        """Buffer one event per row of `df`, tagged with its `table_name` if that column exists."""
        table_name = col("table_name") if "table_name" in df.columns else lit(None)
        self._events.append(
            df.select(
                expr(f"timestamp_micros({_now_micros()}) AS ts"),
                table_name.cast("string").alias("table_name"),
                lit(stage).alias("stage"),
                lit(severity).alias("severity"),
                lit(message).alias("message"),
                expr(f"CAST({row_total or 'NULL'} AS bigint) AS row_total"),
            )
        )

    def record_file_problems(
        self, files: DataFrame, stage: Column | str = "fetch"
    ) -> None:
        """Record an ERROR for each row with a `problem`, downgraded to a WARNING for archives without workbooks."""
        severity = expr("IF(problem = 'no_workbook', 'WARNING', 'ERROR')")
        message = concat_ws(": ", "problem", "url", "detail")
        self.record(files.filter("problem IS NOT NULL"), stage, severity, message)

    def record_fetches(self, sources: DataFrame) -> None:
        """Record an event per source `url`: INFO if `detail` is null, otherwise an ERROR with `route` and `detail`."""
        severity = expr("IF(detail IS NULL, 'INFO', 'ERROR')")
        message = expr(
            "concat_ws(': ', IF(detail IS NULL, 'fetched', route), url, detail)"
        )
        self.record(sources, "fetch", severity, message)

    def record_failed_tables(self, tables: DataFrame) -> None:
        """Record an ERROR for each table whose `status` is not `ok`, under the stage where it failed."""
        reason_columns = [
            name for name in ("status", "read_error") if name in tables.columns
        ]
        stage = when(col(reason_columns[-1]) == "fetch_failed", "fetch").otherwise(
            "prepare"
        )
        self.record(
            tables.filter("status <> 'ok'"),
            stage,
            "ERROR",
            concat_ws(": ", lit("not loaded"), *reason_columns),
        )

    def record_prepared(self, tables: DataFrame) -> None:
        """Record each table's `rows_prepared`, as a WARNING if it is zero."""
        severity = expr("IF(rows_prepared = 0, 'WARNING', 'INFO')")
        message = expr(
            "IF(rows_prepared = 0, 'the table came out empty', 'rows prepared')"
        )
        self.record(tables, "prepare", severity, message, "rows_prepared")

    def record_verified(self, tables: DataFrame) -> None:
        """Record each table's `rows_stored`, as an ERROR if it differs from `rows_prepared`."""
        counts_match = "rows_stored = rows_prepared"
        message = expr(
            f"IF({counts_match}, 'row counts agree', 'row counts differ, so the new rows are not used')"
        )
        self.record(
            tables,
            "verify",
            expr(f"IF({counts_match}, 'INFO', 'ERROR')"),
            message,
            "rows_stored",
        )

    def record_counts(self, tables: DataFrame) -> None:
        """Record the prepared and stored row counts of each table."""
        self.record_prepared(tables)
        self.record_verified(tables)

    def _say(self, stage: str | None, severity: str, message: str) -> None:
        self.record(self._log.spark.range(1, numPartitions=1), stage, severity, message)


def format_run_summary(events: DataFrame) -> str:
    """Format a summary of one run's events, with its ERROR and WARNING counts and its runtime."""
    run = summarize_runs(events).first()
    lines = [
        f"run {run.run_id} {'completed' if run.finished else 'stopped'}",
        run.summary,
    ]
    return "\n".join(
        filter(None, [*lines, f"runtime: {timedelta(microseconds=run.runtime_us)}"])
    )


def _now_micros() -> int:
    return time.time_ns() // 1000
