"""Streaming jobs that process the event log of load runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_seconds, window

from sheetmill.operators.latest import get_latest_rows
from sheetmill.reports.runs import confirm_counts, filter_row_count_events
from sheetmill.scratch import stage
from sheetmill.sinks.tables import BatchId, MergeOnReadTable
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.streaming.job import StreamJob


class ReconcileCounts(StreamJob):
    """Reconciles prepared and stored row counts, updating each status however late its verification event arrives."""

    def __init__(self, warehouse: Warehouse, within_minutes: int = 15):
        super().__init__(warehouse)
        self._within_minutes = within_minutes
        self._events = warehouse.table("count_events")
        self._verdicts = MergeOnReadTable(
            warehouse.spark,
            warehouse.path("count_verdicts"),
            lambda df: get_latest_rows(df, ["log_id"], ["revision"]),
            "log_id bigint, run_id bigint, table_name string, rows_prepared bigint, rows_stored bigint, "
            "status string, revision bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Parquet data skipping works on epoch seconds, but not on Spark's default INT96 timestamps.
        return filter_row_count_events(stream).withColumn("second", unix_seconds("ts"))

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        loads = stage(
            batch.groupBy("run_id", "table_name").agg(F.min("second").alias("since")),
            "loads",
        )
        min_event_time = loads.select(F.min("since")).first()[0]
        if min_event_time is None:
            return
        self._events.append(batch, batch_id)
        # A status depends only on the `within_minutes` window after its event, so older history can be skipped.
        recent_events = self._events.read().filter(
            col("second") >= min_event_time - 60 * self._within_minutes
        )
        affected_events = recent_events.join(
            loads, ["run_id", "table_name"], "left_semi"
        )
        reconciled = confirm_counts(affected_events, self._within_minutes)
        self._verdicts.upsert(
            reconciled.withColumn("revision", lit(self._verdicts.version)), batch_id
        )

    def result(self) -> DataFrame:
        return self._verdicts.read().drop("revision")


class ErrorWindows(StreamJob):
    """Counts events, errors, warnings and failing tables per UTC hour and stage, in Spark's RocksDB state store.

    Args:
        horizon: Watermark delay for late events, such as `"30 days"`; older state is evicted. If omitted,
            every event is counted exactly once, however late it arrives.
    """

    output_mode = "update"
    # Streaming does not support distinct aggregations, so group by failing table here and roll up in `result`.
    _GROUP = ["window_start", "stage", "failing_table"]
    _COUNTS = ["event_total", "errors", "warnings"]

    def __init__(self, warehouse: Warehouse, horizon: str | None = None):
        super().__init__(warehouse)
        self._horizon = horizon
        self._windows = MergeOnReadTable(
            warehouse.spark,
            warehouse.path("error_windows"),
            lambda counts: counts.groupBy(*self._GROUP).agg(
                *(F.max(name).alias(name) for name in self._COUNTS)
            ),
            "window_start timestamp, stage string, failing_table string, "
            "event_total bigint, errors bigint, warnings bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.select("log_id", "ts", "stage", "severity", "table_name")
        if self._horizon:
            events = events.withWatermark("ts", self._horizon)
        return (
            events.dropDuplicates(["log_id", "ts"])
            .groupBy(
                window("ts", "1 hour"),
                expr("coalesce(stage, '') AS stage"),
                expr("IF(severity = 'ERROR', table_name, NULL) AS failing_table"),
            )
            .agg(
                count("*").alias("event_total"),
                expr("count_if(severity = 'ERROR') AS errors"),
                expr("count_if(severity = 'WARNING') AS warnings"),
            )
            .selectExpr(
                "window.start AS window_start", "stage", "failing_table", *self._COUNTS
            )
        )

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        # Retried batches must run too, or Spark would not commit their state. Counts only grow, so this is idempotent.
        self._windows.upsert(batch)

    def result(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._COUNTS)
        windows = self._windows.read().groupBy("window_start", "stage")
        return windows.agg(*totals, count("failing_table").alias("failing_tables"))
