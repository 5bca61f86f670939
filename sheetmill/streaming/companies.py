"""Streaming jobs for company register rows and taxpayer list entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

from sheetmill.layouts import REGISTER
from sheetmill.plans.snapshots import CompanyTable
from sheetmill.reports.register import get_current_companies
from sheetmill.scratch import stage
from sheetmill.sinks.tables import BatchId, MergeOnReadTable
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.streaming.job import StreamJob

_ALERT_KEY = ["bin", "list_name"]


class RegisterUpsert(StreamJob):
    """Upserts register rows into the current companies table. A late, older row never overwrites a newer one."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.companies = CompanyTable(warehouse)

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        self.companies.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.companies.read().selectExpr(
            "record_id", "last_seen AS snapshot_date", *REGISTER.columns
        )


class ListingAlerts(StreamJob):
    """Emits one alert per registered company and list, and updates it if an earlier entry arrives late."""

    def __init__(self, warehouse: Warehouse, register: DataFrame):
        super().__init__(warehouse)
        self._companies = stage(
            get_current_companies(register, ["full_name_ru", "head_fio"]), "companies"
        )
        self._alerts = MergeOnReadTable(
            warehouse.spark,
            warehouse.path("listing_alerts"),
            self._earliest,
            "bin string, list_name string, first_listed date, entry_id bigint, full_name_ru string, head_fio string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("bin IS NOT NULL").selectExpr(
            *_ALERT_KEY, "snapshot_date AS first_listed", "entry_id"
        )

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        # Staging lets Spark broadcast a small batch, so stored alerts and companies are scanned without a shuffle.
        entries = stage(self._earliest(batch), "entries")
        existing_alerts = self._alerts.read_unmerged().join(
            entries, _ALERT_KEY, "left_semi"
        )
        already_alerted = expr(
            """entry.bin = alert.bin AND entry.list_name = alert.list_name
            AND (alert.first_listed, alert.entry_id) <= (entry.first_listed, entry.entry_id)"""
        )
        updates_df = entries.alias("entry").join(
            existing_alerts.alias("alert"), already_alerted, "left_anti"
        )
        self._alerts.upsert(self._companies.join(updates_df, "bin"), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _earliest(alerts: DataFrame) -> DataFrame:
        value_cols = [name for name in alerts.columns if name not in _ALERT_KEY]
        earliest_record = min_by(
            struct(*value_cols), struct("first_listed", "entry_id")
        )
        return (
            alerts.groupBy(*_ALERT_KEY)
            .agg(earliest_record.alias("first"))
            .select(*_ALERT_KEY, "first.*")
        )
