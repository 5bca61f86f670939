"""Tables maintained incrementally from weekly snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lag, struct, when

from sheetmill.layouts import REGISTER
from sheetmill.operators.latest import global_max
from sheetmill.operators.stored_text import blanks_to_null
from sheetmill.reports.register import (
    COMPANY_TEXT_COLUMNS,
    date_array,
    collect_snapshot_dates,
    get_weekly_states,
)
from sheetmill.sinks.tables import BatchId, MergeOnReadTable
from sheetmill.sinks.targets import TargetStore
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.tables import SCHEMAS
from sheetmill.threads import run_concurrently

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in COMPANY_TEXT_COLUMNS)


def refresh_lists(publication: DataFrame, list_store: TargetStore) -> DataFrame:
    """Overwrite each list that appears in the publication. Empty strings in non-key columns are stored as null."""
    row_counts = publication.groupBy(list_store.key).agg(
        count("*").alias("rows_prepared")
    )
    return list_store.reload(
        blanks_to_null(publication).fillna("", [list_store.key]), row_counts
    )


class CompanyTable:
    """The latest record of every company ever listed in the register (SCD Type 1).

    Attributes:
        quarantine: Register rows with a null company number.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        schema = f"{SCHEMAS['register_rows']}, first_seen date"
        self._companies = MergeOnReadTable(
            spark, warehouse.path("companies"), self._merge, schema
        )
        self.quarantine = MergeOnReadTable(
            spark,
            warehouse.path("companies_quarantine"),
            DataFrame.distinct,
            SCHEMAS["register_rows"],
        )

    def upsert(self, register: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert register rows. The operation is idempotent and order-independent."""
        valid_rows = register.filter("bin IS NOT NULL").withColumn(
            "first_seen", col("snapshot_date")
        )
        run_concurrently(
            register.sparkSession,
            lambda: self._companies.upsert(valid_rows, batch),
            lambda: self.quarantine.upsert(register.filter("bin IS NULL"), batch),
        )

    def read(self) -> DataFrame:
        """Return the companies with `first_seen`, `last_seen` and `is_active` (present in the latest snapshot)."""
        all_rows = (
            self._companies.read_unmerged()
            .drop("first_seen")
            .union(self.quarantine.read_unmerged())
        )
        return (
            self._companies.read()
            .selectExpr(
                "record_id",
                *REGISTER.columns,
                "first_seen",
                "snapshot_date AS last_seen",
            )
            .withColumn(
                "is_active", col("last_seen") == global_max(all_rows, "snapshot_date")
            )
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        latest = F.max(struct("snapshot_date", "record_id", *COMPANY_TEXT_COLUMNS))
        merged = rows.groupBy("bin").agg(
            latest.alias("latest"), F.min("first_seen").alias("first_seen")
        )
        return merged.select("bin", "latest.*", "first_seen")


class CompanyHistory:
    """SCD Type 2 company history. A version spans consecutive weekly snapshots in which the company is unchanged.

    `valid_to` is exclusive: it is the date of the first snapshot after the version, or null for a current version.
    """

    def __init__(self, warehouse: Warehouse):
        schema = f"bin string, version_no int, valid_from date, valid_to date, record_id bigint, {_TEXT_SCHEMA}"
        self._versions = MergeOnReadTable(
            warehouse.spark, warehouse.path("company_history"), self._merge, schema
        )

    def read(self) -> DataFrame:
        return self._versions.read()

    def extend(self, register: DataFrame) -> None:
        """Ingest snapshots newer than the stored watermark, writing only the versions that they open or close."""
        if watermark := self._versions.notes.get("known_until"):
            register = register.filter(
                col("snapshot_date") > date.fromisoformat(watermark)
            )
        dates = collect_snapshot_dates(register)
        if dates:
            self._versions.upsert(
                self._changes(register, dates), known_until=dates[-1].isoformat()
            )

    def _changes(self, register: DataFrame, dates: list[date]) -> DataFrame:
        # Each company's latest stored version sorts first in its window: at step 0, directly before the new
        # snapshots, if it is current, or at step -1 if it is closed.
        version_expr = f"struct(version_no, valid_to, valid_from, record_id, struct({', '.join(COMPANY_TEXT_COLUMNS)}) AS state)"
        latest_versions = (
            self._versions.read_unmerged()
            .groupBy("bin")
            .agg(expr(f"max({version_expr}) AS last"))
            .selectExpr("bin", "last.*", "IF(last.valid_to IS NULL, 0, -1) AS step")
        )
        incoming_states = get_weekly_states(register, dates).withColumnRenamed(
            "snapshot_date", "valid_from"
        )
        # Each company has at most one row per snapshot here, so every window partition is small.
        company_window = Window.partitionBy("bin").orderBy("step")
        is_consecutive = lag("step").over(company_window) == col("step") - 1
        is_same_version = is_consecutive & (
            lag("state").over(company_window) == col("state")
        )
        return (
            incoming_states.unionByName(
                latest_versions.drop("valid_to"), allowMissingColumns=True
            )
            .withColumn(
                "advance", coalesce("version_no", when(is_same_version, 0).otherwise(1))
            )
            .withColumn("version_no", F.sum("advance").over(company_window).cast("int"))
            .groupBy("bin", "version_no")
            .agg(
                expr("min(struct(step, valid_from, record_id, state)) AS first"),
                F.max("step").alias("last_step"),
            )
            .withColumn("valid_to", get(date_array(dates), "last_step"))
            .filter("first.step > 0 OR valid_to IS NOT NULL")
            .select(
                "bin",
                "version_no",
                "first.valid_from",
                "valid_to",
                "first.record_id",
                "first.state.*",
            )
        )

    @staticmethod
    def _merge(versions: DataFrame) -> DataFrame:
        """Deduplicate versions, preferring the closed row. A version is written when opened and again when closed."""
        latest = F.max(
            struct("valid_from", "valid_to", "record_id", *COMPANY_TEXT_COLUMNS)
        )
        return (
            versions.groupBy("bin", "version_no")
            .agg(latest.alias("it"))
            .select("bin", "version_no", "it.*")
        )
