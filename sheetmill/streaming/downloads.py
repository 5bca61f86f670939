"""Streaming jobs that process incoming downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, sha2

from sheetmill.operators.latest import get_latest_rows
from sheetmill.plans.load import (
    TARGET_COLUMNS,
    get_fetch_outcomes,
    prepare_decoded,
    record_outcomes,
)
from sheetmill.rules import LEGACY, Rules
from sheetmill.scratch import stage
from sheetmill.sinks.audit import Run
from sheetmill.sinks.database import Database
from sheetmill.sinks.tables import BatchId, MergeOnReadTable, StoredTable, write_split
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources.archives import CONTAINER_IDX, size_and_digest
from sheetmill.sources.catalog import expand_sources, filter_valid_jobs
from sheetmill.sources.web import IS_SUCCESSFUL_RESPONSE
from sheetmill.sources.workbooks import decode_downloads
from sheetmill.streaming.job import StreamJob
from sheetmill.threads import run_concurrently


class RefreshOnArrival(StreamJob):
    """Reloads the catalog's tables whenever one of their URLs gets a newer successful response.

    Each response is decoded once and persisted, and `current_responses` tracks its location. A batch reads only the
    buckets that hold responses for the affected tables. A response is marked current only after those tables are
    reloaded, so an interrupted batch can be retried safely and a redelivered download is a no-op.

    A table that cannot be loaded from its current responses is truncated, so the targets never depend on
    arrival order. If `database` is given, its tables are reloaded instead of the warehouse's.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        catalog: DataFrame,
        rules: Rules = LEGACY,
        database: Database | None = None,
    ):
        super().__init__(warehouse)
        self._rules, self._database = rules, database
        self._manifest = stage(expand_sources(filter_valid_jobs(catalog)), "manifest")
        self._decoded = StoredTable(
            warehouse.spark,
            warehouse.path("decoded_responses"),
            "url string, download_id bigint, member_idx int, sheet_idx int, sheet_name string, row_idx bigint, "
            "cells array<string>, problem string, detail string",
            bucket_by="url",
        )
        self._current = MergeOnReadTable(
            warehouse.spark,
            warehouse.path("current_responses"),
            self._newest,
            "url string, fetched_at timestamp, download_id bigint, folder string",
        )

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        with self.warehouse.audit.start_run() as run:
            fetches = stage(
                get_fetch_outcomes(batch, self._rules, "fetched_at", "download_id"),
                "arrivals",
            )
            run.record_fetches(fetches.filter("route = 'failed'"))
            sources = stage(
                self._affected_sources(fetches.filter("route <> 'failed'")), "affected"
            )
            if sources.isEmpty():
                return
            changed = sources.filter("is_new")
            run.record_fetches(changed.join(fetches, ["url", "download_id"]))
            bodies = batch.join(changed, "download_id", "left_semi").dropDuplicates(
                ["download_id"]
            )
            folder = lit(
                self._decoded.write(
                    decode_downloads(bodies, ["url", "download_id"], self._rules)
                ).folder
            )
            self._reload(sources.withColumn("folder", coalesce("folder", folder)), run)
            self._current.upsert(
                changed.select(
                    "url", "fetched_at", "download_id", folder.alias("folder")
                )
            )

    def result(self) -> DataFrame:
        if not self.warehouse.targets.loads:
            return self.warehouse.spark.createDataFrame(
                [], "table_name string, row_no bigint, fields array<string>"
            )
        return self.warehouse.targets.rows().select("table_name", "row_no", "fields")

    def unused_folders(self) -> list[str]:
        """Return the folders that hold only superseded responses, for a retention job to expire between runs."""
        referenced = self._current.read().select("folder").distinct().collect()
        return (
            self._decoded.unused_folders(folder for (folder,) in referenced)
            + self._current.unused_folders()
        )

    def _affected_sources(self, fetches: DataFrame) -> DataFrame:
        """Return all sources of the tables affected by the new fetches, each joined to its current response."""
        existing = self._current.read_unmerged()
        # A new fetch has a null folder, so the existing record wins the tie-break if the download is redelivered.
        current = self._newest(
            existing.union(
                fetches.selectExpr("url", "fetched_at", "download_id", "NULL")
            )
        )
        current = stage(current.withColumn("is_new", isnull("folder")), "current")
        sources = self._manifest.join(current, "url", "left")
        return sources.join(
            sources.filter("is_new").select("table_name").distinct(),
            "table_name",
            "left_semi",
        )

    def _reload(self, sources: DataFrame, run: Run) -> None:
        manifest = sources.withColumn(
            "read_error", expr("IF(download_id IS NULL, 'fetch_failed', NULL)")
        )
        download_ids = sources.select("download_id").distinct()
        decoded = stage(
            self._decoded.read_keys(sources).join(
                download_ids, "download_id", "left_semi"
            ),
            "decoded",
        )
        prepared = prepare_decoded(manifest, decoded, run, self._rules)
        tables = prepared.tables.withColumn(
            "rows_prepared", expr("IF(status = 'ok', rows_prepared, 0)")
        )
        rows = prepared.stored_rows().drop("url")
        tables = tables.select(*TARGET_COLUMNS)
        if self._database:
            record_outcomes(self._database.load(rows, tables), run)
        else:
            counts = self.warehouse.targets.reload(rows, tables)
            run.record_verified(
                counts.join(prepared.loadable(), "table_name", "left_semi")
            )

    @staticmethod
    def _newest(responses: DataFrame) -> DataFrame:
        return get_latest_rows(responses, ["url"], responses.columns[1:])


class LandFiles(StreamJob):
    """Archives response bodies, deduplicated by URL and content hash, and counts the fetches of each version."""

    _VERSION = ["url", "sha256"]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.versions = warehouse.table(
            "landed_versions", "url string, sha256 string, body binary"
        )
        self._sightings = MergeOnReadTable(
            warehouse.spark,
            warehouse.path("landed_sightings"),
            self._add_up,
            "url string, sha256 string, fetches bigint, first_fetched_at timestamp, last_fetched_at timestamp",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(IS_SUCCESSFUL_RESPONSE)

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        hashes = stage(
            batch.select(
                "url", "download_id", "fetched_at", sha2("body", 256).alias("sha256")
            ),
            "seen",
        )
        # Pick one download per version by hash first, so duplicate bodies are never shuffled to the same partition.
        deduped = stage(
            hashes.groupBy(*self._VERSION).agg(
                F.min("download_id").alias("download_id")
            ),
            "versions",
        )
        known = self.versions.read().join(deduped, self._VERSION, "left_semi")
        fetch_stats = hashes.selectExpr(
            *self._VERSION,
            "1L AS fetches",
            "fetched_at AS first_fetched_at",
            "fetched_at AS last_fetched_at",
        )
        files = batch.select("download_id", "body").join(
            deduped.join(known, self._VERSION, "left_anti"), "download_id"
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.versions.append(files.drop("download_id"), batch_id),
            lambda: self._sightings.upsert(fetch_stats, batch_id),
        )

    def result(self) -> DataFrame:
        digests = self.versions.read().select("url", *size_and_digest("body"))
        return stage(digests, "digests").join(self._sightings.read(), self._VERSION)

    def _add_up(self, fetch_stats: DataFrame) -> DataFrame:
        return fetch_stats.groupBy(*self._VERSION).agg(
            F.sum("fetches").alias("fetches"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )


class StageRows(StreamJob):
    """Decodes each download into `rows` exactly once, and records every file and any decoding error in `files`."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.rows = warehouse.table(
            "staged_rows",
            "download_id bigint, member_idx int, sheet_idx int, row_idx bigint, sheet_name string, cells array<string>",
        )
        self.files = warehouse.table(
            "staged_files",
            "download_id bigint, member_idx int, problem string, detail string",
        )

    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        is_row = col("row_idx") > CONTAINER_IDX
        is_file = col("sheet_idx") == CONTAINER_IDX
        decoded = decode_downloads(batch, ["download_id"]).filter(is_row | is_file)
        write_split(decoded, is_row, self.rows, self.files, batch_id)

    def result(self) -> DataFrame:
        files = self.files.read().groupBy("download_id")
        rows = self.rows.read().groupBy("download_id")
        return (
            files.agg(
                expr(f"count_if(member_idx > {CONTAINER_IDX}) AS workbooks"),
                expr("count_if(problem = 'bad_workbook') AS bad_workbooks"),
            )
            .join(
                rows.agg(
                    count("*").alias("staged_rows"),
                    expr("sum(size(array_compact(cells))) AS staged_cells"),
                ),
                "download_id",
                "left",
            )
            .fillna(0)
        )
