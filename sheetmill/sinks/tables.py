"""Versioned Parquet tables with atomic commits.

Rows are written to a new folder and then committed by a small version file that lists the table's current
folders. A job that fails midway commits nothing, concurrent readers are unaffected, and no data is deleted.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sheetmill.folders import HadoopDirectory, TemporaryHadoopDirectory
from sheetmill.operators.stored_text import blanks_to_null

_NUM_BUCKETS = 16


@dataclass(frozen=True)
class BatchId:
    """Names a micro-batch. Numbers start again from 0 with each new checkpoint, which is a new `stream`."""

    stream: str
    number: int


@dataclass(frozen=True)
class PendingWrite:
    """Rows that have been written and can be validated, but are not yet committed to their table."""

    folder: str
    rows: DataFrame


class StoredTable:
    """A single-writer table stored at a path. Its schema is set by `schema` or by the first commit.

    With `bucket_by`, each folder is partitioned by a hash of that column and sorted by the column, so `read_keys` opens
    few files and skips most of their rows. Bucketed writes need no shuffle, so a hot key stays spread across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self._bucket_by = bucket_by
        self._declared = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._versions = HadoopDirectory(spark, f"{path}/versions")
        self._version = {"number": 0, "schema": None, "folders": [], "notes": {}}

    @property
    def schema(self) -> StructType | None:
        schema_json = self._current()["schema"]
        return StructType.fromJson(schema_json) if schema_json else self._declared

    @property
    def version(self) -> int:
        """The current version number, incremented on each commit."""
        return self._current()["number"]

    @property
    def notes(self) -> dict:
        """Custom metadata that writers stored with their commits."""
        return self._current()["notes"]

    def read(self) -> DataFrame:
        return self.read_folders(self._current()["folders"])

    def read_folders(self, folders: list[str]) -> DataFrame:
        schema = self.schema
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not folders:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
            )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/data/{name}" for name in folders))

    def read_keys(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the buckets containing `lookup_keys`, each from its `folder`. The result may include other keys."""
        bucket_path = format_string(
            "%s/bucket=%d", "folder", hash_bucket(col(self._bucket_by))
        )
        data_dir = HadoopDirectory(self.spark, f"{self.path}/data")
        return self.read_folders(
            [
                name
                for (name,) in lookup_keys.select(bucket_path).distinct().collect()
                if data_dir.has(name)
            ]
        )

    def read_key(self, folder: str, key: object) -> DataFrame:
        """Read the rows for a single key from one folder."""
        key = lit(key).cast(self.schema[self._bucket_by].dataType)
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("bucket", "integer")
        )
        rows = reader.parquet(f"{self.path}/data/{folder}").filter(
            col("bucket") == hash_bucket(key)
        )
        return rows.filter(col(self._bucket_by) == key).drop("bucket")

    def has_batch(self, batch: BatchId | None) -> bool:
        return batch is not None and batch.number <= self.notes.get(batch.stream, -1)

    def append(
        self, frame: DataFrame, batch: BatchId | None = None, **notes: object
    ) -> None:
        """Append rows. Streaming writers pass `batch` to make the append idempotent on replay."""
        if not self.has_batch(batch):
            self.publish(self.write(frame), replace=False, batch=batch, **notes)

    def replace(self, frame: DataFrame, **notes: object) -> None:
        """Overwrite all rows, keeping the existing schema."""
        self.publish(self.write(frame), replace=True, **notes)

    def write(self, frame: DataFrame) -> PendingWrite:
        """Write rows without committing them. Columns are matched by name, and missing columns are set to null."""
        if schema := self.schema:
            known_columns = {name.lower() for name in schema.names}
            if unknown_columns := [
                name for name in frame.columns if name.lower() not in known_columns
            ]:
                raise ValueError(
                    f"the table at {self.path} has no column {', '.join(unknown_columns)}"
                )
            frame = frame.to(schema)
        folder, writer = uuid4().hex, frame.write
        if bucket_key := self._bucket_by:
            bucketed = frame.withColumn(
                "bucket", hash_bucket(col(bucket_key))
            ).sortWithinPartitions("bucket", bucket_key)
            writer = bucketed.write.partitionBy("bucket")
        writer.parquet(f"{self.path}/data/{folder}")
        return self._draft(folder, frame.schema)

    def adopt(self, location: str, schema: StructType) -> PendingWrite:
        """Like `write`, but moves in a folder of Parquet files that this run wrote on the same file system."""
        folder = uuid4().hex
        data_dir = HadoopDirectory(self.spark, f"{self.path}/data")
        data_dir.create()
        data_dir.rename(location, folder)
        return self._draft(folder, schema)

    def publish(
        self,
        pending_write: PendingWrite,
        replace: bool,
        batch: BatchId | None = None,
        **notes: object,
    ) -> None:
        if batch:
            notes[batch.stream] = batch.number
        self._commit(
            [] if replace else self._current()["folders"], pending_write, notes
        )

    def unused_folders(self, active_folders: Iterable[str] | None = None) -> list[str]:
        """List the folders of overwritten data and uncommitted writes, for a retention job to delete between runs."""
        data_dir = HadoopDirectory(self.spark, f"{self.path}/data")
        unused = set(data_dir.names()).difference(
            self._current()["folders"] if active_folders is None else active_folders
        )
        return [f"{data_dir.location}/{name}" for name in sorted(unused)]

    def _commit(
        self, retained_folders: list[str], pending_write: PendingWrite, notes: dict
    ) -> None:
        current = self._current()
        version = {
            "number": current["number"] + 1,
            "schema": pending_write.rows.schema.jsonValue(),
            "folders": [*retained_folders, pending_write.folder],
            "notes": current["notes"] | notes,
        }
        self._versions.create_text(f"{version['number']}.json", json.dumps(version))
        self._version = version

    def _draft(self, folder: str, schema: StructType) -> PendingWrite:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return PendingWrite(folder, reader.parquet(f"{self.path}/data/{folder}"))

    def _current(self) -> dict:
        if self._versions.has(f"{self._version['number'] + 1}.json"):
            latest_version = max(
                int(name.removesuffix(".json"))
                for name in self._versions.names()
                if name.endswith(".json")
            )
            self._version = json.loads(
                self._versions.read_text(f"{latest_version}.json")
            )
        return self._version


class MergeOnReadTable(StoredTable):
    """A table with one row per key, where upsert cost scales with the batch size rather than the table size.

    Upserts are appended as deltas, merged on read and periodically compacted.

    Args:
        merge: Reduces rows to one per key, preserving their columns. It must be associative: merging partial
            results must give the same output as merging all rows at once.
        compact_after: The number of upserts that may accumulate before compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        rows = self.read_unmerged()
        return (
            self._merge(rows).select(*rows.columns)
            if len(self._current()["folders"]) > 1
            else rows
        )

    def read_unmerged(self) -> DataFrame:
        """Read the rows without merging them. This avoids a shuffle, but may return duplicate keys."""
        return super().read()

    def upsert(
        self, frame: DataFrame, batch: BatchId | None = None, **notes: object
    ) -> None:
        self.append(self._merge(frame), batch, **notes)
        self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact the accumulated deltas. The base folder is rewritten only once their total size reaches its size."""
        folders = self._current()["folders"]
        if len(folders) > self._compact_after:
            base_size, *delta_sizes = (
                HadoopDirectory(self.spark, f"{self.path}/data/{name}").size()
                for name in folders
            )
            retained_folders = folders[:1] if base_size > sum(delta_sizes) else []
            self._commit(
                retained_folders,
                self.write(
                    self._merge(self.read_folders(folders[len(retained_folders) :]))
                ),
                {},
            )


def hash_bucket(key: Column) -> Column:
    return pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int")


def write_split(
    frame: DataFrame,
    condition: Column,
    matched_table: StoredTable,
    unmatched_table: StoredTable,
    batch: BatchId | None = None,
) -> None:
    """Split `frame` by `condition` and overwrite two tables in a single pass, writing each row to exactly one.

    With a streaming `batch`, rows are appended idempotently instead. A table with a schema takes only its own columns.
    """
    staging_dir = TemporaryHadoopDirectory(frame.sparkSession, matched_table.path)
    is_match = coalesce(condition, lit(False))
    frame.withColumn("matches", is_match).write.parquet(
        f"{staging_dir.location}/rows", partitionBy="matches"
    )
    for partition_value, table in (("false", unmatched_table), ("true", matched_table)):
        partition_dir = HadoopDirectory(
            frame.sparkSession, f"{staging_dir.location}/rows/matches={partition_value}"
        )
        partition_dir.create()
        if not table.has_batch(batch):
            table.publish(
                table.adopt(partition_dir.location, table.schema or frame.schema),
                replace=not batch,
                batch=batch,
            )
    staging_dir.remove()


def append_table(frame: DataFrame, target: StoredTable) -> None:
    """Atomically append a batch to a table, matching columns by name and storing empty strings as null."""
    target.append(blanks_to_null(frame))


def refresh_table(frame: DataFrame, target: StoredTable) -> None:
    """Overwrite a table with a batch, storing empty strings as null."""
    target.replace(blanks_to_null(frame))
