"""Store any number of independently reloadable target tables in one Parquet dataset.

A catalog can hold millions of small tables alongside a few huge ones, so a job or directory per table would not
scale. Each load writes all of its targets in a single job, and a ledger tracks which load holds the current
rows of each target. Rows are hash-bucketed within a load, so reading one target opens few files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sheetmill.operators.counts import with_stored_row_counts
from sheetmill.operators.latest import get_latest_rows
from sheetmill.operators.sheets import expand_fields_to_columns
from sheetmill.scratch import stage
from sheetmill.sinks.tables import PendingWrite, MergeOnReadTable, StoredTable

_COUNTS_MATCH = "rows_stored = rows_prepared"


class TargetStore:
    """Storage for target tables, each identified by its value in the `key` column."""

    def __init__(self, spark: SparkSession, path: str, key: str = "table_name"):
        self.key = key
        self._data = StoredTable(spark, f"{path}/rows", bucket_by=key)
        self._ledger = MergeOnReadTable(
            spark,
            f"{path}/ledger",
            lambda entries: get_latest_rows(
                entries.filter(_COUNTS_MATCH), [key], ["load_no"]
            ),
        )

    @property
    def loads(self) -> int:
        """The number of recorded loads."""
        return self._ledger.notes.get("loads", 0)

    def reload(self, df: DataFrame, targets: DataFrame) -> DataFrame:
        """Overwrite the given targets by calling `write`, then `finish`. Other targets are unchanged."""
        return self.finish(self.write(df), targets)

    def write(self, df: DataFrame) -> PendingWrite:
        """Write the rows of a load. They are not visible to readers until `finish` commits their target."""
        return self._data.write(df.withColumn("load_no", lit(self.loads + 1)))

    def finish(self, pending_write: PendingWrite, targets: DataFrame) -> DataFrame:
        """Count the written rows and commit each target whose count matches `rows_prepared`.

        Args:
            targets: The key column, `rows_prepared`, and any other metadata to record in the ledger.

        Returns:
            The targets with `rows_stored` added. On a count mismatch, the target keeps its previous rows.
        """
        load_no = self.loads + 1
        counts_df = with_stored_row_counts(targets, pending_write.rows, self.key)
        ledger_write = self._ledger.write(
            counts_df.withColumns(
                {"load_no": lit(load_no), "folder": lit(pending_write.folder)}
            )
        )
        if self._data.schema is None:
            # The ledger alone determines which folders are current. This only pins the schema for later loads.
            self._data.publish(pending_write, replace=True)
        self._ledger.publish(ledger_write, replace=False, loads=load_no)
        self._ledger.compact_if_due()
        return ledger_write.rows.drop("load_no", "folder")

    def ledger(self) -> DataFrame:
        """Return one row per committed target: the metadata passed to `finish`, `rows_stored` and 1-based `load_no`."""
        return self._ledger.read().filter(_COUNTS_MATCH)

    def rows(self) -> DataFrame:
        """Return the current rows of all targets."""
        counts_by_folder = self._current_loads()
        df = self._data.read_folders(list(counts_by_folder))
        # Skip the join when these loads contain no stale rows, e.g. after a full reload.
        if df.count() != sum(counts_by_folder.values()):
            df = df.join(
                stage(self.ledger(), "ledger"), [self.key, "load_no"], "left_semi"
            ).select(*df.columns)
        return df.drop("load_no")

    def table(self, name: object) -> DataFrame:
        """Read one target. If it was stored with a `structure`, expand its `fields` into those named columns."""
        entry = (
            self.ledger().filter(col(self.key) == name).first() if self.loads else None
        )
        if entry is None:
            raise KeyError(f"no target {name} has been stored")
        df = self._data.read_key(entry.folder, name).drop("load_no")
        return (
            expand_fields_to_columns(df, entry.structure)
            if "structure" in entry
            else df
        )

    def count(self, targets: DataFrame) -> DataFrame:
        """Add `rows_stored`, counted from the stored data itself; 0 for a target that was never written."""
        if not self.loads:
            return targets.withColumn("rows_stored", lit(0).cast("bigint"))
        return with_stored_row_counts(targets, self.rows(), self.key)

    def unused_folders(self) -> list[str]:
        """Return the folders with no current rows, which a retention job can expire between runs."""
        return (
            self._data.unused_folders(self._current_loads())
            + self._ledger.unused_folders()
        )

    def _current_loads(self) -> dict[str, int]:
        """Map the folder of each load that still backs a target to its current row count."""
        if not self.loads:
            return {}
        return dict(self.ledger().groupBy("folder").agg(F.sum("rows_stored")).collect())
