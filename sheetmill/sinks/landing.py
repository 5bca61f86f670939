"""A landing zone for raw files, grouped by table, with an index that maps each file to its manifest position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    ltrim,
    regexp_replace,
    right,
    sha2,
    substring,
    substring_index,
)

from sheetmill.folders import HadoopDirectory
from sheetmill.sinks.tables import StoredTable
from sheetmill.sources.files import read_files, write_files


class LandingFolder:
    """Stores files at `files/<table>/<position>`, so landing the same position again overwrites its file.

    The original file name, including its extension, is stored in the index and never used in a path. This
    prevents path traversal and name collisions. Files are never deleted: a position that is no longer landed
    is only removed from the index.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = HadoopDirectory(spark, f"{path}/files").location + "/"
        self.index = StoredTable(spark, f"{path}/index")

    def land_files(self, files: DataFrame, position_columns: Sequence[str]) -> None:
        """Write each row's `content` to a file, and overwrite the index with these rows.

        Args:
            files: Rows with `table_name`, `file_name`, `content` and any other columns to store in the index.
            position_columns: The integer columns that uniquely identify a file within its table.
        """
        folder = concat(lit(self._root), safe_file_name(col("table_name")))
        path = concat_ws("/", folder, concat_ws("-", *position_columns))
        rebalanced = files.hint("rebalance", "table_name", *position_columns)
        written_files = write_files(rebalanced.withColumn("path", path))
        self.index.replace(
            written_files.withColumn("path", substring_index("path", "/", -2))
        )

    def scan_files(self) -> DataFrame:
        """Return the index with each file's `content`, which is null if the file is missing."""
        return read_files(
            self.index.read().withColumn("path", concat(lit(self._root), "path"))
        )


def safe_file_name(text: Column) -> Column:
    """Build a safe file name from any text: a readable slug plus a hash of the full text to avoid collisions."""
    slug = right(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit(60))
    return concat(ltrim(slug, lit("_")), lit("~"), substring(sha2(text, 256), 1, 24))
