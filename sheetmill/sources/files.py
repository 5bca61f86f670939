"""Read and write individual files on executors.

Spark's built-in file sources list all files up front, and skip empty files and names that start with
`_` or `.`. These helpers read from an explicit DataFrame of paths, so no file is silently skipped.
"""

import posixpath
from collections.abc import Iterator
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetmill.folders import HadoopDirectory
from sheetmill.sources.expand import expand_rows, repartition_across_cores


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `path` of each file in a folder, non-recursively."""
    folder_df = spark.range(1, numPartitions=1).select(
        lit(HadoopDirectory(spark, folder).location).alias("folder")
    )
    return expand_rows(
        folder_df, ["folder"], Storage().list, "file_name string, path string"
    )


def read_files(files: DataFrame) -> DataFrame:
    """Replace each row's `path` with the file's `content`, or null if the file does not exist."""
    storage = Storage()

    def read_file(path: str | None) -> Iterator[tuple[bytes | None]]:
        yield (None if path is None else storage.read(path),)

    return expand_rows(
        repartition_across_cores(files, "path"),
        ["path"],
        read_file,
        "content binary",
        lambda row: len(row[0] or b""),
    )


def write_files(files: DataFrame) -> DataFrame:
    """Write each row's `content` to its `path` and drop `content`. Writes run lazily, when the result is evaluated."""
    storage = Storage()

    def write_file(path: str, content: bytes) -> Iterator[tuple[str]]:
        storage.write(path, content)
        yield (path,)

    return expand_rows(files, ["path", "content"], write_file, "path string")


class Storage:
    """File access by fully qualified Hadoop path, with one cached connection per file system."""

    def __init__(self):
        self._connections: dict[str, tuple[fs.FileSystem, str]] = {}

    def list(self, folder: str) -> Iterator[tuple[str, str]]:
        filesystem, fs_path = self.resolve(folder)
        for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
            if entry.is_file:
                yield entry.base_name, f"{folder}/{entry.base_name}"

    def read(self, path: str) -> bytes | None:
        """Return the file's content, or None if it does not exist."""
        filesystem, fs_path = self.resolve(path)
        if not filesystem.get_file_info(fs_path).is_file:
            return None
        with filesystem.open_input_file(fs_path) as stream:
            return stream.read()

    def write(self, path: str, content: bytes) -> None:
        """Write the file atomically, so failed or duplicate task attempts are safe."""
        filesystem, fs_path = self.resolve(path)
        folder = posixpath.dirname(fs_path)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.draft-{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, fs_path)

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, fs_path = path.partition(":")
        authority = ""
        if fs_path.startswith("//"):
            authority, _, fs_path = fs_path[2:].partition("/")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in self._connections:
            self._connections[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._connections[root_uri]
        return filesystem, f"{base_path.rstrip('/')}/{fs_path.lstrip('/')}"
