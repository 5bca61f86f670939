"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. Use it for listings and small metadata files, and Spark for data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.location: str = self._path.toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry, or move it into this directory if `src` is an absolute path."""
        if self.has(dst) or not self._files.rename(self._child(src), self._child(dst)):
            raise FileExistsError(f"cannot rename {src} to {dst} in {self.location}")

    def _child(self, name: str):
        return self._path_type(self._path, name)


class TemporaryHadoopDirectory(HadoopDirectory):
    """A uniquely named temporary directory, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/sheetmill-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
