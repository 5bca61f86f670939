"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sheetmill.folders import TemporaryHadoopDirectory

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_scoped_folder: ContextVar[TemporaryHadoopDirectory | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[tuple[int, str], TemporaryHadoopDirectory] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below `spark.checkpoint.dir`, kept until the application or the scope ends."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.location}/{label}-{uuid4().hex}"


def stage(frame: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write `frame` to scratch space and read it back.

    This truncates the lineage, so nothing upstream is recomputed. It also gives Spark accurate size statistics:
    a join can broadcast the result if it is small, or split skewed partitions on the other side if it is not.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.option(_SUCCESS_MARKER_KEY, False).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that a long-running stream does not fill the disk."""
    folder = TemporaryHadoopDirectory(spark, _get_checkpoint_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryHadoopDirectory:
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.startTime, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryHadoopDirectory(spark, root)
    return _application_folders[cache_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetmill-"))
    return sc.getCheckpointDir()
