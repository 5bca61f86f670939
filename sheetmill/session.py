"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning only: these settings control how work is split across tasks and do not affect results.
WORKLOAD_SETTINGS = {
    # A single table, URL or owner can account for a third of all rows. Split skewed join partitions even if
    # the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Spark chooses broadcast joins by size on disk, and manifests and per-sheet summaries compress extremely well.
    "spark.sql.sources.fileCompressionFactor": "4.0",
    # Compressed workbooks and cell text are CPU-intensive per byte, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    # Rows may contain whole files or long text, so limit Arrow batches by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_workload_settings(spark: SparkSession) -> SparkSession:
    """Apply `WORKLOAD_SETTINGS` without overriding values already set on the session."""
    for key, value in WORKLOAD_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a setting for the duration of the block, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("sheetmill")
    builder = builder.config(map={**_APPLICATION_SETTINGS, **(settings or {})})
    return apply_workload_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )
