"""Base class for checkpointed streaming jobs, and helpers to replay a stored table as a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sheetmill.folders import HadoopDirectory
from sheetmill.operators.latest import global_max
from sheetmill.scratch import scratch_path, scratch_scope
from sheetmill.session import default_setting
from sheetmill.sinks.tables import BatchId
from sheetmill.sinks.warehouse import Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to warehouse tables."""

    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self, stream: DataFrame, checkpoint: str, **trigger: object
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. By default it processes all available data and stops."""

        def process_batch(batch: DataFrame, batch_number: int) -> None:
            query_id = (
                batch.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                )
                or checkpoint
            )
            with scratch_scope(self.warehouse.spark):
                self.absorb(batch, BatchId(query_id, batch_number))

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = writer.option("checkpointLocation", checkpoint).trigger(
            **(trigger or {"availableNow": True})
        )
        # State grows with the stream's history, so keep it on disk in RocksDB rather than on the executor heap.
        with default_setting(
            stream.sparkSession,
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_PROVIDER,
        ):
            return writer.start()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `absorb`."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: BatchId) -> None:
        """Write one micro-batch. Must be idempotent: the same batch is retried after a failure at any point."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result, read from its stored tables."""


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 2**38,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    return reader.parquet(path)


def replay(source: DataFrame, job: StreamJob, deliveries: int = 3) -> DataFrame:
    """Replay a Parquet table through a streaming job in stored order, and return the job's result.

    The rows are split into `deliveries` chunks. The job stops after each one and resumes from its checkpoint.
    """
    spark = source.sparkSession
    work_dir = HadoopDirectory(spark, scratch_path(spark, "replay"))
    indexed = source.withColumn("_place", col("_metadata.row_index"))
    delivery_idx = floor(
        indexed["_place"] * deliveries / (global_max(indexed, "_place") + 1)
    )
    pending = indexed.select(*source.columns, delivery_idx.alias("delivery"))
    pending.write.parquet(f"{work_dir.location}/waiting", partitionBy="delivery")

    input_dir = HadoopDirectory(spark, f"{work_dir.location}/inbox")
    input_dir.create()
    stream = watch_folder(spark, input_dir.location, source.schema)
    for partition in (f"delivery={i}" for i in range(deliveries)):
        if work_dir.has(f"waiting/{partition}"):
            work_dir.rename(f"waiting/{partition}", f"inbox/{partition}")
            job.start(stream, f"{work_dir.location}/checkpoint").awaitTermination()
    return job.result()
