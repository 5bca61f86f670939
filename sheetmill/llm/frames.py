"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.llm.arrays import flatten, slice_by_size, find_run_offsets
from sheetmill.scratch import scratch_path
from sheetmill.session import default_setting

DEFAULT_SLICE_BYTES = 2**20
# Fixed size added to each row's text length, so that slices of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be several megabytes, so check the writer's buffer size frequently and keep row groups small.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def text_as_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, with null replaced by empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b""))


def content_hash(data: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of `data`, for use as a join key. Never null."""
    return coalesce(substring(unhex(sha2(data, 256)), 1, 16), lit(b""))


def build_row_key() -> Column:
    """Hash `doc_id` and `text` into a row key that distinguishes documents with null or duplicate ids."""
    return content_hash(
        concat(format_string("%s:", "doc_id").cast("binary"), text_as_bytes())
    )


def unused_name(label: str) -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"{label}_{uuid4().hex[:12]}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per document."""
    return docs.agg(F.sum(octet_length(text_as_bytes()) + 1)).first()[0] or 0


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = DEFAULT_SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of whole texts, so that memory use scales with `slice_bytes` and the longest text."""
    return slice_by_size(np.diff(flatten(texts)[1]) + _ROW_OVERHEAD_BYTES, slice_bytes)


def with_text_features(
    docs: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.Array], Sequence],
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to each slice of texts. Only the text is sent to Python."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_features(texts: pa.Array) -> pa.Array:
        batches = [
            _build_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in iter_text_slices(texts, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF as nondeterministic, or Spark would evaluate it once to filter on its result and again to project it.
    result_col = unused_name("result")
    annotated = docs.withColumn(
        result_col, compute_features.asNondeterministic()(text_as_bytes())
    )
    return annotated.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain sequences of columns, ordered as in `schema_ddl`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            _build_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema_ddl,
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_col` so that no key spans two batches. The caller must bound the rows per key."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(batch[key_col].to_numpy())[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def materialize_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    with default_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_WRITER_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory so that it is never recomputed, even after executor loss."""
    return materialize_to_path(df, scratch_path(df.sparkSession, label))


def _build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
