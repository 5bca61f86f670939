"""Utilities for running per-file Python readers over DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 16 * 2**20


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_schema: str,
    weigh: Callable[[tuple], int] = len,
) -> DataFrame:
    """Flat-map each row to zero or more rows, using Arrow batches of bounded size.

    Args:
        input_cols: The columns whose values are passed to `func`. They are dropped from the result; all
            others are passed through to every output row without conversion to Python objects.
        func: Returns the output rows for one input row, as tuples.
        output_schema: The DDL schema of those tuples.
        weigh: Estimates the size of a tuple in bytes. Provide it when rows can be large.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_struct = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(output_struct)

    def build_batch(
        batch: pa.RecordBatch, parent_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = batch.select(passthrough_cols).take(parent_indices).columns
        columns += [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema)
        ]
        return pa.RecordBatch.from_arrays(
            columns, passthrough_cols + arrow_schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices, rows, buffered_bytes = [], [], 0
            for parent_idx, values in enumerate(
                zip(*(batch.column(name) for name in input_cols))
            ):
                for row in func(*(value.as_py() for value in values)):
                    parent_indices.append(parent_idx)
                    rows.append(row)
                    buffered_bytes += weigh(row)
                    if (
                        len(rows) >= _MAX_BATCH_ROWS
                        or buffered_bytes >= _MAX_BATCH_BYTES
                    ):
                        yield build_batch(batch, parent_indices, rows)
                        parent_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, parent_indices, rows)

    return df.mapInArrow(
        expand_batches, StructType(passthrough_fields + output_struct.fields)
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` into one partition per core, for rows whose on-disk size does not reflect their cost."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def try_read(reader: Callable, *args: object) -> tuple[object, str | None]:
    """Call `reader` on untrusted input and return `(result, None)`, or `(None, error message)` on failure.

    The catch is broad because corrupt files raise too many exception types to list. `MemoryError` does not
    indicate a bad file, so it is re-raised for Spark to retry the task.
    """
    try:
        return reader(*args), None
    except MemoryError:
        raise
    except Exception as error:
        return (
            None,
            f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
        )
