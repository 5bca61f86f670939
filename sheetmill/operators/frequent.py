"""Single-pass frequent value (heavy hitter) detection, with a shuffle size independent of cardinality."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from sheetmill.scratch import stage

_SUMMARY_SCHEMA = pa.schema([("value_text", pa.string()), ("tally", pa.int64())])


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find the values that make up at least `share` of each string column's non-null entries.

    Each task builds a Misra-Gries summary, and the summaries are merged by summing (Agarwal et al., "Mergeable
    Summaries", 2012). `count_estimate` underestimates the true count by at most `error` times `filled` (the
    non-null count), and no value with a frequency below `share - error` is reported.
    """
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = dict.fromkeys(columns, _SUMMARY_SCHEMA.empty_table())
        non_null = dict.fromkeys(columns, 0)
        for batch in batches:
            for name in columns:
                values = batch.column(name).drop_null()
                non_null[name] += len(values)
                summaries[name] = _update_summary(summaries[name], values, capacity)
        for name in columns:
            # A sentinel row with a null value holds the column's non-null count.
            summary = pa.concat_tables(
                [
                    summaries[name],
                    pa.table([[None], [non_null[name]]], schema=_SUMMARY_SCHEMA),
                ]
            )
            yield from summary.append_column(
                "column_name", pa.repeat(name, len(summary))
            ).to_batches()

    summaries = df.select(*columns).mapInArrow(
        summarize_partition, "value_text string, tally bigint, column_name string"
    )
    merged = stage(
        summaries.groupBy("column_name", "value_text").agg(
            F.sum("tally").alias("tally")
        ),
        "counters",
    )
    # Safe to broadcast: there is only one row per column.
    totals = broadcast(
        merged.filter("value_text IS NULL").selectExpr("column_name", "tally AS filled")
    )
    return (
        merged.join(totals, "column_name")
        .filter(f"value_text IS NOT NULL AND tally >= filled * {share - error}D")
        .selectExpr("column_name", "value_text", "filled", "tally AS count_estimate")
    )


def _update_summary(summary: pa.Table, values: pa.Array, capacity: int) -> pa.Table:
    batch_counts = pa.table(pc.value_counts(values).flatten(), schema=_SUMMARY_SCHEMA)
    sums = (
        pa.concat_tables([summary, batch_counts])
        .group_by("value_text", use_threads=False)
        .aggregate([("tally", "sum")])
    )
    counts = sums["tally_sum"]
    decrement = counts.sort("descending")[capacity] if len(sums) > capacity else 0
    decremented = pa.table(
        [sums["value_text"], pc.subtract(counts, decrement)], schema=_SUMMARY_SCHEMA
    )
    return decremented.filter(pc.greater(decremented["tally"], 0))
