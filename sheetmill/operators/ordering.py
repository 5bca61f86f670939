"""Skew-resistant ordered calculations per key.

A window partitioned by the key alone would sort a hot key in a single task. Instead, rows are range-partitioned
by the key and ordering columns into evenly sized slices, and windows run within each slice. Only the aggregates
that a key carries over from one slice to the next are exchanged between tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from sheetmill.scratch import stage

_BLOCK_ROWS = 65_536


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Args:
        df: Input rows. The last step of its plan runs twice, because Spark samples it to choose the range
            boundaries. Stage it first if that is expensive.
        keys: Grouping columns, which must not contain nulls.
        order_by: Columns that sort the rows of a key in ascending order, without ties.
        sums: Maps each new column to an expression to sum over the preceding rows (0 if there are none).
        lasts: Maps each new column to an expression whose last non-null value in the preceding rows is taken.
    """
    sums, lasts = sums or {}, lasts or {}

    def aggregate_over(window: WindowSpec) -> Column:
        totals = (
            coalesce(F.sum(name).over(window), lit(0)).alias(name) for name in sums
        )
        return struct(
            *totals,
            *(last(name, ignorenulls=True).over(window).alias(name) for name in lasts),
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = df.repartitionByRange(*keys, *order_by).withColumns(
        {"_slice": spark_partition_id(), **sums, **lasts}
    )
    is_last = lead("_slice").over(slice_window).isNull()
    sliced = sliced.select(
        *df.columns,
        "_slice",
        aggregate_over(slice_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_earlier"
        ),
        when(
            is_last,
            aggregate_over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
        ).alias("_whole"),
    )
    sliced = stage(sliced, "slices")

    # Only the last key of a slice can continue into the next, so the carry-over needs at most one row per slice.
    last_key = max_by(struct(*keys, "_whole.*"), struct(*keys, *order_by)).alias("last")
    tails = (
        sliced.filter("_whole IS NOT NULL")
        .groupBy("_slice")
        .agg(last_key)
        .select("_slice", "last.*")
        .coalesce(1)
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # `_slice < 0` is always false. It only suppresses Spark's unpartitioned window warning for these few rows.
    next_slice = lead("_slice").over(
        Window.partitionBy(col("_slice") < 0).orderBy("_slice")
    )
    carried = tails.select(
        *keys, aggregate_over(carry_window).alias("_carried"), next_slice.alias("_next")
    )
    return sliced.join(
        broadcast(carried.withColumnRenamed("_next", "_slice")),
        [*keys, "_slice"],
        "left",
    ).selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(f"_earlier.{name} + coalesce(_carried.{name}, 0) AS {name}" for name in sums),
        *(f"coalesce(_earlier.{name}, _carried.{name}) AS {name}" for name in lasts),
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index within each key."""
    return with_running_aggregates(df, keys, order_by, sums={name: lit(1)})


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    lookback: int,
    name: str,
) -> DataFrame:
    """Add an array of the non-null `value_col` values from up to `lookback` preceding rows of the same key."""
    block_rows = max(_BLOCK_ROWS, lookback)
    # Replicate the last rows of each block into the next one so the window can look back across the boundary.
    block_ids = expr(
        f"sequence(_position DIV {block_rows}, (_position + {lookback}) DIV {block_rows})"
    )
    lookback_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_position")
        .rowsBetween(-lookback, -1)
    )
    return (
        with_row_index(df, keys, order_by, "_position")
        .withColumn("_block", explode(block_ids))
        .withColumn(name, collect_list(value_col).over(lookback_window))
        .filter(f"_block = _position DIV {block_rows}")
        .drop("_block", "_position")
    )
