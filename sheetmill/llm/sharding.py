"""Split a corpus into shards stratified by source, using only DataFrame functions.

Rows are shuffled by a seeded hash and ranked within their source. Row `r` of a source with `n` rows gets the relative
position `(r + phase) / n`. Sorting all rows by that position spreads every source evenly, so any contiguous range has
the same source distribution as the corpus. The sorted rows are then split into equal-sized shards.

All ranks are computed in bins: a bin's offset is the cumulative count of the preceding bins, and a window function
numbers only the rows within one bin. This avoids skew, because a source or duplicate row that dominates the corpus is
ranked in parallel by all tasks. Ranking uses only a few narrow columns, and the texts are shuffled once, in the final
join with their shard assignments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from sheetmill.llm.frames import (
    materialize_to_scratch,
    get_shuffle_partitions,
    unused_name,
)

_BINS_PER_PARTITION = 16
# Duplicate rows are ranked in bins of at most 2**_BIN_BITS consecutive input rows.
_BIN_BITS = 16
_NUM_PHASES = 2**20


def interleave_shards(
    docs: DataFrame, shards: int, source: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` column and a `slot` column that numbers each shard's rows consecutively from 0.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on partitioning, and the
    input is evaluated only once. Null sources form their own stratum, and null ids and texts need no special handling.
    Rows with the same id, source and text each get a slot, in unspecified order, and are spread across the shards.
    If there are fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_id_col, stratum_col, hash_col = map(unused_name, ("row", "stratum", "draw"))
    temp_columns = {
        row_id_col: monotonically_increasing_id(),
        stratum_col: coalesce(concat(lit("="), col(source).cast("string")), lit("")),
        hash_col: xxhash64(lit(seed), "doc_id", "text"),
    }
    # Materialize so that row ids stay stable across task retries.
    indexed_df = materialize_to_scratch(
        docs.withColumns(temp_columns).drop("shard", "slot"), "numbered-rows"
    )

    ranked_df = _interleave_strata(
        indexed_df.select(row_id_col, stratum_col, hash_col).toDF(
            "row", "stratum", "draw"
        ),
        seed,
    )
    assignments_df = ranked_df.withColumn(
        "shard", expr(f"CAST(rank * {shards} DIV total AS int)")
    ).selectExpr(
        f"row AS {row_id_col}",
        "shard",
        f"rank - (shard * total + {shards - 1}) DIV {shards} AS slot",
    )
    return indexed_df.join(
        materialize_to_scratch(assignments_df, "places"), row_id_col
    ).drop(*temp_columns)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write the output of `interleave_shards` to a new directory, partitioned as `shard=<n>/part=<m>` and sorted by slot.

    Splitting shards into parts lets multiple tasks write a large shard. An existing `part` column is overwritten.
    """
    partitioned_df = sharded_df.withColumn(
        "part", expr(f"slot DIV {rows_per_part}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def _interleave_strata(df: DataFrame, seed: int) -> DataFrame:
    """Return each `row` with its global `rank` in an order that interleaves strata evenly, and the `total` row count."""
    num_bins = _BINS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)

    # Duplicate rows have the same hash, so rehash each with its rank among the duplicates.
    duplicate_ranks_df = _with_group_rank(
        df, ["stratum", "draw"], shiftright("row", _BIN_BITS), ["row"]
    )
    rehashed_df = materialize_to_scratch(
        duplicate_ranks_df.select(
            "row", "stratum", xxhash64("draw", "rank").alias("draw")
        ),
        "draws",
    )

    # Use a per-stratum phase; with a shared one, every single-row source would land in the middle shard.
    phase = (pmod(xxhash64(lit(seed), "stratum"), lit(_NUM_PHASES)) + 0.5) / _NUM_PHASES
    shuffled_df = _with_group_rank(
        rehashed_df,
        ["stratum"],
        floor(col("draw") / 2.0**64 * num_bins),
        ["draw", "row"],
    )
    fraction = ((col("rank") + phase) / col("total")).alias("fraction")
    fractions_df = materialize_to_scratch(
        shuffled_df.select("row", "stratum", fraction), "fractions"
    )
    return _with_group_rank(
        fractions_df, [], floor(col("fraction") * num_bins), ["fraction", "stratum"]
    )


def _with_group_rank(
    df: DataFrame, group_cols: list[str], bin_expr: Column, order_cols: list[str]
) -> DataFrame:
    """Add the group size `total` and zero-based in-group `rank`. `bin_expr` must be non-decreasing in `order_cols`."""
    df = df.withColumn("bin", bin_expr)
    group_window = Window.partitionBy(*group_cols)
    bin_offset = F.sum("count").over(group_window.orderBy("bin")) - col("count")
    counts_df = df.groupBy(*group_cols, "bin").count()
    offsets_df = counts_df.select(
        *group_cols,
        "bin",
        bin_offset.alias("earlier"),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_bin = (
        row_number().over(Window.partitionBy(*group_cols, "bin").orderBy(*order_cols))
        - 1
    )
    return df.join(
        materialize_to_scratch(offsets_df, "bin-offsets"), [*group_cols, "bin"]
    ).withColumn("rank", col("earlier") + rank_in_bin)
