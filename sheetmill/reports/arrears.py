"""Reports on weekly snapshots of the debtor lists. All amounts are exact decimals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from sheetmill.functions.text import normalize_label
from sheetmill.functions.values import AMOUNT_TYPE, TOTAL_TYPE, read_amount
from sheetmill.operators.latest import get_latest_snapshots
from sheetmill.reports.register import get_current_companies

# A KLL sketch of this size has a rank error well under 0.1%.
_SKETCH_SIZE = 4096


def normalize_arrears(arrears_df: DataFrame, keep_repeats: bool = False) -> DataFrame:
    """Parse amounts into `due` (null if invalid) and normalize the region and sector labels.

    Rows are first deduplicated, ignoring `arrear_id`, unless `keep_repeats` is set.
    """
    records_df = arrears_df if keep_repeats else arrears_df.drop("arrear_id").distinct()
    label_cols = (
        normalize_label(col(name)).alias(name) for name in ("region", "economic_sector")
    )
    return records_df.select(
        "list_name",
        "snapshot_date",
        "bin",
        *label_cols,
        read_amount(col("total_due")).alias("due"),
    )


def arrears_rollup(arrears_df: DataFrame) -> DataFrame:
    """Aggregate weekly arrears at four grains: `region`, `sector`, `both` and `all` (the grand total)."""
    grain_expr = """CASE grouping(region) * 2 + grouping(economic_sector)
        WHEN 0 THEN 'both' WHEN 1 THEN 'region' WHEN 2 THEN 'sector' ELSE 'all' END AS grain"""
    week = "snapshot_date"
    region = "region"
    sector = "economic_sector"
    return (
        normalize_arrears(arrears_df)
        .groupingSets(
            [[week, region, sector], [week, region], [week, sector], [week]],
            week,
            region,
            sector,
        )
        .agg(
            expr(grain_expr),
            count("*").alias("line_total"),
            expr("count_if(due IS NULL) AS unreadable"),
            count_distinct("bin").alias("debtors"),
            expr(f"CAST(coalesce(sum(due), 0) AS {TOTAL_TYPE}) AS due"),
        )
        .fillna("", [region, sector])
        .select(
            week, "grain", region, sector, "line_total", "unreadable", "debtors", "due"
        )
    )


def top_debtors(
    arrears_df: DataFrame, register_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` largest current debtors in each region, with their registered names."""
    # Spark applies the rank limit in each task before the shuffle, so large regions do not cause skew.
    rank_window = Window.partitionBy("region").orderBy(desc("due"), "bin")
    return (
        normalize_arrears(get_latest_snapshots(arrears_df).filter("bin IS NOT NULL"))
        .groupBy("region", "bin")
        .agg(F.sum("due").alias("due"))
        .filter("due IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(get_current_companies(register_df, ["full_name_ru"]), "bin", "left")
        .select("region", "place", "bin", "due", "full_name_ru")
    )


def approx_arrears_quantiles(
    arrears_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate arrears quantiles per list snapshot and sector. Each estimate is an amount from the input.

    The sketch stores integer cents because the largest amounts would lose precision as doubles.
    """
    group_cols = ["list_name", "snapshot_date", "economic_sector"]
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D) * 0.01BD AS {AMOUNT_TYPE}) AS p{percentile}"
        for percentile in percentiles
    )
    return (
        normalize_arrears(arrears_df, keep_repeats=True)
        .filter("due IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_total"),
            expr(
                f"kll_sketch_agg_bigint(CAST(due * 100 AS bigint), {_SKETCH_SIZE}) AS sketch"
            ),
        )
        .selectExpr(*group_cols, "line_total", *quantile_exprs)
    )
