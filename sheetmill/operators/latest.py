"""Selection of the latest rows and snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from sheetmill.scratch import stage


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with the given `columns` (all by default).

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    columns = columns or [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_latest")).select(*keys, "_latest.*")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return all rows from the latest `snapshot_date` of each `list_name`."""
    latest_dates = snapshots.groupBy("list_name").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return snapshots.join(
        stage(latest_dates, "publications"), ["list_name", "snapshot_date"], "left_semi"
    )


def global_max(df: DataFrame, column: str) -> Column:
    """Return a column's maximum over the whole DataFrame as a scalar subquery, usable in any expression."""
    return df.select(F.max(column)).scalar()
