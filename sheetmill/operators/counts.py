"""Post-load row count validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def with_stored_row_counts(
    targets: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Add `rows_stored` to each target: the number of stored rows matching its key, or 0 if there are none."""
    counts = stored_df.groupBy(key).agg(count("*").alias("rows_stored"))
    return targets.join(counts, key, "left").fillna(0, ["rows_stored"])
