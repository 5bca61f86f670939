"""Reports on the log of load runs. The log may contain duplicate events with the same `log_id`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    unix_micros,
    when,
)

from sheetmill.operators.latest import get_latest_rows, global_max
from sheetmill.operators.ordering import (
    with_running_aggregates,
    with_row_index,
    with_preceding_values,
)
from sheetmill.scratch import stage


def count_levels(log_df: DataFrame) -> DataFrame:
    """Count events and distinct tables per run and severity."""
    return (
        _events(log_df, "run_id", "severity", "table_name")
        .groupBy("run_id", "severity")
        .agg(
            count("*").alias("event_total"),
            count_distinct("table_name").alias("table_total"),
        )
    )


def summarize_runs(
    log_df: DataFrame, severities: Sequence[str] = ("ERROR", "WARNING")
) -> DataFrame:
    """Summarize each run. `summary` has a line like `ERROR: 3` for each of the `severities` that occurred."""

    def count_events(severity: str) -> Column:
        return count_if(col("severity") == severity)

    summary_lines = (
        when(count_events(name) > 0, concat_ws(": ", lit(name), count_events(name)))
        for name in severities
    )
    return (
        _events(log_df, "run_id", "ts", "stage", "severity")
        .groupBy("run_id")
        .agg(
            F.min("ts").alias("started_at"),
            expr("unix_micros(max(ts)) - unix_micros(min(ts)) AS runtime_us"),
            count_events("ERROR").alias("errors"),
            count_events("WARNING").alias("warnings"),
            concat_ws("\n", *summary_lines).alias("summary"),
            expr("bool_or(stage <=> 'finish') AS finished"),
        )
    )


def filter_row_count_events(log_df: DataFrame) -> DataFrame:
    """Return the events that report a table's prepared row count or the row count found in its target."""
    count_events_df = log_df.filter(
        "table_name IS NOT NULL AND row_total IS NOT NULL AND stage IN ('prepare', 'verify')"
    )
    return count_events_df.select(
        "log_id", "run_id", "table_name", "stage", "ts", "row_total"
    )


def get_run_progress(log_df: DataFrame) -> DataFrame:
    """Return the stages each table reached in each run.

    Runs are numbered from 1. Run-level events have an empty `table_name`.
    """
    stages_df = log_df.groupBy(
        "run_id", expr("coalesce(table_name, '') AS table_name"), "stage"
    ).agg(
        expr("bool_or(severity = 'ERROR') AS has_error"),
        F.max("row_total").alias("row_total"),
    )
    runs_df = with_row_index(
        log_df.select("run_id").distinct(), [], ["run_id"], "earlier_runs"
    )
    return stages_df.join(runs_df, "run_id").selectExpr(
        "int(earlier_runs + 1) AS run_no", *stages_df.columns[1:]
    )


def reconcile_counts(log_df: DataFrame) -> DataFrame:
    """Compare the latest prepared and stored row counts per run and table. Missing counts default to 0."""
    return (
        filter_row_count_events(log_df)
        .groupBy("run_id", "table_name")
        .agg(
            _last_count("prepare").alias("prepared"),
            _last_count("verify").alias("stored"),
        )
        .selectExpr(
            "run_id",
            "table_name",
            "coalesce(prepared, 0) AS rows_prepared",
            "coalesce(stored, 0) AS rows_stored",
            "prepared IS NOT NULL AND stored IS NOT NULL AS both_seen",
        )
        .withColumn(
            "status", expr("IF(rows_prepared = rows_stored, 'success', 'mismatch')")
        )
    )


def confirm_counts(log_df: DataFrame, within_minutes: int = 15) -> DataFrame:
    """Match each prepared row count to the next `verify` event for the same run and table.

    `status` is `success`, `mismatch`, or `unconfirmed` if no such event occurs within `within_minutes`.
    """
    # In reverse time order, the next verify event is the closest preceding one, which avoids a self-join.
    reversed_df = (
        filter_row_count_events(log_df)
        .distinct()
        .selectExpr(
            "*",
            "-unix_micros(ts) AS ts_reversed",
            "stage = 'prepare' AS is_prepare",
            "~log_id AS id_reversed",
        )
    )
    verify_event = expr("IF(is_prepare, NULL, struct(ts, row_total))")
    matched_df = with_running_aggregates(
        reversed_df,
        ["run_id", "table_name"],
        ["ts_reversed", "is_prepare", "id_reversed"],
        lasts={"verify": verify_event},
    )
    within_timeout = (
        f"unix_micros(verify.ts) - unix_micros(ts) <= {within_minutes * 60_000_000}"
    )
    status_expr = """CASE
        WHEN rows_stored IS NULL THEN 'unconfirmed'
        WHEN rows_stored = rows_prepared THEN 'success'
        ELSE 'mismatch' END"""
    return (
        matched_df.filter("is_prepare")
        .selectExpr(
            "log_id",
            "run_id",
            "table_name",
            "row_total AS rows_prepared",
            f"IF({within_timeout}, verify.row_total, NULL) AS rows_stored",
        )
        .withColumn("status", expr(status_expr))
    )


def compute_stage_durations(log_df: DataFrame) -> DataFrame:
    """Compute the total, median and maximum duration per table and stage across all runs.

    An event's duration is the time since the previous event in its run. For an even number of runs,
    the median is the lower of the two middle values.
    """
    group_cols = ["table_name", "stage"]
    events_df = _events(log_df, "run_id", "ts", *group_cols)
    intervals_df = with_running_aggregates(
        events_df, ["run_id"], ["ts", "log_id"], lasts={"began": col("ts")}
    )
    durations_df = (
        intervals_df.dropna(subset=group_cols)
        .groupBy(*group_cols, "run_id")
        .agg(expr("coalesce(sum(unix_micros(ts) - unix_micros(began)), 0) AS spent"))
    )
    durations_df = stage(durations_df, "durations")
    totals_df = durations_df.groupBy(*group_cols).agg(
        count("*").alias("runs"),
        F.sum("spent").alias("total_us"),
        F.max("spent").alias("max_us"),
    )
    return (
        with_row_index(durations_df, group_cols, ["spent", "run_id"], "nth")
        .join(
            totals_df.withColumn("nth", expr("(runs - 1) DIV 2")), [*group_cols, "nth"]
        )
        .selectExpr(*group_cols, "runs", "total_us", "spent AS median_us", "max_us")
    )


def compute_table_freshness(
    log_df: DataFrame, stale_after_hours: int = 168
) -> DataFrame:
    """Report each table's last successful load, the number of failures since, and whether it is stale.

    A load is successful if it logged no errors and its prepared and stored row counts match.
    """
    counts_match = coalesce(_last_count("prepare") == _last_count("verify"), lit(False))
    has_no_errors = expr("bool_and(severity NOT IN ('ERROR', 'CRITICAL'))")
    attempts_df = (
        log_df.filter("table_name IS NOT NULL")
        .groupBy("table_name", "run_id")
        .agg(F.max("ts").alias("ts"), (counts_match & has_no_errors).alias("succeeded"))
    )
    attempts_df = stage(
        attempts_df.selectExpr(
            "table_name", "struct(ts, run_id) AS moment", "succeeded"
        ),
        "attempts",
    )
    last_successes_df = (
        attempts_df.filter("succeeded")
        .groupBy("table_name")
        .agg(F.max("moment").alias("last_success"))
    )
    age_us = unix_micros(global_max(log_df, "ts")) - unix_micros("last_success_at")
    return (
        attempts_df.join(
            stage(last_successes_df, "last-successes"), "table_name", "left"
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("attempts"),
            count_if("succeeded").alias("successes"),
            F.max("last_success.ts").alias("last_success_at"),
            expr(
                "count_if(last_success IS NULL OR moment > last_success) AS failures_since"
            ),
        )
        .withColumn(
            "is_stale", coalesce(age_us > stale_after_hours * 3_600_000_000, lit(True))
        )
    )


def detect_row_count_drops(
    log_df: DataFrame, lookback: int = 5, min_history: int = 3
) -> DataFrame:
    """Find loads whose prepared row count is under half of `baseline`, the median of the table's preceding loads.

    Count reconciliation misses these because early truncation reduces the prepared and stored counts equally.
    """
    prepare_events_df = log_df.filter(
        "stage = 'prepare' AND table_name IS NOT NULL AND row_total IS NOT NULL"
    )
    loads_df = get_latest_rows(
        prepare_events_df,
        ["table_name", "run_id"],
        ["ts", "log_id"],
        ["ts", "log_id", "row_total"],
    )
    return (
        with_preceding_values(
            loads_df, ["table_name"], ["ts", "log_id"], "row_total", lookback, "history"
        )
        .filter(size("history") >= min_history)
        .withColumn(
            "baseline", expr("get(sort_array(history), int((size(history) - 1) DIV 2))")
        )
        .filter("row_total * 2BD < baseline")
        .select("table_name", "run_id", "ts", "row_total", "baseline")
    )


def _events(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events. Duplicates match in every column, so only the selected columns need to be compared."""
    return log_df.select("log_id", *columns).distinct()


def _last_count(stage_name: str) -> Column:
    return expr(
        f"max_by(row_total, struct(ts, log_id)) FILTER (WHERE stage = '{stage_name}' AND row_total IS NOT NULL)"
    )
