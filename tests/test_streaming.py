"""Tests that streaming jobs give the same result after crashes, replayed batches and out-of-order rows."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sheetmill.queries import streams_sql
from sheetmill.sources.catalog import SETTING_TYPES
from sheetmill.sources.tables import SCHEMAS, read_table
from sheetmill.sources.workbooks import scan_workbooks
from sheetmill.streaming.companies import ListingAlerts, RegisterUpsert
from sheetmill.streaming.downloads import LandFiles, RefreshOnArrival, StageRows
from sheetmill.streaming.job import StreamJob, replay, watch_folder
from sheetmill.streaming.runs import ErrorWindows, ReconcileCounts
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
)
from tests.support.files import xlsx_of

FETCHED_AT = datetime(2024, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows, if any, to the input directory and runs a job from its checkpoint."""

    def append_and_run(
        job: StreamJob, table: str, df=None, checkpoint: str = "checkpoint"
    ) -> None:
        input_dir = str(tmp_path / "inbox")
        if df is not None:
            df.write.parquet(input_dir, mode="append")
        job.start(
            watch_folder(spark, input_dir, SCHEMAS[table]), str(tmp_path / checkpoint)
        ).awaitTermination()

    return append_and_run


@pytest.fixture
def run_with_a_crash(spark, odd_dir, deliver, monkeypatch):
    """Return a function that streams a table in two random halves; the second is written, fails before commit and is replayed."""

    def run(job: StreamJob, table: str) -> StreamJob:
        first_df, second_df = read_table(spark, odd_dir, table).randomSplit(
            [1.0, 1.0], seed=1
        )
        deliver(job, table, first_df)
        process_batch = job.absorb

        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(job, "absorb", process_batch_and_crash)
            deliver(job, table, second_df)
        deliver(job, table)
        return job

    return run


def test_land_files_recovers_from_crash(run_with_a_crash, warehouse, odd_dir):
    job = run_with_a_crash(LandFiles(warehouse), "downloads")
    assert_matches_sql(job.result(), odd_dir, streams_sql.LANDED_VERSIONS_SQL)


def test_stage_rows_recovers_from_crash(spark, run_with_a_crash, warehouse, odd_dir):
    job = run_with_a_crash(StageRows(warehouse), "downloads")
    assert_same_rows(
        job.rows.read(),
        scan_workbooks(read_table(spark, odd_dir, "downloads"), ["download_id"]),
    )
    reasons = {reason for (reason,) in collect_rows(job.files.read().select("problem"))}
    assert reasons == {
        None,
        "failed",
        "rejected",
        "bad_archive",
        "no_workbook",
        "bad_workbook",
    }


def test_register_upsert_recovers_from_crash(
    spark, run_with_a_crash, warehouse, odd_dir
):
    job = run_with_a_crash(RegisterUpsert(warehouse), "register_rows")
    assert_matches_sql(job.result(), odd_dir, streams_sql.CURRENT_COMPANIES_SQL)
    null_bin_df = read_table(spark, odd_dir, "register_rows").filter("bin IS NULL")
    assert_same_rows(job.companies.quarantine.read_unmerged(), null_bin_df)


def test_live_stream_continues_after_backfill(spark, deliver, warehouse, odd_dir):
    job = RegisterUpsert(warehouse)
    backfill_count = replay(
        read_table(spark, odd_dir, "register_rows"), job, deliveries=1
    ).count()
    deliver(
        job,
        "register_rows",
        make_df(spark, "register_rows", [(10**6, FETCHED_AT.date(), "newcomer")]),
    )
    assert job.result().count() == backfill_count + 1


def test_listing_alerts_recovers_from_crash(
    spark, run_with_a_crash, warehouse, odd_dir
):
    job = run_with_a_crash(
        ListingAlerts(warehouse, read_table(spark, odd_dir, "register_rows")),
        "listed_taxpayers",
    )
    assert_matches_sql(job.result(), odd_dir, streams_sql.LISTING_ALERTS_SQL)


def test_reconcile_counts_recovers_from_crash(
    cluster_sized, run_with_a_crash, warehouse, odd_dir
):
    job = run_with_a_crash(ReconcileCounts(warehouse), "run_log")
    assert_matches_sql(job.result(), odd_dir, streams_sql.CONFIRMED_COUNTS_SQL)


def test_error_windows_recovers_from_crash_with_rocksdb_state_store(
    run_with_a_crash, warehouse, odd_dir, tmp_path
):
    job = run_with_a_crash(ErrorWindows(warehouse), "run_log")
    assert_matches_sql(job.result(), odd_dir, streams_sql.HOURLY_ERRORS_SQL)
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


def test_drops_only_events_older_than_watermark(spark, deliver, warehouse):
    job = ErrorWindows(warehouse, horizon="2 days")
    for events in ([(0, 0)], [(1, 0)], [(2, -1), (3, -9)]):
        rows = [
            {
                "log_id": log_id,
                "ts": FETCHED_AT + timedelta(days=days),
                "severity": "INFO",
            }
            for log_id, days in events
        ]
        deliver(job, "run_log", make_df(spark, "run_log", rows))
    assert_same_rows(
        job.result().select("window_start", "event_total"),
        [(FETCHED_AT, 2), (FETCHED_AT - timedelta(days=1), 1)],
    )


def make_downloads_df(spark, *responses: tuple[str, int, bytes | None]):
    rows = [
        (
            10 * day + ord(url),
            url,
            FETCHED_AT + timedelta(days=day),
            200,
            'filename="x.xls"',
            body,
        )
        for url, day, body in responses
    ]
    return make_df(spark, "downloads", rows)


def make_single_cell_xlsx(text: str) -> bytes:
    return xlsx_of({"s": [[text]]})


@pytest.fixture
def catalog(spark):
    schema = "table_name string, " + ", ".join(
        f"{name} {data_type}" for name, data_type in SETTING_TYPES.items()
    )
    return make_df(
        spark,
        schema,
        [(url.upper(), [url], ["Num"], "Num", None, [None], [0]) for url in "abc"],
    )


def test_duplicate_downloads_are_loaded_once(spark, deliver, warehouse, catalog):
    job = RefreshOnArrival(warehouse, catalog)
    duplicates_df = make_downloads_df(
        spark, *[("a", 5, make_single_cell_xlsx("once"))] * 2
    )
    deliver(job, "downloads", duplicates_df)
    deliver(job, "downloads", duplicates_df)
    deliver(job, "downloads", checkpoint="another")
    assert_same_rows(job.result(), [("A", 0, ["once"])])
    assert warehouse.targets.loads == 1


def test_batch_does_not_read_responses_of_other_tables(
    spark, deliver, warehouse, catalog
):
    job = RefreshOnArrival(warehouse, catalog)
    deliver(
        job,
        "downloads",
        make_downloads_df(spark, ("a", 5, make_single_cell_xlsx("first"))),
    )
    # Corrupt the stored Parquet files so that any attempt to read them fails.
    for path in list(Path(warehouse.path("decoded_responses")).rglob("*.parquet")):
        path.write_bytes(b"spoiled")
    deliver(
        job,
        "downloads",
        make_downloads_df(spark, ("b", 5, make_single_cell_xlsx("second"))),
    )
    assert_same_rows(job.result(), [("A", 0, ["first"]), ("B", 0, ["second"])])
    assert job.unused_folders() == []


def test_new_downloads_reload_only_affected_tables(spark, deliver, warehouse, catalog):
    job = RefreshOnArrival(warehouse, catalog)
    deliver(
        job,
        "downloads",
        make_downloads_df(
            spark, *((url, 5, make_single_cell_xlsx("first")) for url in "abc")
        ),
    )
    later_responses = [
        ("a", 1, make_single_cell_xlsx("late and old")),
        ("a", 9, None),
        ("b", 6, make_single_cell_xlsx("second")),
        ("c", 6, b"torn"),
    ]
    deliver(job, "downloads", make_downloads_df(spark, *later_responses, ("d", 6, b"")))

    assert_same_rows(job.result(), [("A", 0, ["first"]), ("B", 0, ["second"])])
    assert_same_rows(
        warehouse.targets.ledger().select("table_name", "load_no"),
        [("A", 1), ("B", 2), ("C", 2)],
    )
    errors_df = (
        warehouse.audit.read()
        .filter("severity = 'ERROR'")
        .selectExpr("substring_index(message, ':', 1)")
    )
    assert_same_rows(errors_df, [("failed",), ("bad_workbook",), ("not loaded",)])
