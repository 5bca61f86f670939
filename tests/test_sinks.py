"""Tests for stored tables, targets, landing folders, the audit log and scratch space."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, raise_error

from sheetmill import scratch
from sheetmill.folders import HadoopDirectory
from sheetmill.sinks.audit import format_run_summary
from sheetmill.sinks.landing import LandingFolder
from sheetmill.sinks.tables import (
    BatchId,
    MergeOnReadTable,
    StoredTable,
    append_table,
    refresh_table,
    write_split,
)
from sheetmill.sinks.targets import TargetStore
from tests.support.compare import assert_same_rows, make_df, collect_rows


@pytest.fixture
def people(warehouse) -> StoredTable:
    return warehouse.table("people", "id bigint, name string")


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def test_append_matches_columns_by_name(spark, people):
    assert (
        people.read().dtypes == [("id", "bigint"), ("name", "string")]
        and people.read().isEmpty()
    )
    append_table(make_df(spark, "NAME string, id int", [("a", 1), ("", 2)]), people)
    append_table(make_df(spark, "id bigint", [(1,)]), people)
    assert_same_rows(
        StoredTable(spark, people.path).read(), [(1, "a"), (2, None), (1, None)]
    )


def test_append_rejects_unknown_columns(spark, people):
    with pytest.raises(ValueError, match="age"):
        append_table(make_df(spark, "id bigint, age int", [(1, 2)]), people)


def test_failed_write_leaves_table_unchanged(spark, people):
    append_table(make_df(spark, "id bigint", [(-1,)]), people)
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "IF(id = 99, raise_error('lost'), 'x') AS name"
    )
    for write in (append_table, refresh_table):
        with pytest.raises(PySparkException):
            write(failing_df, people)
    assert collect_rows(people.read()) == [(-1, None)]


def test_refresh_preserves_schema_and_earlier_snapshots(spark, people):
    refresh_table(make_df(spark, "id bigint, name string", [(1, "a")]), people)
    snapshot_df = people.read()
    refresh_table(make_df(spark, "name string", []), StoredTable(spark, people.path))
    assert people.read().columns == ["id", "name"] and people.read().isEmpty()
    assert collect_rows(snapshot_df) == [(1, "a")]
    assert len(people.unused_folders()) == 1


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    totals = MergeOnReadTable(
        spark,
        tmp_path,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        compact_after=2,
    )
    batch_ids = [
        BatchId("first", 0),
        BatchId("first", 1),
        BatchId("first", 2),
        BatchId("new checkpoint", 0),
    ]
    for batch_id in batch_ids * 2:
        totals.upsert(
            make_df(
                spark,
                "key string, n bigint",
                [("all", 1), ("all", 1), (str(batch_id), 5)],
            ),
            batch_id,
        )
    assert_same_rows(
        totals.read(), [("all", 8), *((str(batch_id), 5) for batch_id in batch_ids)]
    )
    assert len(totals.unused_folders()) == 3


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path):
    table = MergeOnReadTable(spark, tmp_path, lambda df: df.distinct(), compact_after=2)
    table.upsert(spark.range(5000))
    (base_dir,) = (tmp_path / "data").iterdir()
    for _ in range(2):
        table.upsert(spark.range(4999, 5001))
    assert table.read().count() == 5001
    assert len(table.unused_folders()) == 2 and base_dir not in map(
        local, table.unused_folders()
    )


def test_write_split_preserves_all_rows(spark, warehouse):
    low_table = warehouse.table("low")
    rest_table = warehouse.table("rest")
    for values in ([1, 2, 9, None], [9]):
        write_split(
            make_df(spark, "n int", zip(values)), col("n") < 5, low_table, rest_table
        )
        assert_same_rows(low_table.read(), [(n,) for n in values if n in (1, 2)])
        assert_same_rows(rest_table.read(), [(n,) for n in values if n not in (1, 2)])


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = HadoopDirectory(spark, tmp_path)
    folder.create_text("1.json", "қ")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "қ"


def test_targets_reload_independently_and_only_when_row_counts_match(spark, tmp_path):
    def reload_targets(
        values_by_table: dict[str, list[str]], expected_counts: dict[str, int]
    ):
        rows = [
            (name, [value])
            for name, values in values_by_table.items()
            for value in values
        ]
        targets = [(name, ["Code"], count) for name, count in expected_counts.items()]
        return TargetStore(spark, tmp_path).reload(
            make_df(spark, "table_name string, fields array<string>", rows),
            make_df(
                spark,
                "table_name string, structure array<string>, rows_prepared bigint",
                targets,
            ),
        )

    store = TargetStore(spark, tmp_path)
    names = ["replaced", "emptied", "untouched", "miscounted"]
    all_tables_df = make_df(spark, "table_name string", zip([*names, "unknown"]))
    assert {count for _, count in collect_rows(store.count(all_tables_df))} == {0}
    reload_targets(dict.fromkeys(names, ["old"]), dict.fromkeys(names, 1))
    counts_df = reload_targets(
        {"replaced": ["new", "new"], "miscounted": ["new"]},
        {"replaced": 2, "emptied": 0, "miscounted": 2},
    )

    assert_same_rows(
        counts_df.drop("structure"),
        [("replaced", 2, 2), ("emptied", 0, 0), ("miscounted", 2, 1)],
    )
    assert_same_rows(
        store.rows(),
        [("replaced", ["new"])] * 2 + [("untouched", ["old"]), ("miscounted", ["old"])],
    )
    assert_same_rows(
        store.count(all_tables_df), zip([*names, "unknown"], [2, 0, 1, 1, 0])
    )
    assert store.table("emptied").columns == ["Code"] and collect_rows(
        store.table("untouched")
    ) == [("old",)]
    assert store.unused_folders() == []
    with pytest.raises(KeyError):
        store.table("unknown")


def test_landed_files_round_trip_with_unsafe_names(spark, tmp_path):
    names = [
        "_a.xls",
        ".hidden",
        "100% қ.zip",
        "../../escape.xls",
        "/etc/escape",
        "x" * 999,
        "same.xls",
        "same.xls",
    ]
    files = [
        (table, index, name, name.encode() * (index % 3))
        for table in ("..", "t", "T")
        for index, name in enumerate(names)
    ]
    landing = LandingFolder(spark, tmp_path / "land ing%")
    files_dir = tmp_path / "land ing%" / "files"
    for _ in range(2):
        landing.land_files(
            make_df(
                spark,
                "table_name string, n int, file_name string, content binary",
                files,
            ),
            ["n"],
        )
        assert len(list(files_dir.glob("*/*"))) == len(files)
    assert_same_rows(landing.scan_files(), files)
    assert [path.name for path in tmp_path.iterdir()] == ["land ing%"]

    next(files_dir.glob("*/*")).unlink()
    assert landing.scan_files().filter("content IS NULL").count() == 1


def test_landing_overwrites_existing_file_of_same_size(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    for file in (("t", 0, "a.xls", b"old"), ("t", 0, "b.xlsx", b"new")):
        landing.land_files(
            make_df(
                spark,
                "table_name string, n int, file_name string, content binary",
                [file],
            ),
            ["n"],
        )
    assert [path.read_bytes() for path in tmp_path.glob("files/*/*")] == [b"new"]
    assert_same_rows(landing.scan_files(), [file])


def test_target_read_prunes_partitions_and_skewed_target_is_written_in_parallel(
    spark, tmp_path, capsys
):
    skewed_df = spark.range(900, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 50)) AS table_name", "id"
    )
    store = TargetStore(spark, tmp_path)
    store.reload(
        skewed_df,
        skewed_df.groupBy("table_name").agg(F.count("*").alias("rows_prepared")),
    )
    hot_df = store.table("hot")
    hot_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \d+", capsys.readouterr().out)
    assert (
        hot_df.count() == 300
        and hot_df.select(input_file_name()).distinct().count() == 4
    )


def test_completed_run_logs_counts_and_summary(spark, warehouse):
    counts_df = make_df(
        spark,
        "table_name string, rows_prepared bigint, rows_stored bigint",
        [("a", 0, 0), ("b", 2, 1)],
    )
    with warehouse.audit.start_run() as run:
        run.record_counts(counts_df)
    log_df = warehouse.audit.read()
    assert log_df.select("log_id").distinct().count() == log_df.count() == 6
    assert format_run_summary(log_df).startswith(
        f"run {run.run_id} completed\nERROR: 1\nWARNING: 1\nruntime: 0:00:"
    )


def test_failed_run_is_recorded_as_stopped(warehouse):
    with pytest.raises(OSError), warehouse.audit.start_run():
        raise OSError("disk full")
    assert_same_rows(
        warehouse.audit.read().select("stage", "severity"),
        [("start", "INFO"), (None, "CRITICAL")],
    )
    assert "stopped" in format_run_summary(warehouse.audit.read())


def test_failed_run_preserves_earlier_events(spark, warehouse):
    with pytest.raises(OSError), warehouse.audit.start_run() as run:
        run.record(spark.range(1), "fetch", "ERROR", "flushed")
        run.flush()
        assert warehouse.audit.read().count() == 2
        run.record(
            spark.range(1), "prepare", "ERROR", raise_error("rests on the failed step")
        )
        run.record(spark.range(1), "prepare", "ERROR", "pending")
        raise OSError("disk full")
    log_df = warehouse.audit.read()
    assert_same_rows(
        log_df.select("message"),
        zip(["run begins", "flushed", "pending", "OSError: disk full"]),
    )
    assert log_df.select("log_id").distinct().count() == 4


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = HadoopDirectory(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    unscoped_df = scratch.stage(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scratch.stage(spark.range(3), "brief")
        scope_dir = local(scratch.scratch_path(spark, "any")).parent
        assert scope_dir.parent == local(checkpoint_dir.location) and any(
            scope_dir.iterdir()
        )
    assert not scope_dir.exists() and unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "any"
        )
