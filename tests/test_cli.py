"""End-to-end CLI tests, from portal page to exported table, using a synthetic site."""

import json
import logging
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmill.cli import main
from sheetmill.layouts import REGISTER
from tests.support.files import xls_of, zip_of
from tests.support.odd_tables import write_tables

BASE_URL = "https://site.example"


@pytest.fixture
def sheetmill(spark):
    yield lambda *args: main([str(arg) for arg in args], spark)
    logging.getLogger("sheetmill").setLevel(logging.NOTSET)


@pytest.fixture
def recording(tmp_path) -> Path:
    response_metadata = {
        "fetched_at": datetime(2024, 1, 1, tzinfo=UTC),
        "http_status": 200,
        "content_disposition": 'filename="r.zip"',
    }
    bodies_by_url = {
        f"{BASE_URL}/register": b'<div id="files"><a href="/get?id=ESTAT1">north</a></div>',
        f"{BASE_URL}/get?id=ESTAT1": zip_of(
            [("north.xls", xls_of({"s": [["title"]] * 4 + [["Finance"] * 16]}))]
        ),
    }
    downloads = [
        response_metadata | {"download_id": i, "url": url, "body": body}
        for i, (url, body) in enumerate(bodies_by_url.items())
    ]
    return Path(write_tables(tmp_path, downloads=downloads)) / "downloads.parquet"


def test_end_to_end_from_portal_page_to_exported_table(
    sheetmill, recording, tmp_path, caplog, capsys
):
    jobs_args = ("--jobs", tmp_path / "jobs")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    portal_args = (
        "--page-url",
        f"{BASE_URL}/register",
        "--root-url",
        BASE_URL,
        "--container-id",
        "files",
    )
    assert (
        sheetmill(
            "update-jobs",
            *jobs_args,
            *warehouse_args,
            *portal_args,
            "--recorded",
            recording,
        )
        == 0
    )
    assert sheetmill("check-jobs", *jobs_args) == 0
    assert (
        sheetmill(
            "run",
            *jobs_args,
            *warehouse_args,
            "--rules",
            "lossless",
            "--recorded",
            recording,
        )
        == 0
    )
    assert "completed\nruntime" in caplog.text

    sheetmill("count", *jobs_args, *warehouse_args, "--output", tmp_path / "counts")
    (count_row,) = pq.read_table(tmp_path / "counts").to_pylist()
    sheetmill(
        "table",
        count_row["table_name"],
        *warehouse_args,
        "--output",
        tmp_path / "export",
    )
    assert pq.read_table(tmp_path / "export").to_pylist() == [
        dict.fromkeys(REGISTER.structure, "Finance")
    ]

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.parquet").write_bytes(recording.read_bytes())
    assert (
        sheetmill("watch", *jobs_args, *warehouse_args, "--inbox", tmp_path / "inbox")
        == 0
    )
    sheetmill("table", count_row["table_name"], *warehouse_args)
    assert "Fice" in capsys.readouterr().out


def test_define_job_applies_layout_and_overwrites_existing_job(sheetmill, tmp_path):
    for url in ("old", "new"):
        sheetmill(
            "define-job",
            "--jobs",
            tmp_path,
            "--layout",
            "TAX_ARREARS_10",
            "--url",
            url,
            "--table-name",
            "DEBTS",
        )
    (job_file,) = tmp_path.iterdir()
    job = json.loads(job_file.read_text())["DEBTS"]
    assert (job["urls"], job["sheet"], job["skip_row"], len(job["structure"])) == (
        ["new"],
        ["1"],
        [6],
        23,
    )


def test_check_jobs_exits_nonzero_for_invalid_job_files(sheetmill, tmp_path, capsys):
    (tmp_path / "_empty.json").write_bytes(b"")
    (tmp_path / "not text.ini").write_bytes(b"\xff")
    assert sheetmill("check-jobs", "--jobs", tmp_path) == 1
    assert capsys.readouterr().out.count("unreadable_file") == 2


def test_runs_query_by_name(sheetmill, odd_dir, capsys):
    assert sheetmill("query", "count_levels", "--data", odd_dir) == 0
    assert "event_total" in capsys.readouterr().out
