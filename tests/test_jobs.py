"""Test what batch jobs write to storage across single and repeated runs. All input data is synthetic."""

import io
import json
import tracemalloc
import zipfile
from contextlib import nullcontext
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from sheetmill.layouts import TAXPAYER_LIST_LAYOUTS, Layout
from sheetmill.plans import (
    changes,
    extract,
    job_updates,
    load,
    publications,
    resume,
    snapshots,
    validation,
)
from sheetmill.plans.job_specs import TableSpec, get_linked_urls, regenerate_jobs
from sheetmill.queries import register_sql, sheets_sql
from sheetmill.queries.inputs import prepare_sheets
from sheetmill.reports.register import collect_snapshot_dates
from sheetmill.reports.runs import reconcile_counts
from sheetmill.rules import LEGACY
from sheetmill.sinks.warehouse import Warehouse
from sheetmill.sources import archives
from sheetmill.sources.catalog import merge_catalogs, parse_job_files, read_job_folder
from sheetmill.sources.links import Portal, discover_links
from sheetmill.sources.tables import read_table
from sheetmill.sources.web import LiveWeb, RecordedWeb
from sheetmill.sources.workbooks import decode_downloads, collect_selected_sheets
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
)
from tests.support.files import xlsx_of, zip_of

FETCHED_AT = datetime(2024, 1, 1, 12, tzinfo=UTC)
PORTAL = Portal("https://site.example/", "ul", "files", r"\.xlsx$")
CODES = Layout("CODES", ("Code",), "Code", 0)


def make_recorded_web(spark, files: dict[str, bytes]) -> RecordedWeb:
    downloads = [
        (download_id, url, FETCHED_AT, 200, f'filename="{url}"', body)
        for download_id, (url, body) in enumerate(files.items())
    ]
    return RecordedWeb(make_df(spark, "downloads", downloads))


def make_job(*urls: str) -> dict:
    return {
        "urls": urls,
        "structure": ["Num", "Name"],
        "index_col": "Num",
        "sheet": [None] * 9,
        "skip_row": [0] * 9,
    }


def make_links_page(*links: str) -> str:
    return "<ul id=files>" + "".join(f"<li><a href={link}>" for link in links)


def get_logged_errors(warehouse: Warehouse) -> list[tuple]:
    events_df = warehouse.audit.read().filter("severity <> 'INFO'")
    return collect_rows(
        events_df.selectExpr(
            "table_name", "severity", "substring_index(message, ':', 1)"
        )
    )


def list_warehouse_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*"))


def test_catalog_reload_logs_errors_and_preserves_failed_tables(spark, warehouse):
    jobs = {
        "steady": make_job("a.xlsx", "note.pdf"),
        "shaky": make_job("b.xlsx"),
        "empty": make_job("c.xlsx"),
        "wrong": {},
    }
    job_files_df = make_df(
        spark, "job_files", [("jobs.json", json.dumps(jobs)), ("torn.json", "{")]
    )
    files = {
        "a.xlsx": xlsx_of({"s": [[1, "Қ"], [2]]}),
        "b.xlsx": xlsx_of({"s": [[1, "earlier"]]}),
        "c.xlsx": xlsx_of({"s": [[None, "no key"]]}),
        "note.pdf": b"%PDF",
    }
    load.run_all_jobs(job_files_df, make_recorded_web(spark, files), warehouse)
    config_errors = [
        ("wrong", "ERROR", f"bad_{setting}")
        for setting in ("urls", "structure", "index_col")
    ]
    file_errors = [(None, "ERROR", "unreadable_file"), ("steady", "ERROR", "rejected")]
    assert_same_rows(
        get_logged_errors(warehouse),
        [
            *config_errors,
            *file_errors,
            ("empty", "WARNING", "the table came out empty"),
        ],
    )
    reconciled_df = reconcile_counts(warehouse.audit.read()).select(
        "table_name", "rows_stored", "status"
    )
    assert_same_rows(
        reconciled_df,
        [("steady", 2, "success"), ("shaky", 1, "success"), ("empty", 0, "success")],
    )

    files["b.xlsx"] = files["b.xlsx"][:-40]
    report_df = load.run_all_jobs(
        job_files_df, make_recorded_web(spark, files), warehouse
    )
    assert ("shaky", "unreadable", None, None, None) in collect_rows(report_df)
    assert {
        ("shaky", "ERROR", "bad_workbook"),
        ("shaky", "ERROR", "not loaded"),
    } <= set(get_logged_errors(warehouse))
    assert warehouse.targets.table("steady").dtypes == [
        ("Num", "string"),
        ("Name", "string"),
    ]
    assert_same_rows(warehouse.targets.table("steady"), [("1", "Қ"), ("2", None)])
    assert_same_rows(warehouse.targets.table("shaky"), [("1", "earlier")])
    expected_raw_files = [
        (name, files[url])
        for name, settings in jobs.items()
        for url in settings.get("urls", [])
    ]
    assert_same_rows(
        load.read_raw_files(warehouse).select("table_name", "body"), expected_raw_files
    )


def test_live_client_deduplicates_urls_and_retries_timeouts(spark, tmp_path):
    def fake_opener(request, timeout):
        name = request.full_url.rsplit("/", 1)[1]
        with open(tmp_path / name, "a") as call_log:
            call_log.write(str(timeout))
        if name == "silent" or (
            name == "flaky" and (tmp_path / name).stat().st_size == 1
        ):
            raise TimeoutError
        if name == "gone":
            raise HTTPError(request.full_url, 404, "", None, None)
        return nullcontext(
            SimpleNamespace(
                status=200, headers={"Content-Disposition": name}, read=lambda: b"body"
            )
        )

    urls = [
        f"https://site.example/{name}"
        for name in ("қ %20", "қ %20", "flaky", "silent", "gone")
    ]
    sources_df = make_df(
        spark, "url string", zip([*urls, "file:///etc/hostname", None])
    )
    responses_df = (
        LiveWeb(timeout=7, pause=0, opener=fake_opener)
        .fetch(sources_df)
        .drop("download_id")
    )
    assert_same_rows(
        responses_df,
        [
            (urls[0], 200, "%D2%9B%20%20", b"body"),
            (urls[2], 200, "flaky", b"body"),
            (urls[3], None, None, None),
            (urls[4], 404, None, None),
            ("file:///etc/hostname", None, None, None),
        ],
    )
    calls = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert calls == {"%D2%9B%20%20": "7", "flaky": "77", "silent": "777", "gone": "7"}


def test_staging_contains_workbooks_but_not_archives(spark, warehouse):
    sources = [
        ("T", source_idx, url, None, 0, "data")
        for source_idx, url in enumerate(["a.zip", "b.zip", "missing"])
    ]
    manifest_df = make_df(
        spark,
        "table_name string, source_idx bigint, url string, sheet string, skip_row int, store string",
        sources,
    )
    web = make_recorded_web(
        spark,
        {
            "a.zip": zip_of([("x.xls", b"1"), ("x.xls", b"2"), ("x.txt", b"3")]),
            "b.zip": b"torn",
        },
    )
    staged_df = extract.download_and_extract(manifest_df, web, warehouse)
    assert_same_rows(
        staged_df.select("workbook_no", "staged_path"),
        [(0, "data/x.xls"), (1, "data/x.xls")],
    )
    assert sorted(
        path.read_bytes() for path in Path(warehouse.path("staging")).glob("files/T*/*")
    ) == [b"1", b"2"]
    assert_same_rows(
        get_logged_errors(warehouse),
        [("T", "ERROR", "bad_archive"), ("T", "ERROR", "failed")],
    )


def test_decoder_emits_only_selected_sheets(spark):
    workbook = xlsx_of(dict.fromkeys("abc", [["x"]]))
    sources = [
        ("some.xls", 0, "00"),
        ("some.xls", 1, "c"),
        ("all.xls", 0, "1"),
        ("all.xls", 1, None),
    ]
    manifest_df = make_df(spark, "url string, source_idx int, sheet string", sources)
    responses_df = make_recorded_web(
        spark, {"some.xls": workbook, "all.xls": workbook}
    ).fetch(manifest_df, collect_selected_sheets())
    decoded_df = (
        decode_downloads(responses_df, ["url"])
        .filter("row_idx = 0")
        .select("url", "sheet_name")
    )
    assert_same_rows(
        decoded_df,
        [("some.xls", "a"), ("some.xls", "c"), *(("all.xls", name) for name in "abc")],
    )


def test_quarantine_preserves_invalid_file_content(spark, warehouse):
    files = {
        "a.pdf": b"%PDF",
        "b.zip": zip_of([]),
        "c.zip": zip_of([("x.xls", b"torn")]),
        "d.xls": xlsx_of({}),
    }
    extract.quarantine_files(make_recorded_web(spark, files).downloads, warehouse)
    quarantined_df = (
        warehouse.table("quarantined_files").read().select("reason", "content")
    )
    assert_same_rows(
        quarantined_df,
        [
            ("rejected", b"%PDF"),
            ("no_workbook", files["b.zip"]),
            ("bad_workbook", b"torn"),
        ],
    )


def test_link_container_and_pattern_are_configurable(spark):
    pages_df = make_df(
        spark,
        "portal_pages",
        [(7, "u", FETCHED_AT, make_links_page("a.pdf", "b.xlsx"))],
    )
    assert collect_rows(discover_links(pages_df, PORTAL)) == [
        (7, 0, "b.xlsx", "https://site.example/b.xlsx")
    ]


def test_update_jobs_overwrites_previous_jobs(spark, warehouse, tmp_path):
    jobs_dir = str(tmp_path / "jobs")
    for pages in (
        [(1, "p", make_links_page("a.xlsx")), (2, "q", make_links_page())],
        [(3, "p", make_links_page("b.xlsx")), (4, "q", "moved")],
    ):
        pages_df = make_df(
            spark,
            "portal_pages",
            [(page_id, url, FETCHED_AT, html) for page_id, url, html in pages],
        )
        job_updates.update_jobs(pages_df, PORTAL, jobs_dir, warehouse.audit)
    jobs_df = merge_catalogs(parse_job_files(read_job_folder(spark, jobs_dir)))
    assert_same_rows(
        jobs_df.select("table_name", "urls"),
        [("COMPANIES_3", ["https://site.example/b.xlsx"])],
    )
    assert get_logged_errors(warehouse) == [(None, "ERROR", "no link container")]


def test_portal_outage_raises_connection_error(spark):
    with pytest.raises(ConnectionError, match="down"):
        job_updates.fetch_pages(
            make_df(spark, "url string", [("up",), ("down",)]),
            make_recorded_web(spark, {"up": b""}),
        )


def test_failed_register_edition_retains_existing_rows(spark, warehouse):
    pages_df = make_df(
        spark,
        "portal_pages",
        [
            (-1, "p", FETCHED_AT, make_links_page("a.xlsx")),
            (2, "p", FETCHED_AT, make_links_page("b.xlsx")),
        ],
    )
    old_workbook, new_workbook = (
        xlsx_of({"s": [[]] * 4 + [[text] * 16]}) for text in ("old", "new")
    )
    for files in (
        {"a.xlsx": old_workbook, "b.xlsx": old_workbook},
        {"a.xlsx": new_workbook},
    ):
        web = make_recorded_web(
            spark, {PORTAL.root_url + name: body for name, body in files.items()}
        )
        editions_df = publications.load_company_register(
            pages_df, PORTAL, web, warehouse
        )
    assert_same_rows(
        editions_df.select("page_id", "head_fio"), [(-1, "new"), (2, "old")]
    )
    assert ("COMPANIES_2", "ERROR", "not loaded") in get_logged_errors(warehouse)


def test_each_taxpayer_list_is_written_to_a_separate_table(spark, warehouse):
    first_layout = TAXPAYER_LIST_LAYOUTS[0]
    last_layout = TAXPAYER_LIST_LAYOUTS[-1]
    prefixes = {first_layout: "first/", last_layout: "last/"}
    workbook = xlsx_of({"s": [[]] * 3 + [list("0123456789")]})
    for files in (
        {"first/old.xlsx": workbook, "last/a.xlsx": workbook},
        {"first/new.xlsx": workbook, "last/a.xlsx": b""},
    ):
        web = make_recorded_web(spark, files)
        publications.load_publications(
            prefixes, web.downloads, web, warehouse, keep_failed=False
        )
    overwritten_df = warehouse.table("pseudo_company").read()
    assert collect_rows(overwritten_df.select("url", "court_decision")) == [
        ("first/new.xlsx", "8")
    ]
    empty_df = warehouse.table("violation_tax_code").read()
    assert (
        empty_df.columns == ["url", "row_no", *last_layout.columns]
        and empty_df.isEmpty()
    )
    assert (
        "VIOLATION_TAX_CODE last/a.xlsx",
        "ERROR",
        "not loaded",
    ) in get_logged_errors(warehouse)


def load_codes(warehouse: Warehouse, codes_by_url: dict[str, list | None], **options):
    files = {
        url: codes and xlsx_of({"s": [[code] for code in codes]})
        for url, codes in codes_by_url.items()
    }
    web = make_recorded_web(warehouse.spark, files)
    return publications.load_publications(
        {CODES: ""}, web.downloads, web, warehouse, **options
    )[CODES]


def test_fetch_failure_or_count_mismatch_retains_rows_without_blocking_other_urls(
    warehouse, monkeypatch
):
    load_codes(
        warehouse, dict.fromkeys(["down.xls", "miscounted.xls", "sound.xls"], ["old"])
    )
    original_write = publications._write_by_layout
    monkeypatch.setattr(
        publications,
        "_write_by_layout",
        lambda df, target: original_write(df.filter("fields[0] <> 'lost'"), target),
    )
    stored_df = load_codes(
        warehouse,
        {"down.xls": None, "miscounted.xls": ["new", "lost"], "sound.xls": ["new"]},
    )
    assert_same_rows(
        stored_df,
        [("down.xls", 0, "old"), ("miscounted.xls", 0, "old"), ("sound.xls", 0, "new")],
    )
    assert {name for name, _, _ in get_logged_errors(warehouse)} == {
        "CODES down.xls",
        "CODES miscounted.xls",
    }


def test_only_changed_tables_are_decoded_and_rewritten(spark, warehouse):
    def reload_tables(jobs: dict, text_by_url: dict[str, str | None]) -> list[tuple]:
        files = {
            url: text and xlsx_of({"s": [[1, text]]})
            for url, text in text_by_url.items()
        }
        job_files_df = make_df(spark, "job_files", [("jobs.json", json.dumps(jobs))])
        return collect_rows(
            changes.reload_changed_tables(
                job_files_df,
                make_recorded_web(spark, files),
                Warehouse(spark, warehouse.root),
            )
        )

    initial_jobs = {
        "same": make_job("a.xls"),
        "edited": make_job("b.xls"),
        "fresh": make_job("c.xls"),
        "down": make_job("d.xls"),
    }
    reload_tables(
        initial_jobs | {"gone": make_job("a.xls")},
        dict.fromkeys(["a.xls", "b.xls", "c.xls", "d.xls"], "old"),
    )
    updated_jobs = initial_jobs | {
        "edited": make_job("b.xls", "b.xls"),
        "added": make_job("c.xls"),
    }
    text_by_url = {"a.xls": "old", "b.xls": "old", "c.xls": "new", "d.xls": None}
    retained = [("same", "unchanged", 1), ("down", "failed", 1), ("gone", "retired", 1)]
    loaded = [
        ("edited", "redefined", 2),
        ("fresh", "republished", 2),
        ("added", "new", 2),
    ]
    assert_same_rows(reload_tables(updated_jobs, text_by_url), retained + loaded)
    ledger_before = collect_rows(warehouse.targets.ledger())
    assert_same_rows(
        reload_tables(updated_jobs, text_by_url),
        retained + [(name, "unchanged", 2) for name, _, _ in loaded],
    )
    assert_same_rows(warehouse.targets.ledger(), ledger_before)
    assert collect_rows(warehouse.targets.table("down")) == [("1", "old")]
    assert (
        warehouse.audit.read()
        .filter("table_name = 'same' AND stage = 'prepare'")
        .count()
        == 1
    )


def test_regenerate_jobs_writes_multiple_files_and_reports_failures(spark, tmp_path):
    (tmp_path / "other.ini").write_text("[OTHER]")
    special_char_urls = ["a%20b%(store)s", 'it\'s "қ" \\ 😀\n']
    pages_df = make_df(
        spark,
        "portal_pages",
        [(1, "p", FETCHED_AT, make_links_page("z.xlsx", "a.xlsx"))],
    )
    for urls in (["earlier"], special_char_urls):
        specs = {
            "codes": [
                TableSpec(CODES, urls),
                TableSpec(CODES, get_linked_urls(pages_df, PORTAL), "LINKED"),
            ],
            "bare": [TableSpec(CODES, [], "BARE")],
            "broken": [
                TableSpec(
                    CODES,
                    spark.range(1).selectExpr(
                        "string(raise_error('portal down')) AS url"
                    ),
                )
            ],
        }
        errors = regenerate_jobs(spark, specs, str(tmp_path))
    assert "portal down" in errors.pop("broken") and errors == {
        "codes": None,
        "bare": None,
    }
    linked_urls = ["https://site.example/z.xlsx", "https://site.example/a.xlsx"]
    jobs_df = merge_catalogs(
        parse_job_files(read_job_folder(spark, str(tmp_path)))
    ).select("table_name", "urls")
    assert_same_rows(
        jobs_df,
        [
            ("CODES", special_char_urls),
            ("LINKED", linked_urls),
            ("BARE", []),
            ("OTHER", None),
        ],
    )


def test_update_jobs_accepts_custom_layout(spark, warehouse, tmp_path):
    pages_df = make_df(
        spark, "portal_pages", [(1, "p", FETCHED_AT, make_links_page("a.xlsx"))]
    )
    jobs_df = job_updates.update_jobs(
        pages_df, PORTAL, str(tmp_path / "jobs"), warehouse.audit, layout=CODES
    )
    assert_same_rows(
        jobs_df.select("table_name", "structure", "skip_row"),
        [("CODES_1", ["Code"], [0])],
    )


def test_archive_over_2_gib_is_extracted_with_bounded_memory(spark):
    zip_buffer, payload = io.BytesIO(), bytes(2**24)
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for member_idx in range(130):
            archive.writestr(
                f"{member_idx}.{'csv' if member_idx % 10 else 'xls'}", payload
            )
    tracemalloc.start()
    assert (
        sum(
            1
            for _ in archives._iter_workbooks(
                LEGACY, "archive", None, ".zip", "a.zip", zip_buffer.getvalue()
            )
        )
        == 13
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 6 * len(payload)
    workbooks_df = archives.extract_workbooks(
        make_recorded_web(spark, {"a.zip": zip_buffer.getvalue()}).downloads, []
    )
    assert_same_rows(
        workbooks_df.selectExpr("member_idx", "length(content)"),
        [(n, len(payload)) for n in range(0, 130, 10)],
    )


def test_resumed_load_matches_uninterrupted_load(spark, warehouse, odd_dir):
    prepared = prepare_sheets(spark, odd_dir)
    resume.simulate_partial_load(prepared, warehouse)
    resume.resume_load(prepared, Warehouse(spark, warehouse.root))
    assert_matches_sql(warehouse.targets.rows(), odd_dir, sheets_sql.PREPARED_ROWS_SQL)
    files_before = list_warehouse_files(warehouse)
    resume.resume_load(prepared, Warehouse(spark, warehouse.root))
    assert list_warehouse_files(warehouse) == files_before

    resume.resume_load(prepared, warehouse, since_load=2)
    assert set(
        collect_rows(resume.get_load_progress(warehouse).select("finished_by"))
    ) == {(2,), (3,)}


def test_every_register_row_is_typed_or_quarantined_unchanged(
    spark, warehouse, usual_dir
):
    register_df = read_table(spark, usual_dir, "register_rows")
    validation.validate_register(register_df, warehouse)
    typed_df, quarantined_df = (
        warehouse.table(f"register_{name}").read() for name in ("typed", "quarantine")
    )
    assert (
        typed_df.filter("size(problems) > 0").isEmpty()
        and quarantined_df.filter("size(problems) = 0").isEmpty()
    )
    assert_same_rows(
        typed_df.union(quarantined_df).select(*register_df.columns), register_df
    )


def test_upsert_is_idempotent_and_order_independent(spark, warehouse, odd_dir):
    register_df = read_table(spark, odd_dir, "register_rows")
    companies = snapshots.CompanyTable(warehouse)
    is_before_cutoff = register_df.snapshot_date < date(2024, 5, 15)
    for batch_df in (
        register_df.filter(~is_before_cutoff),
        register_df,
        register_df.filter(is_before_cutoff),
    ):
        companies.upsert(batch_df)
    assert_matches_sql(
        companies.read().drop("record_id"), odd_dir, register_sql.MERGED_REGISTER_SQL
    )
    assert_same_rows(companies.quarantine.read(), register_df.filter("bin IS NULL"))


def test_incremental_history_matches_full_rebuild(spark, warehouse, odd_dir):
    register_df = read_table(spark, odd_dir, "register_rows")
    for snapshot_date in collect_snapshot_dates(register_df):
        snapshots.CompanyHistory(warehouse).extend(
            register_df.filter(register_df.snapshot_date == snapshot_date)
        )
    history = snapshots.CompanyHistory(warehouse)
    history.extend(register_df)
    expected = run_sql(odd_dir, register_sql.COMPANY_VERSIONS_SQL)
    assert_same_rows(history.read().select(*expected.column_names), expected)
