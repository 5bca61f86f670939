"""Test every query that reads files against a pure-Python reference implementation over the same tables."""

from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import pairwise

import pytest

from sheetmill.queries import catalog, files, loads, streams
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.publications import (
    ARREARS_LISTS,
    CLASSIFIERS,
    REGISTER,
    TAXPAYER_LISTS,
    Publication,
)


def parametrize_queries(*queries: Callable) -> pytest.MarkDecorator:
    return pytest.mark.parametrize("query", queries)


@pytest.fixture
def downloads(data_dir) -> list[dict]:
    return plain.table(data_dir, "downloads")


@pytest.fixture
def opened(downloads) -> dict[int, plain.OpenedDownload]:
    return {
        download["download_id"]: plain.open_download(download) for download in downloads
    }


@pytest.fixture
def sheets(opened) -> list[tuple]:
    return [
        ((download_id, workbook.member_idx, sheet_idx), workbook.format, name, cells)
        for download_id, download in opened.items()
        for workbook in download.workbooks
        for sheet_idx, (name, cells) in enumerate(workbook.sheets or [])
    ]


@pytest.fixture
def responses(downloads) -> dict[str, dict]:
    return plain.get_latest_by_url(downloads)


@pytest.fixture
def jobs(data_dir) -> dict[str, dict]:
    return plain.load_job_catalog(data_dir)[0]


@pytest.fixture
def staged(jobs, responses) -> list[tuple]:
    rows = []
    for name, job in jobs.items():
        workbooks = [
            (source_idx, sheet, skip_row, workbook)
            for source_idx, (url, sheet, skip_row, _) in enumerate(
                [] if plain.validate_job(job) else plain.get_job_sources(job)
            )
            for workbook in plain.open_download(responses.get(url)).workbooks
        ]
        for workbook_no, (source_idx, sheet, skip_row, workbook) in enumerate(
            workbooks
        ):
            path = job["store"] and f"{job['store']}/{workbook.name}"
            rows.append(
                (
                    name,
                    source_idx,
                    workbook.member_idx,
                    workbook_no,
                    path,
                    sheet,
                    skip_row,
                    *plain.get_size_and_sha256(workbook.content),
                )
            )
    return rows


def load_jobs(jobs: dict, responses: dict, lossless: bool = False) -> dict[str, tuple]:
    valid_jobs = {
        name: job for name, job in jobs.items() if not plain.validate_job(job)
    }
    return dict.fromkeys(jobs, ("invalid_job", None, [])) | {
        name: plain.load(
            plain.get_job_sources(job),
            job["structure"],
            job["index_col"],
            responses,
            lossless,
        )
        for name, job in valid_jobs.items()
    }


def get_numbered_rows(load_results: dict[str, tuple]) -> list[tuple]:
    return [
        (name, row_no, row[-1])
        for name, (_, _, rows) in load_results.items()
        for row_no, row in enumerate(rows)
    ]


def load_urls(
    urls: list[str], layout: Publication, responses: dict
) -> list[tuple[int, list]]:
    sources = [(url, layout.sheet, layout.skip_row, None) for url in urls]
    rows = plain.load(sources, list(layout.structure), layout.index_col, responses)[2]
    return [(row_no, row[-1]) for row_no, row in enumerate(rows)]


def load_each_url(
    prefix_template: str, layouts: tuple[Publication, ...], responses: dict
) -> list[tuple]:
    rows = [
        (layout.name, url, row_no, fields)
        for layout in layouts
        for url in responses
        if url.startswith(prefix_template.format(layout.name))
        for row_no, fields in load_urls([url], layout, responses)
    ]
    assert rows
    return rows


@parametrize_queries(catalog.merge_catalogs)
def test_merge_catalogs(result, jobs):
    assert_same_rows(result, [(name, *job.values()) for name, job in jobs.items()])


@parametrize_queries(catalog.validate_jobs)
def test_validate_jobs(result, data_dir, jobs):
    expected = [
        (job["job_file"], name, problem)
        for name, job in jobs.items()
        for problem in plain.validate_job(job)
    ]
    expected += [
        (file, "", "unreadable_file") for file in plain.load_job_catalog(data_dir)[1]
    ]
    assert_same_rows(result, expected)


@parametrize_queries(catalog.expand_sources)
def test_expand_sources(result, jobs):
    expected = []
    for name, job in jobs.items():
        num_with_options = min(len(job["sheet"] or []), len(job["skip_row"] or []))
        for source_idx, source in enumerate(plain.get_job_sources(job)):
            expected.append(
                (
                    name,
                    source_idx,
                    *source,
                    source_idx < num_with_options,
                    job["structure"],
                    job["index_col"],
                    job["store"],
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(catalog.discover_links)
def test_discover_links(result, data_dir):
    expected = [
        (page["page_id"], link_idx, href, f"https://stat.example{href}")
        for page in plain.table(data_dir, "portal_pages")
        for link_idx, href in enumerate(plain.extract_page_links(page["html"]) or [])
    ]
    assert_same_rows(result, expected)


@parametrize_queries(catalog.update_jobs)
def test_update_jobs(result, data_dir):
    expected = []
    for url, page in plain.get_latest_by_url(
        plain.table(data_dir, "portal_pages"), "page_id"
    ).items():
        if (links := plain.extract_page_links(page["html"])) is not None:
            name, urls = f"COMPANIES_{page['page_id']}", [
                f"https://stat.example{href}" for href in links
            ]
            options = ([value] * len(urls) for value in (None, 4, None))
            expected.append(
                (
                    url,
                    name,
                    f"data/{name}",
                    urls,
                    *options,
                    "Full_Name_Ru",
                    REGISTER.structure,
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(files.fetch_urls)
def test_fetch_urls(result, jobs, responses):
    expected = []
    for url, use_count in Counter(
        url for job in jobs.values() for url in job["urls"] or [] if url is not None
    ).items():
        response = responses.get(url, defaultdict(lambda: None))
        outcome = "no_response" if response["http_status"] is None else "http_error"
        file_metadata = (None, None, None)
        if response["http_status"] == 200 and response["body"] is not None:
            outcome = "ok"
            file_metadata = (
                plain.strict_name(response["content_disposition"]),
                *plain.get_size_and_sha256(response["body"]),
            )
        expected.append(
            (
                url,
                use_count,
                outcome,
                response["download_id"],
                response["http_status"],
                *file_metadata,
            )
        )
    assert_same_rows(result, expected)


@parametrize_queries(files.route_files)
def test_route_files(result, opened):
    expected = [
        (download_id, download.name, plain.extension(download.name), download.route)
        for download_id, download in opened.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(files.recover_attachment_names)
def test_recover_attachment_names(result, downloads):
    expected = []
    for download in downloads:
        name, name_source = plain.resolve_filename_lenient(
            download["content_disposition"], download["url"]
        )
        differs_from_strict = name != plain.strict_name(download["content_disposition"])
        expected.append(
            (
                download["download_id"],
                name,
                name_source,
                plain.extension(name, lenient=True),
                differs_from_strict,
            )
        )
    assert_same_rows(result, expected)


@parametrize_queries(files.land_and_scan_files)
def test_land_and_scan_files(result, jobs, responses):
    expected = []
    for name, job in jobs.items():
        for source_idx, url in enumerate(job["urls"] or []):
            download = plain.open_download(responses.get(url))
            is_landed = download.route != "failed"
            file_metadata = (
                (download.name, *plain.get_size_and_sha256(responses[url]["body"]))
                if is_landed
                else (None, None, None)
            )
            expected.append((name, source_idx, is_landed, *file_metadata))
    assert_same_rows(result, expected)


@parametrize_queries(files.download_and_extract, files.inherit_options)
def test_download_and_extract(result, staged):
    assert_same_rows(result, staged)


@parametrize_queries(files.staging_collisions)
def test_staging_collisions(result, staged):
    groups = defaultdict(list)
    for name, _, _, workbook_no, path, _, _, _, digest in staged:
        groups[name, path].append((workbook_no, digest))
    expected = [
        (
            *key,
            len(workbooks),
            len({digest for _, digest in workbooks}),
            workbooks[-1][0],
            sum(d != workbooks[-1][1] for _, d in workbooks),
        )
        for key, workbooks in groups.items()
        if key[1] is not None and len(workbooks) > 1
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "extension"), [(files.expand_zip, ".zip"), (files.expand_rar, ".rar")]
)
def test_expand_archives(result, opened, extension):
    expected = []
    for download_id, download in opened.items():
        if download.route != "archive" or plain.extension(download.name) != extension:
            continue
        if download.members is None:
            expected.append((download_id, -1, False, None, None, None, None))
        for member_idx, (name, content) in enumerate(download.members or []):
            expected.append(
                (
                    download_id,
                    member_idx,
                    True,
                    name,
                    name.endswith("/"),
                    *plain.get_size_and_sha256(content),
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(files.extract_workbooks)
def test_extract_workbooks(result, opened):
    expected = [
        (
            download_id,
            workbook.member_idx,
            workbook.name,
            workbook.format,
            *plain.get_size_and_sha256(workbook.content),
        )
        for download_id, download in opened.items()
        for workbook in download.workbooks
    ]
    assert_same_rows(result, expected)


@parametrize_queries(files.filter_members)
def test_filter_members(result, opened):
    sizes_by_ext = defaultdict(list)
    for download in opened.values():
        for name, content in download.members or []:
            if not name.endswith("/"):
                sizes_by_ext[plain.extension(name)].append(len(content))
    assert_same_rows(
        result,
        [
            (ext, len(sizes), sum(sizes), ext in (".xls", ".xlsx"))
            for ext, sizes in sizes_by_ext.items()
        ],
    )


@parametrize_queries(files.quarantine_files)
def test_quarantine_files(result, downloads, opened):
    expected = [
        (download["download_id"], member_idx, download["url"], reason)
        for download in downloads
        for member_idx, reason in opened[download["download_id"]].problems
    ]
    assert_same_rows(result.drop_columns("detail"), expected)
    assert all(result["detail"].to_pylist())


@parametrize_queries(files.list_sheets)
def test_list_sheets(result, sheets):
    grids = [
        (sheet_key, name, plain.build_cell_grid(cells))
        for sheet_key, _, name, cells in sheets
    ]
    expected = [
        (*sheet_key, name, len(rows), max(map(len, rows), default=0))
        for sheet_key, name, rows in grids
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "wanted"), [(files.scan_xlsx, "xlsx"), (files.scan_xls, "xls")]
)
def test_scan_workbooks(result, sheets, wanted):
    expected = [
        (*sheet_key, row_idx, name, row)
        for sheet_key, file_format, name, cells in sheets
        for row_idx, row in enumerate(
            plain.build_cell_grid(cells) if file_format == wanted else []
        )
    ]
    assert_same_rows(result, expected)


@parametrize_queries(files.stack_sheets)
def test_stack_sheets(result, opened):
    expected = []
    for download_id, download in opened.items():
        grids = [
            plain.build_cell_grid(cells)
            for workbook in download.workbooks
            for _, cells in workbook.sheets or []
            if cells
        ]
        unioned_rows = [
            (sheet_no, row) for sheet_no, rows in enumerate(grids) for row in rows
        ]
        expected += [
            (download_id, row_no, *row) for row_no, row in enumerate(unioned_rows)
        ]
    assert_same_rows(result, expected)


@parametrize_queries(files.cells_as_text)
def test_cells_as_text(result, sheets):
    expected = [
        (*sheet_key, *coordinates, cell_type, is_formula, text)
        for sheet_key, _, _, cells in sheets
        for coordinates, (text, cell_type, is_formula) in cells.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(files.republished_row_changes)
def test_republished_row_changes(result, downloads, sheets):
    row_counts = defaultdict(Counter)
    for (download_id, _, _), _, _, cells in sheets:
        row_counts[download_id].update(
            tuple(row) for row in plain.build_cell_grid(cells) if row
        )
    sorted_downloads = sorted(
        (download["url"], download["fetched_at"], download["download_id"])
        for download in downloads
        if row_counts[download["download_id"]]
    )
    expected = []
    for (previous_url, _, previous_id), (url, _, download_id) in pairwise(
        sorted_downloads
    ):
        if url == previous_url:
            old = row_counts[previous_id]
            new = row_counts[download_id]
            expected.append(
                (
                    download_id,
                    url,
                    previous_id,
                    (old & new).total(),
                    (new - old).total(),
                    (old - new).total(),
                )
            )
    assert_same_rows(result, expected)


@parametrize_queries(loads.run_all_jobs)
def test_run_all_jobs(result, jobs, responses):
    expected = [
        (name, status, rows_read, *[None if rows_read is None else len(rows)] * 2)
        for name, (status, rows_read, rows) in load_jobs(jobs, responses).items()
    ]
    assert {row[1] for row in expected} >= {
        "stored",
        "invalid_job",
        "fetch_failed",
        "bad_layout",
    }
    assert_same_rows(result, expected)


@parametrize_queries(loads.log_running_load)
def test_log_running_load(result, data_dir, jobs, responses):
    common_events = [("", "start", bool(plain.load_job_catalog(data_dir)[1]), None)]
    second_run_events = [("", "finish", False, None)]
    for name, (status, _, rows) in load_jobs(jobs, responses).items():
        if status in ("invalid_job", "fetch_failed"):
            common_events.append(
                (name, "start" if status == "invalid_job" else "fetch", True, None)
            )
            continue
        has_rejected_file = any(
            plain.open_download(responses[url]).route == "rejected"
            for url in jobs[name]["urls"]
        )
        row_count = len(rows) if status == "stored" else None
        common_events += [
            (name, "fetch", has_rejected_file, None),
            (name, "prepare", row_count is None, row_count),
        ]
        second_run_events += (
            []
            if row_count is None
            else [(name, "store", False, None), (name, "verify", False, row_count)]
        )
    assert_same_rows(
        result,
        [(1, *row) for row in common_events]
        + [(2, *row) for row in common_events + second_run_events],
    )


@parametrize_queries(catalog.regenerate_job_folder)
def test_regenerate_job_folder(result, data_dir, responses):
    def filter_urls(prefix: str) -> list[str]:
        return sorted(url for url in responses if url.startswith(prefix))

    pages = sorted(
        plain.get_latest_by_url(
            plain.table(data_dir, "portal_pages"), "page_id"
        ).items()
    )
    links = [
        f"https://stat.example{href}"
        for _, page in pages
        for href in plain.extract_page_links(page["html"]) or []
    ]
    tables = [
        ("register.ini", REGISTER, links),
        *(
            (
                "taxpayers.ini",
                layout,
                filter_urls(f"https://tax.example/lists/{layout.name}/"),
            )
            for layout in TAXPAYER_LISTS
        ),
        *(
            (
                "taxpayers.ini",
                layout,
                filter_urls("https://tax.example/lists/TAX_ARREARS/"),
            )
            for layout in ARREARS_LISTS
        ),
        *(
            (
                "classifiers.ini",
                layout,
                filter_urls(f"https://stat.example/codes/{layout.name}/"),
            )
            for layout in CLASSIFIERS
        ),
    ]
    expected = [
        (
            name,
            source_idx,
            job_file,
            url,
            sheet,
            skip_row,
            None,
            columns.lower().split(),
            key.lower(),
            f"data/{name}",
        )
        for job_file, (name, columns, key, skip_row, sheet), urls in tables
        for source_idx, url in enumerate(urls)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(loads.load_all_tables)
def test_load_all_tables(result, jobs, responses):
    assert_same_rows(result, get_numbered_rows(load_jobs(jobs, responses)))


@parametrize_queries(loads.load_all_tables_lossless)
def test_load_all_tables_lossless(result, jobs, responses):
    expected = [
        (name, *row)
        for name, (_, _, rows) in load_jobs(jobs, responses, lossless=True).items()
        for row in rows
    ]
    assert_same_rows(result, expected)


@parametrize_queries(loads.load_company_register)
def test_load_company_register(result, data_dir, responses):
    expected = []
    for page in plain.table(data_dir, "portal_pages"):
        urls = [
            f"https://stat.example{href}"
            for href in plain.extract_page_links(page["html"]) or []
        ]
        expected += [
            (page["page_id"], row_no, *fields)
            for row_no, fields in load_urls(urls, REGISTER, responses)
        ]
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(loads.load_taxpayer_lists)
def test_load_taxpayer_lists(result, responses):
    expected = load_each_url("https://tax.example/lists/{}/", TAXPAYER_LISTS, responses)
    assert_same_rows(result, expected)


@parametrize_queries(loads.load_tax_arrears)
def test_load_tax_arrears(result, responses):
    loaded_rows = load_each_url(
        "https://tax.example/lists/TAX_ARREARS/", ARREARS_LISTS, responses
    )
    assert_same_rows(result, [(*row_key, *fields) for *row_key, fields in loaded_rows])


@parametrize_queries(loads.load_classifiers)
def test_load_classifiers(result, responses):
    expected = []
    for name, url, row_no, fields in load_each_url(
        "https://stat.example/codes/{}/", CLASSIFIERS, responses
    ):
        names = {"KATO": fields[6:8], "KURK": fields[2:0:-1]}.get(name, fields[1:3])
        expected.append(
            (
                name,
                url,
                row_no,
                fields[0],
                *names,
                fields[1:6] + fields[8:] if name == "KATO" else None,
            )
        )
    assert_same_rows(result, expected)


@parametrize_queries(streams.refresh_on_arrival)
def test_refresh_on_arrival(result, jobs, downloads):
    latest_successful = plain.get_latest_by_url(
        [
            download
            for download in downloads
            if plain.open_download(download).route != "failed"
        ]
    )
    assert_same_rows(result, get_numbered_rows(load_jobs(jobs, latest_successful)))


@parametrize_queries(streams.stream_stage_rows)
def test_stream_stage_rows(result, opened):
    expected = []
    for download_id, download in opened.items():
        sheet_cells = [
            cells
            for workbook in download.workbooks
            for _, cells in workbook.sheets or []
        ]
        unreadable_count = sum(
            workbook.sheets is None for workbook in download.workbooks
        )
        expected.append(
            (
                download_id,
                len(download.workbooks),
                unreadable_count,
                sum(len(plain.build_cell_grid(cells)) for cells in sheet_cells),
                sum(map(len, sheet_cells)),
            )
        )
    assert_same_rows(result, expected)
