"""Generators for edge-case downloads, job files and portal pages. All data, valid or malformed, is synthetic."""

import json
from datetime import datetime, timedelta
from itertools import product

from sheetmill.layouts import CLASSIFIER_LAYOUTS, TAXPAYER_LIST_LAYOUTS
from sheetmill.queries.inputs import (
    REGISTER_PORTAL,
    STATISTICS_OFFICE_URL,
    TAX_OFFICE_URL,
)
from tests.support.dice import BLANKS, SHORT_TEXTS, START_TIME, DataGenerator
from tests.support.files import ERROR, Formula, rar_of, xls_of, xlsx_of, zip_of

_JOB_URLS = [f"https://open.example/files/{number}.xlsx?v=1" for number in range(20)]
_REGISTER_LINKS = [f"/get?id=ESTAT{number}&lang=ru" for number in range(8)]
_CELL_VALUES = [
    *SHORT_TEXTS,
    42,
    -0.125,
    1e-7,
    True,
    datetime(2018, 6, 1, 12, 30),
    ERROR,
    Formula("sum"),
    Formula(3.5),
]
_TYPICAL_HEADERS = [
    'filename="a+b 100%{}"',
    "filename*=UTF-8''%D2%9A%ff{};",
    'filename="../_a;b{}"',
]
_EDGE_CASE_HEADERS = [
    None,
    "filename=a{}",
    'filename="a.pdf"',
    'filename="A.XLSX"',
    "filename*=UTF-8''a{}; size=1;",
]
_INVALID_JOB_SETTINGS = [
    {"urls": []},
    {"urls": [None]},
    {"structure": ["Num", "NUM"]},
    {"index_col": "num"},
    {"sheet": []},
]
_UNUSABLE_JOB_FILES = {
    "z-null.json": None,
    "z-empty.json": "",
    "z-empty.ini": "",
    "z-list.json": "[]",
    "z-no-section.ini": "urls = []",
    "z-text-for-number.json": '{"T1": {"skip_row": ["3"]}}',
    "z-unquoted.ini": "[T2]\nurls = [oops]",
}


def downloads(dice: DataGenerator) -> list[dict]:
    """Generate up to three downloads per URL from two response versions. The first URL is a hot key with far more."""
    rows = []
    for url, (width, titles) in _shapes_by_url().items():
        versions = [
            _generate_response(dice, width, titles) | {"url": url} for _ in range(2)
        ]
        rows += dice.choices(
            versions, k=30 if url == _JOB_URLS[0] else dice.randint(1, 3)
        )
    unusable_files = {
        "torn.zip": zip_of([("a.xls", b"")])[:-9],
        "torn.rar": rar_of([("a.xls", b"")])[:-9],
        "torn.xls": xls_of({"s": [[1]]})[:-9],
        "barren.zip": zip_of([("a.txt", b"")]),
    }
    for url, (name, body) in zip(_JOB_URLS[1:], unusable_files.items()):
        response = {
            "http_status": 200,
            "content_disposition": f'filename="{name}"',
            "body": body,
        }
        rows.append(
            {"url": url, "fetched_at": START_TIME + timedelta(days=3), **response}
        )
    return dice.numbered(rows, "download_id")


def job_files(dice: DataGenerator) -> list[dict]:
    def generate_jobs() -> dict[str, dict]:
        table_names = [*(f"T{number}" for number in range(30)), "t1", "../up", "Қ x"]
        return {name: _generate_job(dice) for name in dice.sample(table_names, 16)}

    contents = {
        name: json.dumps(generate_jobs())
        for name in ("a.json", "B.json", "ignored.JSON")
    }
    contents |= {
        "_c.ini": _to_ini(generate_jobs()),
        "each.json": json.dumps(_build_single_url_jobs()),
        **_UNUSABLE_JOB_FILES,
    }
    return [
        {"job_file": name, "content": content} for name, content in contents.items()
    ]


def portal_pages(dice: DataGenerator) -> list[dict]:
    def render_anchors(links: list[str]) -> str:
        return "".join(
            f'<a href="{link.replace("&", "&amp;")}">x</a>' for link in links
        )

    container_tag = f'<div id="{REGISTER_PORTAL.container_id}">'
    outside_anchor = render_anchors(_REGISTER_LINKS[:1])
    link_lists = [
        [],
        *([link] for link in _REGISTER_LINKS),
        *(dice.choices(_REGISTER_LINKS, k=3) for _ in range(6)),
    ]
    pages = [None, "", outside_anchor]
    pages += [
        f"{container_tag}<div>{render_anchors(['/help'])}</div>{render_anchors(links)}</div>{outside_anchor}"
        for links in link_lists
    ]
    rows = [
        {
            "url": f"{STATISTICS_OFFICE_URL}/{page_idx % 12}",
            "fetched_at": START_TIME + timedelta(dice.randrange(2)),
            "html": html,
        }
        for page_idx, html in enumerate(pages)
    ]
    return dice.numbered(rows, "page_id")


def _shapes_by_url() -> dict[str, tuple[int, int]]:
    """Map each URL to its column count and title row count. The last classifier has no URL."""
    shapes = dict.fromkeys(_JOB_URLS, (3, 1))
    shapes |= {STATISTICS_OFFICE_URL + link: (16, 4) for link in _REGISTER_LINKS}
    shapes |= {
        f"{TAX_OFFICE_URL}/lists/TAX_ARREARS/{number}": (23, 6) for number in range(5)
    }
    for base_url, layouts in (
        (f"{TAX_OFFICE_URL}/lists", TAXPAYER_LIST_LAYOUTS),
        (f"{STATISTICS_OFFICE_URL}/codes", CLASSIFIER_LAYOUTS[:-1]),
    ):
        for layout in layouts:
            for suffix in ("1", "a b"):
                shapes[f"{base_url}/{layout.name}/{suffix}"] = (
                    len(layout.structure),
                    layout.skip_row,
                )
    return shapes


def _generate_response(dice: DataGenerator, width: int, titles: int) -> dict:
    extension, body = (_generate_archive if dice.one_in(3) else _generate_workbook)(
        dice, width, titles
    )
    header = dice.mostly(dice.choice(_TYPICAL_HEADERS), _EDGE_CASE_HEADERS, 10)
    return {
        "fetched_at": START_TIME + timedelta(days=dice.randrange(3)),
        "http_status": dice.mostly(200, [None, 404], 15),
        "content_disposition": header and f"attachment; {header.format(extension)}",
        "body": dice.mostly(body, [None], 40),
    }


def _generate_archive(
    dice: DataGenerator, width: int, titles: int
) -> tuple[str, bytes]:
    members = [
        (f"қ/a{extension}", body)
        for extension, body in (
            _generate_workbook(dice, width, titles) for _ in range(2)
        )
    ]
    body = members[0][1]
    members += [
        ("қ/", b""),
        ("b.XLSX", body),
        (".xls", body),
        ("inner.zip", zip_of([("c.xls", body)])),
    ]
    extension, build_archive = dice.choice([(".zip", zip_of), (".rar", rar_of)])
    return extension, build_archive(dice.sample(members, dice.randint(0, 5)))


def _generate_workbook(
    dice: DataGenerator, width: int, titles: int
) -> tuple[str, bytes]:
    sheet_names = dice.mostly(["Лист1", "7"], [["Лист1"], []])
    extension, build_workbook = dice.choice(
        [(".xlsx", xlsx_of), (".xls", xls_of), (".xls", xlsx_of)]
    )
    content = build_workbook(
        {name: _generate_sheet(dice, width, titles) for name in sheet_names},
        from_1904=dice.one_in(2),
    )
    return extension, dice.mostly(
        content, [content[: len(content) // 2], b"", b"<html>"], 30
    )


def _generate_sheet(dice: DataGenerator, width: int, titles: int) -> list[list]:
    if dice.one_in(8):
        return []
    width = dice.mostly(width, [width - 1, width + 2])
    rows = [
        [*dice.choices(_CELL_VALUES, k=width - 1), "end"]
        for _ in range(dice.randint(1, 4))
    ]
    for row_number, row in enumerate(rows, 1):
        # Every layout uses either the first or the third column as its key.
        row[0] = row[min(2, width - 1)] = dice.mostly(row_number, [*BLANKS, " "], 12)
    footer = [[], ["total"]] if dice.one_in(4) else []
    return [["title"]] * titles + rows + footer


def _generate_job(dice: DataGenerator) -> dict:
    url_count = dice.randint(1, 3)
    settings = {
        "urls": dice.choices(
            [*_JOB_URLS, "https://open.example/never-fetched"], k=url_count
        ),
        "structure": ["Num", "Name", "note"],
        "index_col": "Num",
        "store": "data/100%",
        "sheet": [
            dice.mostly(None, [0, 1, "1", "Лист1", 7], 4) for _ in range(url_count)
        ],
        "skip_row": [dice.mostly(1, [None, 2, 99]) for _ in range(url_count + 1)],
        "last_row": [dice.mostly(None, [0, 2], 3)],
    }
    if dice.one_in(8):
        del settings[dice.choice(list(settings))]
    return settings | dice.mostly({}, _INVALID_JOB_SETTINGS)


def _build_single_url_jobs() -> dict[str, dict]:
    """Build a single-URL job for every combination of URL and sheet selector."""
    layout = {
        "structure": ["Num", "Name", "note"],
        "index_col": "Num",
        "skip_row": [1],
        "last_row": [3],
    }
    return {
        f"ALONE_{job_idx}": {"urls": [url], "sheet": [sheet], **layout}
        for job_idx, (url, sheet) in enumerate(
            product(_JOB_URLS, [None, 1, "Лист1", "7"])
        )
    }


def _to_ini(jobs: dict[str, dict]) -> str:
    lines = ["# weekly"]
    for name, settings in jobs.items():
        lines += [
            f"[{name}]",
            *(f"{key} = {value}" for key, value in settings.items()),
            "",
        ]
    return "\n".join(lines).replace("%", "%%")
