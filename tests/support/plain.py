"""Pure-Python reference implementation of the file-based jobs, processing one file and one row at a time.

Workbooks, archives, headers, pages and job files are all parsed independently of the library under test.
"""

import ast
import hashlib
import html
import io
import json
import posixpath
import re
import zipfile
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import unquote, urlsplit
from xml.dom import minidom

import pyarrow.parquet as pq

from sheetmill.queries.inputs import REGISTER_PORTAL
from tests.support.plain_binary import read_xls, format_numeric_cell, unrar

JOB_CONFIG_KEYS = [
    "urls",
    "structure",
    "index_col",
    "store",
    "sheet",
    "skip_row",
    "last_row",
]


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_size_and_sha256(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


def get_latest_by_url(
    rows: list[dict], id_column: str = "download_id"
) -> dict[str, dict]:
    return {
        row["url"]: row
        for row in sorted(rows, key=lambda row: (row["fetched_at"], row[id_column]))
    }


def strict_name(header: str | None) -> str | None:
    text = unquote(header or "")
    match = re.search("UTF-8''(.*);", text) or re.search('filename="(.+)"', text)
    return match and match[1]


def resolve_filename_lenient(header: str | None, url: str) -> tuple[str | None, str]:
    segments, in_quotes = [""], False
    for char in header or "":
        in_quotes ^= char == '"'
        if char == ";" and not in_quotes:
            segments.append("")
        else:
            segments[-1] += char
    parameters = {}
    for name, value in (
        segment.split("=", 1) for segment in segments if "=" in segment
    ):
        value = value.strip(" ")
        parameters.setdefault(
            name.strip(" ").lower(),
            value[1:-1] if len(value) > 1 and value[0] == value[-1] == '"' else value,
        )
    extended = parameters.get("filename*", "")
    candidates = {
        "extended": extended[7:] if extended.lower().startswith("utf-8''") else "",
        "plain": parameters.get("filename"),
        "url": urlsplit(url).path.split("/")[-1],
    }
    return next(
        ((unquote(name), origin) for origin, name in candidates.items() if name),
        (None, "none"),
    )


def extension(name: str | None, lenient: bool = False) -> str | None:
    suffix = None if name is None else posixpath.splitext(name)[1]
    return suffix.lower() if lenient and suffix else suffix


@dataclass
class Workbook:
    member_idx: int
    name: str
    content: bytes

    @property
    def format(self) -> str:
        return (
            "xlsx"
            if self.content[:2] == b"PK"
            else "xls" if self.content[:4].hex() == "d0cf11e0" else "unknown"
        )

    @property
    def sheets(self) -> list[tuple[str, dict]] | None:
        """Return (name, cells) for each sheet, or None if the workbook is unreadable.

        Cells map (row, column) to (text, kind, is_formula).
        """
        return _read_workbook(self.format, self.content)


@dataclass
class OpenedDownload:
    name: str | None
    route: str
    members: list[tuple[str, bytes]] | None = None
    workbooks: list[Workbook] = field(default_factory=list)

    @property
    def problems(self) -> list[tuple[int, str]]:
        if self.route in ("failed", "rejected"):
            return [(-1, self.route)]
        if not self.workbooks:
            return [(-1, "bad_archive" if self.members is None else "no_workbook")]
        return [
            (workbook.member_idx, "bad_workbook")
            for workbook in self.workbooks
            if workbook.sheets is None
        ]


def open_download(download: dict | None, lenient: bool = False) -> OpenedDownload:
    if download is None:
        return OpenedDownload(None, "failed")
    header = download["content_disposition"]
    body = download["body"]
    name = (
        resolve_filename_lenient(header, download["url"])[0]
        if lenient
        else strict_name(header)
    )
    suffix = extension(name, lenient)
    if download["http_status"] != 200 or body is None or (name is None and not lenient):
        return OpenedDownload(name, "failed")
    if suffix in (".xls", ".xlsx"):
        return OpenedDownload(name, "workbook", workbooks=[Workbook(0, name, body)])
    if suffix not in (".zip", ".rar"):
        return OpenedDownload(name, "rejected")
    try:
        members = _unzip(body) if suffix == ".zip" else unrar(body)
    except (ValueError, zipfile.BadZipFile):
        return OpenedDownload(name, "archive")
    candidates = [
        Workbook(member_idx, *member) for member_idx, member in enumerate(members)
    ]
    return OpenedDownload(
        name,
        "archive",
        members,
        [
            workbook
            for workbook in candidates
            if extension(workbook.name, lenient) in (".xls", ".xlsx")
        ],
    )


def build_cell_grid(cells: dict) -> list[list]:
    rows = [[] for _ in range(max((row + 1 for row, _ in cells), default=0))]
    for (row, col), (text, _, _) in sorted(cells.items()):
        rows[row] += [None] * (col - len(rows[row])) + [text]
    return rows


def extract_page_links(page_html: str | None) -> list[str] | None:
    cleaned_html = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page_html or "")
    links, depth = None, 0
    for closing_slash, tag, raw_attributes in re.findall(
        r"""<(/?)(\w+)((?:"[^"]*"|'[^']*'|[^>])*)>""", cleaned_html
    ):
        pairs = re.findall(r"""([\w-]+)\s*=\s*("[^"]*"|'[^']*'|\S+)""", raw_attributes)
        attributes = {
            name.lower(): html.unescape(value.strip("\"'")) for name, value in pairs
        }
        if tag.lower() == "div" and depth:
            depth += -1 if closing_slash else 1
        elif (
            tag.lower() == "div"
            and links is None
            and attributes.get("id") == REGISTER_PORTAL.container_id
        ):
            links, depth = [], 1
        elif tag.lower() == "a" and depth and "ESTAT" in attributes.get("href", ""):
            links.append(attributes["href"])
    return links


def load_job_catalog(
    data_dir: str, apply_edits: bool = False
) -> tuple[dict[str, dict], list[str]]:
    """Return the effective job definition for each table and the names of the unreadable job files."""
    catalog, unreadable_files = {}, []
    edits = (
        sorted(table(data_dir, "job_edits"), key=lambda edit: edit["edit_id"])
        if apply_edits
        else []
    )
    for _, file in sorted(
        {
            file["job_file"]: file for file in table(data_dir, "job_files") + edits
        }.items()
    ):
        if not file["job_file"].endswith((".json", ".ini")):
            continue
        try:
            jobs = (
                json.loads(file["content"])
                if file["job_file"].endswith(".json")
                else _read_ini(file["content"])
            )
            if any(
                isinstance(entry, str)
                for job in jobs.values()
                for entry in job.get("skip_row") or []
            ):
                raise ValueError("skip_row holds text")
        except (TypeError, ValueError, AttributeError, LookupError, SyntaxError):
            unreadable_files.append(file["job_file"])
            continue
        for name, job in jobs.items():
            definition_count = (
                catalog[name]["definitions"] + 1 if name in catalog else 1
            )
            settings = {key: job.get(key) for key in JOB_CONFIG_KEYS}
            catalog[name] = {
                "job_file": file["job_file"],
                "definitions": definition_count,
                **settings,
            }
            if job.get("sheet"):
                catalog[name]["sheet"] = [
                    None if entry is None else str(entry) for entry in job["sheet"]
                ]
    return catalog, unreadable_files


def validate_job(job: dict) -> list[str]:
    urls = job["urls"] or []
    columns = job["structure"] or []
    checks = {
        "bad_urls": not urls or None in urls,
        "bad_structure": not columns
        or None in columns
        or len({name.lower() for name in columns}) < len(columns),
        "bad_index_col": job["index_col"] is None or job["index_col"] not in columns,
        "short_sheet": len(job["sheet"] or []) < len(urls),
        "short_skip_row": len(job["skip_row"] or []) < len(urls),
    }
    return [problem for problem, failed in checks.items() if failed]


def get_job_sources(job: dict) -> list[tuple]:
    """Return a (url, sheet, skip_row, last_row) tuple for each URL in the job."""
    urls = job["urls"] or []
    return list(
        zip(
            urls,
            *(
                (job[key] or []) + [None] * len(urls)
                for key in ("sheet", "skip_row", "last_row")
            ),
        )
    )


def load(
    sources: list[tuple],
    structure: list[str],
    index_col: str,
    responses: dict[str, dict],
    lossless: bool = False,
) -> tuple[str, int | None, list[tuple]]:
    """Load a table and return its status, its row count before truncation, and each stored row's position and fields."""
    downloads = [open_download(responses.get(url), lossless) for url, *_ in sources]
    failure_reasons = {
        reason for download in downloads for _, reason in download.problems
    }
    if failure_reasons & {"failed", "bad_archive", "bad_workbook"}:
        return "fetch_failed" if "failed" in failure_reasons else "unreadable", None, []
    combined_rows = []
    for source_idx, ((_, sheet_selector, skip_row, last_row), download) in enumerate(
        zip(sources, downloads)
    ):
        for workbook in download.workbooks:
            selected_sheets = [
                (sheet_idx, cells)
                for sheet_idx, (name, cells) in enumerate(workbook.sheets)
                if sheet_selector is None
                or (
                    int(sheet_selector) == sheet_idx
                    if sheet_selector.isdigit()
                    else sheet_selector == name
                )
            ]
            if sheet_selector is not None and not selected_sheets:
                return "bad_layout", None, []
            for sheet_idx, cells in selected_sheets:
                for row_idx, row in list(enumerate(build_cell_grid(cells)))[
                    skip_row or 0 :
                ]:
                    combined_rows.append(
                        (
                            (source_idx, workbook.member_idx, sheet_idx),
                            row_idx,
                            row,
                            last_row,
                        )
                    )
    if all(len(row) < len(structure) for _, _, row, _ in combined_rows):
        return "bad_layout", None, []

    stored_rows = []
    truncated_sheets = set()
    key_idx = structure.index(index_col)
    for sheet_key, row_idx, row, last_row in combined_rows:
        fields = (row + [None] * len(structure))[: len(structure)]
        if lossless:
            fields = [None if text in ("nan", "None") else text for text in fields]
            if fields[key_idx] is None or (
                last_row is not None and row_idx >= last_row
            ):
                truncated_sheets.add(sheet_key)
        else:
            fields = [
                (text or "").replace("nan", "").replace("None", "") for text in fields
            ]
            if fields[key_idx] == "":
                break
            fields = [
                to_database_text(text, name) for text, name in zip(fields, structure)
            ]
        if sheet_key not in truncated_sheets:
            stored_rows.append((*sheet_key, row_idx, fields))
    return "stored", len(combined_rows), stored_rows


def escaped(text: str) -> str:
    safe_chars = set(bytes(range(256)).decode("iso-8859-5")) - {"\\"}
    return "".join(
        char if char in safe_chars else "\\" + char.encode("utf-16-be").hex("\\", 2)
        for char in text
    )


def to_database_text(text: str, column: str) -> str | None:
    text = text.replace("\\", "//").replace("nan", "")
    return (
        text
        if re.search("kaz|kz|name|address|activity|fio", column.lower())
        else escaped(text)
    ) or None


def _read_ini(content: str) -> dict[str, dict]:
    sections, section = {}, None
    for line in content.splitlines():
        if line.startswith("["):
            section = sections[line[1:-1]] = {}
        elif line and not line.startswith("#"):
            key, value = map(str.strip, line.split("=", 1))
            section[key] = value

    def parse_value(key: str, settings: dict) -> object:
        text = re.sub(
            r"%%|%\((\w+)\)s|%",
            lambda match: "%" if match[0] == "%%" else settings[match[1]],
            settings[key],
        )
        return text if key in ("index_col", "store") else ast.literal_eval(text)

    defaults = sections.pop("DEFAULT", {})
    return {
        name: {
            key: parse_value(key, defaults | overrides) for key in defaults | overrides
        }
        for name, overrides in sections.items()
    }


def _unzip(content: bytes) -> list[tuple[str, bytes]]:
    if content[-22:-18] != b"PK\x05\x06":
        raise ValueError("cut short")
    archive = zipfile.ZipFile(io.BytesIO(content))
    return [(entry.filename, archive.read(entry)) for entry in archive.infolist()]


@cache
def _read_workbook(file_format: str, content: bytes) -> list[tuple[str, dict]] | None:
    try:
        sheets = _read_xlsx(content) if file_format == "xlsx" else read_xls(content)
        return [
            (name, {cell[:2]: cell[2:] for cell in cells if cell[2]})
            for name, cells in sheets
        ]
    except Exception:
        return None


def _read_xlsx(content: bytes) -> list[tuple[str, list]]:
    parts = dict(_unzip(content))

    def find_elements(path: str, tag: str) -> list:
        return minidom.parseString(
            parts[posixpath.join("/xl", path)[1:]]
        ).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        text = "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    paths = {}
    for rel in find_elements("_rels/workbook.xml.rels", "Relationship"):
        paths[rel.getAttribute("Id")] = paths[
            rel.getAttribute("Type").split("/")[-1]
        ] = rel.getAttribute("Target")
    string_items = (
        find_elements(paths["sharedStrings"], "si") if "sharedStrings" in paths else []
    )
    shared_strings = [extract_text(item, "t") for item in string_items]
    custom_date_formats = (
        entry
        for entry in find_elements(paths["styles"], "numFmt")
        if "yy" in entry.getAttribute("formatCode")
    )
    date_format_ids = {
        "14",
        "22",
        *(entry.getAttribute("numFmtId") for entry in custom_date_formats),
    }
    style_format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements(paths["styles"], "cellXfs")[0].childNodes
    ]
    from_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )

    def parse_cell(cell) -> tuple:
        letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        col = (
            sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            - 1
        )
        cell_type = cell.getAttribute("t")
        text = extract_text(cell, "v")
        kind = "text"
        if cell_type in ("s", "inlineStr", "e"):
            text = (
                shared_strings[int(text)]
                if cell_type == "s"
                else extract_text(cell, "t")
            )
        elif cell_type == "b":
            text = "True" if text == "1" else "False"
            kind = "boolean"
        elif text and not cell_type:
            text, kind = format_numeric_cell(
                float(text),
                style_format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids,
                from_1904,
            )
        return (
            int(row_number) - 1,
            col,
            text,
            kind,
            bool(cell.getElementsByTagName("f")),
        )

    return [
        (
            sheet.getAttribute("name"),
            [
                parse_cell(cell)
                for cell in find_elements(paths[sheet.getAttribute("r:id")], "c")
            ],
        )
        for sheet in find_elements("workbook.xml", "sheet")
    ]
