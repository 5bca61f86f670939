"""Builders for small workbook and archive files. All content is synthetic test data."""

import io
import struct
import warnings
import zipfile
import zlib
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

Sheets = dict[str, list[list]]

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
ERROR = object()


@dataclass(frozen=True)
class Formula:
    cached: object


def zip_of(
    members: list[tuple[str, bytes | str]], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def rar_of(members: list[tuple[str | bytes, bytes]], method: int = 0x30) -> bytes:
    """Build a RAR 4 archive. Member names passed as bytes are written to the header unchanged."""

    def build_block(block_type: int, flags: int, body: bytes) -> bytes:
        header = struct.pack("<BHH", block_type, flags, 7 + len(body)) + body
        return struct.pack("<H", zlib.crc32(header) & 0xFFFF) + header

    archive = b"Rar!\x1a\x07\x00" + build_block(0x73, 0, bytes(6))
    for name, content in members:
        raw_name = name if isinstance(name, bytes) else name.encode()
        flags = (
            0x8000
            | (0xE0 if raw_name.endswith(b"/") else 0)
            | (0 if raw_name.isascii() and 0 not in raw_name else 0x200)
        )
        if isinstance(name, str):
            raw_name = raw_name.removesuffix(b"/").replace(b"/", b"\\")
        file_header = struct.pack(
            "<IIBIIBBHI",
            len(content),
            len(content),
            2,
            zlib.crc32(content),
            0,
            20,
            method,
            len(raw_name),
            0,
        )
        archive += build_block(0x74, flags, file_header + raw_name) + content
    return archive + build_block(0x7B, 0x4000, b"")


def xlsx_of(sheets: Sheets, from_1904: bool = False) -> bytes:
    shared_strings: list[str] = []

    def build_cell(address: str, value: object) -> str:
        formula, value = (
            ("<f>1</f>", value.cached) if isinstance(value, Formula) else ("", value)
        )
        if value is None:
            return ""
        if value is ERROR:
            attributes, text = 't="e"', "#N/A"
        elif isinstance(value, bool):
            attributes, text = 't="b"', int(value)
        elif isinstance(value, datetime):
            attributes = 's="1"'
            text = _to_excel_serial(value, from_1904)
        elif not isinstance(value, str):
            attributes, text = "", value
        elif formula:
            attributes = 't="str"'
            text = _escape_xml_text(value)
        else:
            attributes, text = 't="s"', len(shared_strings)
            shared_strings.append(
                f'<t xml:space="preserve">{_escape_xml_text(value)}</t>'
            )
        return f'<c r="{address}" {attributes}>{formula}<v>{text}</v></c>'

    def build_row(row_number: int, values: list) -> str:
        letters = (
            (chr(64 + col // 26) if col >= 26 else "") + chr(65 + col % 26)
            for col in range(len(values))
        )
        cells = "".join(
            build_cell(f"{letter}{row_number}", value)
            for letter, value in zip(letters, values)
        )
        return f'<row r="{row_number}">{cells}</row>' if cells else ""

    sheet_xml = {
        name: "".join(
            build_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        for name, rows in sheets.items()
    }
    return build_xlsx_package(sheet_xml, shared_strings, from_1904=from_1904)


def build_xlsx_package(
    sheets: dict[str, str],
    strings: list[str] = (),
    formats: list[str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from raw row and shared string XML, numbering sheet parts in reverse tab order.

    Style 0 is General, style 1 is a built-in date format, and styles 2 and up use the given custom formats.
    """

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    paths = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    num_formats = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode={quoteattr(code)}/>'
        for n, code in enumerate(formats)
    )
    styles = "".join(
        f'<xf numFmtId="{format_id}"/>'
        for format_id in [0, 14, *range(164, 164 + len(formats))]
    )
    properties = f'<workbookPr date1904="{int(from_1904)}"/>'
    parts = [("worksheet", path) for path in paths] + [
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "strings.xml"),
    ]
    return zip_of(
        [
            ("_rels/.rels", build_relationships(("officeDocument", "xl/workbook.xml"))),
            ("docProps/app.xml", "<Properties>never parsed</Properties>"),
            (
                "xl/workbook.xml",
                f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{tabs}</sheets></workbook>',
            ),
            ("xl/_rels/workbook.xml.rels", build_relationships(*parts)),
            (
                "xl/styles.xml",
                f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{num_formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>',
            ),
            (
                "xl/strings.xml",
                f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in strings)}</sst>',
            ),
            *(
                (
                    f"xl/{path}",
                    f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
                )
                for path, rows in zip(paths, sheets.values())
            ),
        ],
        zipfile.ZIP_STORED,
    )


def xls_of(sheets: Sheets, from_1904: bool = False, record_bytes: int = 8224) -> bytes:
    shared_strings: list[str] = []

    def build_cell(row: int, col: int, value: object) -> bytes:
        is_formula, value = (
            (True, value.cached) if isinstance(value, Formula) else (False, value)
        )
        cell_header = struct.pack("<3H", row, col, isinstance(value, datetime))
        value = (
            _to_excel_serial(value, from_1904) if isinstance(value, datetime) else value
        )

        def build_formula(result: bytes) -> bytes:
            return record(0x0006, cell_header + result + bytes(8))

        if value is None:
            return record(0x0201, cell_header)
        if value is ERROR or isinstance(value, bool):
            code, is_error = (42, 1) if value is ERROR else (int(value), 0)
            cached = struct.pack("<BxB3xH", 1 + is_error, code, 0xFFFF)
            return (
                build_formula(cached)
                if is_formula
                else record(0x0205, cell_header + bytes([code, is_error]))
            )
        if not isinstance(value, str):
            return (
                build_formula(struct.pack("<d", value))
                if is_formula
                else record(0x0203, cell_header + struct.pack("<d", value))
            )
        if is_formula:
            return build_formula(bytes(6) + b"\xff\xff") + _string_records(
                0x0207, b"", [value], record_bytes
            )
        shared_strings.append(value)
        return record(0x00FD, cell_header + struct.pack("<I", len(shared_strings) - 1))

    sheet_records = {
        name: b"".join(
            build_cell(row, col, value)
            for row, values in enumerate(rows)
            for col, value in enumerate(values)
        )
        for name, rows in sheets.items()
    }
    string_table = _string_records(
        0x00FC,
        struct.pack("<II", len(shared_strings), len(shared_strings)),
        shared_strings,
        record_bytes,
    )
    return build_xls_package(
        sheet_records, record(0x0022, struct.pack("<H", from_1904)) + string_table
    )


def build_xls_package(sheets: dict[str, bytes], global_records: bytes = b"") -> bytes:
    """Build an XLS workbook from raw BIFF records. Style 0 is General and style 1 is a date format."""
    eof_record = record(0x000A, b"")
    workbook_globals = (
        bof_record(0x0005)
        + b"".join(
            record(0x00E0, struct.pack("<HH16x", 0, format_id)) for format_id in (0, 14)
        )
        + global_records
    )
    names = [name.encode("utf-16-le") for name in sheets]
    substreams = [
        bof_record(0x0010) + records + eof_record for records in sheets.values()
    ]
    offset = (
        len(workbook_globals) + sum(12 + len(name) for name in names) + len(eof_record)
    )
    for name, substream in zip(names, substreams):
        workbook_globals += record(
            0x0085, struct.pack("<I2xBB", offset, len(name) // 2, 1) + name
        )
        offset += len(substream)
    return _build_compound_file(workbook_globals + eof_record + b"".join(substreams))


def record(record_type: int, data: bytes) -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def bof_record(substream_type: int) -> bytes:
    return record(0x0809, struct.pack("<HH12x", 0x0600, substream_type))


def _string_records(
    record_type: int, prefix: bytes, strings: list[str], max_record_bytes: int
) -> bytes:
    """Split strings across CONTINUE records, using 8-bit encoding for each chunk whose characters allow it."""
    payloads = [prefix]
    for text in strings:
        encoded = text.encode("utf-16-le")
        if len(payloads[-1]) + 5 > max_record_bytes:
            payloads.append(b"")
        payloads[-1] += struct.pack("<H", len(encoded) // 2)
        while True:
            available_bytes = (max_record_bytes - len(payloads[-1]) - 1) // 2 * 2
            chunk = encoded[:available_bytes]
            encoded = encoded[available_bytes:]
            payloads[-1] += (
                b"\x01" + chunk if any(chunk[1::2]) else b"\x00" + chunk[::2]
            )
            if not encoded:
                break
            payloads.append(b"")
    return record(record_type, payloads[0]) + b"".join(
        record(0x003C, payload) for payload in payloads[1:]
    )


def _build_compound_file(stream: bytes) -> bytes:
    end_of_chain, free_sector = 0xFFFFFFFE, 0xFFFFFFFF
    fat: list[int] = []
    body = bytearray()

    def pack_sector_ids(sector_ids: list[int], count: int) -> bytes:
        return struct.pack(
            f"<{count}I", *sector_ids, *[free_sector] * (count - len(sector_ids))
        )

    def append_sectors(content: bytes) -> int:
        start, count = len(fat), -(-len(content) // 512)
        fat.extend([*range(start + 1, start + count), end_of_chain])
        body.extend(content.ljust(count * 512, b"\0"))
        return start

    def build_dir_entry(
        name: str, entry_type: int, child: int, start: int, size: int
    ) -> bytes:
        encoded_name = f"{name}\0".encode("utf-16-le")
        return struct.pack(
            "<64sHBB3I36xIQ",
            encoded_name,
            len(encoded_name),
            entry_type,
            1,
            free_sector,
            free_sector,
            child,
            start,
            size,
        )

    is_mini = len(stream) < 4096
    mini_sector_count = -(-len(stream) // 64)
    append_sectors(stream)
    mini_fat_start = (
        append_sectors(
            pack_sector_ids([*range(1, mini_sector_count), end_of_chain], 128)
        )
        if is_mini
        else end_of_chain
    )
    root_entry = build_dir_entry(
        "Root Entry",
        5,
        1,
        *((0, mini_sector_count * 64) if is_mini else (end_of_chain, 0)),
    )
    directory_start = append_sectors(
        root_entry + build_dir_entry("Workbook", 2, free_sector, 0, len(stream))
    )
    fat_sectors = list(range(len(fat), len(fat) + len(fat) // 126 + 1))
    body += pack_sector_ids(fat, 128 * len(fat_sectors))
    difat_fields = (
        (fat_sectors[-1] + 1, 1) if len(fat_sectors) > 109 else (end_of_chain, 0)
    )
    body += (
        pack_sector_ids(fat_sectors[109:], 127) + struct.pack("<I", end_of_chain)
        if len(fat_sectors) > 109
        else b""
    )
    sector_fields = struct.pack(
        "<9I",
        0,
        len(fat_sectors),
        directory_start,
        0,
        4096,
        mini_fat_start,
        is_mini,
        *difat_fields,
    )
    header = (
        bytes.fromhex("d0cf11e0a1b11ae1")
        + struct.pack("<16x5H6x", 62, 3, 0xFFFE, 9, 6)
        + sector_fields
    )
    return header + pack_sector_ids(fat_sectors[:109], 109) + bytes(body)


def _to_excel_serial(timestamp: datetime, from_1904: bool) -> float:
    return (
        timestamp - (datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30))
    ) / timedelta(days=1)


def _escape_xml_text(text: str) -> str:
    text = text.replace("_", "_x005F_")
    return escape(
        "".join(
            f"_x{ord(char):04X}_" if char < " " or char in "￾￿" else char
            for char in text
        )
    )
