"""Reference readers for XLS and uncompressed RAR files, implemented independently of the library's readers."""

import struct
import zlib
from datetime import datetime, timedelta

import numpy as np


def number(data: bytes, offset: int, size: int = 4) -> int:
    if offset + size > len(data):
        raise ValueError("cut short")
    return int.from_bytes(data[offset : offset + size], "little")


def format_numeric_cell(
    value: float, is_date: bool, from_1904: bool
) -> tuple[str, str]:
    """Return the formatted text and cell type of a numeric cell."""
    if is_date:
        epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
        return str(epoch + timedelta(seconds=round(value * 86400))), "date"
    return np.format_float_positional(value + 0.0, trim="-"), "number"


def unrar(content: bytes) -> list[tuple[str, bytes]]:
    members, remaining = [], content
    if not remaining.startswith(b"Rar!\x1a\x07\x00"):
        raise ValueError("no RAR file")
    while (block_type := number(remaining, 2, 1)) != 0x7B:
        header_size = number(remaining, 5, 2)
        data_size = number(remaining, 7) if block_type == 0x74 else 0
        if block_type == 0x74:
            name = (
                remaining[32 : 32 + number(remaining, 26, 2)]
                .decode()
                .replace("\\", "/")
            )
            is_dir = number(remaining, 3, 1) >> 5 == 7
            members.append(
                (
                    name.rstrip("/") + "/" * is_dir,
                    remaining[header_size : header_size + data_size],
                )
            )
            if zlib.crc32(members[-1][1]) != number(remaining, 16):
                raise ValueError("damaged")
        remaining = remaining[header_size + data_size :]
    return members if number(remaining, 5, 2) else []


def read_xls(content: bytes) -> list[tuple[str, list]]:
    stream = _extract_workbook_stream(content)
    workbook_records = _read_biff_records(stream, 0)

    def get_payloads(target_type: int) -> list[bytes]:
        return [
            parts[0]
            for record_type, parts in workbook_records
            if record_type == target_type
        ]

    shared_strings = [
        text
        for record_type, parts in workbook_records
        if record_type == 0xFC
        for text in _decode_strings([parts[0][8:], *parts[1:]])
    ]
    date_format_ids = {
        14,
        22,
        *(
            number(data, 0, 2)
            for data in get_payloads(0x41E)
            if "yy" in _decode_strings([data[2:]])[0]
        ),
    }
    is_date_style = [
        number(data, 2, 2) in date_format_ids for data in get_payloads(0xE0)
    ]
    from_1904 = b"\1\0" in get_payloads(0x22)

    def decode_rk(data: bytes) -> float:
        bits = int.from_bytes(data, "little", signed=True)
        value = (
            bits // 4
            if bits & 2
            else struct.unpack("<d", bytes(4) + bytes([data[0] & 0xFC]) + data[1:])[0]
        )
        return value / 100 if bits & 1 else value

    def decode_values(
        record_type: int, data: bytes, next_parts: list[bytes]
    ) -> list[tuple[str, str]]:
        if record_type in (0x27E, 0xBD):
            entries = (
                data[offset : offset + 6] for offset in range(4, len(data) - 5, 6)
            )
            return [
                format_numeric_cell(
                    decode_rk(entry[2:]), is_date_style[number(entry, 0, 2)], from_1904
                )
                for entry in entries
            ]
        if record_type == 0x203 or record_type == 6 and data[12:14] != b"\xff\xff":
            return [
                format_numeric_cell(
                    struct.unpack("<d", data[6:14])[0],
                    is_date_style[number(data, 4, 2)],
                    from_1904,
                )
            ]
        if record_type == 0x205 and not data[7] or record_type == 6 and data[6] == 1:
            return [(str(bool(data[8 if record_type == 6 else 6])), "boolean")]
        if record_type == 0x204 or record_type == 6 and data[6] == 0:
            return [
                (
                    _decode_strings(next_parts if record_type == 6 else [data[6:]])[0],
                    "text",
                )
            ]
        return (
            [(shared_strings[number(data, 6)], "text")] if record_type == 0xFD else []
        )

    def extract_cells(records: list) -> list[tuple]:
        return [
            (
                number(data, 0, 2),
                number(data, 2, 2) + col_offset,
                *value,
                record_type == 6,
            )
            for (record_type, (data, *_)), (_, next_parts) in zip(records, records[1:])
            for col_offset, value in enumerate(
                decode_values(record_type, data, next_parts)
            )
        ]

    sheet_records = [data for data in get_payloads(0x85) if data[5] == 0]
    return [
        (
            _decode_strings([data[6:7] + b"\0" + data[7:]])[0],
            extract_cells(_read_biff_records(stream, number(data, 0))),
        )
        for data in sheet_records
    ]


def _extract_workbook_stream(content: bytes) -> bytes:
    def read_chain(sector: int, fat: bytes, data: bytes, sector_size: int) -> bytes:
        parts = []
        while sector < 0xFFFFFFFA:
            parts.append(
                number(data, sector * sector_size, sector_size).to_bytes(
                    sector_size, "little"
                )
            )
            sector = number(fat, 4 * sector)
        return b"".join(parts)

    if len(content) % 512:
        raise ValueError("cut short")
    body = content[512:]
    fat = b"".join(
        body[512 * number(content, 76 + 4 * i) :][:512]
        for i in range(number(content, 44))
    )
    directory = read_chain(number(content, 48), fat, body, 512)
    entry = directory[directory.index("Workbook".encode("utf-16-le")) :]
    start_sector = number(entry, 116)
    size = number(entry, 120)
    if size >= 4096:
        return read_chain(start_sector, fat, body, 512)[:size]
    mini_fat, mini_stream = (
        read_chain(sector, fat, body, 512)
        for sector in (number(content, 60), number(directory, 116))
    )
    return read_chain(start_sector, mini_fat, mini_stream, 64)[:size]


def _read_biff_records(stream: bytes, offset: int) -> list[tuple[int, list[bytes]]]:
    """Read records through the next EOF record, grouping each payload with those of its CONTINUE records."""
    records = []
    while not records or records[-1][0] != 0x0A:
        record_type = number(stream, offset, 2)
        data = stream[offset + 4 : offset + 4 + number(stream, offset + 2, 2)]
        if record_type != 0x3C:
            records.append((record_type, []))
        records[-1][1].append(data)
        offset += 4 + len(data)
    return records


def _decode_strings(parts: list[bytes]) -> list[str]:
    data = b"".join(parts)
    boundaries = set(np.cumsum([len(part) for part in parts]))
    strings = []
    offset = 0
    while offset < len(data):
        length = number(data, offset, 2)
        flags = data[offset + 2]
        offset = offset + 3
        run_count, offset = (
            (number(data, offset, 2), offset + 2) if flags & 8 else (0, offset)
        )
        ext_size, offset = (
            (number(data, offset), offset + 4) if flags & 4 else (0, offset)
        )
        code_units = b""
        for _ in range(length):
            flags, offset = (
                (data[offset], offset + 1) if offset in boundaries else (flags, offset)
            )
            width = 1 + flags % 2
            code_units = code_units + number(data, offset, width).to_bytes(2, "little")
            offset = offset + width
        strings.append(code_units.decode("utf-16-le"))
        offset += 4 * run_count + ext_size
    return strings
