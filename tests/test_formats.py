"""Test the file format readers. All input files, valid or corrupt, are synthetic."""

import struct
import sys
import zipfile
from datetime import datetime
from io import BytesIO
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmill.formats import archives, xls, xlsx
from sheetmill.formats.cells import date_styles, format_numeric_cell
from sheetmill.formats.job_file import read_definitions
from sheetmill.formats.page import extract_container_links
from sheetmill.sources.expand import try_read
from tests.support.files import (
    ERROR,
    Formula,
    bof_record,
    rar_of,
    record,
    xls_of,
    build_xls_package,
    xlsx_of,
    build_xlsx_package,
    zip_of,
)

parametrize_formats = pytest.mark.parametrize(
    ("write", "reader"), [(xlsx_of, xlsx), (xls_of, xls)], ids=["xlsx", "xls"]
)


def read(reader, content: bytes) -> dict[str, list[tuple]]:
    return {
        name: [cell for cell in cells if cell[2]]
        for name, cells in reader.read_sheets(content)
    }


def unzip(content: bytes) -> list[tuple[str, bytes]]:
    return [
        (name, open_member().read())
        for name, open_member in archives.zip_members(content)
    ]


def unrar(content: bytes) -> list[tuple[str, bytes]]:
    return [
        (name, open_member().read())
        for name, open_member in archives.rar_members(content)
    ]


def read_cell_texts(reader, content: bytes) -> list[str]:
    return [cell[2] for cells in read(reader, content).values() for cell in cells]


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (42.0, "42"),
        (-0.0, "0"),
        (1863.84, "1863.84"),
        (1.5e-7, "0.00000015"),
        (1e21, "1" + "0" * 21),
        (float("nan"), ""),
    ],
)
def test_formats_numbers_in_shortest_positional_notation(value, text):
    assert format_numeric_cell(value, False, False) == (text, "number")


@pytest.mark.parametrize(
    ("value", "from_1904", "rendered"),
    [
        (1, False, ("1900-01-01 00:00:00", "date")),
        (61, False, ("1900-03-01 00:00:00", "date")),
        (43252.5, False, ("2018-06-01 12:00:00", "date")),
        (43252.9999999, False, ("2018-06-02 00:00:00", "date")),
        (41790, True, ("2018-06-01 00:00:00", "date")),
        (123456789012, False, ("123456789012", "number")),
    ],
)
def test_formats_serial_dates_using_workbook_epoch(value, from_1904, rendered):
    assert format_numeric_cell(value, True, from_1904) == rendered


def test_date_format_detection_ignores_literal_characters():
    format_codes = [
        r"dd\.mm\.yyyy",
        "[h]",
        "[$-419]MMMM",
        '0.00" md"',
        r"0\d",
        "[Red]0.0E+00",
        "General",
        "0_m",
    ]
    assert date_styles(
        [*range(200, 208), 22, 4], dict(enumerate(format_codes, 200))
    ) == {0, 1, 2, 8}


@parametrize_formats
@pytest.mark.parametrize("from_1904", [False, True])
def test_reads_all_cell_types(write, reader, from_1904):
    values = ["000123", 42, True, datetime(2018, 6, 1, 7, 8, 9), ERROR, ""]
    sheets = read(
        reader,
        write(
            {" Лист ": [values, [], list(map(Formula, values))], "empty": []}, from_1904
        ),
    )
    expected_cells = [
        ("000123", "text"),
        ("42", "number"),
        ("True", "boolean"),
        ("2018-06-01 07:08:09", "date"),
    ]
    assert list(sheets.items()) == [
        (
            " Лист ",
            [
                (row, col, *cell, row == 2)
                for row in (0, 2)
                for col, cell in enumerate(expected_cells)
            ],
        ),
        ("empty", []),
    ]


@parametrize_formats
@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text(min_size=1), max_size=30),
    st.floats(allow_nan=False, allow_infinity=False),
)
def test_workbook_round_trip_preserves_values(write, reader, strings, number):
    *actual_strings, actual_number = read_cell_texts(
        reader, write({"s": [[*strings, number]]})
    )
    assert (actual_strings, float(actual_number)) == (strings, number)


@parametrize_formats
def test_rejects_truncated_workbook(write, reader):
    content = write({"s": [["text", row] for row in range(200)]})
    assert all(
        try_read(read, reader, content[:length])[1]
        for length in range(0, len(content), 97)
    )


def test_reads_xlsx_from_third_party_writers():
    rows = """
        <row><c t="s"><v>0</v></c><c s="1"/><c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t> b</t></r></is></c></row>
        <row r="5"><c r="AB5" t="d"><v>2020-01-02T03:04:05.6Z</v></c><c s="2"><v>1E2</v></c><c t="s"/></row>
        <row><c t="str"><f>A1</f><v>_x005F_x0041_</v></c><c><f>B1</f></c></row>"""
    rich_text = "<r><rPr><b/></rPr><t>Қа</t></r><r><t>зақ</t></r><rPh><t>hint</t></rPh>"
    assert read(xlsx, build_xlsx_package({"s": rows}, [rich_text], ['0" days"']))[
        "s"
    ] == [
        (0, 0, "Қазақ", "text", False),
        (0, 2, "a\r b", "text", False),
        (4, 27, "2020-01-02 03:04:06", "date", False),
        (4, 28, "100", "number", False),
        (5, 0, "_x0041_", "text", True),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        '<row r="99999999"/>',
        '<row><c r="ZZZZ1"><v>1</v></c></row>',
        '<row><c t="s"><v>7</v></c></row>',
        "<row><c>",
    ],
)
def test_rejects_invalid_xlsx_content(rows):
    assert try_read(read, xlsx, build_xlsx_package({"s": rows}))[1]


def test_detects_corruption_in_unused_xlsx_part():
    assert (
        "CRC"
        in try_read(
            read, xlsx, xlsx_of({"s": [[1]]}).replace(b"never parsed", b"never passed")
        )[1]
    )


@pytest.mark.parametrize("record_bytes", [16, 17, 50, 8224])
def test_reads_xls_strings_split_across_records(record_bytes):
    strings = ["plain " * 9 + "Қазақ😀😀😀" + " plain" * 9, "é", "x" * 9000, "last"]
    content = xls_of(
        {"s": [[*strings, Formula(strings[0])]]}, record_bytes=record_bytes
    )
    assert read_cell_texts(xls, content) == [*strings, strings[0]]


def test_reads_xls_from_third_party_writers():
    def build_cell_record(record_type: int, row: int, data: bytes) -> bytes:
        return record(record_type, struct.pack("<3H", row, 1, 0) + data)

    rich_text = struct.pack("<HBHI", 2, 0x0C, 1, 3) + b"ok" + bytes(4) + bytes(3)
    shared_strings = record(0x00FC, struct.pack("<II", 2, 2) + rich_text[:-5]) + record(
        0x003C, rich_text[-5:] + b"\x01\x00\x00z"
    )
    chart = (
        bof_record(0x0020)
        + build_cell_record(0x0203, 9, struct.pack("<d", 9))
        + record(0x000A, b"")
    )
    records = [
        build_cell_record(0x027E, 0, struct.pack("<i", -1234 << 2 | 3)),
        build_cell_record(
            0x00BD, 1, struct.pack("<IHiH", 0x3FF80000, 1, 43252 << 2 | 2, 2)
        ),
        chart,
        build_cell_record(0x0204, 2, b"\x02\x00\x00h\xe9"),
        build_cell_record(0x00FD, 3, struct.pack("<I", 0)),
        build_cell_record(0x00FD, 4, struct.pack("<I", 1)),
    ]
    cells = read(xls, build_xls_package({"s": b"".join(records)}, shared_strings))["s"]
    assert [cell[:3] for cell in cells] == [
        (0, 1, "-12.34"),
        (1, 1, "1.5"),
        (1, 2, "2018-06-01 00:00:00"),
        (2, 1, "hé"),
        (3, 1, "ok"),
        (4, 1, "z"),
    ]


def test_reads_large_xls_with_difat_sectors():
    strings = [f"{i}" + "қ" * 30_000 for i in range(130)]
    assert read_cell_texts(xls, xls_of({"s": [strings]})) == strings


@pytest.mark.parametrize(("pack", "unpack"), [(zip_of, unzip), (rar_of, unrar)])
def test_archives_preserve_order_directories_and_duplicate_names(pack, unpack):
    members = [("z.xls", b"1"), ("қ/", b""), ("қ/a.txt", b""), ("z.xls", b"2")]
    content = pack(members)
    assert unpack(content) == members
    assert unpack(pack([])) == []
    assert all(try_read(unpack, content[:length])[1] for length in range(len(content)))


def test_rejects_archive_with_checksum_mismatch():
    members = [("a", b"payload")]
    assert try_read(
        unzip, zip_of(members, zipfile.ZIP_STORED).replace(b"payload", b"pay1oad")
    )[1]
    assert try_read(unrar, rar_of(members).replace(b"payload", b"pay1oad"))[1]


def test_truncated_zip_is_not_read_as_its_nested_workbook():
    content = zip_of([("a.xlsx", xlsx_of({"s": [[1]]}))], zipfile.ZIP_STORED)
    assert try_read(unzip, content[:-30])[1]


def test_decodes_zip_names_without_utf8_flag_as_cp437():
    assert unzip(zip_of([("~~~~", b"")]).replace(b"~~~~", b"\x80\x81\xe1\xfb")) == [
        ("Çüß√", b"")
    ]


def test_decodes_compressed_unicode_rar_names():
    shifted_run = b"\x80\x90"
    full_code_unit = b"\x16\x21"
    low_byte = b"\x9b"
    copied_run = b"\x02"
    name_field = (
        b"\xa0\xa1__.xls\0\x04"
        + bytes([0b11_10_01_11])
        + shifted_run
        + full_code_unit
        + low_byte
        + copied_run
        + b"\0x"
    )
    assert unrar(rar_of([(name_field, b"")])) == [("аб№қ.xlsx", b"")]


def test_compressed_rar_members_use_optional_rarfile_package(monkeypatch):
    content = rar_of([("a.xls", b"squeezed")], method=0x33)
    monkeypatch.setitem(sys.modules, "rarfile", None)
    assert "rarfile" in try_read(unrar, content)[1]

    stub_entry = SimpleNamespace(filename="a.xls", file_size=8, is_dir=lambda: False)
    stub_archive = SimpleNamespace(
        infolist=lambda: [stub_entry], open=lambda _: BytesIO(b"unpacked")
    )
    monkeypatch.setitem(
        sys.modules, "rarfile", SimpleNamespace(RarFile=lambda *_, **__: stub_archive)
    )
    assert unrar(content) == [("a.xls", b"unpacked")]


def test_json_and_ini_define_the_same_table():
    ini_text = "# note\n[T]\nurls = ['u%%20v',\n  'w']\nsheet = [None, 0, 'Лист1']\nindex_col = Num\n"
    ini_text += "skip_row = [3]\npath = []"
    json_text = '{"T": {"urls": ["u%20v", "w"], "sheet": [null, 0, "Лист1"], "index_col": "Num", '
    json_text += '"skip_row": [3], "unknown": 1}}'
    explicit_settings = {
        "urls": ["u%20v", "w"],
        "sheet": [None, "0", "Лист1"],
        "skip_row": [3],
        "index_col": "Num",
    }
    expected = {
        "T": explicit_settings | dict.fromkeys(["structure", "store", "last_row"])
    }
    assert (
        read_definitions("a.ini", ini_text)
        == read_definitions("a.json", json_text)
        == expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        "null",
        '{"urls": "u"}',
        '{"urls": [1]}',
        '{"sheet": [true]}',
        '{"skip_row": [1.5]}',
        '{"skip_row": [2147483648]}',
    ]
    + ['{"store": []}', r'{"store": "\ud800"}'],
)
def test_rejects_job_file_with_invalid_setting_type(settings):
    assert try_read(read_definitions, "a.json", f'{{"T": {settings}}}')[1]


def test_ini_supports_defaults_and_interpolation():
    ini_text = "[DEFAULT]\nstore = data/%(index_col)s\nlast_row = None\n"
    ini_text += "[A]\nindex_col = None\n[B]\nindex_col = x\nstore = 5%%"
    actual = {
        name: (job["store"], job["last_row"])
        for name, job in read_definitions("a.ini", ini_text).items()
    }
    assert actual == {"A": ("data/None", None), "B": ("5%", None)}
    assert try_read(read_definitions, "a.ini", "[T]\nurls = ['u%20v']")[1]


def test_ini_values_are_never_executed():
    assert try_read(read_definitions, "a.ini", "[T]\nurls = [str(1)]")[1]


@pytest.mark.parametrize(
    ("html", "links"),
    [
        (None, None),
        ('<span id="c"><a href="a"></span><div id="C">', None),
        ('<div id="c"></div><div id="c"><a href="second">', []),
        (
            "<DIV ID=c><div><A title='>' HREF=a href=b></div><a name=x><a href=a></div><a href=z>",
            ["a", "a"],
        ),
        (
            '<div id="c"><!-- <a href="x"></div> --><script>"</div><a href=y>"</script><![odd]><a href="z">',
            ["z"],
        ),
        ('<div id="c"><a href="?a=&#49;&amp;b=2&region=3">', ["?a=1&b=2&region=3"]),
    ],
)
def test_extracts_container_links(html, links):
    assert extract_container_links(html, "div", "c") == links
