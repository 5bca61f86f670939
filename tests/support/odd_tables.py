"""Generators for small input tables with nulls, ties, hot keys and malformed values. All data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sheetmill.layouts import ARREARS_LIST_LAYOUTS, REGISTER
from sheetmill.sources.tables import SCHEMAS
from tests.support import odd_files
from tests.support.dice import BLANKS, START_TIME, TEXTS, DataGenerator

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}

_STRUCTURES = [["Num", "Name", "typed"], ["a.b", "Num"], ["Num"]]
_HEADERS = [
    ["№", "Имя"],
    [" №", "ИМЯ\n", None, ""],
    ["Имя", "№"],
    ["№", "Аты"],
    ["№", None, "a\t b"],
    ["№"],
]
_KEYS = [
    "1",
    "2",
    "3",
    "5",
    "8",
    "007",
    "0",
    "1\n",
    " ",
    "٣",
    "9" * 18,
    "9" * 19,
    "Finance",
    "Қ",
]
_TYPED_COLUMNS = [
    ["True", "False"],
    ["0", "-0", "-12", "123456789012345678"],
    ["1.5", "-0.25", "3"],
    ["2024-02-29 23:59:59", "01.03.1999"],
    [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "31.04.2020",
        "2024-01-01",
        "1.",
        "12\n",
        "01",
    ],
]
_INVALID_SOURCE_SETTINGS = [
    {"structure": ["Num", "b", "c", "d", "e", "f", "g"]},
    {"index_col": "num"},
    {"read_error": ""},
    {"skip_row": 2**31 - 1},
    *({"sheet": sheet} for sheet in ("0", "02", "Лист", "лист", "1\n", "9" * 30)),
]

_WEEKS = [date(2024, 5, 6) + timedelta(weeks=number) for number in (0, 1, 2, 4, 5)]
_BINS = [f"{number:012d}" for number in range(1, 31)]
_BAD_BINS = [None, "", "-", "12345", " 000000000001", "000000000002\n"]
_DATE_STRINGS = ["2020-02-29", " 01.03.1999 ", "2024-05-20 23:59:59", "1582-10-10"]
_BAD_DATES = [
    None,
    "2021-02-29",
    "0000-01-01",
    "2020-1-1",
    "41471",
    "2020-01-01 24:00:00",
    "2020-01-01\n",
]
_AMOUNTS = [
    "0",
    "5",
    "10",
    "-5",
    "1 234,50",
    "1\N{NO-BREAK SPACE}234.5",
    "9" * 15 + ".99",
]
_BAD_AMOUNTS = [None, "", "-", "1.234", "7\n"]
_MISSPELLED_NAMES = [
    "ТОО «Альфа»",
    'тоо "альфа"',
    "ТОО Альфаа",
    "ТОО Алфа",
    "ТОО Альфы",
    "ОО Альфа",
    "ТОО Қазақ",
]
_REPETITIVE_NAMES = [
    "aaaaa",
    "aaaaaa",
    "aaaab",
    "𝒜𝒜𝒜𝒜𝒜",
    "𝒜𝒜𝒜𝒜b",
    "Северная звезда 1",
    "Северная звезда 2",
]
_NAMES = [None, "", "ТОО", *_MISSPELLED_NAMES, *_REPETITIVE_NAMES]
_UNREGISTERED_NAMES = ["ТОО Альф", "aaaac", "ТООО Альфа", "ТОО Лаьфа\\"]
_ESCAPED_NAMES = [
    r"ТОО \049aаза\049B",
    r"\d83d\de00 \d83d \de00\d83d",
    r"\005c0041 \\0041 \12 A",
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = DataGenerator(seed)
    sources = _generate_sheet_sources(rng)
    tables = {
        "downloads": odd_files.downloads(rng),
        "job_files": odd_files.job_files(rng),
        "portal_pages": odd_files.portal_pages(rng),
        # Omit the first source from the manifest so that its rows are orphaned.
        "sheet_sources": sources[1:],
        "sheet_rows": [row for source in sources for row in _sheet_rows(rng, source)],
        "register_rows": _generate_register_rows(rng),
        "listed_taxpayers": _generate_listed_taxpayers(rng),
        "tax_arrears": _generate_tax_arrears(rng),
        "classifier_codes": _generate_classifier_codes(),
        "territories": _generate_territories(),
        "run_log": _generate_run_log(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def _generate_sheet_sources(rng: DataGenerator) -> list[dict]:
    def generate_table_sources(
        name: str, structure: list[str], count: int
    ) -> list[dict]:
        layout = {
            "structure": structure,
            "index_col": "Num" if "Num" in structure else REGISTER.index_col,
        }
        return [
            {"table_name": name, "source_idx": source_idx, "url": "u", **layout}
            | {
                "skip_row": rng.mostly(1, [None, -1, 0, 2], 3),
                "last_row": rng.mostly(None, [-1, 0, 1, 4], 3),
            }
            for source_idx in rng.sample([*range(12), 2**40], count)
        ]

    sources = generate_table_sources(
        "HOT", _STRUCTURES[0], 13
    ) + generate_table_sources("REGISTER", list(REGISTER.structure), 3)
    for name in ("hot", "", "a/b c%", "Қ", *(f"T{number}" for number in range(12))):
        sources += generate_table_sources(
            name, rng.choice(_STRUCTURES), rng.randint(1, 3)
        )
    for case_idx, invalid_settings in enumerate(_INVALID_SOURCE_SETTINGS):
        for count in (1, 2):
            first_source, *valid_sources = generate_table_sources(
                f"FLAW_{case_idx}_{count}", _STRUCTURES[0], count
            )
            sources += [first_source | invalid_settings, *valid_sources]
    return sources


def _sheet_rows(rng: DataGenerator, source: dict) -> list[dict]:
    source_key = {
        "table_name": source["table_name"],
        "source_idx": source["source_idx"],
    }
    rows = []
    for member_idx, sheet_idx in rng.sample(
        [(0, 0), (0, 2), (0, 10), (3, 0), (3, 2)], rng.randint(0, 3)
    ):
        sheet = source_key | {
            "member_idx": member_idx,
            "sheet_idx": sheet_idx,
            "sheet_name": "0" if sheet_idx else "Лист",
        }
        grid = [
            rng.choice(_HEADERS),
            *(_cells(rng, source) for _ in range(rng.randrange(8))),
        ]
        rows += [
            sheet | {"row_idx": row_idx, "cells": cells}
            for row_idx, cells in enumerate(grid)
        ]
    return rows


def _cells(rng: DataGenerator, source: dict) -> list[str | None] | None:
    """Generate the cells of a data row. Blank keys are rare in the HOT table so that it is truncated late."""
    is_hot = source["table_name"] == "HOT"
    key = rng.mostly(rng.choice(_KEYS), BLANKS, 150 if is_hot else 25)
    typed_values = _TYPED_COLUMNS[
        sum(map(ord, source["table_name"])) % len(_TYPED_COLUMNS)
    ]
    values_by_column = {"typed": typed_values, source["index_col"]: [key]}
    # Omit column `g` from every row so that a table declaring it has fewer columns than its schema.
    cells = [
        rng.choice(values_by_column.get(name, TEXTS))
        for name in source["structure"]
        if name != "g"
    ]
    return rng.mostly(
        cells, [cells[:1], [*cells[:3], "more"], *([] if is_hot else [None, []])]
    )


def _generate_register_rows(rng: DataGenerator) -> list[dict]:
    rows = []
    for company_bin in _BINS + _BAD_BINS + ["-"] * 15:
        company = _generate_company(rng, company_bin)
        for week in _WEEKS[:-1]:
            company = rng.mostly(
                company,
                [
                    company | {"head_fio": rng.choice(TEXTS)},
                    _generate_company(rng, company_bin),
                ],
                3,
            )
            records = rng.mostly(
                [company], [[], [_generate_company(rng, company_bin), company]], 3
            )
            rows += [record | {"snapshot_date": week} for record in records]
    # The last snapshot has no company with a valid BIN.
    rows += [
        _generate_company(rng, None) | {"snapshot_date": _WEEKS[-1]} for _ in range(3)
    ]
    return rng.numbered(rows, "record_id")


def _generate_company(rng: DataGenerator, company_bin: str | None) -> dict:
    return {name: rng.choice(TEXTS) for name in REGISTER.columns} | {
        "bin": company_bin,
        "full_name_ru": rng.choice(_NAMES),
        "registration_date": rng.choice(_DATE_STRINGS + _BAD_DATES),
        "oked_1": rng.mostly(
            "05123", [None, "", "5123", " 05123", "99999", "05.12.3", "07000"], 2
        ),
        "oked_2": rng.choice([None, "", "05123", " 051, 99 ,,051,99", ","]),
        "kato": rng.mostly(
            "811020300", [None, "", "8", "810000000", "990000001", " 811020300"], 2
        ),
    }


def _generate_publication(rng: DataGenerator, list_names: list[str]) -> dict:
    """Pick a list name and a snapshot date. The first list has gaps in its snapshots and ends early."""
    name = rng.choice(list_names)
    return {
        "list_name": name,
        "snapshot_date": rng.choice(_WEEKS[:4:2] if name == list_names[0] else _WEEKS),
    }


def _generate_listed_taxpayers(rng: DataGenerator) -> list[dict]:
    """Generate entries for two chains of 12 taxpayers linked by shared owners, plus six with one common owner."""
    rows = []
    for week, invalid_bin in zip(_WEEKS, ["-", None, "-"]):
        rows.append({"list_name": "a/b %", "snapshot_date": week, "bin": invalid_bin})
    for _ in range(250):
        bin_idx = rng.randrange(len(_BINS))
        owners = (
            ["7" * 12]
            if bin_idx >= 24
            else [_BINS[bin_idx], _BINS[bin_idx - bool(bin_idx % 12)]]
        )
        pseudo_company_lists = ["PSEUDO_COMPANY"] * 3 if bin_idx in (1, 7, 25) else []
        entry = {
            "num": rng.choice(TEXTS),
            "bin": rng.mostly(_BINS[bin_idx], [*_BAD_BINS, "9" * 12, None, None], 3),
            "owner_iin": rng.mostly(rng.choice(owners), _BAD_BINS),
            "taxpayer_organization": rng.choice(
                _NAMES + _UNREGISTERED_NAMES + _ESCAPED_NAMES
            ),
        }
        rows.append(
            _generate_publication(
                rng, ["BANKRUPT", "bankrupt", "", *pseudo_company_lists]
            )
            | entry
        )
    return rng.numbered(rows, "entry_id")


def _generate_tax_arrears(rng: DataGenerator) -> list[dict]:
    rows = []
    for _ in range(200):
        amounts = rng.mostly(
            ["10", "5", "5", "0"], [rng.choices(_AMOUNTS + _BAD_AMOUNTS, k=4)], 2
        )
        record = {
            "bin": rng.mostly(rng.choice(_BINS), _BAD_BINS),
            "economic_sector": rng.choice([None, "", "А", " а"]),
            "region": rng.mostly("Север", [None, " ", " СЕВЕР ", "Юг\n"], 3),
            **dict(
                zip(
                    [
                        "total_due",
                        "sub_total_main",
                        "sub_total_late_fee",
                        "sub_total_fine",
                    ],
                    amounts,
                )
            ),
        }
        rows += [
            _generate_publication(rng, [layout.name for layout in ARREARS_LIST_LAYOUTS])
            | record
        ] * rng.mostly(1, [2, 3])
    return rng.numbered(rows, "arrear_id")


def _generate_classifier_codes() -> list[dict]:
    activity_codes = ["05", "05.1", "05.1", "05.12.3", "0512.3", None, ""]
    product_codes = ["05.12", "99999", "😀", "😀%", "😀%_"]
    entries = [("OKED", code) for code in activity_codes] + [
        ("KPVED", code) for code in product_codes
    ]
    return [
        {
            "line_id": line_id,
            "classifier": classifier,
            "code": code,
            "name_rus": _get_line_name(line_id),
        }
        for line_id, (classifier, code) in enumerate(entries)
    ]


def _generate_territories() -> list[dict]:
    codes = ["810000000", "811020300", "811020300", "811000000", None]
    return [
        {"line_id": line_id, "te": te, "name_rus": _get_line_name(line_id)}
        for line_id, te in enumerate(codes)
    ]


def _get_line_name(line_id: int) -> str | None:
    """Return the name for a line. Line 1 is the first of two with its code, so deduplication must keep its null name."""
    return None if line_id == 1 else f"line {line_id}"


def _generate_run_log(rng: DataGenerator) -> list[dict]:
    events = rng.numbered([_generate_log_event(rng) for _ in range(450)], "log_id")
    return events + rng.choices(events, k=80)


def _generate_log_event(rng: DataGenerator) -> dict:
    run_id = rng.mostly(rng.randrange(14), [0], 3)
    offset = timedelta(
        minutes=rng.choice([0, 0, 5, 15, 20, 60]), microseconds=rng.randrange(2)
    )
    return {
        "run_id": run_id,
        "ts": START_TIME + timedelta(weeks=run_id // 2) + offset,
        "table_name": rng.choice([None, "", "HOT", "HOT", "HOT", "hot", f"T{run_id}"]),
        "stage": rng.mostly(
            rng.choice(["prepare", "verify"]),
            [None, "", "finish", "Prepare", "fetch"],
            4,
        ),
        "severity": rng.mostly("INFO", ["ERROR", "WARNING", "CRITICAL", "error"], 6),
        "message": rng.choice(
            ["", "\n", "sheet 4 not found", "sheet 17 not found\n  in step a", "😀"]
        ),
        "row_total": rng.choice([None, 0, 49, 50, 100, 100, 100, 2**63 - 1]),
    }
