"""Test column functions with hand-written cases and randomly generated synthetic text."""

import random
from collections.abc import Callable, Iterable
from datetime import date
from decimal import Decimal
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sheetmill.functions import charset, file_names, text, values
from sheetmill.operators.stored_text import blanks_to_null, decode_keyword_columns
from tests.support import plain
from tests.support.compare import make_df, collect_rows

TEXT_FRAGMENTS = [
    "a",
    "n",
    "nan",
    "None",
    "\\",
    "0",
    "4",
    "9",
    "d83d",
    "de00",
    "Қ",
    "ж",
    "№",
    "é",
    "😀",
    "\n",
    "\0",
    "?",
    "$1",
]
HEADER_FRAGMENTS = [
    "filename",
    "FileName*",
    "=",
    '"',
    ";",
    " ",
    "UTF-8''",
    "utf-8''",
    "%D2%9A",
    "%",
    "%ff",
    "%0A",
    "%0D",
]


@pytest.fixture
def apply(spark) -> Callable:
    def apply(function: Callable, inputs: Iterable[str | None]) -> list:
        return [
            row[0]
            for row in collect_rows(
                make_df(spark, "text string", zip(inputs)).select(
                    function(F.col("text"))
                )
            )
        ]

    return apply


def generate_random_strings(fragments: list[str], count: int = 1500) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def assert_function_outputs(apply: Callable, function: Callable, cases: dict) -> None:
    assert dict(zip(cases, apply(function, cases))) == cases


def test_scrubs_null_tokens_by_substring(apply):
    cases = {
        None: "",
        "Finance": "Fice",
        "Nonesuch": "such",
        "nnanan": "nan",
        "Nonanne": "",
        "NAN none": "NAN none",
    }
    assert_function_outputs(apply, text.scrub_null_tokens, cases)


def test_scrubs_null_tokens_by_whole_cell(apply):
    cases = {None: "", "nan": "", "None": "", "Finance": "Finance", " nan": " nan"}
    assert_function_outputs(
        apply, lambda col: text.scrub_null_tokens(col, whole_cell=True), cases
    )


def test_sanitizes_text(apply):
    assert_function_outputs(
        apply, text.sanitize_text, {None: None, "a\\b": "a//b", "None nan": "None "}
    )


def test_escapes_unicode(apply):
    cases = {
        None: None,
        "": "",
        "Қазақ": r"\049aаза\049b",
        "«Ә» №5": r"\00ab\04d8\00bb №5",
        "😀\\": r"\d83d\de00\005c",
    }
    assert_function_outputs(apply, charset.escape_unicode, cases)


def test_escape_unicode_matches_codec_and_round_trips(apply):
    basic_plane = "".join(
        chr(code_point)
        for code_point in range(0x10400)
        if not 0xD800 <= code_point < 0xE000
    )
    inputs = [basic_plane, chr(0x10FFFF), *generate_random_strings(TEXT_FRAGMENTS)]
    escaped = apply(charset.escape_unicode, inputs)
    assert escaped == list(map(plain.escaped, inputs))
    assert apply(charset.unescape_unicode, escaped) == inputs


def test_leaves_malformed_escapes_unchanged(apply):
    cases = {
        None: None,
        r"\049A": "Қ",
        r"\005c0041": r"\0041",
        r"\d83d\d83d\DE00\de00": r"\d83d😀\de00",
        "\\04\\": "\\04\\",
    }
    assert_function_outputs(apply, charset.unescape_unicode, cases)
    assert apply(charset.count_escapes, cases) == [0, 1, 1, 1, 0]


@pytest.mark.parametrize("name", ["iso-8859-5", "ascii", "cp1251", "utf-8"])
def test_replace_unencodable_matches_codec(apply, name):
    inputs = [*generate_random_strings(TEXT_FRAGMENTS), "қ" * 50_000]
    expected = [value.encode(name, "replace").decode(name) for value in inputs]
    assert apply(lambda col: charset.replace_unencodable(col, name), inputs) == expected


def test_custom_keywords_override_defaults(spark):
    df = make_df(
        spark,
        "id int, Full_Name string, `town.ru` string, empty string",
        [(1, "Қ\\", "Қ\\", "nan")],
    )
    assert collect_rows(decode_keyword_columns(df)) == [(1, "Қ//", r"\049a//", None)]
    assert collect_rows(decode_keyword_columns(df, ["town"])) == [
        (1, r"\049a//", "Қ//", None)
    ]


def test_converts_only_empty_strings_to_null(spark):
    assert collect_rows(
        blanks_to_null(make_df(spark, "n int, `a.b` string, c string", [(0, "", " ")]))
    ) == [(0, None, " ")]


def test_percent_decode_matches_urllib(apply):
    inputs = generate_random_strings(
        [
            "%",
            "+",
            "2",
            "5",
            "%D2",
            "%9A",
            "%F0%9F",
            "%ED",
            "%A0",
            "%C0",
            "%E0",
            "қ",
            "%2B",
        ]
    )
    assert apply(file_names.percent_decode, inputs) == list(map(unquote, inputs))


def test_parses_attachment_names_strictly(apply):
    cases = {
        'attachment; filename="a+b 100%.xls"': "a+b 100%.xls",
        "filename=\"x\"; filename*=UTF-8''%D2%9A.rar;": "Қ.rar",
        "filename*=UTF-8''a.xls; size=1;": "a.xls; size=1",
        "filename*=UTF-8''; filename=\"x\"": "",
        "filename*=UTF-8''a.xls": None,
        "filename=a.xls": None,
        None: None,
    }
    assert_function_outputs(apply, file_names.attachment_name, cases)


def test_strict_and_lenient_header_parsing_match_reference(apply):
    headers = generate_random_strings(
        [*HEADER_FRAGMENTS, 'filename="', "filename*=", "; filename=", "a.xls"], 4000
    ) + ['";' * 20_000]
    url = "https://host.example/dir/last%20one.zip?x=/y#z"
    resolved_names = apply(
        lambda header: file_names.resolve_file_name(header, lit(url)), headers
    )
    assert [tuple(name.values()) for name in resolved_names] == [
        plain.resolve_filename_lenient(header, url) for header in headers
    ]
    assert apply(file_names.attachment_name, headers) == list(
        map(plain.strict_name, headers)
    )


def test_url_without_final_path_segment_has_no_file_name(apply):
    urls = [
        "https://host.example",
        "https://host.example/dir/",
        "https://host.example?a/b",
    ]
    assert (
        apply(lambda url: file_names.resolve_file_name(lit(""), url)["origin"], urls)
        == ["none"] * 3
    )


def test_file_extension_matches_reference(apply):
    names = [None, *generate_random_strings([".", "/", "a", "xls", "\n"])]
    assert apply(file_names.file_extension, names) == list(map(plain.extension, names))


def test_parses_amounts(apply):
    cases = {
        "1 234,5": Decimal("1234.50"),
        "-0.01": Decimal("-0.01"),
        "9" * 15 + ".99": Decimal("9" * 15 + ".99"),
    }
    assert_function_outputs(
        apply,
        values.read_amount,
        cases | dict.fromkeys([None, "-", "1.234", "5 тг", "1e3", "7\n", "9" * 16]),
    )


def test_parses_dates(apply):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "29.02.2024", "2024-02-29 23:59:59"], date(2024, 2, 29)
    )
    invalid_cases = dict.fromkeys(
        [
            None,
            "2023-02-29",
            "31.04.2020",
            "2024-02-29 24:00:00",
            "2024",
            "0000-01-01",
            "2024-2-9",
        ]
    )
    assert_function_outputs(apply, values.read_date, valid_cases | invalid_cases)
