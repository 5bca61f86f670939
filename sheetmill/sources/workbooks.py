"""Decode workbooks in parallel into rows of text cells."""

import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    posexplode,
    startswith,
    when,
)

from sheetmill.formats.cells import Cell
from sheetmill.formats.xls import read_sheets as read_xls
from sheetmill.formats.xlsx import read_sheets as read_xlsx
from sheetmill.rules import LEGACY, Rules
from sheetmill.sources.archives import CONTAINER_IDX, extract_workbooks
from sheetmill.sources.expand import try_read, expand_rows

# Magic bytes for each workbook format.
_XLSX_SIGNATURE = b"PK"
_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"

_DECODED_SCHEMA = (
    "sheet_idx int, sheet_name string, row_idx bigint, cells array<string>, "
    "kinds array<struct<cell_kind: string, is_formula: boolean>>, problem string, detail string"
)
_OUTLINE_SCHEMA = (
    "sheets array<struct<sheet_idx: int, sheet_name: string, row_total: bigint, column_total: int>>, "
    "content binary, problem string, detail string"
)


def detect_content_format(content: Column) -> Column:
    """Detect `xlsx`, `xls` or `unknown` from a file's magic bytes, regardless of its name."""
    return (
        when(startswith(content, lit(_XLSX_SIGNATURE)), "xlsx")
        .when(startswith(content, lit(_XLS_SIGNATURE)), "xls")
        .otherwise("unknown")
    )


def decode_workbooks(workbooks: DataFrame, with_kinds: bool = False) -> DataFrame:
    """Rebalance the output of `extract_workbooks` across the cluster and decode it.

    Each sheet produces every row up to its last non-empty one, including rows omitted from the file, with
    `cells` from column A to the row's last value. To avoid a second pass, the output also has a metadata row for
    each sheet, even an empty one (`row_idx` is `CONTAINER_IDX`), and for each file (`sheet_idx` is `CONTAINER_IDX`).
    Only file rows can have a `problem`. A corrupt workbook has the problem `bad_workbook` and no sheets.

    If `wanted_sheets` is set, unselected sheets are checked for corruption but produce only their metadata row.

    Args:
        with_kinds: Whether to populate `kinds` with each cell's storage type and formula flag.
    """
    return _flat_map_workbooks(
        workbooks,
        partial(_decode_workbook, with_kinds),
        _DECODED_SCHEMA,
        _estimate_row_size,
    )


def collect_selected_sheets() -> Column:
    """Aggregate sources into their distinct `sheet` values, or null if any source selects all sheets."""
    return expr(
        "IF(count(sheet) = count(source_idx), collect_set(sheet), NULL) AS wanted_sheets"
    )


def outline_workbooks(workbooks: DataFrame) -> DataFrame:
    """Like `decode_workbooks`, but return one row per file with the dimensions of its `sheets` and no cell data.

    A file with a `problem` keeps its raw `content` instead.
    """
    return _flat_map_workbooks(
        workbooks, _outline_workbook, _OUTLINE_SCHEMA, lambda row: len(row[1] or b"")
    )


def decode_downloads(
    responses: DataFrame, keys: Sequence[str], rules: Rules = LEGACY
) -> DataFrame:
    """Route, extract and decode responses. See `decode_workbooks` for the output format."""
    passthrough_cols = [*keys, *({"wanted_sheets"} & set(responses.columns))]
    return decode_workbooks(extract_workbooks(responses, passthrough_cols, rules)).drop(
        "kinds"
    )


def filter_data_rows(decoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the data rows of decoded workbooks, dropping file and sheet metadata rows."""
    data_df = decoded.filter(col("row_idx") > CONTAINER_IDX)
    return data_df.select(
        *keys, "member_idx", "sheet_idx", "row_idx", "sheet_name", "cells"
    )


def scan_workbooks(
    downloads: DataFrame, keys: Sequence[str], only_format: str | None = None
) -> DataFrame:
    """Read all rows of readable workbooks as text, with no header handling, optionally only `xlsx` or `xls` files."""
    workbooks = extract_workbooks(downloads, keys).filter("problem IS NULL")
    if only_format:
        workbooks = workbooks.filter(
            detect_content_format(col("content")) == only_format
        )
    return filter_data_rows(decode_workbooks(workbooks), keys)


def list_sheets(downloads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per worksheet, with `row_total` and `column_total` measured from its non-empty cells."""
    workbooks = extract_workbooks(downloads, keys).filter("problem IS NULL")
    return outline_workbooks(workbooks).select(*keys, "member_idx", inline("sheets"))


def cells_as_text(downloads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-empty cell, with its position, `cell_kind`, `is_formula` and `cell_text`."""
    position_cols = [*keys, "member_idx", "sheet_idx", "row_idx"]
    return (
        decode_workbooks(
            extract_workbooks(downloads, keys).filter("problem IS NULL"),
            with_kinds=True,
        )
        .select(
            *position_cols,
            posexplode(arrays_zip("cells", "kinds")).alias("col_idx", "cell")
        )
        .selectExpr(
            *position_cols, "col_idx", "cell.kinds.*", "cell.cells AS cell_text"
        )
        .filter("cell_text IS NOT NULL")
    )


def _flat_map_workbooks(
    workbooks: DataFrame,
    reader: Callable,
    output_schema: str,
    estimate_size: Callable[[tuple], int],
) -> DataFrame:
    input_cols = [
        name
        for name in ("content", "problem", "detail", "wanted_sheets")
        if name in workbooks.columns
    ]
    files = workbooks.drop("member_name")
    rebalanced_df = files.hint(
        "rebalance", *(name for name in files.columns if name not in input_cols)
    )
    return expand_rows(rebalanced_df, input_cols, reader, output_schema, estimate_size)


def _decode_workbook(
    with_kinds: bool,
    content: bytes | None,
    problem: str | None,
    detail: str | None,
    wanted: list[str] | None = None,
) -> Iterator[tuple]:
    sheets, error = (
        ([], None)
        if problem
        else try_read(_read_compressed_sheets, content, with_kinds, wanted)
    )
    yield CONTAINER_IDX, None, CONTAINER_IDX, None, None, (
        "bad_workbook" if error else problem
    ), error or detail
    for sheet_idx, (name, compressed) in enumerate(sheets or []):
        texts, kinds = pickle.loads(zlib.decompress(compressed))
        yield sheet_idx, name, CONTAINER_IDX, None, None, None, None
        for row_idx in range(max(texts, default=-1) + 1):
            yield sheet_idx, name, row_idx, texts.pop(row_idx, []), kinds.pop(
                row_idx, None
            ), None, None


def _read_compressed_sheets(
    content: bytes, with_kinds: bool, wanted: list[str] | None
) -> list[tuple[str, bytes]]:
    """Buffer parsed sheets, compressed to about their on-disk size, since any corruption invalidates the workbook."""
    sheets = []
    selected_indices = {sheet.lstrip("0") or "0" for sheet in wanted or []}
    for sheet_idx, (name, cells) in enumerate(_read_sheets(content)):
        texts = {}
        kinds = {}
        is_selected = (
            wanted is None or name in wanted or str(sheet_idx) in selected_indices
        )
        for row_idx, col_idx, text, kind, is_formula in cells:
            if text and is_selected:
                _set_cell(texts.setdefault(row_idx, []), col_idx, text)
                if with_kinds:
                    _set_cell(
                        kinds.setdefault(row_idx, []), col_idx, (kind, is_formula)
                    )
        sheets.append((name, zlib.compress(pickle.dumps((texts, kinds)), 1)))
    return sheets


def _outline_workbook(
    content: bytes | None, problem: str | None, detail: str | None
) -> Iterator[tuple]:
    sheets, error = (None, detail) if problem else try_read(_measure_sheets, content)
    yield (
        (None, content, problem or "bad_workbook", error)
        if sheets is None
        else (sheets, None, None, None)
    )


def _measure_sheets(content: bytes) -> list[tuple[int, str, int, int]]:
    sheets = []
    for sheet_idx, (name, cells) in enumerate(_read_sheets(content)):
        num_rows = num_cols = 0
        for row_idx, col_idx, text, _, _ in cells:
            if text:
                num_rows = max(num_rows, row_idx + 1)
                num_cols = max(num_cols, col_idx + 1)
        sheets.append((sheet_idx, name, num_rows, num_cols))
    return sheets


def _read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Cell]]]:
    if not content.startswith((_XLSX_SIGNATURE, _XLS_SIGNATURE)):
        raise ValueError(
            "neither an XLSX nor an XLS file" if content else "the file is empty"
        )
    return (read_xlsx if content.startswith(_XLSX_SIGNATURE) else read_xls)(content)


def _set_cell(row: list, col_idx: int, value: object) -> None:
    if col_idx == len(row):
        row.append(value)
    else:
        row.extend([None] * (col_idx + 1 - len(row)))
        row[col_idx] = value


def _estimate_row_size(decoded: tuple) -> int:
    _, _, _, cells, *_ = decoded
    return sum(map(len, filter(None, cells or [])))
