"""Read cell values from an Office Open XML workbook (ECMA-376)."""

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime
from xml.etree.ElementTree import Element, fromstring, iterparse

from sheetmill.formats.archives import open_zip
from sheetmill.formats.cells import (
    Cell,
    date_styles,
    format_datetime,
    format_numeric_cell,
)

_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ESCAPE_SEQUENCE_PATTERN = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Cell]]]:
    """Yield the name and cells of each worksheet in tab order. Raises if the file is corrupt."""
    return _WorkbookReader(content).sheets()


class _WorkbookReader:
    def __init__(self, content: bytes):
        self.package = open_zip(content)
        self.unread = {
            part.filename.replace("\\", "/").lower(): part
            for part in self.package.infolist()
        }
        workbook_path = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        self.book = self._tree(workbook_path)
        self.links = self._links(workbook_path)
        # Transitional and strict files differ only in their namespace.
        self.ns = self.book.tag.removesuffix("workbook")
        properties = self.book.find(f"{self.ns}workbookPr")
        self.from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        part_paths = dict(self.links.values())
        string_items = (
            self._elements(part_paths["sharedStrings"], "si")
            if "sharedStrings" in part_paths
            else ()
        )
        self.strings = [self._text(item) for item in string_items]
        self.date_styles = (
            self._date_styles(part_paths["styles"]) if "styles" in part_paths else set()
        )

    def sheets(self) -> Iterator[tuple[str, Iterator[Cell]]]:
        for sheet in self.book.find(f"{self.ns}sheets"):
            rel_type, path = self.links[
                next(value for key, value in sheet.items() if key.endswith("}id"))
            ]
            if rel_type == "worksheet":
                yield _unescape(sheet.attrib["name"]), self._cells(path)
        # Read the remaining parts to verify their checksums.
        for part in self.unread.values():
            self.package.read(part)

    def _cells(self, path: str) -> Iterator[Cell]:
        cell_tag, value_tag, formula_tag, inline_tag = (
            self.ns + tag for tag in ("c", "v", "f", "is")
        )
        col_idx_cache: dict[str, int] = {}
        row_idx = -1
        for row in self._elements(path, "row"):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            if not 0 <= row_idx < _MAX_ROWS:
                raise ValueError(f"row {row_idx + 1} lies outside the sheet")
            col_idx = -1
            for cell in row.findall(cell_tag):
                letters = cell.get("r", "").rstrip("0123456789")
                if letters and letters not in col_idx_cache:
                    col_idx_cache[letters] = _parse_column_index(letters)
                col_idx = col_idx_cache.get(letters, col_idx + 1)
                raw_type = cell.get("t", "n")
                text = cell.findtext(value_tag)
                value_type = "text"
                if (
                    raw_type == "inlineStr"
                    and (inline := cell.find(inline_tag)) is not None
                ):
                    text = self._text(inline)
                elif not text or raw_type == "e":
                    continue
                elif raw_type == "s":
                    text = self.strings[int(text)]
                elif raw_type == "n":
                    is_date = int(cell.get("s", 0)) in self.date_styles
                    text, value_type = format_numeric_cell(
                        float(text), is_date, self.from_1904
                    )
                elif raw_type == "b":
                    text = str(text in ("1", "true"))
                    value_type = "boolean"
                elif raw_type == "d":
                    text = format_datetime(datetime.fromisoformat(text))
                    value_type = "date"
                else:
                    text = _unescape(text)
                yield row_idx, col_idx, text, value_type, cell.find(
                    formula_tag
                ) is not None

    def _text(self, item: Element) -> str:
        """Return the plain text or concatenated rich text runs of a string item, excluding phonetic hints."""
        text = item.findtext(self.ns + "t", "")
        for run in item.findall(self.ns + "r"):
            text += run.findtext(self.ns + "t", "")
        return _unescape(text)

    def _date_styles(self, path: str) -> set[int]:
        styles, ns = self._tree(path), self.ns
        custom_formats = styles.iterfind(f"{ns}numFmts/{ns}numFmt")
        return date_styles(
            (
                int(style.get("numFmtId", 0))
                for style in styles.iterfind(f"{ns}cellXfs/{ns}xf")
            ),
            {
                int(entry.attrib["numFmtId"]): entry.get("formatCode", "")
                for entry in custom_formats
            },
        )

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each of a part's relationships, keyed by relationship id."""
        folder, name = posixpath.split(path)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in (
                self._tree(rels_path) if rels_path.lower() in self.unread else ()
            )
        }

    def _tree(self, path: str) -> Element:
        return fromstring(self.package.read(self.unread.pop(path.lower())))

    def _elements(self, path: str, name: str) -> Iterator[Element]:
        """Stream the elements with the given tag name, without loading the full XML tree into memory."""
        tag = self.ns + name
        with self.package.open(self.unread.pop(path.lower())) as part:
            for _, element in iterparse(part):
                if element.tag == tag:
                    yield element
                    element.clear()


def _parse_column_index(letters: str) -> int:
    col_number = 0
    for letter in letters.upper():
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    if not (letters.isalpha() and 0 < col_number <= _MAX_COLUMNS):
        raise ValueError(f"column {letters} lies outside the sheet")
    return col_number - 1


def _unescape(text: str) -> str:
    """Decode escapes such as `_x000D_`, which encode characters that XML cannot represent."""
    if "_x" not in text:
        return text
    return _ESCAPE_SEQUENCE_PATTERN.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )
