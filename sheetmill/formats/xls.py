"""Read cell values from a legacy binary workbook (BIFF8, [MS-XLS])."""

from collections.abc import Iterator
from struct import iter_unpack, pack, unpack, unpack_from

from sheetmill.formats.cells import Cell, date_styles, format_numeric_cell
from sheetmill.formats.compound import read_stream

# Record types, named as in the specification.
_BOF = 0x0809
_EOF = 0x000A
_CONTINUE = 0x003C
_FILEPASS = 0x002F
_BOUNDSHEET = 0x0085
_DATE1904 = 0x0022
_FORMAT = 0x041E
_XF = 0x00E0
_SST = 0x00FC
_LABELSST = 0x00FD
_LABEL = 0x0204
_RSTRING = 0x00D6
_BOOLERR = 0x0205
_NUMBER = 0x0203
_RK = 0x027E
_MULRK = 0x00BD
_FORMULA = 0x0006
_STRING = 0x0207
_CELL_RECORD_TYPES = {
    _LABELSST,
    _LABEL,
    _RSTRING,
    _BOOLERR,
    _NUMBER,
    _RK,
    _MULRK,
    _FORMULA,
}


def read_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Cell]]]:
    """Yield the name and cells of each worksheet in tab order. Raises if the file is corrupt."""
    stream = read_stream(content, "Workbook")
    if unpack_from("<H", stream, 4)[0] != 0x0600:
        raise ValueError("not a BIFF8 workbook")
    sheets = []
    shared_strings = []
    format_ids = []
    custom_formats = {}
    from_1904 = False
    for record_type, chunks in _iter_records(stream, 0):
        data = chunks[0]
        if record_type == _FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == _BOUNDSHEET and data[5] == 0:
            sheets.append(
                (
                    _StringReader(chunks, 6).read(length_bytes=1),
                    unpack_from("<I", data)[0],
                )
            )
        elif record_type == _DATE1904:
            from_1904 = data[0] == 1
        elif record_type == _FORMAT:
            custom_formats[unpack_from("<H", data)[0]] = _StringReader(chunks, 2).read()
        elif record_type == _XF:
            format_ids.append(unpack_from("<H", data, 2)[0])
        elif record_type == _SST:
            sst_reader = _StringReader(chunks, 8)
            shared_strings = [
                sst_reader.read() for _ in range(unpack_from("<I", data, 4)[0])
            ]
    date_style_ids = date_styles(format_ids, custom_formats)
    for name, start in sheets:
        yield name, _cells(stream, start, shared_strings, date_style_ids, from_1904)


def _cells(
    stream: bytes,
    start: int,
    shared_strings: list[str],
    date_style_ids: set[int],
    from_1904: bool,
) -> Iterator[Cell]:
    row = col = style = 0
    for record_type, chunks in _iter_records(stream, start):
        data = chunks[0]
        if record_type in _CELL_RECORD_TYPES:
            row, col, style = unpack_from("<3H", data)
        if record_type == _LABELSST:
            yield row, col, shared_strings[unpack_from("<I", data, 6)[0]], "text", False
        elif record_type in (_LABEL, _RSTRING):
            yield row, col, _StringReader(chunks, 6).read(), "text", False
        elif record_type in (_RK, _MULRK):
            rk_values = iter_unpack(
                "<Hi", data[4:10] if record_type == _RK else data[4:-2]
            )
            for col_idx, (style, bits) in enumerate(rk_values, col):
                yield row, col_idx, *format_numeric_cell(
                    _decode_rk_number(bits), style in date_style_ids, from_1904
                ), False
        elif record_type == _NUMBER or (
            record_type == _FORMULA and data[12:14] != b"\xff\xff"
        ):
            value = unpack_from("<d", data, 6)[0]
            yield row, col, *format_numeric_cell(
                value, style in date_style_ids, from_1904
            ), record_type == _FORMULA
        elif record_type == _BOOLERR and not data[7]:
            yield row, col, str(bool(data[6])), "boolean", False
        elif record_type == _FORMULA and data[6] == 1:
            yield row, col, str(bool(data[8])), "boolean", True
        elif record_type == _STRING:
            # Cached string result of the preceding FORMULA record.
            yield row, col, _StringReader(chunks, 0).read(), "text", True


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record of a substream together with its CONTINUE payloads. Embedded charts are skipped."""
    if unpack_from("<H", stream, offset)[0] != _BOF:
        raise ValueError("a substream lacks its opening record")
    depth, pending = 0, None
    while True:
        record_type, length = unpack_from("<HH", stream, offset)
        offset += 4 + length
        data = stream[offset - length : offset]
        if record_type == _CONTINUE:
            if pending:
                pending[1].append(data)
            continue
        if pending:
            yield pending
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth == 0:
            return
        pending = (record_type, [data]) if depth == 1 else None


def _decode_rk_number(bits: int) -> float:
    """Decode an RK value: a 30-bit integer or the high 30 bits of a double, optionally divided by 100."""
    value = bits >> 2 if bits & 2 else unpack("<d", pack("<4xi", bits & ~3))[0]
    return value / 100 if bits & 1 else value


class _StringReader:
    """Reads strings that may span CONTINUE records. The character width can change at each record boundary."""

    def __init__(self, chunks: list[bytes], offset: int):
        self.pieces = chunks
        self.piece = 0
        self.at = offset

    def read(self, length_bytes: int = 2) -> str:
        remaining_chars = self._number(length_bytes)
        flags = self._number(1)
        formatting_bytes = 4 * self._number(2) if flags & 8 else 0
        phonetic_bytes = self._number(4) if flags & 4 else 0
        utf16_bytes = b""
        while remaining_chars:
            if self.at == len(self.pieces[self.piece]):
                flags = self._number(1)
            char_width = 2 if flags & 1 else 1
            segment = self._take(
                min(
                    remaining_chars * char_width, len(self.pieces[self.piece]) - self.at
                )
            )
            utf16_bytes += (
                segment
                if char_width == 2
                else segment.decode("latin-1").encode("utf-16-le")
            )
            remaining_chars -= len(segment) // char_width
        self._take(formatting_bytes + phonetic_bytes)
        return utf16_bytes.decode("utf-16-le", "replace")

    def _number(self, size: int) -> int:
        return int.from_bytes(self._take(size), "little")

    def _take(self, size: int) -> bytes:
        data = self.pieces[self.piece][self.at : self.at + size]
        self.at += len(data)
        while len(data) < size:
            self.piece += 1
            continuation = self.pieces[self.piece][: size - len(data)]
            data, self.at = data + continuation, len(continuation)
        return data
