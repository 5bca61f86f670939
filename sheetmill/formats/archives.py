"""List the members of ZIP and RAR archives in archive order. Directory names end with a slash."""

from collections.abc import Callable
from functools import partial
from io import BytesIO
from struct import unpack_from
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile
from zlib import crc32

# A member's name and a callable that opens it as a stream. Decompression is lazy; corrupt data raises by EOF.
ArchiveMember = tuple[str, Callable[[], BinaryIO]]

# Block types, header flags and the "no compression" method of the RAR 4 format.
_RAR4_SIGNATURE = b"Rar!\x1a\x07\x00"
_RAR5_SIGNATURE = b"Rar!\x1a\x07\x01\x00"
_FILE_BLOCK, _END_BLOCK = 0x74, 0x7B
_SPLIT_OR_ENCRYPTED = 0x0007
_FOLDER = 0x00E0
_LARGE = 0x0100
_UNICODE_NAME = 0x0200
_HAS_DATA = 0x8000
_RAR_METHOD_STORED = 0x30


def open_zip(content: bytes) -> ZipFile:
    """Open a ZIP file, checking that its central directory describes an archive starting at offset 0.

    Without this check, a truncated archive could be mistaken for the last ZIP or workbook nested inside it.
    """
    archive = ZipFile(BytesIO(content))
    if (
        min(
            (entry.header_offset for entry in archive.infolist()),
            default=archive.start_dir,
        )
        != 0
    ):
        raise BadZipFile("the directory at the end belongs to another file")
    return archive


def zip_members(content: bytes) -> list[ArchiveMember]:
    archive = open_zip(content)
    return [
        (entry.orig_filename, partial(archive.open, entry))
        for entry in archive.infolist()
    ]


def rar_members(content: bytes) -> list[ArchiveMember]:
    """List RAR members. Uncompressed RAR 4 is parsed directly; anything else requires the `rarfile` package."""
    if content.startswith(_RAR5_SIGNATURE):
        return _list_compressed_rar_members(content)
    if not content.startswith(_RAR4_SIGNATURE):
        raise ValueError("not a RAR archive")
    members, offset = [], len(_RAR4_SIGNATURE)
    while offset + 7 <= len(content):
        header_checksum, block_type, flags, header_size = unpack_from(
            "<HBHH", content, offset
        )
        header = content[offset : offset + header_size]
        if header_size < 7 or crc32(header[2:]) & 0xFFFF != header_checksum:
            raise ValueError("a block header fails its checksum")
        if block_type == _END_BLOCK:
            return members
        data_size = (
            unpack_from("<I", header, 7)[0]
            if block_type == _FILE_BLOCK or flags & _HAS_DATA
            else 0
        )
        offset += header_size + data_size
        if block_type != _FILE_BLOCK:
            continue
        data_checksum, method, name_size = unpack_from("<I5xBH", header, 16)
        name = _decode_rar_filename(
            header[40 if flags & _LARGE else 32 :][:name_size], flags
        ).replace("\\", "/")
        data = content[offset - data_size : offset]
        if flags & _FOLDER == _FOLDER:
            members.append((name.removesuffix("/") + "/", BytesIO))
        elif method != _RAR_METHOD_STORED or flags & _SPLIT_OR_ENCRYPTED:
            return _list_compressed_rar_members(content)
        elif crc32(data) != data_checksum:
            raise ValueError(f"{name} fails its checksum")
        else:
            members.append((name, partial(BytesIO, data)))
    raise ValueError("the archive is cut short")


def _decode_rar_filename(name_field: bytes, flags: int) -> str:
    """Decode a RAR 4 file name: raw bytes, optionally followed by NUL and opcodes that expand them to UTF-16."""
    raw_name, _, encoded_name = name_field.partition(b"\0")
    if not (encoded_name and flags & _UNICODE_NAME):
        try:
            return raw_name.decode()
        except UnicodeDecodeError:
            return raw_name.decode("cp437")
    stream = BytesIO(encoded_name)
    utf16_bytes = bytearray()
    high_byte = stream.read(1)[0]
    while opcodes := stream.read(1):
        for opcode in (opcodes[0] >> shift & 3 for shift in (6, 4, 2, 0)):
            if not (operand := stream.read(1)):
                break
            if opcode < 3:
                utf16_bytes += operand + (
                    stream.read(1)
                    if opcode == 2
                    else bytes([high_byte if opcode else 0])
                )
                continue
            delta, run_high_byte = (
                (stream.read(1)[0], high_byte) if operand[0] & 0x80 else (0, 0)
            )
            for byte in raw_name[len(utf16_bytes) // 2 :][: (operand[0] & 0x7F) + 2]:
                utf16_bytes += bytes([(byte + delta) & 0xFF, run_high_byte])
    return utf16_bytes.decode("utf-16-le", "replace")


def _list_compressed_rar_members(content: bytes) -> list[ArchiveMember]:
    try:
        import rarfile
    except ImportError:
        raise ValueError(
            "compressed RAR members need the rarfile package on the executors"
        ) from None
    archive = rarfile.RarFile(BytesIO(content), errors="strict")
    return [
        (entry.filename, BytesIO if entry.is_dir() else partial(archive.open, entry))
        for entry in archive.infolist()
    ]
