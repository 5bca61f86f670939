"""Read a stream from a compound file ([MS-CFB]), the container format of legacy workbooks."""

from struct import unpack_from

_END_OF_CHAIN = 0xFFFFFFFE
_ENTRY_BYTES = 128
_MINI_SECTOR_BYTES = 64
_MINI_STREAM_LIMIT = 4096


def read_stream(content: bytes, name: str) -> bytes:
    """Return the bytes of the named stream. Raises if the stream is missing or the file is truncated."""
    sector_size = 1 << unpack_from("<H", content, 30)[0]
    if sector_size not in (512, 4096):
        raise ValueError("invalid sector size")
    sectors = memoryview(content)[sector_size:]
    fat_count, directory_start, _, _, mini_fat_start, _, difat_sector, difat_count = (
        unpack_from("<8I", content, 44)
    )

    fat_sector_ids = list(unpack_from("<109I", content, 76))
    for _ in range(min(difat_count, len(sectors) // sector_size)):
        *sector_ids, difat_sector = unpack_from(
            f"<{sector_size // 4}I", sectors, difat_sector * sector_size
        )
        fat_sector_ids += sector_ids
    fat: list[int] = []
    for sector_id in fat_sector_ids[:fat_count]:
        fat += unpack_from(f"<{sector_size // 4}I", sectors, sector_id * sector_size)

    directory = _read_sector_chain(sectors, sector_size, fat, directory_start)
    encoded_name = f"{name}\0".encode("utf-16-le").lower()
    offsets = range(0, len(directory), _ENTRY_BYTES)
    entry_offset = next(
        (
            pos
            for pos in offsets
            if directory[pos : pos + len(encoded_name)].lower() == encoded_name
        ),
        None,
    )
    if entry_offset is None:
        raise ValueError(f"no {name} stream")
    start_sector, stream_size = unpack_from("<II", directory, entry_offset + 116)
    if stream_size < _MINI_STREAM_LIMIT:
        mini_fat = _read_sector_chain(sectors, sector_size, fat, mini_fat_start)
        sectors = memoryview(
            _read_sector_chain(
                sectors, sector_size, fat, unpack_from("<I", directory, 116)[0]
            )
        )
        sector_size = _MINI_SECTOR_BYTES
        fat = list(unpack_from(f"<{len(mini_fat) // 4}I", mini_fat))
    stream = _read_sector_chain(sectors, sector_size, fat, start_sector)
    if len(stream) < stream_size:
        raise ValueError("the file is cut short")
    return stream[:stream_size]


def _read_sector_chain(
    sectors: memoryview, sector_size: int, fat: list[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id != _END_OF_CHAIN:
        chunks.append(sectors[sector_id * sector_size : (sector_id + 1) * sector_size])
        if len(chunks[-1]) < sector_size or len(chunks) * sector_size > len(sectors):
            raise ValueError("a sector chain loops or runs past the end of the file")
        sector_id = fat[sector_id]
    return b"".join(chunks)
