"""Sum integer columns by key across the cluster, using an encoding compact enough to shuffle every n-gram.

Each task pre-aggregates its rows and sends one compressed payload to each shard. Rows are hash-partitioned on the full
key to avoid skew: even the most frequent n-gram adds only one row per payload to its shard, and n-grams that share a
context are spread across tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from sheetmill.llm.arrays import find_run_offsets
from sheetmill.llm.hash_arrays import ShardedHashTable, hash_rows

Columns = Sequence[np.ndarray]


def serialize_partial_counts(
    table: ShardedHashTable, keys: Columns, values: Columns
) -> list[tuple[int, bytes]]:
    """Sum `values` by key and return `(shard, payload)` pairs for `table`. Columns must hold non-negative integers."""
    if not len(keys[0]):
        return []
    # Sort by the first key column to keep its deltas small, then by hash to make equal keys adjacent.
    hashes = hash_rows(keys)
    spare_bits = 64 - int(keys[0].max()).bit_length()
    sort_order = np.argsort(
        keys[0].astype(np.uint64) << spare_bits | hashes >> 64 - spare_bits
    )
    hashes, keys, values = _sum_by_sorted_key(sort_order, hashes, keys, values)

    shards, indices_by_shard = zip(*table.by_shard(hashes))
    offsets = np.cumsum([0, *map(len, indices_by_shard)])
    sort_order = np.concatenate(indices_by_shard)
    first_column, *other_columns = (column[sort_order] for column in (*keys, *values))
    deltas = np.diff(first_column, prepend=first_column[:1])
    deltas[offsets[:-1]] = first_column[offsets[:-1]]
    columns = [narrowed(column) for column in (deltas, *other_columns)]
    byte_planes = [
        plane.copy()
        for column in columns
        for plane in column.view(np.uint8).reshape(len(column), -1).T
    ]
    header = bytes([len(columns), *(column.itemsize for column in columns)])
    compressor = zstandard.ZstdCompressor(1)

    def encode_payload(start: int, end: int) -> bytes:
        stream = compressor.compressobj(size=(end - start) * len(byte_planes))
        blocks = [
            stream.compress(plane[start:end])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in byte_planes
        ]
        return b"".join([header, *blocks, stream.flush()])

    return list(
        zip(shards, map(encode_payload, offsets[:-1].tolist(), offsets[1:].tolist()))
    )


def serialize_empty_counts(num_columns: int) -> bytes:
    return bytes([num_columns, *[1] * num_columns]) + zstandard.compress(b"")


def merge_partial_counts(
    payloads: pa.ChunkedArray, num_key_columns: int
) -> tuple[np.ndarray, Columns, Columns]:
    """Merge one shard's payloads. Return the hashes, distinct keys and summed values, sorted by hash."""
    decompressor = zstandard.ZstdDecompressor()

    def decode_payload(payload: bytes) -> Columns:
        widths = list(payload[1 : 1 + payload[0]])
        byte_planes = np.frombuffer(
            decompressor.decompress(payload[1 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
        deltas, *other_columns = (
            planes.T.ravel().view(f"<u{len(planes)}")
            for planes in np.split(byte_planes, np.cumsum(widths)[:-1])
        )
        return [np.cumsum(deltas, dtype=np.uint64), *other_columns]

    columns = [
        np.concatenate(chunks)
        for chunks in zip(*map(decode_payload, payloads.to_pylist()))
    ]
    hashes = hash_rows(columns[:num_key_columns])
    return _sum_by_sorted_key(
        np.argsort(hashes), hashes, columns[:num_key_columns], columns[num_key_columns:]
    )


def _sum_by_sorted_key(
    sort_order: np.ndarray, hashes: np.ndarray, keys: Columns, values: Columns
) -> tuple[np.ndarray, Columns, Columns]:
    hashes = hashes[sort_order]
    run_last_indices = find_run_offsets(hashes)[1:] - 1
    distinct_indices = sort_order[run_last_indices]
    sums = (
        np.diff(
            np.cumsum(column[sort_order], dtype=np.int64)[run_last_indices], prepend=0
        )
        for column in values
    )
    return (
        hashes[run_last_indices],
        [narrowed(column)[distinct_indices] for column in keys],
        list(map(narrowed, sums)),
    )


def narrowed(column: np.ndarray) -> np.ndarray:
    """Downcast `column` to the smallest unsigned integer type that holds all its values."""
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)
