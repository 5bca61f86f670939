"""Read-only lookup tables from 64-bit hashes to a few integers, stored as sorted arrays that workers memory-map.

A table has one Arrow file per shard, and the low bits of a hash determine its shard. Within a shard, a directory
indexed by the leading bits points to a bucket of about sixteen entries, which store only the subsequent bits. Value
rows are highly repetitive, so they are dictionary-encoded and each entry holds a row index. This takes about six
bytes per entry.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from sheetmill.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    find_run_offsets,
    splitmix64,
)
from sheetmill.sources.files import Storage

_RUN_BITS = 4
# Well below the default Linux limit on memory mappings per process.
_MAX_CACHED_MMAPS = 2**14


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of non-negative integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column.astype(np.uint64) + 1)
    return hashes


class MmapCache:
    """Per-task cache of memory-mapped shard files. Files stay mapped to avoid repeated page faults."""

    def __init__(self):
        self._storage, self._arrays = Storage(), {}

    def arrays(self, path: str) -> list[np.ndarray]:
        if path not in self._arrays:
            if len(self._arrays) == _MAX_CACHED_MMAPS:
                self._arrays.popitem()
            with pa.memory_map(self._local_path(path)) as mapped_file:
                self._arrays[path] = [
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(mapped_file).get_batch(0)
                ]
        return self._arrays[path]

    def _local_path(self, path: str) -> str:
        """Return a local path for the file. Remote files are downloaded to a directory that Spark cleans up on exit."""
        filesystem, local_path = self._storage.resolve(path)
        if not isinstance(filesystem, fs.LocalFileSystem):
            local_path = str(
                Path(
                    SparkFiles.getRootDirectory(),
                    hashlib.sha256(path.encode()).hexdigest(),
                ).resolve()
            )
            if not Path(local_path).exists():
                self._storage.write(f"file:{local_path}", self._storage.read(path))
        return local_path


@dataclass(frozen=True)
class ShardedHashTable:
    """A handle to a sharded hash table in storage.

    Attributes:
        kept_bits: Number of hash bits stored per entry; 64 stores the full hash. With 32, the false positive rate is
            about one in 250 million lookups, regardless of table size.
    """

    folder: str
    shards: int
    kept_bits: int = 32

    def by_shard(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group `keys` by shard, yielding each non-empty group's shard id and key indices, in ascending order."""
        shard_ids = (keys.astype(np.uint32) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        offsets = find_run_offsets(shard_ids[order]).tolist()
        return (
            (int(shard_ids[order[start]]), order[start:end])
            for start, end in zip(offsets, offsets[1:])
        )

    def write_shard(
        self, shard_id: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write sorted, distinct keys and their value columns to a shard. Idempotent, so task retries are safe."""
        directory_bits = max(len(keys).bit_length() - _RUN_BITS, 1)
        directory = sizes_to_offsets(
            np.bincount(
                (keys >> 64 - directory_bits).astype(np.int64),
                minlength=2**directory_bits,
            )
        )
        _, unique_indices, row_indices = np.unique(
            hash_rows(values), return_index=True, return_inverse=True
        )
        arrays = {
            "directory": directory.astype(np.min_scalar_type(len(keys))),
            "hashes": self._kept(keys, directory_bits),
            "row_numbers": row_indices.astype(np.min_scalar_type(len(unique_indices))),
            "rows": np.column_stack(
                [column[unique_indices].astype(np.int64) for column in values]
            ).ravel(),
        }
        batch = pa.record_batch(
            {
                name: build_list_array(array, [0, len(array)])
                for name, array in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        Storage().write(self._path(shard_id), sink.getvalue())

    def look_up(
        self, mmap_cache: MmapCache, keys: np.ndarray, num_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched rows of `num_columns` values and each key's row index. Missing keys map to the all-zero row 0."""
        result_indices = np.zeros(len(keys), np.int32)
        rows = [np.zeros((1, num_columns), np.int64)]
        num_rows = 1
        for shard_id, key_indices in self.by_shard(keys):
            directory, hashes, row_indices, values = mmap_cache.arrays(
                self._path(shard_id)
            )
            if len(hashes):
                slots, found = self._search(directory, hashes, keys[key_indices])
                matched_row_indices = row_indices[slots[found]].astype(np.intp)
                row_mask = np.zeros(len(values) // num_columns, bool)
                row_mask[matched_row_indices] = True
                result_indices[key_indices[found]] = (
                    np.cumsum(row_mask) + (num_rows - 1)
                )[matched_row_indices]
                rows.append(values.reshape(-1, num_columns)[row_mask])
                num_rows += len(rows[-1])
        return np.concatenate(rows), result_indices

    def _search(
        self, directory: np.ndarray, hashes: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search for all keys, each within its own bucket."""
        directory_bits = len(directory).bit_length() - 1
        buckets = (keys >> 64 - directory_bits).astype(np.int64)
        target_hashes = self._kept(keys, directory_bits)
        slots = directory[buckets].astype(np.int64)
        sizes = directory[buckets + 1] - slots
        for _ in range(int(sizes.max() - 1).bit_length()):
            half_sizes = sizes >> 1
            slots += half_sizes * (
                hashes.take(slots + half_sizes, mode="clip") <= target_hashes
            )
            sizes -= half_sizes
        return slots, (hashes.take(slots, mode="clip") == target_hashes) & (sizes > 0)

    def _kept(self, keys: np.ndarray, directory_bits: int) -> np.ndarray:
        return (keys << directory_bits >> 64 - self.kept_bits).astype(
            f"uint{self.kept_bits}"
        )

    def _path(self, shard_id: int) -> str:
        return f"{self.folder}/{shard_id:06}.arrow"
