"""Vectorized helpers that store a batch of texts as one flat byte array, so it takes only a few NumPy calls to process."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ASCII_WHITESPACE = b" \t\n\v\f\r"
_LOWERCASE_TABLE = bytes(range(256)).lower()


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size. Only a slice's last item can take it past `max_size`."""
    offsets = sizes_to_offsets(sizes)
    num_slices = max(1, -(-offsets[-1] // max_size))
    split_points = find_run_offsets(
        offsets[:-1] // (offsets[-1] // num_slices + 1)
    ).tolist()
    return map(slice, split_points[:-1], split_points[1:])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. The inverse of `flatten`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch of texts: `ids[bounds[i]:bounds[i + 1]]` are text `i`'s indices into `terms`."""

    terms: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITESPACE
) -> TokenizedBatch:
    """Split texts into words on the `separators` bytes, lowercasing ASCII letters."""
    data, offsets = flatten(texts)
    raw_bytes = data.tobytes()
    is_word_byte = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw_bytes) + 1, bool)
    np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte > continues_word[1:])
    words = build_binary_array(
        raw_bytes.translate(_LOWERCASE_TABLE, separators),
        sizes_to_offsets(inclusive_ends + 1 - starts),
    ).dictionary_encode()
    return TokenizedBatch(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_at_mask(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> TokenizedBatch:
    """Split flattened texts before each byte where `split_mask` is true. Unlike `split_words`, this preserves every byte."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = build_binary_array(data, word_offsets).dictionary_encode()
    return TokenizedBatch(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )
