"""Build a positional inverted index of a corpus and run phrase and proximity searches against it.

The index is partitioned by document. Each row is a segment covering a few megabytes of text, with its own exact term
dictionary and the positions of every term. Postings for very frequent words are therefore distributed like the corpus
itself, and neither indexing nor searching shuffles them. A stored index can be reused for any number of searches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, pmod, xxhash64

from sheetmill.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    flatten,
    build_list_array,
    merge_spans,
    slice_by_size,
    concat_ranges,
    split_words,
)
from sheetmill.llm.frames import (
    map_batches,
    build_row_key,
    materialize_to_scratch,
    materialize_to_path,
    text_as_bytes,
    iter_text_slices,
    count_text_bytes,
)
from sheetmill.scratch import scratch_path

# Words are runs of digits, ASCII letters and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, row_keys array<binary>, word_counts array<long>, "
    "terms binary, term_sizes binary, frequencies binary, positions binary"
)
_MATCH_SCHEMA = "doc_id long, row_key binary, item_id string, start long, end long"
_CANDIDATE_BATCH_SIZE = 2**20


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = 2**23
) -> DataFrame:
    """Index every word of every text, lowercasing A-Z, and write the segments to a new Parquet directory.

    If `path` is omitted, the index lasts for the lifetime of the application. Rows with no words are included.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from (
                _build_segment(batch[row_slice])
                for row_slice in iter_text_slices(batch["text"], segment_bytes)
            )

    keyed_df = docs.select(
        col("doc_id").cast("long"),
        build_row_key().alias("row_key"),
        text_as_bytes().alias("text"),
    )
    return materialize_to_path(
        map_batches(keyed_df, _SEGMENT_SCHEMA, build_segments),
        path or scratch_path(docs.sparkSession, "index"),
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `doc_id`, `row_key` and `n_words` of each indexed row."""
    return index.select(inline(arrays_zip("doc_ids", "row_keys", "word_counts"))).toDF(
        "doc_id", "row_key", "n_words"
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Search the index for sliding windows of each item's text.

    Returns `doc_id`, `row_key`, `item_id` (cast to string), and the word offsets `start` and `end` (exclusive).
    Overlapping or adjacent matches of the same item are merged into one span.

    Args:
        items: DataFrame with `item_id` and `text`. An item shorter than `window_words` is treated as a single window;
            an item with no words matches nothing.
        window_words: Number of consecutive words in each window.
        slop: Maximum total number of extra words allowed between a window's words, which must appear in order.
            Use 0 for exact phrase matching.
        block_bytes: Approximate bytes of item text sent to the tasks at a time. Each block takes one index scan.
    """
    if window_words < 1 or slop < 0:
        raise ValueError(
            "a window needs at least one word, and slop cannot be negative"
        )
    items = items.select(
        col("item_id").cast("string"), text_as_bytes().alias("text")
    ).distinct()
    num_blocks = count_text_bytes(items) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        search_fn = partial(_search, _windows(block_items, window_words), slop)
        return materialize_to_scratch(
            map_batches(index, _MATCH_SCHEMA, search_fn), "matches"
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def _build_segment(batch: pa.RecordBatch) -> list:
    words = split_words(batch["text"], _SEPARATORS)
    postings = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
    term_bytes, term_offsets = flatten(words.terms)
    doc_columns = (batch["doc_id"], batch["row_key"], np.diff(words.bounds))
    uint32_columns = (
        np.diff(term_offsets),
        np.bincount(words.ids, minlength=len(words.terms)),
        postings & 0xFFFFFFFF,
    )
    return [
        *(build_list_array(column, [0, len(batch)]) for column in doc_columns),
        [term_bytes.tobytes()],
        *([column.astype("<u4").tobytes()] for column in uint32_columns),
    ]


class _PhraseWindows(NamedTuple):
    """Sliding word windows over the items' texts.

    Window `i` belongs to item `items[i]` and covers `sizes[i]` words starting at `words[firsts[i]]`. Words are stored
    as indices into `terms`.
    """

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray


def _windows(items: pa.Table, window_words: int) -> _PhraseWindows:
    words = split_words(items["text"].combine_chunks(), _SEPARATORS)
    word_counts = np.diff(words.bounds)
    window_sizes = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - window_sizes + 1, 0)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    return _PhraseWindows(
        items["item_id"].combine_chunks(),
        words.terms,
        words.ids,
        window_starts,
        window_sizes[item_indices],
        item_indices,
    )


class _Postings:
    """The posting lists of one segment, stored as a single sorted array of packed (term ID, position) keys."""

    def __init__(self, segment: pa.StructScalar):
        term_sizes, frequencies, self.positions = (
            np.frombuffer(segment[name].as_buffer(), "<u4")
            for name in ("term_sizes", "frequencies", "positions")
        )
        self.terms = build_binary_array(
            segment["terms"].as_buffer(), sizes_to_offsets(term_sizes)
        )
        self.frequencies = frequencies.astype(np.int64)
        self.list_starts = sizes_to_offsets(frequencies)
        self.row_bounds = sizes_to_offsets(segment["word_counts"].values.to_numpy())
        keys = (
            np.repeat(np.arange(len(frequencies)) << 32, frequencies) | self.positions
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def seek(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after its given position, or a value past the segment if none."""
        return self._keys[np.searchsorted(self._keys, (term_ids << 32) + positions)] - (
            term_ids << 32
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.row_bounds, positions, "right") - 1


def _search(
    windows: _PhraseWindows, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        postings = _Postings(segment)
        term_ids = (
            pc.index_in(windows.terms, postings.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[windows.words]
        )
        cumulative_missing = sizes_to_offsets(term_ids < 0)
        has_all_terms = (
            cumulative_missing[windows.firsts]
            == cumulative_missing[windows.firsts + windows.sizes]
        )
        for window_size in np.unique(windows.sizes[has_all_terms]):
            window_indices = np.flatnonzero(
                has_all_terms & (windows.sizes == window_size)
            )
            phrases = term_ids[
                windows.firsts[window_indices, None] + np.arange(window_size)
            ]
            for phrase_ids, starts, ends in _iter_phrase_matches(
                postings, phrases, slop
            ):
                # Shift each (item, row) pair into a disjoint range so that all spans can be merged in one call.
                row_indices = postings.row_at(starts)
                pair_keys, pair_indices = np.unique(
                    windows.items[window_indices[phrase_ids]] << 32 | row_indices,
                    return_inverse=True,
                )
                shift = (pair_indices << 32) - postings.row_bounds[row_indices]
                starts, ends = merge_spans(starts + shift, ends + shift)
                item_indices, row_indices = np.divmod(pair_keys[starts >> 32], 2**32)
                doc_columns = (
                    segment[name].values.take(row_indices)
                    for name in ("doc_ids", "row_keys")
                )
                yield [
                    *doc_columns,
                    windows.item_ids.take(item_indices),
                    starts & 0xFFFFFFFF,
                    ends & 0xFFFFFFFF,
                ]


def _iter_phrase_matches(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase index, start and end of every match of equal-length phrases, in bounded batches."""
    phrase_length = phrases.shape[1]
    offsets_by_rarity = np.argsort(postings.frequencies[phrases], axis=1)
    rarest_terms = phrases[np.arange(len(phrases)), offsets_by_rarity[:, 0]]
    for batch_slice in slice_by_size(
        postings.frequencies[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        # A match can only start at a position of the rarest term minus its offset in the phrase, give or take the slop.
        counts = postings.frequencies[rarest_terms[batch_slice]]
        phrase_ids = np.repeat(np.arange(batch_slice.start, batch_slice.stop), counts)
        latest_starts = (
            postings.positions[
                concat_ranges(postings.list_starts[rarest_terms[batch_slice]], counts)
            ]
            - offsets_by_rarity[phrase_ids, 0]
        )
        candidate_starts = latest_starts[:, None] - np.arange(slop + 1)
        phrase_ids, starts = np.divmod(
            np.unique(
                ((phrase_ids[:, None] << 32) + candidate_starts)[candidate_starts >= 0]
            ),
            2**32,
        )

        for rank in range(1, phrase_length):
            offsets = offsets_by_rarity[phrase_ids, rank]
            is_within_slop = (
                postings.seek(phrases[phrase_ids, offsets], starts + offsets)
                <= starts + offsets + slop
            )
            phrase_ids = phrase_ids[is_within_slop]
            starts = starts[is_within_slop]

        # The remaining candidates have every term within `slop` of its expected position. Verify that the terms also
        # appear in order and within a single text.
        ends = starts
        text_ends = postings.row_bounds[postings.row_at(starts) + 1]
        for offset in range(phrase_length):
            next_positions = postings.seek(phrases[phrase_ids, offset], ends)
            is_match = (next_positions <= starts + offset + (slop if offset else 0)) & (
                next_positions < text_ends
            )
            phrase_ids = phrase_ids[is_match]
            starts = starts[is_match]
            ends = next_positions[is_match] + 1
            text_ends = text_ends[is_match]
        yield phrase_ids, starts, ends
