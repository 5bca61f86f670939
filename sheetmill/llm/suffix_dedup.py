"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

A window is a substring of the minimum match length. Its anchor is its minimizer (Roberts et al., 2004), the smallest
hash of its fixed-size substrings, so equal windows have equal anchors regardless of position. Texts are split into
chunks (`piece` in column names), each a run of windows with the same anchor, and chunks are partitioned by anchor. All
occurrences of a window therefore land in the same shard, where they are adjacent in the suffix array. Three
optimizations keep shards small without missing any match:

- chunks with a unique anchor are never extracted;
- identical texts and chunks are deduplicated and shuffled once, with an occurrence count;
- chunks with a skewed anchor are re-chunked with longer anchors, up to the full window size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    inline,
    length,
    sort_array,
    struct,
)

from sheetmill.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    flatten,
    build_list_array,
    merge_spans,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from sheetmill.llm.frames import (
    content_hash,
    map_batches,
    materialize_to_scratch,
    materialize_to_path,
    text_as_bytes,
    iter_text_slices,
    unused_name,
    rebatch_by_key,
)
from sheetmill.llm.suffix_array import build_plcp_array, build_suffix_array
from sheetmill.scratch import scratch_path, scratch_scope

# Anchor sizes to try in order, in eighths of the window size.
_ANCHOR_EIGHTHS = (2, 5, 7, 8)
_MAX_WINDOWS_PER_CHUNK = 512
# An anchor is skewed if its chunks total more than shard_bytes // _ANCHORS_PER_SHARD bytes.
_ANCHORS_PER_SHARD = 16
_HASH_BASE = 0x9E3779B97F4A7C15
_ANCHOR_SLICE_BYTES = 2**18
# Symbol 0 terminates a shard, 1 terminates a chunk, and byte values start at 2.
_PIECE_END, _FIRST_BYTE = 1, 2
_SPANS_SCHEMA = "key binary, spans array<struct<start: int, end: int>>"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**19
) -> DataFrame:
    """Add the `removed_spans` of each text, and its remaining bytes as `kept_bytes`.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also occurs at another
    position, in the same text or a different one. Occurrences may overlap but never cross document boundaries, and all
    are removed, including the first. Spans are maximal, sorted and end-exclusive. The result is binary because a span
    boundary may fall inside a multi-byte character.

    Nothing is removed from null or empty texts, or from texts shorter than `min_bytes`. Duplicate rows count as
    repeats of each other. Document ids are ignored.

    Args:
        shard_bytes: Approximate input size of one suffix array. Bounds task memory and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(text_as_bytes().alias("data")).filter(
        length("data") >= min_bytes
    )
    texts = texts.groupBy(content_hash(col("data")).alias("key")).agg(
        first("data").alias("data"), count("*").alias("copies")
    )
    anchor_sizes = sorted(
        {max(1, min_bytes * eighths // 8) for eighths in _ANCHOR_EIGHTHS}
    )
    key_col = unused_name("key")
    spans_col = unused_name("spans")
    path = scratch_path(docs.sparkSession, "repeated-spans")
    with scratch_scope(docs.sparkSession):
        spans = materialize_to_path(
            _find_repeated_spans(texts, min_bytes, anchor_sizes, shard_bytes), path
        ).toDF(key_col, spans_col)

    joined_df = docs.withColumn(key_col, content_hash(text_as_bytes())).join(
        spans, key_col, "left"
    )
    removed_spans = coalesce(spans_col, array())
    kept_bytes = arrow_udf(_remove_spans, "binary")(text_as_bytes(), removed_spans)
    return joined_df.withColumns(
        {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    ).drop(key_col, spans_col)


def _find_repeated_spans(
    strings_df: DataFrame, window: int, anchor_sizes: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return `key` and merged `spans` for each distinct input string (`key`, `data`, `copies`) that contains repeats."""
    anchor_size, *longer_anchor_sizes = anchor_sizes
    candidates_df = materialize_to_scratch(
        _find_candidate_chunks(strings_df, window, anchor_size), "cuts"
    )
    known_repeats_df = candidates_df.filter("copies IS NULL").selectExpr(
        "key", "offset AS start", "offset + size AS end"
    )
    candidates_df = candidates_df.filter("copies IS NOT NULL")
    chunks_df = candidates_df.groupBy(col("piece").alias("key")).agg(
        first("anchor").alias("anchor"),
        first("data").alias("data"),
        F.sum("copies").alias("copies"),
    )
    chunks_df = materialize_to_scratch(chunks_df, "pieces")
    skewed_anchors_df = chunks_df.groupBy("anchor").agg(
        F.sum(length("data")).alias("size")
    )
    skewed_anchors_df = materialize_to_scratch(
        skewed_anchors_df.filter(
            col("size") > shard_bytes // _ANCHORS_PER_SHARD
        ).select("anchor"),
        "crowded",
    )

    def find_chunk_spans(df: DataFrame) -> DataFrame:
        sharded_df = df.repartition("anchor").sortWithinPartitions("anchor")
        return materialize_to_scratch(
            map_batches(
                sharded_df,
                _SPANS_SCHEMA,
                partial(_find_repeats_in_shards, window, shard_bytes),
            ),
            "piece-spans",
        )

    if longer_anchor_sizes and not skewed_anchors_df.isEmpty():
        skewed_spans_df = _find_repeated_spans(
            chunks_df.join(skewed_anchors_df, "anchor", "left_semi"),
            window,
            longer_anchor_sizes,
            shard_bytes,
        )
        spans = find_chunk_spans(
            chunks_df.join(skewed_anchors_df, "anchor", "left_anti")
        ).union(materialize_to_scratch(skewed_spans_df, "spans"))
    else:
        spans = find_chunk_spans(chunks_df)
    relative_spans_df = candidates_df.join(
        spans.toDF("piece", "spans"), "piece"
    ).select("key", "offset", inline("spans"))
    return _merge_spans_by_key(
        relative_spans_df.selectExpr(
            "key", "offset + start AS start", "offset + end AS end"
        ).union(known_repeats_df)
    )


def _find_candidate_chunks(
    strings_df: DataFrame, window: int, anchor_size: int
) -> DataFrame:
    """Return chunks whose anchor occurs more than once. Only chunk locations are shuffled to identify them."""
    schema = "anchor long, salt int, shared boolean, key binary, offset int, size int"
    # Salts depend on batch contents, so a retried task must see its rows in the same order.
    sorted_df = strings_df.select("key", "data", "copies").sortWithinPartitions("key")
    locations_df = map_batches(
        sorted_df, schema, partial(_locate_chunks, window, anchor_size)
    )
    has_match = count("*").over(Window.partitionBy("anchor", "salt")) > 1
    shared_df = locations_df.withColumn("met", has_match).filter("shared OR met")
    shared_df = shared_df.groupBy("key").agg(
        collect_list(struct("anchor", "offset", "size")).alias("places")
    )
    schema = "key binary, offset int, size int, copies long, anchor long, data binary"
    return map_batches(
        strings_df.join(shared_df, "key"), schema, _extract_distinct_chunks
    ).withColumn("piece", content_hash(col("data")))


def _merge_spans_by_key(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per key.

    Starts and ends are sorted independently; a new span begins wherever a start is greater than the previous end.
    """
    boundary_aggs = (
        sort_array(collect_list(boundary)).alias(f"{boundary}s")
        for boundary in ("start", "end")
    )
    boundaries_df = spans.groupBy("key").agg(*boundary_aggs)
    starts = expr(
        "filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1)) AS start"
    )
    ends = expr(
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < get(starts, i + 1)) AS end"
    )
    return boundaries_df.select("key", starts, ends).select(
        "key", arrays_zip("start", "end").alias("spans")
    )


def _locate_chunks(
    window: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in filter(len, batches):
        slices = list(iter_text_slices(batch["data"], _ANCHOR_SLICE_BYTES))
        chunks_per_slice = [
            _chunk_by_anchor(
                batch["data"][row_slice], row_slice.start, window, anchor_size
            )
            for row_slice in slices
        ]
        anchors, rows, offsets, sizes, is_periodic = map(
            np.concatenate, zip(*chunks_per_slice)
        )

        # An anchor that repeats within the batch is already known to be shared. Only its first chunk must be grouped
        # with those of other batches; the rest are salted so that a very common passage does not cause skew.
        _, first_indices, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        salts = np.arange(1, len(anchors) + 1, dtype=np.int32)
        salts[first_indices] = 0
        is_shared = (
            is_periodic | (counts[inverse] > 1) | (batch["copies"].to_numpy()[rows] > 1)
        )
        yield [
            anchors.view(np.int64),
            salts,
            is_shared,
            batch["key"].take(rows),
            offsets,
            sizes,
        ]


def _chunk_by_anchor(
    strings: pa.Array, first_row: int, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's anchor, row, offset and size, and whether it may contain an internal repeat.

    Every string must be at least `window` bytes long.
    """
    data, string_offsets = flatten(strings)
    hashes = _compute_rolling_hashes(data, anchor_size)
    anchors = _sliding_window_min(hashes, window - anchor_size + 1)
    window_start_limits = string_offsets[1:] - window + 1
    boundaries = np.unique(
        np.concatenate(
            [find_run_offsets(anchors), string_offsets[:-1], window_start_limits]
        )
    )

    # Periodic text keeps the same anchor indefinitely, so long runs are split as well.
    chunk_counts = -(-np.diff(boundaries) // _MAX_WINDOWS_PER_CHUNK)
    starts = np.repeat(
        boundaries[:-1], chunk_counts
    ) + _MAX_WINDOWS_PER_CHUNK * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    sizes = np.diff(starts, append=boundaries[-1]) + window - 1
    # Two windows in a chunk can be equal only if the anchor is unchanged after one occurrence slides out of the window.
    anchor_recurs = np.append(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & (anchors[1:] == anchors[:-1]),
        False,
    )
    rows = np.searchsorted(string_offsets, starts, "right") - 1
    columns = (
        anchors[starts],
        first_row + rows,
        starts - string_offsets[rows],
        sizes,
        np.logical_or.reduceat(anchor_recurs, starts),
    )
    return tuple(column[starts < window_start_limits[rows]] for column in columns)


def _compute_rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    hashes = splitmix64(np.arange(1, 257, dtype=np.uint64))[data]
    width = 1
    while width < size:
        step = min(width, size - width)
        shifted = hashes[step:] * (pow(_HASH_BASE, width, 2**64) | 1)
        hashes = np.bitwise_xor(shifted, hashes[:-step], out=shifted)
        width = width + step
    return hashes


def _sliding_window_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _extract_distinct_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each distinct chunk once per batch slice, with `copies` summed over its occurrences in that slice.

    The other occurrences are known repeats, so only their merged spans are emitted, with null copies, anchor and data.
    """
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["data"])
    ):
        rows = offsets_to_parent_indices(
            sizes_to_offsets(batch_slice["places"].value_lengths().to_numpy())
        )
        anchors, offsets, sizes = (
            column.to_numpy() for column in batch_slice["places"].flatten().flatten()
        )
        data, locations, id_by_chunk = (
            batch_slice["data"].to_pylist(),
            zip(rows.tolist(), offsets.tolist(), sizes.tolist()),
            {},
        )
        chunks = (data[row][offset : offset + size] for row, offset, size in locations)
        chunk_ids = np.fromiter(
            (id_by_chunk.setdefault(chunk, len(id_by_chunk)) for chunk in chunks),
            np.int64,
            len(rows),
        )
        _, first_indices = np.unique(chunk_ids, return_index=True)
        copies = np.bincount(chunk_ids, batch_slice["copies"].to_numpy()[rows]).astype(
            np.int64
        )
        yield [
            batch_slice["key"].take(rows[first_indices]),
            offsets[first_indices],
            sizes[first_indices],
            copies,
            anchors[first_indices],
            [*id_by_chunk],
        ]

        starts = np.delete((rows << 32) + offsets, first_indices)
        starts, ends = merge_spans(starts, starts + np.delete(sizes, first_indices))
        yield [
            batch_slice["key"].take(starts >> 32),
            starts & 0xFFFFFFFF,
            ends - starts,
            *[pa.nulls(len(starts))] * 3,
        ]


def _find_repeats_in_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in rebatch_by_key(batches, "anchor"):
        # If every chunk of an anchor has multiple copies, all are repeats in full and need no suffix array.
        group_offsets = find_run_offsets(batch["anchor"].to_numpy())
        is_known_repeat = np.repeat(
            np.minimum.reduceat(batch["copies"].to_numpy(), group_offsets[:-1]) > 1,
            np.diff(group_offsets),
        )
        sizes = np.diff(flatten(batch["data"])[1])[is_known_repeat]
        yield _build_span_columns(
            batch, np.flatnonzero(is_known_repeat), np.zeros_like(sizes), sizes
        )

        batch = batch.filter(~is_known_repeat)
        group_offsets = find_run_offsets(batch["anchor"].to_numpy())
        data, offsets = flatten(batch["data"])
        for group_slice in iter_text_slices(
            build_binary_array(data, offsets[group_offsets]), shard_bytes
        ):
            yield _find_repeated_windows(
                batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ],
                window,
            )


def _find_repeated_windows(shard: pa.RecordBatch, window: int) -> list:
    data, offsets = flatten(shard["data"])
    symbols = np.append(
        np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _PIECE_END),
        np.uint16(0),
    )
    offsets = offsets + np.arange(len(offsets))
    suffix_array = build_suffix_array(symbols)
    is_repeated = build_plcp_array(symbols, suffix_array, window) == window
    is_repeated[suffix_array[:-1][is_repeated[suffix_array[1:]]]] = True
    is_repeated[:-1] |= np.repeat(shard["copies"].to_numpy() > 1, np.diff(offsets))
    is_repeated[concat_ranges(offsets[1:] - window, np.full(len(shard), window))] = (
        False
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    starts, ends = merge_spans(run_starts, run_ends + window - 1)
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _build_span_columns(
        shard, rows, starts - offsets[rows], ends - offsets[rows]
    )


def _build_span_columns(
    chunks: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    list_offsets = find_run_offsets(rows)
    return [
        chunks["key"].take(rows[list_offsets[:-1]]),
        build_list_array(spans, list_offsets),
    ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    span_counts = spans.value_lengths().to_numpy()
    starts, ends = (
        np.repeat(offsets[:-1], span_counts) + boundary.to_numpy()
        for boundary in spans.flatten().flatten()
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return build_binary_array(
        kept_bytes,
        offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(span_counts)],
    ).cast(pa.binary())
