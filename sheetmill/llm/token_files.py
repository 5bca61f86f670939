"""Tokenize a corpus into compressed token id files, ordered by document id, and read them back.

The output directory holds the files under `ids/` and a Parquet `manifest` with each file's name and global token
offset. A file consists of magic bytes followed by frames, each prefixed with its length and CRC-32. The first frame is
the document index, and each remaining frame is one `sheetmill.llm.range_coder` block.

Each task attempt writes to unique file names, and readers see only the files listed in the manifest, which Spark
commits. At worst, a lost executor leaves orphaned files that are never read.
"""

import json
import os
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sheetmill.folders import HadoopDirectory
from sheetmill.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    split_at_mask,
    flatten,
)
from sheetmill.llm.frames import (
    map_batches,
    materialize_to_scratch,
    materialize_to_path,
    text_as_bytes,
    iter_text_slices,
    count_text_bytes,
)
from sheetmill.llm.range_coder import decode_blocks, encode_blocks
from sheetmill.llm.word_cache import EncodedBatch, WordCache
from sheetmill.operators.ordering import with_running_aggregates
from sheetmill.sources.files import Storage

_FILE_MAGIC = b"TOKENS\x00\x01"
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SLICE_BYTES = 10 * 2**20
_FILES_PER_READER = 8
_WORDS_PER_ENCODE_CALL = 256


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    specials_as_text: bool = False,
    file_ids: int = 2**23,
    task_bytes: int = 2**28,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory.

    Rows are sorted by `doc_id` with nulls last, and ties are broken by a hash of the text. A null or empty text
    produces only `end_id`. No special tokens are added.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file. It is read on the driver and shipped in the task closure.
        specials_as_text: Encode special token strings found in a text as ordinary text instead of as special tokens.
        file_ids: Number of token ids at which a file is flushed. Bounds task memory.
        task_bytes: Approximate maximum text size per task. Larger tasks get a higher word cache hit rate.
    """
    spark = docs.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * (count_text_bytes(docs) // (num_cores * task_bytes) + 1)
    valid_text = make_valid_utf8(text_as_bytes().cast("string")).cast("binary")
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    tokenize = partial(
        _tokenize_batches,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        specials_as_text,
    )
    write_partition = partial(
        _write_partition,
        HadoopDirectory(spark, f"{path}/ids").location,
        tokenize,
        file_ids,
    )
    sorted_df = (
        texts_df.repartitionByRange(num_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", valid_text)
    )
    files_df = map_batches(
        sorted_df,
        "task int, number int, file string, n_documents long, n_tokens long",
        write_partition,
    )
    manifest_df = with_running_aggregates(
        materialize_to_scratch(files_df, "token-files"),
        [],
        ["task", "number"],
        sums={"start": col("n_tokens")},
    )
    materialize_to_path(manifest_df, f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and token `ids`.

    The ids are packed as little-endian unsigned 32-bit integers. A corrupt or missing file fails the read.
    """
    manifest_df = spark.read.parquet(f"{path}/manifest").select("file", "start")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, manifest_df.count() // _FILES_PER_READER
    )
    read_partition = partial(_read, HadoopDirectory(spark, f"{path}/ids").location)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        manifest_df.repartitionByRange(num_partitions, "start"), schema, read_partition
    )


def _write_partition(
    folder: str, tokenize: Callable, file_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    storage = Storage()
    partition_id = TaskContext.get().partitionId()
    file_counter = count()

    def flush_file() -> list:
        documents, ids = map(np.concatenate, zip(*pending))
        pending.clear()
        frames = [zlib.compress(documents), *encode_blocks(ids)]
        file_number = next(file_counter)
        content = b"".join(
            struct.pack(_FRAME_HEADER, len(frame), zlib.crc32(frame)) + frame
            for frame in frames
        )
        file_name = f"{partition_id:06}-{file_number:04}-{uuid4().hex[:12]}.tokens"
        storage.write(f"{folder}/{file_name}", _FILE_MAGIC + content)
        return [
            [partition_id],
            [file_number],
            [file_name],
            [len(documents)],
            [len(ids)],
        ]

    pending = []
    for tokenized_slice in tokenize(batches):
        pending.append(tokenized_slice)
        if sum(len(ids) for _, ids in pending) >= file_ids:
            yield flush_file()
    if pending:
        yield flush_file()


def _tokenize_batches(
    definition: str,
    end_id: int,
    specials_as_text: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `_DOCUMENT_DTYPE` records and token ids for each slice of rows."""
    # Each task has one core, so extra tokenizer threads would only busy-wait on it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_word_cache = _is_byte_level_tokenizer(json.loads(definition))
    encode = (
        _make_cached_encoder(tokenizer, end_id)
        if use_word_cache
        else partial(_encode, tokenizer)
    )
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES)
    ):
        ids, offsets = encode(batch_slice["text"])
        documents = np.empty(len(batch_slice), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            batch_slice["doc_id"].fill_null(0),
            batch_slice["doc_id"].is_valid(),
        )
        documents["n_tokens"] = np.diff(offsets) + 1
        yield documents, np.insert(ids, offsets[1:], end_id)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    decoded = (text.decode() for text in texts.to_numpy(zero_copy_only=False))
    # Only the batch API skips offset tracking. Passing one text at a time limits the memory held by Encoding objects.
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in decoded
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
        [len(text_ids) for text_ids in ids]
    )


def _make_cached_encoder(
    tokenizer: Tokenizer, end_id: int
) -> Callable[[pa.Array], EncodedBatch]:
    """Return an equivalent of `_encode` for byte-level tokenizers that caches words to avoid re-tokenizing them."""
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    id_dtype = np.min_scalar_type(max(len(token_lengths), end_id))

    def encode_words(words: pa.Array) -> EncodedBatch:
        # Concatenate words that the pre-tokenizer will split again, then recover per-word offsets from byte lengths.
        data, offsets = flatten(words)
        is_boundary = np.append(~_find_safe_split_points(data), True)[offsets]
        is_boundary[::_WORDS_PER_ENCODE_CALL] = True
        ids, _ = _encode(tokenizer, build_binary_array(data, offsets[is_boundary]))
        return ids.astype(id_dtype), np.searchsorted(
            sizes_to_offsets(token_lengths[ids]), offsets
        )

    def encode(texts: pa.Array) -> EncodedBatch:
        data, offsets = flatten(texts)
        return cache.encode(split_at_mask(data, offsets, _find_safe_split_points(data)))

    cache = WordCache(encode_words)
    return encode


def _is_byte_level_tokenizer(config: dict) -> bool:
    """Return whether the tokenizer always splits at `_find_safe_split_points` and uses one token character per byte."""

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            not is_context_sensitive
            and token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    preserves_splits = not config["normalizer"] and all(
        map(is_split_safe, config["added_tokens"])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    model = config["model"]
    has_affix_or_dropout = (
        model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or model.get("dropout")
    )
    is_lossless = (
        "merges" in model
        and not has_affix_or_dropout
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )
    return (
        preserves_splits
        and is_byte_level
        and is_lossless
        and not pre_tokenizer["add_prefix_space"]
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level pre-tokenizer always splits.

    The resulting segments can be encoded independently. Split points are a space or line feed after a non-whitespace
    character, and a period or comma after a letter.
    """
    raw_bytes = data.tobytes()
    is_letter = np.frombuffer(
        raw_bytes.translate(
            bytes(chr(byte) in string.ascii_letters for byte in range(256))
        ),
        bool,
    )
    # ASCII "!" to "~" and the two-byte characters from U+00C0 upward contain no whitespace.
    is_non_whitespace = data - ord("!") <= ord("~") - ord("!")
    is_non_whitespace[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
    split_mask = np.zeros(len(data), bool)
    next_bytes = data[1:]
    split_mask[1:] = is_non_whitespace[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    split_mask[1:] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return split_mask


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    storage = Storage()
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield from _read_file(
            storage.read(f"{folder}/{entry['file']}"), entry["file"], entry["start"]
        )


def _read_file(
    content: bytes | None, file_name: str, start_offset: int
) -> Iterator[list]:
    index_frame, *blocks = _iter_frames(content, file_name)
    documents = np.frombuffer(zlib.decompress(index_frame), _DOCUMENT_DTYPE)
    ids = decode_blocks(blocks)
    offsets = sizes_to_offsets(documents["n_tokens"])
    if len(ids) != offsets[-1]:
        raise ValueError(f"{file_name} is cut short")
    doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
    columns = [
        doc_ids,
        start_offset + offsets[:-1],
        np.diff(offsets),
        build_binary_array(ids, 4 * offsets),
    ]
    for row_slice in iter_text_slices(columns[-1]):
        yield [column[row_slice] for column in columns]


def _iter_frames(content: bytes | None, file_name: str) -> Iterator[bytes]:
    if not (content or b"").startswith(_FILE_MAGIC):
        raise ValueError(f"{file_name} is missing or is no token file")
    offset = len(_FILE_MAGIC)
    while offset + _FRAME_HEADER_BYTES <= len(content):
        size, checksum = struct.unpack_from(_FRAME_HEADER, content, offset)
        offset += _FRAME_HEADER_BYTES + size
        if zlib.crc32(frame := content[offset - size : offset]) != checksum:
            raise ValueError(f"a frame of {file_name} fails its checksum")
        yield frame
