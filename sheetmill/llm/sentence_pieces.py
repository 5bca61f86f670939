"""SentencePiece encoding and decoding, using a Viterbi search vectorized across words.

Texts are split into words at boundaries that no piece can span. The distinct words in a batch are sorted by length and
processed in lockstep, one character at a time. Rolling hashes of their substrings are looked up in the model's sorted
keys to find the pieces ending at each character. One vectorized argmax per step then selects the best piece for every
word and stores it as the backpointer.

For a unigram model, the best path is the one with the highest score. A BPE model defines its output by merge order
instead. Exactly one segmentation has no adjacent pieces that would have merged across their boundary (Berglund and
van der Merwe, "Formalizing BPE Tokenization", 2023), so the search scores all other transitions as negative infinity.
In both cases the ids match those of the SentencePiece library.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from sheetmill.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    split_at_mask,
    flatten,
    build_list_array,
    slice_by_size,
    concat_ranges,
)
from sheetmill.llm.frames import with_text_features
from sheetmill.llm.piece_model import HASH_BASE, SPACE_MARK, BpeMerges, PieceModel
from sheetmill.llm.word_cache import EncodedBatch, WordCache

_SLICE_BYTES = 2**22
_MAX_LATTICE_CHARS = 2**17
_DECODE_BATCH_IDS = 2**18
_PAIR_CACHE_SIZE = 1_048_573


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize each text into a `piece_ids` column, without BOS or EOS ids and without a shuffle.

    A null or empty text has no ids. Out-of-vocabulary characters fall back to byte pieces.

    Args:
        verify: Also decode the ids in the same task, and add a `round_trip` flag for whether they reproduce the text.
    """
    cache = WordCache(_ViterbiSegmenter(model).encode)

    def encode(texts: pa.Array) -> list:
        data, offsets = flatten(pc.replace_substring(texts, SPACE_MARK, " "))
        if model.leading_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + sizes_to_offsets(is_nonempty)
        split_mask = model.separable.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        id_lists = build_list_array(
            *cache.encode(split_at_mask(data, offsets, split_mask))
        )
        return (
            [id_lists, pc.equal(_decode_batch(model, id_lists), texts)]
            if verify
            else [id_lists]
        )

    return with_text_features(
        docs,
        "piece_ids array<int>" + (", round_trip boolean" if verify else ""),
        encode,
        _SLICE_BYTES,
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `piece_ids` into a `decoded_text` column.

    Encoded text round-trips exactly, except that the space marker U+2581 decodes to a space. A null or empty id list
    decodes to an empty string, control ids produce no output, null or out-of-range ids are treated as the unknown
    piece, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(model, id_lists)

    return df.withColumn(
        "decoded_text", make_valid_utf8(decode("piece_ids").cast("string"))
    )


class _ViterbiSegmenter:
    def __init__(self, model: PieceModel):
        self._model = model
        self._verdicts: np.ndarray | None = None

    def encode(self, words: pa.Array) -> EncodedBatch:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths)
        batches = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in slice_by_size(lengths[order], _MAX_LATTICE_CHARS):
            batches.append(
                self._encode_together(
                    "".join([texts[i] for i in order[batch_slice]]),
                    lengths[order[batch_slice]],
                )
            )
        encoded = pa.concat_arrays(batches).take(np.argsort(order))
        return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(np.int64)

    def _encode_together(self, joined_words: str, lengths: np.ndarray) -> pa.Array:
        model = self._model
        offsets = sizes_to_offsets(lengths)
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4")
        last_piece, last_size = self._backpointers(
            self._lattice(code_points, offsets), offsets
        )
        on_path = np.zeros(len(code_points), bool)
        starts = offsets[:-1]
        ends = offsets[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - last_size[ends]
            starts, ends = starts[ends >= starts], ends[ends >= starts]

        utf8 = np.frombuffer(joined_words.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))
        is_unknown = on_path & (last_piece == model.unknown_id)
        counts = np.where(is_unknown, np.diff(byte_offsets), on_path)
        ids = np.repeat(last_piece, counts)
        ids[ids == model.unknown_id] = model.byte_ids[
            utf8[concat_ranges(byte_offsets[:-1][is_unknown], counts[is_unknown])]
        ]
        return build_list_array(ids, sizes_to_offsets(counts)[offsets])

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build a lattice where `[position, size - 1]` holds the id of the piece of that size ending there, or -1."""
        model = self._model
        lattice = np.full((len(code_points), model.longest_piece), -1, np.int32)
        lattice[:, 0] = model.unknown_id
        has_next_char = np.ones(len(code_points), bool)
        has_next_char[offsets[1:] - 1] = False
        ends = np.arange(len(code_points))
        prefix_hashes = np.zeros(len(code_points), np.uint64)
        for column in range(model.longest_piece):
            hashes = prefix_hashes * HASH_BASE + code_points[ends] + 1
            slots = np.searchsorted(model.keys[:-1], hashes)
            is_match = (model.keys[slots] == hashes) & (
                model.prefix_keys[slots] == prefix_hashes
            )
            lattice[ends[is_match], column] = model.key_ids[slots[is_match]]
            is_match &= has_next_char[ends]
            ends = ends[is_match] + 1
            prefix_hashes = hashes[is_match]
        return lattice

    def _backpointers(
        self, lattice: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece and its size on the best path to each position. Words must be sorted longest first."""
        best_scores = np.zeros(len(lattice))
        last_piece = np.zeros(len(lattice), np.int32)
        last_size = np.zeros(len(lattice), np.int32)
        lengths = np.diff(offsets)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            positions = offsets[:num_active] + step
            pieces = lattice[positions, : step + 1]
            word_indices, columns = (pieces >= 0).nonzero()
            piece_ids = pieces[word_indices, columns]
            prev_positions = positions[word_indices] - columns - 1
            has_prev = columns < step
            scores = (
                self._model.scores[piece_ids] + best_scores[prev_positions] * has_prev
            )
            if self._model.merges:
                scores[has_prev] += self._border_scores(
                    last_piece[prev_positions[has_prev]], piece_ids[has_prev]
                )
            candidate_scores = np.full(pieces.shape, -np.inf)
            candidate_scores[word_indices, columns] = scores
            best_indices = np.arange(num_active), candidate_scores.argmax(1)
            best_scores[positions], last_piece[positions] = (
                candidate_scores[best_indices],
                pieces[best_indices],
            )
            last_size[positions] = best_indices[1] + 1
        return last_piece, last_size

    def _border_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -inf for pieces that cannot be adjacent, else 0. Recent pairs are kept in a fixed-size cache."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1, np.int64)
        pair_keys = left * np.int64(len(self._model.scores)) + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        cache_entries = self._verdicts[slots]
        if len(misses := (cache_entries >> 1 != pair_keys).nonzero()[0]):
            cache_entries[misses] = pair_keys[misses] << 1 | _has_cross_boundary_merge(
                self._model.merges, left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = cache_entries[misses]
        return np.where(cache_entries & 1, -np.inf, 0.0)


def _has_cross_boundary_merge(
    merges: BpeMerges, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Replay the merge sequences of both pieces and flag pairs where a merge across their boundary takes priority."""
    has_merge = np.zeros(len(left), bool)
    active_pairs = np.arange(len(left))
    left = merges.first_steps[left]
    right = merges.first_steps[right]
    while len(active_pairs):
        keys = merges.rightmost[left] * len(merges.first_steps) + merges.leftmost[right]
        slots = np.searchsorted(merges.pairs, keys)
        cross_score = np.where(
            merges.pairs[slots] == keys, merges.pair_scores[slots], -np.inf
        )
        left_score = merges.step_scores[left]
        right_score = merges.step_scores[right]
        # The highest-scoring merge is applied first; ties go to the leftmost.
        has_merge[active_pairs] = (cross_score > left_score) & (
            cross_score >= right_score
        )
        is_active = ~has_merge[active_pairs] & (
            np.maximum(left_score, right_score) > -np.inf
        )
        active_pairs = active_pairs[is_active]
        left = (left + (left_score >= right_score))[is_active]
        right = (right + (left_score < right_score))[is_active]
    return has_merge


def _decode_batch(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    counts = id_lists.value_lengths().fill_null(0).to_numpy()
    batch_slices = slice_by_size(counts, _DECODE_BATCH_IDS)
    return pa.concat_arrays(
        [
            _concat_piece_bytes(model, id_lists[batch_slice], counts[batch_slice])
            for batch_slice in batch_slices
        ]
    )


def _concat_piece_bytes(
    model: PieceModel, id_lists: pa.Array, counts: np.ndarray
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.scores)), ids, model.unknown_id)
    data, piece_offsets = flatten(model.surfaces.take(ids))
    offsets = piece_offsets[sizes_to_offsets(counts)]
    if model.leading_space:
        starts = offsets[:-1][np.diff(offsets) > 0]
        first_ids = ids[np.searchsorted(piece_offsets, starts, "right") - 1]
        dummy_prefix_positions = starts[
            (data[starts] == ord(" "))
            & ~np.isin(first_ids, [model.unknown_id, model.byte_ids[ord(" ")]])
        ]
        data = np.delete(data, dummy_prefix_positions)
        offsets = offsets - np.searchsorted(dummy_prefix_positions, offsets)
    return build_binary_array(data, offsets).cast(pa.binary())
