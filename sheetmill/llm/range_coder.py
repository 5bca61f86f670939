"""Adaptive context-mixing range coder for token ids, using independently checksummed and decodable blocks.

Within a block, three models predict the next id: id frequencies (order 0), the most recent successor of the previous id
(order 1), and the most recent successor of the previous two ids (order 2). The models are weighted by their hit rates,
and the mixture determines how the coder's range is subdivided. Model state is reset for every block.

Coding is sequential within a block, so it is vectorized across blocks: they advance in lockstep, one per array lane.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import zstandard

from sheetmill.llm.arrays import sizes_to_offsets

MAX_BLOCK_IDS = 2**12
# Block layout: header (id count, CRC-32 of the ids, alphabet size in bytes), compressed alphabet, 32-bit code words.
_HEADER, _HEADER_BYTES = "<III", 12
_WORD_BITS = 32
_MIN_RANGE = 2**31
_MAX_TOTAL_FREQUENCY = 2**16 - 1
# Each lane's order-2 contexts are hashed to this many bits.
_SLOT_BITS, _HASH_FACTOR = 12, 1_597
_FIRST_REFRESH_STEP = 32
# Per symbol: inclusive bounds of its order-0 cumulative frequency interval, its count, and its most recent successor.
_ENTRY_DTYPE = np.dtype(
    [(name, np.uint16) for name in ("first_ball", "last_ball", "count", "follower")]
)
# Number of lanes or rows to process together when the full array would not fit in the CPU cache.
_TRANSPOSE_BLOCK_SIZE = 32


def encode_blocks(ids: np.ndarray, max_block_size: int = MAX_BLOCK_IDS) -> list[bytes]:
    """Encode non-negative ids into evenly sized blocks of at most `max_block_size` ids."""
    if not 0 < max_block_size <= MAX_BLOCK_IDS:
        raise ValueError(f"a block holds from 1 to {MAX_BLOCK_IDS} ids")
    if not len(ids):
        return []
    blocks = np.array_split(ids, -(-len(ids) // max_block_size))
    symbols, alphabets = _remap_to_block_alphabets(blocks, int(ids.max()) + 1)
    payloads = _encode_lanes(symbols, [len(alphabet) for alphabet in alphabets])
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_alphabets = (compress(_delta_encode(alphabet)) for alphabet in alphabets)
    return [
        struct.pack(_HEADER, len(block), zlib.crc32(block.astype("<u4")), len(alphabet))
        + alphabet
        + payload
        for block, alphabet, payload in zip(blocks, compressed_alphabets, payloads)
    ]


def decode_blocks(blocks: Sequence[bytes]) -> np.ndarray:
    """Decode any subset of the blocks from a single `encode_blocks` call. Raises ValueError on a checksum mismatch."""
    if not blocks:
        return np.zeros(0, "<u4")
    sizes, checksums, alphabet_bytes = zip(
        *(struct.unpack_from(_HEADER, block) for block in blocks)
    )
    decompress = zstandard.ZstdDecompressor().decompress
    payload_offsets = [_HEADER_BYTES + size for size in alphabet_bytes]
    alphabets = [
        _delta_decode(decompress(block[_HEADER_BYTES:start]))
        for block, start in zip(blocks, payload_offsets)
    ]
    code_words = [
        np.frombuffer(block, "<u4", offset=start)
        for block, start in zip(blocks, payload_offsets)
    ]
    symbols = _decode_lanes(
        code_words, [len(alphabet) for alphabet in alphabets], max(sizes)
    )

    ids = np.empty(sum(sizes), "<u4")
    for lane, block in enumerate(np.split(ids, np.cumsum(sizes)[:-1])):
        alphabets[lane].take(symbols[lane, : len(block)] - 1, out=block, mode="clip")
        if zlib.crc32(block) != checksums[lane]:
            raise ValueError(f"block {lane} fails its checksum")
    return ids


def _delta_encode(alphabet: np.ndarray) -> bytes:
    """Delta-encode sorted ids into byte planes, low bytes first, since the higher bytes are mostly zero."""
    deltas = alphabet.astype("<u4")
    deltas[1:] = deltas[1:] - deltas[:-1]
    return deltas.view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def _delta_decode(byte_planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
        .cumsum(dtype="<u4")
    )


def _remap_to_block_alphabets(
    blocks: list[np.ndarray], vocab_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return one zero-padded row per block of 1-based indices into that block's alphabet, along with the alphabets."""
    symbols = np.zeros((len(blocks), len(blocks[0])), np.uint16)
    alphabets = []
    id_to_symbol = np.zeros(vocab_size, np.uint16)
    for row, block in zip(symbols, blocks):
        is_present = np.zeros(vocab_size, bool)
        block = block.astype(np.intp)
        is_present[block] = True
        alphabets.append(np.flatnonzero(is_present))
        id_to_symbol[alphabets[-1]] = np.arange(1, len(alphabets[-1]) + 1)
        row[: len(block)] = id_to_symbol[block]
    return symbols, alphabets


class _AdaptiveMixtureModel:
    """Adaptive probability models for all lanes, each over its own alphabet of 16-bit symbols.

    A symbol's frequency interval consists of its order-0 count, followed by the weight of each order that predicts it.
    Counts and weights are refreshed each time the number of coded symbols doubles; contexts are updated at every step.
    All frequencies fit in 16 bits, which keeps the tables for a thousand lanes in the CPU cache.
    """

    def __init__(self, alphabet_sizes: list[int], num_steps: int):
        self._bounds = sizes_to_offsets(np.add(alphabet_sizes, 1))
        num_lanes = len(alphabet_sizes)
        self._base = self._bounds[:-1]
        self._first_slot = np.arange(num_lanes) << _SLOT_BITS
        self._entries = np.zeros(self._bounds[-1], _ENTRY_DTYPE)
        self._entries["count"] = 1
        self._after_one = self._entries["follower"]
        self._after_two = np.zeros(num_lanes << _SLOT_BITS, np.uint16)
        self._last, self._slot = self._base, self._first_slot
        self._one = self._two = self._last_hash = np.zeros(num_lanes, np.uint16)
        # Per-lane counts of order-2 predictions, order-2 hits, and order-1 hits where order 2 missed.
        self._record = np.zeros((3, num_lanes), np.int64)
        self._history = []
        self._step = 0
        self._steps = num_steps
        self._next_refresh = _FIRST_REFRESH_STEP
        self._reweigh()

    def predict(self) -> np.ndarray:
        """Weight the predictions and return each lane's total frequency. An unseen context (symbol 0) has no weight."""
        self._two = self._after_two.take(self._slot, mode="clip")
        self._weight_two = self._trust_in_two * np.minimum(self._two, 1)
        return (self._total_without_two + self._weight_two).astype(np.uint64)

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain `target`, by subtracting the prediction weights below it."""
        if self._urn is None:
            symbols = np.arange(len(self._entries)) - np.repeat(
                self._base, np.diff(self._bounds)
            )
            self._urn = np.repeat(symbols.astype(np.uint16), self._entries["count"])
        is_order1_first = self._one <= self._two
        order1_boundary = (
            self._entries_at(self._base + self._one)["last_ball"]
            + self._weight_two * ~is_order1_first
        )
        order2_boundary = (
            self._entries_at(self._base + self._two)["last_ball"]
            + self._weight_one * is_order1_first
        )
        weight_below = np.minimum(
            np.maximum(target, order1_boundary) - order1_boundary, self._weight_one
        )
        weight_below += np.minimum(
            np.maximum(target, order2_boundary) - order2_boundary, self._weight_two
        )
        return self._urn.take(self._first_ball + (target - weight_below), mode="clip")

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the next symbols, and return the start and size of their pre-update intervals."""
        self._after_one[self._last] = self._after_two[self._slot] = symbols
        self._slot = self._first_slot + (
            (self._last_hash + symbols) & (2**_SLOT_BITS - 1)
        )
        self._last, self._last_hash = self._base + symbols, symbols * _HASH_FACTOR

        entries = self._entries_at(self._last)
        is_order1_hit = symbols == self._one
        is_order2_hit = symbols == self._two
        weight_below = self._weight_one * (symbols > self._one) + self._weight_two * (
            symbols > self._two
        )
        hit_weight = self._weight_one * is_order1_hit + self._weight_two * is_order2_hit

        self._one, self._step = entries["follower"].copy(), self._step + 1
        if self._next_refresh < self._steps:
            self._history.append((symbols, self._two, is_order2_hit, is_order1_hit))
            if self._step == self._next_refresh:
                self._refresh()
        return entries["first_ball"] + weight_below, entries["count"] + hit_weight

    def _entries_at(self, index: np.ndarray) -> np.ndarray:
        return self._entries.take(index, mode="clip")

    def _refresh(self) -> None:
        symbols, order2_predictions, is_order2_hit, is_order1_hit = map(
            np.array, zip(*self._history)
        )
        is_order2_hit &= order2_predictions > 0
        self._record += [
            mask.sum(0, dtype=np.uint16)
            for mask in (
                order2_predictions > 0,
                is_order2_hit,
                is_order1_hit > is_order2_hit,
            )
        ]
        for start in range(0, len(self._base), _TRANSPOSE_BLOCK_SIZE):
            bases = self._base[start : start + _TRANSPOSE_BLOCK_SIZE]
            counts = np.bincount(
                (
                    symbols[:, start : start + _TRANSPOSE_BLOCK_SIZE]
                    + (bases - bases[0])
                ).ravel()
            )
            self._entries["count"][bases[0] : bases[0] + len(counts)] += counts.astype(
                np.uint16
            )
        self._history, self._next_refresh = [], 2 * self._next_refresh
        self._reweigh()

    def _reweigh(self) -> None:
        cumulative_counts = sizes_to_offsets(self._entries["count"].astype(np.int64))
        self._first_ball, self._urn = cumulative_counts[self._base], None
        self._entries["first_ball"] = cumulative_counts[:-1] - np.repeat(
            self._first_ball, np.diff(self._bounds)
        )
        self._entries["last_ball"] = (
            self._entries["first_ball"] + self._entries["count"] - 1
        )

        # Weight each order so that the odds of its prediction match its observed hit-to-miss ratio.
        order0_total, (order2_attempts, order2_hits, order1_hits) = (
            np.diff(cumulative_counts[self._bounds]),
            self._record,
        )
        order1_weight = (
            order0_total
            * (4 * order1_hits + 1)
            // (4 * (self._step - order2_hits - order1_hits) + 4)
        )
        order2_weight = (
            (order0_total + order1_weight)
            * (4 * order2_hits + 1)
            // (4 * (order2_attempts - order2_hits) + 4)
        )
        headroom = _MAX_TOTAL_FREQUENCY - order0_total
        self._weight_one, self._trust_in_two = (
            [order1_weight, order2_weight]
            * headroom
            // np.maximum(order1_weight + order2_weight, headroom)
        ).astype(np.uint16)
        self._total_without_two = order0_total.astype(np.uint16) + self._weight_one


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Transpose in blocks of rows, which is several times faster than striding over the whole matrix for every row."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_BLOCK_SIZE):
        result[:, start : start + _TRANSPOSE_BLOCK_SIZE] = matrix[
            start : start + _TRANSPOSE_BLOCK_SIZE
        ].T
    return result


def _encode_lanes(symbols: np.ndarray, alphabet_sizes: list[int]) -> list[bytes]:
    num_lanes, num_steps = symbols.shape
    model = _AdaptiveMixtureModel(alphabet_sizes, num_steps)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, _MIN_RANGE, np.uint64)
    digits, cursor = np.zeros((num_steps + 1) * num_lanes, np.uint64), np.arange(
        num_lanes
    )
    for row in _transpose_blocked(symbols):
        scale = range_size // model.predict()
        start, size = model.advance(row)
        low += scale * start
        range_size = scale * size
        renorm_lanes = (range_size < _MIN_RANGE).nonzero()[0]
        positions = cursor[renorm_lanes]
        digits[positions], low[renorm_lanes], cursor[renorm_lanes] = (
            low[renorm_lanes],
            0,
            positions + num_lanes,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    digits[cursor] = low

    # Digits are wider than a code word, so propagate any overflow as a carry into the preceding word.
    lengths = cursor // num_lanes + 1
    digits = digits.reshape(-1, num_lanes)[: lengths.max()]
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> _WORD_BITS
    return [
        code_words[:length].tobytes()
        for code_words, length in zip(_transpose_blocked(digits.astype("<u4")), lengths)
    ]


def _decode_lanes(
    code_words: list[np.ndarray], alphabet_sizes: list[int], num_steps: int
) -> np.ndarray:
    model = _AdaptiveMixtureModel(alphabet_sizes, num_steps)
    stream = np.concatenate(code_words)
    cursor = sizes_to_offsets([len(lane) for lane in code_words])[:-1]
    code = stream[cursor].astype(np.uint64)
    range_size = np.full(len(code_words), _MIN_RANGE, np.uint64)
    symbols = np.empty((num_steps, len(code_words)), np.uint16)
    for row in symbols:
        total = model.predict()
        scale = range_size // total
        # Clamping is a no-op for valid blocks. It keeps a corrupt block in bounds until its checksum fails.
        row[:] = model.locate(np.minimum(code // scale, total - 1).astype(np.uint16))
        start, size = model.advance(row)
        code -= scale * start
        range_size = scale * size
        renorm_lanes = (range_size < _MIN_RANGE).nonzero()[0]
        cursor[renorm_lanes] = positions = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | stream.take(
            positions, mode="clip"
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    return _transpose_blocked(symbols)
