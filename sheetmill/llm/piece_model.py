"""Load a SentencePiece model file into sorted lookup arrays for batched Viterbi search."""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sheetmill.llm.arrays import sizes_to_offsets

SPACE_MARK = "▁"
HASH_BASE = 0x9E3779B97F4A7C15
_PIECE_TYPE = ModelProto.SentencePiece
_CONTINUATION_BYTES = slice(0x80, 0xC0)


@dataclass(frozen=True)
class BpeMerges:
    """The byte-pair encoding (BPE) merges that build each piece from its characters.

    Attributes:
        pairs: Sorted keys, `left * vocab_size + right`, of the piece pairs that merge into another piece.
        pair_scores: The score of each pair's merged piece.
        first_steps: The offset of each piece's first merge step in the arrays below.
        step_scores: The merge score at each step, or negative infinity once the piece is fully merged.
        leftmost, rightmost: The IDs of the first and last pieces before that merge.
    """

    pairs: np.ndarray
    pair_scores: np.ndarray
    first_steps: np.ndarray
    step_scores: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. It is about the size of the model file, a few megabytes.

    Attributes:
        keys: The sorted hashes of all pieces and their prefixes.
        prefix_keys: For each key, the hash of its string without the last character, which makes lookups exact.
        key_ids: For each key, its piece ID, or -1 if it is only a prefix.
        scores: Each piece's contribution to the score of a segmentation.
        surfaces: The bytes that each ID decodes to.
        byte_ids: The byte-fallback IDs used to encode characters that have no piece.
        separable: For each pair of adjacent bytes, true if no piece or character spans them.
        merges: The merge tables for a BPE model, otherwise None.
    """

    keys: np.ndarray
    prefix_keys: np.ndarray
    key_ids: np.ndarray
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    separable: np.ndarray
    unknown_id: int
    longest_piece: int
    leading_space: bool
    merges: BpeMerges | None


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model with byte fallback and no text normalization. Raise ValueError for other models."""
    proto = ModelProto.FromString(Path(path).read_bytes())
    pieces = [entry.piece.replace(SPACE_MARK, " ") for entry in proto.pieces]
    piece_types = [entry.type for entry in proto.pieces]
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if piece_types[piece_id] == _PIECE_TYPE.NORMAL
    }
    _validate_model(proto, piece_to_id)
    scores = np.array([entry.score for entry in proto.pieces])
    merges = None
    if proto.trainer_spec.model_type == TrainerSpec.BPE:
        merges, piece_to_id = _build_bpe_merges(pieces, piece_to_id, scores.tolist())

    byte_ids = np.array([pieces.index(f"<0x{byte:02X}>") for byte in range(256)])
    surfaces = [
        b"" if piece_type == _PIECE_TYPE.CONTROL else piece.encode()
        for piece, piece_type in zip(pieces, piece_types)
    ]
    surfaces[proto.trainer_spec.unk_id] = proto.trainer_spec.unk_surface.encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    return PieceModel(
        *_build_sorted_keys(piece_to_id),
        scores,
        pa.array(surfaces, pa.large_binary()),
        byte_ids,
        _find_separable_bytes(piece_to_id),
        proto.trainer_spec.unk_id,
        max(map(len, piece_to_id)),
        proto.normalizer_spec.add_dummy_prefix,
        merges,
    )


def _validate_model(proto: ModelProto, piece_to_id: dict[str, int]) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    error_conditions = {
        "is neither unigram nor byte-pair": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (_PIECE_TYPE.USER_DEFINED, _PIECE_TYPE.UNUSED)
            for p in proto.pieces
        ),
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "has characters without a piece of their own": not set("".join(piece_to_id))
        <= piece_to_id.keys(),
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise ValueError(f"the model {' and '.join(errors)}")


def _find_separable_bytes(piece_to_id: dict[str, int]) -> np.ndarray:
    separable = np.ones((256, 256), bool)
    separable[:, _CONTINUATION_BYTES] = False
    for first, second in {
        pair for piece in piece_to_id for pair in pairwise(piece.encode())
    }:
        separable[first, second] = False
    return separable


def _build_sorted_keys(
    piece_to_id: dict[str, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = set()
    for piece in piece_to_id:
        hashes = list(
            accumulate(
                map(ord, piece),
                lambda acc, code_point: (acc * HASH_BASE + code_point + 1) % 2**64,
                initial=0,
            )
        )
        entries.update(
            (hashes[end], hashes[end - 1], piece_to_id.get(piece[:end], -1))
            for end in range(1, len(hashes))
        )
    keys, prefix_keys, key_ids = zip(*sorted(entries))
    if len(set(keys)) < len(keys):
        raise ValueError("two pieces of the model have the same hash")
    return (
        np.array(keys, np.uint64),
        np.array(prefix_keys, np.uint64),
        np.array(key_ids, np.int32),
    )


def _build_bpe_merges(
    pieces: list[str], piece_to_id: dict[str, int], scores: list[float]
) -> tuple[BpeMerges, dict[str, int]]:
    """Return the merge tables and the subset of `piece_to_id` that is reachable by merging."""

    def trace_merges(piece: str) -> list[tuple[float, int, int]]:
        symbols, steps = list(piece), []
        while candidates := [
            (-scores[piece_to_id[a + b]], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in piece_to_id
        ]:
            cost, i = min(candidates)
            steps.append((-cost, piece_to_id[symbols[0]], piece_to_id[symbols[-1]]))
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*steps, (-np.inf, piece_to_id[symbols[0]], piece_to_id[symbols[-1]])]

    traces = [
        (
            trace_merges(piece)
            if piece_to_id.get(piece) == piece_id
            else [(-np.inf, piece_id, piece_id)]
        )
        for piece_id, piece in enumerate(pieces)
    ]
    pairs = sorted(
        (
            piece_to_id[piece[:split]] * len(pieces) + piece_to_id[piece[split:]],
            scores[piece_id],
        )
        for piece, piece_id in piece_to_id.items()
        for split in range(1, len(piece))
        if piece[:split] in piece_to_id and piece[split:] in piece_to_id
    )
    merges = BpeMerges(
        *map(np.array, zip(*pairs, (len(pieces) ** 2, -np.inf))),
        sizes_to_offsets([len(trace) for trace in traces])[:-1],
        *map(np.array, zip(*(step for trace in traces for step in trace))),
    )
    return merges, {
        piece: piece_id
        for piece, piece_id in piece_to_id.items()
        if traces[piece_id][-1][1] == piece_id
    }
