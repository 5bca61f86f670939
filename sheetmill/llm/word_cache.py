"""Per-task cache that tokenizes each distinct word once and assembles each text's token ids from the results."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sheetmill.llm.arrays import TokenizedBatch, build_binary_array, flatten

# Flat token ids, and the offsets of each word or text into them.
EncodedBatch = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Cache `encode` results for the first `capacity` distinct words, which in practice include all frequent ones."""

    def __init__(
        self, encode: Callable[[pa.Array], EncodedBatch], capacity: int = 2**20
    ):
        self._encode, self._capacity = encode, capacity
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, words: TokenizedBatch) -> EncodedBatch:
        # Arrow builds its hash table from the second argument, so pass the smaller array there.
        term_indices = pc.index_in(self._words, words.terms)
        cache_indices = np.full(len(words.terms), -1)
        cache_indices[term_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            term_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.terms.take(cache_misses)
        ids, offsets = self._encode(new_words)
        packed_ids = pa.concat_arrays(
            [self._ids, build_binary_array(ids, ids.itemsize * offsets)]
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[: self._capacity],
            packed_ids[: self._capacity],
        )
        data, word_offsets = flatten(packed_ids.take(cache_indices).take(words.ids))
        return data.view(ids.dtype), word_offsets[words.bounds] // ids.itemsize
