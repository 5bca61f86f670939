"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and Karkkainen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is S-type (`smaller`) if it sorts before
the next suffix, and L-type otherwise. A leftmost S-type (LMS) suffix is an S-type suffix preceded by an L-type one.
The LMS positions are the `seeds` of induced sorting.
"""

from collections.abc import Callable

import numpy as np

from sheetmill.llm.arrays import sizes_to_offsets, concat_ranges, find_run_offsets

_InduceFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`: 16-bit values from a small alphabet, ending in a unique 0 sentinel."""
    return _sort_suffixes(symbols, _induce_by_bucket)


def build_plcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each position's LCP length with its predecessor in `suffix_array`, capped at `max_lcp`.

    If both suffixes are preceded by the same symbol, the value is reducible: their common prefix ends where that of
    the previous position does. Only irreducible positions are compared, four symbols at a time.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    padded = np.concatenate([symbols, np.zeros(4, symbols.dtype)]).astype("<u2")
    four_grams = np.ndarray(len(symbols) + 1, "<u8", padded, strides=2)

    ends = np.arange(len(symbols))
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    suffix_pos = irreducible
    predecessor_pos = predecessors[irreducible]
    while len(irreducible):
        diff_bits = four_grams[suffix_pos] ^ four_grams[predecessor_pos]
        ends[irreducible] = (
            suffix_pos + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 16
        )
        matching = np.flatnonzero(diff_bits == 0)
        irreducible = irreducible[matching]
        suffix_pos = suffix_pos[matching] + 4
        predecessor_pos = predecessor_pos[matching] + 4
    return np.minimum(np.maximum.accumulate(ends) - np.arange(len(symbols)), max_lcp)


def _sort_suffixes(symbols: np.ndarray, induce: _InduceFn) -> np.ndarray:
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    run_offsets = find_run_offsets(symbols)
    run_symbols = symbols[run_offsets[:-1]]
    smaller = np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(run_offsets)
    )
    is_lms = np.append(False, smaller[1:] > smaller[:-1])
    seeds = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from the LMS positions sorts the LMS substrings, whatever their initial order within a bucket.
    induced_order = induce(
        symbols, smaller, seeds[np.argsort(symbols[seeds], kind="stable")]
    )
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        induced_order[is_lms[induced_order]]
    ]
    names = np.empty(len(seeds), np.int32)
    names[substring_order] = _name_lms_substrings(symbols, seeds, substring_order)
    suffix_order = (
        substring_order
        if names.max() == len(seeds) - 1
        else _sort_suffixes(names, _induce_by_suffix)
    )
    return induce(symbols, smaller, seeds[suffix_order])


def _name_lms_substrings(
    symbols: np.ndarray, seeds: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each sorted LMS substring, so that equal substrings get the same name."""
    starts = seeds[substring_order]
    sizes = np.diff(seeds, append=seeds[-1])[substring_order] + 1
    same_size = np.flatnonzero(sizes[1:] == sizes[:-1])
    mismatches = (
        symbols[concat_ranges(starts[same_size], sizes[same_size])]
        != symbols[concat_ranges(starts[same_size + 1], sizes[same_size])]
    )
    is_new_name = np.ones(len(seeds), bool)
    is_new_name[same_size + 1] = np.logical_or.reduceat(
        mismatches, sizes_to_offsets(sizes[same_size])[:-1]
    )
    return np.cumsum(is_new_name) - 1


def _induce_by_bucket(
    symbols: np.ndarray, smaller: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce-sort over a byte alphabet. Buckets are few and large, so each one's filled entries are scanned in bulk."""
    bucket_offsets = sizes_to_offsets(np.bincount(symbols))
    buckets = np.flatnonzero(np.diff(bucket_offsets)).tolist()
    seed_offsets = np.searchsorted(symbols[seeds], np.arange(len(bucket_offsets)))
    suffix_array = np.empty(len(symbols), np.int32)

    def place_predecessors(
        suffixes: np.ndarray,
        predecessor_buckets: np.ndarray,
        next_slots: np.ndarray,
        step: int,
    ) -> None:
        target_buckets = predecessor_buckets[suffixes]
        counts = np.bincount(target_buckets, minlength=len(next_slots))
        predecessors = (
            suffixes[np.argsort(target_buckets, kind="stable")[counts[0] :]] - 1
        )
        counts[0] = 0
        suffix_array[step * concat_ranges(step * next_slots, counts)] = predecessors
        next_slots += step * counts

    # Nothing is induced into bucket 0, so 0 marks predecessors of the other type, which are skipped.
    prev_symbols = np.roll(symbols * ~smaller, 1)
    heads = bucket_offsets[:-1].copy()
    for bucket in buckets:
        cursor = bucket_offsets[bucket]
        while cursor < heads[bucket]:
            frontier = suffix_array[cursor : heads[bucket]]
            cursor = heads[bucket]
            place_predecessors(frontier, prev_symbols, heads, 1)
        place_predecessors(
            seeds[seed_offsets[bucket] : seed_offsets[bucket + 1]],
            prev_symbols,
            heads,
            1,
        )

    prev_symbols = np.roll(symbols * smaller, 1)
    tails = bucket_offsets[1:] - 1
    for bucket in reversed(buckets):
        cursor = bucket_offsets[bucket + 1]
        while cursor > tails[bucket] + 1:
            frontier = suffix_array[tails[bucket] + 1 : cursor]
            cursor = tails[bucket] + 1
            place_predecessors(frontier[::-1], prev_symbols, tails, -1)
        place_predecessors(
            suffix_array[bucket_offsets[bucket] : heads[bucket]][::-1],
            prev_symbols,
            tails,
            -1,
        )
    suffix_array[0] = len(symbols) - 1
    return suffix_array


def _induce_by_suffix(
    symbols: np.ndarray, smaller: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce-sort over LMS substring names. There is about one bucket per suffix, so suffixes are scanned one by one."""
    counts = np.bincount(symbols)
    bucket_offsets = sizes_to_offsets(counts)
    seed_counts = np.bincount(symbols[seeds], minlength=len(counts))
    suffix_array = np.zeros(len(symbols), np.int32)
    suffix_array[concat_ranges(bucket_offsets[1:] - seed_counts, seed_counts)] = seeds
    slots = memoryview(suffix_array)
    for type_mask, next_slots, step in (
        (~smaller, bucket_offsets[:-1].tolist(), 1),
        (smaller, (bucket_offsets[1:] - 1).tolist(), -1),
    ):
        prev_symbols = memoryview(np.roll(symbols * type_mask, 1))
        for suffix in slots[::step]:
            if bucket := prev_symbols[suffix]:
                slots[next_slots[bucket]] = suffix - 1
                next_slots[bucket] += step
    return suffix_array
