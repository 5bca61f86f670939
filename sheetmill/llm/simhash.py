"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance `r`, their distances to any third
fingerprint differ by at most `r`. Each task computes the distances from its fingerprints to a set of pivots, prunes
pairs whose distances to any pivot differ by more than `r`, and checks the exact distance of the remaining candidates.

Pivot distances concentrate around 32, which makes them a poor partition key. Fingerprints are instead partitioned
into cells (blocking): given `r + 1` disjoint sets of bits, a matching pair agrees on at least one. Oversized cells are
split recursively on their remaining bits. No step introduces false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct

from sheetmill.llm.frames import (
    with_text_features,
    map_batches,
    build_row_key,
    materialize_to_scratch,
    unused_name,
    rebatch_by_key,
)
from sheetmill.operators.graph import connected_components

_HASH_SEED = 42
_PIVOT_SEED = 1
_FINGERPRINT_BITS = 64


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with each text's 64-bit SimHash as a signed long.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. A text with fewer than `shingle_words` words is a single shingle, and
    a text with no words gets fingerprint 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        )

    return with_text_features(
        docs,
        "fingerprint long",
        lambda texts: [[compute_simhash(text) for text in texts.to_pylist()]],
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `fingerprint`, with its group's `component_id` and `first_row_key`.

    Fingerprints match if their Hamming distance is at most `max_distance`, and groups are the connected components of
    those matches. `component_id` is the smallest id in the group, and is null only if all its ids are null. Null texts
    and texts with no words have fingerprint 0 and are matched normally. Duplicate rows are preserved in the result.
    Other input columns are ignored.
    """
    fingerprints_df = with_fingerprints(docs.select("doc_id", "text"), shingle_words)
    fingerprints_df = materialize_to_scratch(
        fingerprints_df.select(
            "doc_id", build_row_key().alias("row_key"), "fingerprint"
        ),
        "fingerprints",
    )
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    ).alias("first")
    distinct_df = materialize_to_scratch(
        fingerprints_df.groupBy("fingerprint").agg(representative),
        "distinct-fingerprints",
    )

    roots_df = connected_components(
        build_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = materialize_to_scratch(components_df, "rooted-fingerprints")
    representatives_df = materialize_to_scratch(
        components_df.groupBy("root").agg(F.min("first").alias("first")), "group-firsts"
    )
    groups_df = components_df.drop("first").join(representatives_df, "root")
    return fingerprints_df.join(groups_df, "fingerprint").selectExpr(
        "doc_id",
        "row_key",
        "fingerprint",
        "first.doc_id AS component_id",
        "first.row_key AS first_row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id (nulls last), with all its columns."""
    key_col = unused_name("row_key")
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives_df = materialize_to_scratch(
        groups_df.filter("row_key = first_row_key")
        .select(col("row_key").alias(key_col))
        .distinct(),
        "firsts",
    )
    return (
        docs.withColumn(key_col, build_row_key())
        .dropDuplicates([key_col])
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col)
    )


def build_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    pivot_count: int = 32,
    cell_rows: int = 1024,
) -> DataFrame:
    """Return `src`, `dst` edges with the same connected components as all matches among the distinct fingerprints.

    At most one edge is emitted per row of a cell.

    Args:
        pivot_count: Number of pivots, i.e. columns in each distance table.
        cell_rows: Cells with more fingerprints are split. Neither this nor `pivot_count` affects the groups.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    pivots = np.random.default_rng(_PIVOT_SEED).integers(
        0, 2**_FINGERPRINT_BITS, pivot_count, np.uint64
    )
    cells_df = (
        _cells(fingerprints_df, max_distance + 1, cell_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(
        cells_df,
        "src long, dst long",
        partial(_find_edges_in_cells, pivots, max_distance),
    )


def _cells(fingerprints_df: DataFrame, num_bands: int, cell_rows: int) -> DataFrame:
    """Return `cell`, `fingerprint` rows such that fingerprints differing in fewer than `num_bands` bits share a cell."""
    # `free` masks the bits in which a cell's members may still differ. Its set bits are assigned to bands round-robin.
    pending_df, masks, completed_dfs = (
        fingerprints_df.selectExpr("fingerprint", "-1L AS free"),
        {-1},
        [],
    )
    while True:
        submasks_by_mask = {
            mask: _build_leave_one_out_masks(mask, num_bands) for mask in masks
        }
        masks = {mask for submasks in submasks_by_mask.values() for mask in submasks}
        map_entries_sql = ", ".join(
            f"{mask}L, array({'L, '.join(map(str, submasks))}L)"
            for mask, submasks in submasks_by_mask.items()
        )
        members_df = pending_df.selectExpr(
            "fingerprint", f"explode(map({map_entries_sql})[free]) AS free"
        )
        members_df = members_df.withColumn(
            "cell", expr("xxhash64(free, fingerprint & ~free)")
        )
        if min(_get_set_bits(mask).size for mask in masks) < num_bands:
            completed_dfs.append(members_df)
            break
        oversized_cells_df = materialize_to_scratch(
            members_df.groupBy("cell").count().filter(col("count") > cell_rows),
            "crowded-cells",
        )
        completed_dfs.append(members_df.join(oversized_cells_df, "cell", "left_anti"))
        if oversized_cells_df.isEmpty():
            break
        pending_df = (
            members_df.join(oversized_cells_df, "cell", "left_semi")
            .select("fingerprint", "free")
            .distinct()
        )
        pending_df = materialize_to_scratch(pending_df, "crowded-members")
    return reduce(DataFrame.unionByName, completed_dfs).select("cell", "fingerprint")


def _get_set_bits(mask: int) -> np.ndarray:
    bits = np.int64(1) << np.arange(_FINGERPRINT_BITS)
    return bits[bits & mask != 0]


def _build_leave_one_out_masks(mask: int, num_bands: int) -> list[int]:
    bits = _get_set_bits(mask)
    return [
        mask & ~int(np.bitwise_or.reduce(bits[band::num_bands]))
        for band in range(num_bands)
    ]


def _find_edges_in_cells(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
        order = np.lexsort((distances[:, 0], cells))
        cells = cells[order]
        fingerprints = fingerprints[order]
        distances = distances[order]

        # Each cell is sorted by distance to the first pivot, so scan ahead until that differs by more than max_distance.
        roots = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in range(1, len(fingerprints)):
            left = left[left + offset < len(fingerprints)]
            left = left[
                (cells[left] == cells[left + offset])
                & (distances[left + offset, 0] - distances[left, 0] <= max_distance)
            ]
            if not len(left):
                break
            candidates = left[
                np.abs(distances[left] - distances[left + offset]).max(1)
                <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_pairs(roots, matches, matches + offset)
        is_non_root = fingerprints != fingerprints[roots]
        yield [
            fingerprints[is_non_root].view(np.int64),
            fingerprints[roots[is_non_root]].view(np.int64),
        ]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (left, right) pair in a fully path-compressed union-find forest."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
