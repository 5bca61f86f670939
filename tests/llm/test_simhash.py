import random
import re

import numpy as np
import pytest
import xxhash

from sheetmill.llm.queries import simhash_groups
from sheetmill.llm.simhash import build_near_duplicate_edges


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return components


def brute_force_pairs(hashes, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance, cell_rows", [(0, 8), (2, 1_024), (2, 8), (3, 60)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, cell_rows
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(2)]
    neighbors = (
        rng.choice(centers) ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4))
        for _ in range(500)
    )
    hashes = {value - 2**63 for value in neighbors}
    df = spark.createDataFrame([(value,) for value in hashes], "fingerprint long")
    edges = build_near_duplicate_edges(df, distance, cell_rows=cell_rows).collect()
    assert connected_components(hashes, edges) == connected_components(
        hashes, brute_force_pairs(hashes, distance)
    )
