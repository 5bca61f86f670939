import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sheetmill.llm.queries import repeated_strings
from sheetmill.llm.suffix_array import build_plcp_array, build_suffix_array

SYMBOLS = st.lists(st.sampled_from([1, 2, 3, 257]), max_size=40)


def reference_remove_spans(
    texts: list[bytes], window_size: int
) -> list[tuple[list, bytes]]:
    """Return the duplicate spans and remaining bytes of each text, found by counting every sliding window."""
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if window_counts[text[i : i + window_size]] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        remaining = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results


@settings(max_examples=300, deadline=None)
@given(SYMBOLS, st.integers(1, 9), SYMBOLS)
def test_suffix_and_plcp_arrays_match_brute_force(pattern, repeats, tail):
    text = [*pattern * repeats, *tail, *pattern, 0]
    suffix_array = build_suffix_array(np.array(text, np.uint16))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [0] + [
        len(commonprefix([text[a:], text[b:]])[:50])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        build_plcp_array(np.array(text, np.uint16), suffix_array, 50)[
            suffix_array
        ].tolist()
        == expected_lcp
    )
