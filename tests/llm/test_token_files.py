import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmill.llm.queries import token_file_contents
from sheetmill.llm.range_coder import decode_blocks, encode_blocks
from sheetmill.llm.tables import resolve_tokenizer_path


def reference_packed_ids(
    texts: list[str], name: str = "byte_bpe_50k.json", specials_as_text: bool = False
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def bits_per_id(ids: np.ndarray) -> float:
    blocks = encode_blocks(ids)
    assert np.array_equal(decode_blocks(blocks), ids)
    return 8 * sum(map(len, blocks)) / len(ids)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 50_256, 200_000]), max_size=60),
    st.integers(1, 5),
    st.integers(1, 200),
)
def test_blocks_round_trip_together_and_independently(pattern, repeats, block_size):
    blocks = encode_blocks(np.array(pattern * repeats, np.int32), block_size)
    assert decode_blocks(blocks).tolist() == pattern * repeats
    assert [
        token_id for block in blocks for token_id in decode_blocks([block])
    ] == pattern * repeats


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    cycle = rng.permutation(64)
    # Each ID has two possible successors here, so predicting the next one requires an order-2 context.
    two_cycles = np.concatenate([cycle, rng.permutation(64)])
    assert bits_per_id(rng.integers(0, 50_000, 20_000)) < 18.5
    assert bits_per_id(rng.geometric(0.3, 20_000)) < 3.4
    assert bits_per_id(np.tile(cycle, 300)) < 0.5
    assert bits_per_id(np.tile(two_cycles, 150)) < 0.7
    assert bits_per_id(np.full(20_000, 7)) < 0.1


def test_corrupted_block_fails_checksum():
    (block,) = encode_blocks(np.random.default_rng(2).integers(0, 300, 500))
    # Deliberately corrupt one byte of the encoded payload.
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([block[:-99] + bytes([block[-99] ^ 1]) + block[-98:]])
