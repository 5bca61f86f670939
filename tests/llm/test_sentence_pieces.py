import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sheetmill.llm.piece_model import load_piece_model
from sheetmill.llm.queries import sentence_piece_ids
from sheetmill.llm.sentence_pieces import decode_pieces
from sheetmill.llm.tables import resolve_tokenizer_path


@pytest.fixture(scope="module")
def model_file() -> str:
    return resolve_tokenizer_path("piece_bpe_32k.model")


def test_decodes_edge_case_ids(spark, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    valid_ids = [
        [],
        [1, *reference.encode("Hello  there"), 2],
        [0, 272],
        [3 + 0xC3],
        [3 + 0x20, 272],
        [1],
    ]
    cases = [(ids, reference.decode(ids)) for ids in valid_ids] + [
        (None, ""),
        ([None, 99_999], " ⁇  ⁇ "),
    ]
    df = spark.createDataFrame(cases, "piece_ids array<int>, text string")
    decoded = decode_pieces(df, load_piece_model(model_file))
    assert [row.decoded_text for row in decoded.collect()] == [
        text for _, text in cases
    ]


def test_rejects_model_with_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalizes"):
        load_piece_model(str(tmp_path / "other.model"))
