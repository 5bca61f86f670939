"""Table readers, holdout folds and model helpers shared by the queries and the pipeline."""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from sheetmill.llm.piece_model import load_piece_model
from sheetmill.llm.quality_classifier import QualityModel, fit_quality_model
from sheetmill.llm.sentence_pieces import encode_pieces
from sheetmill.session import apply_workload_settings


class HoldoutFold(NamedTuple):
    """A holdout fold: documents where `crc32(str(doc_id)) % folds == remainder`. Null ids belong to no fold."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
        ).eqNullSafe(self.remainder)


QUALITY_FOLD = HoldoutFold(5, 0)
LANGUAGE_MODEL_FOLD = HoldoutFold(7, 2)
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) or `benchmark` (item_id, text)."""
    return apply_workload_settings(spark).read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the documents outside the holdout fold, using those labelled `quality = 1` as positive examples."""
    return fit_quality_model(
        docs.filter(~QUALITY_FOLD.holds()), labels.filter("quality = 1")
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode_and_verify_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize texts and return `doc_id`, `n_pieces`, `piece_ids` and `round_trip` (whether the ids decode to the text)."""
    encoded_df = encode_pieces(
        docs,
        load_piece_model(resolve_tokenizer_path("piece_bpe_32k.model")),
        verify=True,
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(piece_ids)) AS n_pieces", "piece_ids", "round_trip"
    )
