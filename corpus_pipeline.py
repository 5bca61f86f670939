"""Pipeline that turns raw documents into token ids for training.

Each stage is a function of `(spark, docs, sf_dir)`. Its output is materialized to Parquet and read back as the next
stage's `docs`, so executor loss never recomputes an earlier stage. All but the last preserve the `documents` schema.
See the operators in `sheetmill.llm` for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sheetmill.llm.decontamination import drop_contaminated
from sheetmill.llm.frames import materialize_to_path
from sheetmill.llm.quality_classifier import drop_low_quality
from sheetmill.llm.secret_scan import (
    generate_training_samples,
    fit_secret_model,
    redact_secrets,
)
from sheetmill.llm.simhash import drop_near_duplicates
from sheetmill.llm.tables import (
    QUALITY_THRESHOLD,
    encode_and_verify_pieces,
    train_quality_model,
    read_corpus_table,
)
from sheetmill.scratch import scratch_path, scratch_scope


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and their trusted labels, then drop low-quality documents."""
    return drop_low_quality(
        docs,
        train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        QUALITY_THRESHOLD,
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No documents are dropped."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(generate_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the original text."""
    return encode_and_verify_pieces(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's scratch files are deleted once its output is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize_to_path(stage(spark, docs, sf_dir), path)
    return docs
