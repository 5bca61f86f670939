"""Corpus queries with a `(spark, data_dir)` signature, over the `documents`, `labels` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from sheetmill.llm.decontamination import measure_contamination
from sheetmill.llm.frames import text_as_bytes
from sheetmill.llm.language_model import score_texts, train_language_model
from sheetmill.llm.phrase_index import build_index
from sheetmill.llm.quality_classifier import score_quality
from sheetmill.llm.quality_rules import apply_quality_rules, fit_compression_bands
from sheetmill.llm.secret_scan import (
    RANDOM_KIND,
    SECRET_PATTERNS,
    generate_training_samples,
    find_secrets,
    fit_secret_model,
)
from sheetmill.llm.sharding import interleave_shards
from sheetmill.llm.simhash import find_near_duplicate_groups
from sheetmill.llm.suffix_dedup import remove_repeated_strings
from sheetmill.llm.tables import (
    LANGUAGE_MODEL_FOLD,
    QUALITY_FOLD,
    QUALITY_THRESHOLD,
    encode_and_verify_pieces,
    train_quality_model,
    read_corpus_table,
    resolve_tokenizer_path,
)
from sheetmill.llm.token_files import read_token_files, write_token_files
from sheetmill.scratch import scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label from a model trained without the held-out fold."""
    docs = _read_document_texts(spark, data_dir)
    scored_df = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        QUALITY_FOLD.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts by kind and a digest of the regex match spans.

    An assignment's span covers the whole match, from the variable name to the end of the value.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_document_texts(spark, data_dir)
    return find_secrets(
        docs, fit_secret_model(generate_training_samples(docs)), with_names=True
    ).select(
        "doc_id",
        *(count_secrets(kind) for kind, _, _ in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination_df = measure_contamination(
        build_index(_read_document_texts(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    n_bytes = length(text_as_bytes()).cast("long")
    return remove_repeated_strings(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards with equal row counts, stratified by source."""
    return interleave_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    ).select(
        "doc_id",
        (length(text_as_bytes()).cast("long") + 1).alias("size"),
        crc32(text_as_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 2 per edge)."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_and_verify_pieces(_read_document_texts(spark, data_dir))


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and filter result under corpus-fitted bands."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    compression_cols = ("compression_ratio", "repetitive_share", "incompressible_share")
    docs = _read_document_texts(spark, data_dir)
    quality_df = apply_quality_rules(docs, fit_compression_bands(docs))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejection", *compression_cols
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on all but the held-out fold."""
    docs = _read_document_texts(spark, data_dir).withColumn(
        "held_out", LANGUAGE_MODEL_FOLD.holds()
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored_df = score_texts(docs, model)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back range-coded token files, returning each document's offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        _read_document_texts(spark, data_dir),
        path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
