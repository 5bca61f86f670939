"""Filter out repetitive and incompressible texts using their Zstandard compression ratio.

The compression ratio of prose depends mostly on its length. Templated or looping text falls far below the expected
ratio, while encoded or random data stays above it. Fixed-size chunks are also checked, to catch documents where the two
average out. The default limits suit prose in any script; `fit_compression_bands` tightens them for a specific corpus.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, log2, when, xxhash64

from sheetmill.llm.arrays import ASCII_WHITESPACE
from sheetmill.llm.frames import with_text_features, text_as_bytes

RatioLimits = tuple[tuple[float, float, float], ...]

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size / uncompressed size.
PROSE_LIMITS = (
    (1, 0.50, 11.0),
    (16, 0.50, 1.70),
    (64, 0.45, 1.25),
    (256, 0.36, 0.92),
    (1_024, 0.28, 0.73),
    (4_096, 0.22, 0.63),
    (16_384, 0.17, 0.58),
    (65_536, 0.12, 0.56),
    (16_777_216, 0.10, 0.55),
)
_LENGTH_BUCKETS_PER_DOUBLING = 2
# A length bucket with this many texts weights its empirical limits and the prior limits equally.
_SHRINKAGE_PSEUDOCOUNT = 5
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, min_ratio double, max_ratio double, repetitive_share double, incompressible_share double"
)


@dataclass(frozen=True)
class CompressionBands:
    """Compression ratio thresholds for classifying a text as prose.

    Attributes:
        limits: Ratio limits for whole texts, in the format of `PROSE_LIMITS`. Interpolated by log length between rows.
        chunk_limits: Ratio limits for chunks, in the same format.
        chunk_bytes: Chunk size in bytes. A shorter final chunk is checked against the limits for its own length.
        max_outlier_share: Maximum fraction of a text's bytes allowed in chunks that are outside their limits.
        level: Zstandard compression level the limits were calibrated for.
    """

    limits: RatioLimits = PROSE_LIMITS
    chunk_limits: RatioLimits = PROSE_LIMITS
    chunk_bytes: int = 1_024
    max_outlier_share: float = 0.3
    level: int = 3


def apply_quality_rules(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add word statistics, compression metrics and pass/fail columns to every row, without a shuffle.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the characters
    `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words covered
    by a repeated word trigram. `base_failed` flags texts with too few words or too many repeated words.
    `rejection` names the first rule a text fails, and `kept` is true if it passes every rule.

    A null or empty text has zero counts and a ratio of 1, and is rejected for too few words. Limits are inclusive.
    Rows are evaluated independently, so duplicate rows and null ids do not affect the result.
    """
    metrics_df = with_text_features(
        docs, _METRICS_SCHEMA, partial(_compute_metrics, bands)
    )
    n_words = col("n_words")
    ratio = col("compression_ratio")
    too_short = n_words < min_words
    too_many_repeats = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    rejection = (
        when(too_short, "too_few_words")
        .when(too_many_repeats, "repeated_words")
        .when(ratio < col("min_ratio"), "repetitive")
        .when(ratio > col("max_ratio"), "incompressible")
        .when(
            col("repetitive_share") + col("incompressible_share")
            > bands.max_outlier_share,
            "outlier_chunks",
        )
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "kept": rejection.isNull(),
        "rejection": rejection,
    }
    return metrics_df.withColumns(result_cols)


def fit_compression_bands(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    num_mads: float = 6,
    min_margin: float = 0.1,
) -> CompressionBands:
    """Fit the whole-text limits to the median compression ratios of the distinct texts that pass `bands`.

    Sparse length buckets stay close to the existing limits, and `bands` is returned unchanged if no text passes.
    Writing systems compress differently, so fit each script separately for a mixed-script corpus.

    Args:
        num_mads: Distance from the median to the lower limit, in median absolute deviations. Doubled for the upper.
        min_margin: Lower bound on that distance, as a fraction of the median, however similar the texts are.
    """
    length_bucket = F.round(
        log2(length(text_as_bytes())) * _LENGTH_BUCKETS_PER_DOUBLING
    ).alias("size_class")
    valid_df = apply_quality_rules(docs.select("text"), bands).filter("kept")
    distinct_df = valid_df.select(
        length_bucket, F.round("compression_ratio", 3).alias("ratio"), xxhash64("text")
    ).distinct()
    histogram = distinct_df.groupBy("size_class", "ratio").count().collect()
    if not histogram:
        return bands
    length_buckets, ratios, counts = np.array(histogram).T

    def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
        return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")

    unique_buckets, bucket_indices = np.unique(length_buckets, return_inverse=True)
    medians = np.array(
        [
            weighted_median(ratios, counts * (length_buckets == bucket))
            for bucket in unique_buckets
        ]
    )
    margin = max(
        min_margin,
        num_mads
        * weighted_median(np.abs(ratios / medians[bucket_indices] - 1), counts),
    )
    lengths = 2 ** (unique_buckets / _LENGTH_BUCKETS_PER_DOUBLING)
    bucket_counts = np.bincount(bucket_indices, counts)
    data_weight = bucket_counts / (bucket_counts + _SHRINKAGE_PSEUDOCOUNT)
    fitted_limits = data_weight * np.outer([1 - margin, 1 + 2 * margin], medians) + (
        1 - data_weight
    ) * _interpolate_limits(bands.limits, lengths)
    out_of_range_limits = [
        row for row in bands.limits if not lengths[0] / 2 < row[0] < lengths[-1] * 2
    ]
    return replace(
        bands,
        limits=tuple(
            sorted(
                [*out_of_range_limits, *zip(lengths.tolist(), *fitted_limits.tolist())]
            )
        ),
    )


def _interpolate_limits(
    limits: RatioLimits | np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    lengths, *bounds = np.transpose(limits)
    return np.array(
        [np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds]
    )


def _compute_metrics(bands: CompressionBands, texts: pa.Array) -> list:
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    limits = np.array(bands.limits)
    chunk_limits = np.array(bands.chunk_limits)

    def compute_compression_metrics(text: bytes) -> tuple:
        if not text:
            return 1.0, *_interpolate_limits(limits, 1), 0.0, 0.0
        chunks = [
            text[offset : offset + bands.chunk_bytes]
            for offset in range(0, len(text), bands.chunk_bytes)
        ]
        sizes = np.array([len(chunk) for chunk in chunks])
        ratios, (low, high) = [
            len(compress(chunk)) for chunk in chunks
        ] / sizes, _interpolate_limits(chunk_limits, sizes)
        outlier_shares = (
            sizes @ is_outlier / len(text)
            for is_outlier in (ratios < low, ratios > high)
        )
        return (
            len(compress(text)) / len(text),
            *_interpolate_limits(limits, len(text)),
            *outlier_shares,
        )

    return list(
        zip(
            *(
                _compute_word_statistics(text) + compute_compression_metrics(text)
                for text in texts.to_pylist()
            )
        )
    )


def _compute_word_statistics(text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, ASCII_WHITESPACE + _UTF8_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))
