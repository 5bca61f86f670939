"""Detect and redact credentials using known regex patterns and a character-level randomness model.

Two character Markov chains are trained on labelled samples: one on random strings and one on ordinary identifiers.
A long token is flagged as a secret if it is far more likely under the first chain, regardless of its context.
"""

import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sheetmill.llm.arrays import sizes_to_offsets, flatten, concat_ranges
from sheetmill.llm.frames import with_text_features, text_as_bytes, unused_name

# (kind, regex, minimum length) for known secret formats. Each regex captures the secret in its only group.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
RANDOM_KIND = "random"

# Token characters, grouped by class. Any other character maps to Markov state 0.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_BYTE_TO_STATE = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
# Interpolation weight of the class-level transition probability. Keeps unseen spellings from scoring as random.
_CLASS_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Transition scores and thresholds for classifying a token as random.

    Attributes:
        log_ratios: Log-likelihood ratio (random vs. ordinary) of each state transition, in nats.
        min_length: Minimum length of a reported token.
        min_distinct: Minimum number of distinct characters. Excludes tokens such as dashed separator lines.
        min_evidence: Minimum log-likelihood ratio summed over the whole token.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_distinct: int = 8
    min_evidence: float = 12.0


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the model on character transitions in `sample` strings, labelled by `is_random`. Rows with nulls are ignored.

    If either label has no samples, all log ratios are zero and only the regex patterns produce findings.
    """
    padded_sample = concat(
        lit(" "), regexp_replace("sample", f"[^{re.escape(_ALPHABET)}]", " ")
    )
    bigrams_df = samples.dropna(subset=["sample", "is_random"]).select(
        "is_random",
        explode(regexp_extract_all(padded_sample, lit(r"(?=(.\S))"))).alias("step"),
    )
    counts = np.zeros((2, len(_ALPHABET) + 1, len(_ALPHABET) + 1))
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random), *bigram.encode().translate(_BYTE_TO_STATE)] = count
    ordinary_counts, random_counts = counts
    return SecretModel(
        np.log(
            _estimate_transition_probs(random_counts)
            / _estimate_transition_probs(ordinary_counts)
        )
        * (ordinary_counts.any() and random_counts.any())
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = 2_000, words_per_document: int = 40
) -> DataFrame:
    """Generate labelled training samples from at most `max_documents` texts of an unlabelled corpus.

    Ordinary samples combine corpus words with dates and numbers to resemble identifiers and paths. Random samples are
    digests of the texts, in encodings commonly used for keys.
    """
    sample_rate = min(1.0, 2 * max_documents / max(docs.count(), 1))
    sampled_df = docs.select(
        (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"), "text"
    )
    sampled_df = (
        sampled_df.filter(col("draw") <= sample_rate)
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_df = sampled_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    words = regexp_extract_all(
        col("text").cast("string"), lit(r"(?<![\w+/])([A-Za-z][a-z]{1,40})(?![\w+/])")
    )
    shuffled_words = sort_array(
        transform(words, lambda word, index: struct(F.hash(index), word.alias("word")))
    )
    sampled_df = sampled_df.select(
        F.slice(shuffled_words["word"], 1, words_per_document),
        sha2(text_as_bytes(), 384),
    )
    identifiers_expr = """flatten(zip_with(words, reverse(words), (a, b) -> array(
        a, concat(a, lower(b)), concat(a, initcap(b)), concat('__', a, '_', b), concat('/', a, '-', b, '/', upper(a)),
        upper(concat(a, b, '_', a)), concat(upper(left(b, 3)), initcap(a), pmod(hash(a, b), 100)),
        concat(a, '_', date_from_unix_date(pmod(hash(a), 25000)), '/', b, pmod(hash(b), 10), '-', a),
        concat(pmod(hash(a), 100000), '_', pmod(xxhash64(b), 100000000000)))))"""
    keys_expr = """array(
        digest, upper(digest), base64(unhex(digest)), translate(base64(unhex(reverse(digest))), '+/', '-_'),
        concat(conv(left(digest, 15), 16, 36), conv(right(digest, 15), 16, 36)),
        lower(concat(conv(substr(digest, 16, 15), 16, 36), conv(substr(digest, 31, 15), 16, 36))))"""
    labelled_df = sampled_df.toDF("words", "digest").selectExpr(
        f"stack(2, false, {identifiers_expr}, true, {keys_expr}) AS (is_random, samples)"
    )
    return labelled_df.select(explode("samples").alias("sample"), "is_random")


def find_secrets(
    docs: DataFrame, model: SecretModel, with_names: bool = False
) -> DataFrame:
    """Add a `secrets` column with each finding's `kind`, `start` and `end` (0-based code points, end exclusive).

    Each regex in `SECRET_PATTERNS` is matched left to right without overlaps, and matches below its minimum length are
    dropped. The model adds findings of kind `random`. Findings of different kinds may overlap. They are sorted by
    start, then by pattern order with `random` last. A null or empty text has no findings. Rows are scanned
    independently, without a shuffle.

    Args:
        with_names: Report an assignment's whole match, including the variable name, instead of only its value. The
            minimum length always applies to the value.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_text_features(
        docs, schema, lambda texts: [_scan_texts(model, texts, with_names)]
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous run of findings in `text` with `mask`. Rows without findings pass through unchanged."""
    masked_col = unused_name("masked")
    scanned_df = with_text_features(
        docs, f"{masked_col} string", partial(_redact_batch, model, mask)
    )
    return scanned_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate character transition probabilities, smoothed towards the class-level transition probabilities."""
    state_to_class = np.repeat(
        np.arange(len(_CHAR_CLASSES) + 1), [1, *map(len, _CHAR_CLASSES)]
    )
    one_hot = np.eye(len(_CHAR_CLASSES) + 1)[state_to_class]
    class_counts = one_hot.T @ counts @ one_hot + 1
    class_probs = (class_counts / class_counts.sum(1, keepdims=True) / one_hot.sum(0))[
        np.ix_(state_to_class, state_to_class)
    ]
    char_probs = (counts + len(counts) * class_probs) / (
        counts.sum(1, keepdims=True) + len(counts)
    )
    return (
        _CLASS_SMOOTHING_WEIGHT * class_probs
        + (1 - _CLASS_SMOOTHING_WEIGHT) * char_probs
    )


def _scan_texts(
    model: SecretModel, texts: pa.Array, with_names: bool = False
) -> list[list[tuple[str, int, int]]]:
    findings = [[] for _ in range(len(texts))]
    group_index = 0 if with_names else 1
    for kind, pattern, min_length in SECRET_PATTERNS:
        # Prefilter with Arrow, which finds matching texts quickly but does not return match positions.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(
                pattern, texts[row].as_py().decode(errors="replace"), re.ASCII
            )
            findings[row] += [
                (kind, *match.span(group_index))
                for match in matches
                if len(match[1]) >= min_length
            ]
    for row, start, end in _find_random_tokens(model, texts):
        findings[row].append((RANDOM_KIND, start, end))
    return [sorted(spans, key=lambda span: span[1]) for spans in findings]


def _find_random_tokens(
    model: SecretModel, texts: pa.Array
) -> list[tuple[int, int, int]]:
    """Return the (row, start, end) of each token that the model classifies as random."""
    # Pad every text with spaces so that tokens never span texts and each token starts from state 0.
    buffer = b" ".join([b"", *texts.to_pylist(), b""])
    offsets = flatten(texts)[1] + np.arange(len(texts) + 1)
    states = np.frombuffer(buffer.translate(_BYTE_TO_STATE), np.uint8)
    starts, ends = (np.flatnonzero(np.diff(states > 0)) + 1).reshape(-1, 2).T
    long_enough = ends - starts >= model.min_length
    starts = starts[long_enough]
    ends = ends[long_enough]
    positions = concat_ranges(starts, ends - starts)
    scores = np.add.reduceat(
        model.log_ratios[states[positions - 1], states[positions]],
        sizes_to_offsets(ends - starts)[:-1],
    )
    starts = starts[scores >= model.min_evidence]
    ends = ends[scores >= model.min_evidence]

    tokens, byte_offset, char_offset = [], 0, 0
    for row, start, end in zip(
        np.searchsorted(offsets, starts, "right") - 1, starts, ends
    ):
        if byte_offset <= offsets[row]:
            byte_offset, char_offset = offsets[row] + 1, 0
        byte_offset, char_offset = start, char_offset + len(
            buffer[byte_offset:start].decode(errors="replace")
        )
        if len(set(buffer[start:end])) >= model.min_distinct:
            tokens.append((row, char_offset, char_offset + end - start))
    return tokens


def _redact_batch(model: SecretModel, mask: str, texts: pa.Array) -> list:
    def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
        segments = [text[: spans[0][1]]]
        masked_end = spans[0][2]
        for _, start, end in spans:
            if start > masked_end:
                segments.append(text[masked_end:start])
            masked_end = max(masked_end, end)
        return mask.join([*segments, text[masked_end:]])

    texts_with_spans = zip(texts, _scan_texts(model, texts))
    return [
        [
            mask_spans(text.as_py().decode(errors="replace"), spans) if spans else None
            for text, spans in texts_with_spans
        ]
    ]
