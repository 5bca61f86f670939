"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text, with no negative examples.

Training minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). Given the class prior `p` (the fraction of good text), positives `P` and unlabelled texts `U`, the risk is

    p * loss(P as good) + max(0, loss(U as bad) - p * loss(P as bad)).

For a linear model with logistic loss this is the maximum of two convex functions, so Newton's method converges in a
few steps. Each step is one Spark pass over the materialized features of all training texts, without sampling.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sheetmill.llm.arrays import (
    build_binary_array,
    flatten,
    offsets_to_parent_indices,
    find_run_offsets,
    splitmix64,
    split_words,
)
from sheetmill.llm.frames import (
    with_text_features,
    map_batches,
    materialize_to_scratch,
    unused_name,
)
from sheetmill.scratch import scratch_scope

# Each class gives one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&~^",
    "|<>\\{}[]",
    "".join(chr(code) for code in range(32) if not chr(code).isspace()),
)
# Byte features saturate, reaching 0.5 at this ratio, so that very low and very high ratios are on a comparable scale.
_HALF_SATURATION_RATIO = 0.05
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 25
# Smoothing terms added to the ratio denominators, so that very short texts do not produce extreme values.
_PADDING_BYTES, _PADDING_WORDS = 20, 8
_NUM_WORD_FEATURES = 5
_NUM_FEATURES = 1 + len(_BYTE_CLASSES) + _NUM_WORD_FEATURES

_INITIAL_PRIOR = 0.5
# Below this many positives the L2 penalty rises steeply, keeping scores near 0.5 so that noise does not reject texts.
_MIN_POSITIVES = 16
_NUM_SCORE_BINS = 1_000
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Feature weights (intercept first) and the class prior, which is the estimated fraction of good text."""

    weights: np.ndarray
    prior: float


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    ridge: float = 0.004,
) -> QualityModel:
    """Fit a model using all of `docs` as unlabelled examples and those whose `doc_id` is in `trusted` as positives.

    IDs in `trusted` are deduplicated, and null IDs match nothing. If there are no positives, training is skipped and
    the model scores every text 0.5.

    Args:
        prior: The fraction of good documents in `docs`. Estimated from the data if omitted.
        ridge: The base L2 penalty, which is divided by the square root of the number of positives.
    """
    with scratch_scope(docs.sparkSession):
        training_df, weights = _build_training_set(docs, trusted), np.zeros(
            _NUM_FEATURES
        )
        if training_df.filter("positive").isEmpty():
            return QualityModel(weights, _INITIAL_PRIOR if prior is None else prior)
        if prior is None:
            # Estimating the prior only needs a ranking of the texts, which is roughly the same for any initial prior.
            weights = _minimise_risk(training_df, _INITIAL_PRIOR, ridge, weights)
            prior = _estimate_prior(training_df, weights)
        return QualityModel(_minimise_risk(training_df, prior, ridge, weights), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add the probability that each text is good. It depends only on the text, and null is scored as empty text."""
    return with_text_features(
        docs,
        f"{name} double",
        lambda texts: [_sigmoid(extract_text_features(texts) @ model.weights)],
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, with their columns unchanged."""
    score_col = unused_name("score")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent features per text.

    The columns are a constant 1 for the intercept, the byte-class ratios, and the word length and repetition ratios.
    """
    data, offsets = flatten(texts)
    class_membership = np.array(
        [
            [chr(byte) in byte_class for byte_class in _BYTE_CLASSES]
            for byte in range(256)
        ],
        np.int64,
    )
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_ratios = (
        histograms @ class_membership / (np.diff(offsets)[:, None] + _PADDING_BYTES)
    )

    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_lengths = np.diff(flatten(words.terms)[1])[words.ids]
    keys = text_indices << 32 | words.ids
    sorted_keys = np.sort(keys)
    run_offsets = find_run_offsets(sorted_keys)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_word_repeats, sorted_keys[run_offsets[:-1]] >> 32, np.diff(run_offsets) - 1
    )

    hashes = splitmix64(keys.view(np.uint64))
    trigram_hashes = splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    sort_order = np.argsort(trigram_hashes)
    repeated_trigrams = sort_order[1:][
        trigram_hashes[sort_order[1:]] == trigram_hashes[sort_order[:-1]]
    ]
    word_selectors = (
        word_lengths <= _SHORT_WORD_BYTES,
        word_lengths >= _LONG_WORD_BYTES,
        np.flatnonzero(keys[1:] == keys[:-1]),
    )
    counts = [
        np.bincount(text_indices[selector], minlength=len(texts))
        for selector in (*word_selectors, repeated_trigrams)
    ]
    word_ratios = np.column_stack([*counts, max_word_repeats]) / (
        np.diff(words.bounds)[:, None] + _PADDING_WORDS
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            byte_ratios / (byte_ratios + _HALF_SATURATION_RATIO),
            word_ratios,
        ]
    )


def _build_training_set(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    features_df = with_text_features(
        docs.select("doc_id", "text"), "features binary", _extract_packed_features
    )
    labels_df = materialize_to_scratch(
        trusted.select("doc_id", lit(True).alias("positive")).distinct(), "trusted-ids"
    )
    return materialize_to_scratch(
        features_df.join(labels_df, "doc_id", "left")
        .select("features", "positive")
        .fillna(False),
        "examples",
    )


def _extract_packed_features(texts: pa.Array) -> list:
    return [
        build_binary_array(
            extract_text_features(texts).astype("<f4").tobytes(),
            4 * _NUM_FEATURES * np.arange(len(texts) + 1),
        )
    ]


def _unpack_training_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = (
        flatten(batch["features"])[0]
        .view("<f4")
        .reshape(-1, _NUM_FEATURES)
        .astype(float)
    )
    return features, batch["positive"].to_numpy(zero_copy_only=False)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class _LossStats(NamedTuple):
    """Mean logistic loss of labelling `size` texts as negative, with its gradient, Hessian and the feature means."""

    size: float
    value: float
    gradient: np.ndarray
    hessian: np.ndarray
    mean: np.ndarray


def _compute_losses(training_df: DataFrame, weights: np.ndarray) -> list[_LossStats]:
    """Return the loss statistics for the positives and for the unlabelled texts, in that order."""

    def sum_loss_terms(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        scores = _sigmoid(margins)
        hessian = features.T * (scores * (1 - scores)) @ features
        return np.concatenate(
            [
                [np.logaddexp(0, margins).sum()],
                features.sum(0),
                scores @ features,
                hessian.ravel(),
            ]
        )

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = np.zeros(2 * (_NUM_FEATURES + 1) ** 2)
        for features, is_positive in map(_unpack_training_batch, batches):
            totals += np.concatenate(
                [sum_loss_terms(features[is_positive]), sum_loss_terms(features)]
            )
        yield [np.arange(len(totals)), totals]

    def to_loss_stats(totals: np.ndarray) -> _LossStats:
        size = totals[1]
        value, mean, gradient, hessian = np.split(
            totals / size, [1, 1 + _NUM_FEATURES, 1 + 2 * _NUM_FEATURES]
        )
        return _LossStats(
            size,
            value[0],
            gradient,
            hessian.reshape(_NUM_FEATURES, _NUM_FEATURES),
            mean,
        )

    rows = (
        map_batches(training_df, "slot int, total double", compute_partial_sums)
        .groupBy("slot")
        .sum("total")
        .collect()
    )
    return [
        to_loss_stats(totals)
        for totals in np.array([total for _, total in sorted(rows)]).reshape(2, -1)
    ]


def _minimise_risk(
    training_df: DataFrame, prior: float, ridge: float, weights: np.ndarray
) -> np.ndarray:
    best_risk, step = np.inf, np.zeros(_NUM_FEATURES)
    for _ in range(_MAX_ITERATIONS):
        risk, next_step, expected_decrease = _newton_step(
            *_compute_losses(training_df, weights + step), weights + step, prior, ridge
        )
        if risk > best_risk + _TOLERANCE:
            step = step / 2
            continue
        best_risk = risk
        weights = weights + step
        step = next_step
        if expected_decrease < _TOLERANCE:
            break
    return weights


def _newton_step(
    positives: _LossStats,
    unlabelled: _LossStats,
    weights: np.ndarray,
    prior: float,
    ridge: float,
) -> tuple[float, np.ndarray, float]:
    """Return the non-negative risk at `weights`, the step minimising its quadratic model, and the expected decrease.

    `max(0, x)` equals the maximum of `alpha * x` over `alpha` in [0, 1], so the step uses the worst-case `alpha`.
    """
    penalty = ridge * (positives.size**-0.5 + (_MIN_POSITIVES / positives.size) ** 4)
    positive_risk = (
        prior * (positives.value - positives.mean @ weights)
        + penalty * weights @ weights / 2
    )
    positive_gradient = (
        prior * (positives.gradient - positives.mean) + penalty * weights
    )
    negative_risk = unlabelled.value - prior * positives.value

    def minimise_quadratic(alpha: float) -> tuple[float, np.ndarray]:
        gradient = positive_gradient + alpha * (
            unlabelled.gradient - prior * positives.gradient
        )
        hessian = (
            (1 - alpha) * prior * positives.hessian
            + alpha * unlabelled.hessian
            + penalty * np.eye(_NUM_FEATURES)
        )
        step = -np.linalg.solve(hessian, gradient)
        return positive_risk + alpha * negative_risk + gradient @ step / 2, step

    expected_risk, step = max(
        map(minimise_quadratic, np.linspace(0, 1, 501)),
        key=lambda candidate: candidate[0],
    )
    risk = positive_risk + max(0.0, negative_risk)
    return risk, step, risk - expected_risk


def _estimate_prior(training_df: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior by best-bin estimation.

    See Garg et al., "Mixture Proportion Estimation and PU Learning" (2021). Above some score threshold nearly all texts
    are good, so the fraction of unlabelled texts above it equals the prior times the fraction of positives above it.
    Overestimating the prior would force bad texts to pass, so the sampling error is subtracted from the estimate. An
    estimate that is small relative to that error is unreliable and is clipped to a lower bound.
    """

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for features, is_positive in map(_unpack_training_batch, batches):
            yield [
                is_positive,
                (_sigmoid(features @ weights) * _NUM_SCORE_BINS).astype(np.int32),
            ]

    counts = np.zeros((2, _NUM_SCORE_BINS + 1))
    histogram_df = (
        map_batches(training_df, "positive boolean, bin int", bin_scores)
        .groupBy("positive", "bin")
        .count()
    )
    for is_positive, score_bin, count in histogram_df.collect():
        counts[:, _NUM_SCORE_BINS - score_bin] += count, count * is_positive
    unlabelled_above, positives_above = counts.cumsum(1) / counts.sum(1, keepdims=True)
    sampling_error = np.sqrt(0.25 / counts.sum(1)).sum()
    candidate_bins = np.flatnonzero(positives_above)
    best_bin = candidate_bins[
        np.argmin(
            (unlabelled_above[candidate_bins] + 3 * sampling_error)
            / positives_above[candidate_bins]
        )
    ]
    estimate = (unlabelled_above[best_bin] - sampling_error) / positives_above[best_bin]
    return float(np.clip(estimate, min(3 * sampling_error, _INITIAL_PRIOR), 0.99))
