"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts every n-gram in the training texts, without pruning. Each order is stored as sorted hash arrays and
provides the continuation counts and context totals for the next lower order. Scoring needs no shuffle or broadcast:
workers memory-map the arrays, and the operating system shares and evicts their pages.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end-of-text token is appended.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sheetmill.folders import HadoopDirectory
from sheetmill.llm.arrays import split_words
from sheetmill.llm.frames import (
    with_text_features,
    map_batches,
    materialize_to_scratch,
    get_shuffle_partitions,
    text_as_bytes,
    iter_text_slices,
    count_text_bytes,
)
from sheetmill.llm.hash_arrays import ShardedHashTable, MmapCache, hash_rows
from sheetmill.llm.ngram_counts import (
    Columns,
    serialize_empty_counts,
    narrowed,
    serialize_partial_counts,
    merge_partial_counts,
)
from sheetmill.scratch import scratch_path, scratch_scope

# Word ID 0 is reserved for out-of-vocabulary words, and ID 1 for start-of-text padding.
_START, _FIRST_WORD = 1, 2
_VOCABULARY_TABLE = 0
# Below the highest order, an n-gram's count is followed by its context statistics: the total count of the words that
# follow it, and how many of those words have a count of 1, 2, and 3 or more.
_NUM_CONTEXT_VALUES = 4
# Fallback for when the counts of counts give no valid discounts, as in tiny corpora.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SLICE_BYTES = 10 * 2**20
_METADATA_FILE = "model.json"
_PARTIAL_COUNTS_SCHEMA = "shard int, parcel binary"

# Writes one shard given its ID, hashes, keys and summed values. Returns the counts written and the serialized partial
# counts for the next table.
_ShardWriter = Callable[
    [int, np.ndarray, Columns, Columns], tuple[np.ndarray, list[tuple[int, bytes]]]
]


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for the stored count tables. Table 0 is the vocabulary, and table `n` holds the n-grams.

    Attributes:
        tallies: For each table, the total count, followed by the number of entries with a count of 1, 2, 3, 4, and
            5 or more.
    """

    folder: str
    order: int
    shards: int
    tallies: tuple[list[int], ...] = ()

    @property
    def train_tokens(self) -> int:
        return self.tallies[_VOCABULARY_TABLE][0]

    @property
    def distinct_tokens(self) -> int:
        return sum(self.tallies[_VOCABULARY_TABLE][1:])

    def table(self, table_id: int) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.folder}/table-{table_id}",
            self.shards,
            kept_bits=64 if table_id <= 1 else 32,
        )

    def look_up(
        self, files: MmapCache, table_id: int, keys: Columns, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.table(table_id).look_up(files, hash_rows(keys), width)

    def discounts(self, order: int) -> np.ndarray:
        """Return the Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more."""
        counts_of_counts = np.array(self.tallies[order][1:5], float)
        if counts_of_counts.all():
            counts = np.arange(1, 4)
            estimated = (
                counts
                - (counts + 1)
                * counts_of_counts[0]
                / (counts_of_counts[0] + 2 * counts_of_counts[1])
                * counts_of_counts[1:]
                / counts_of_counts[:-1]
            )
            if (estimated > 0).all():
                return np.append(0, estimated)
        return np.append(0, _DEFAULT_DISCOUNTS)


def train_language_model(
    docs: DataFrame,
    path: str | None = None,
    order: int = 3,
    shard_bytes: int = 6 * 2**20,
) -> LanguageModel:
    """Count the n-grams of all texts and write the model to a new directory. Duplicate rows are all counted.

    Args:
        path: Output directory. Defaults to a scratch directory that lasts for the lifetime of the application.
        shard_bytes: Target bytes of input text per table shard, which bounds the memory used by each task.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    model_dir = HadoopDirectory(spark, path or scratch_path(spark, "language-model"))
    if model_dir.names():
        raise FileExistsError(f"{model_dir.location} is not empty")
    texts_df = docs.select(text_as_bytes().alias("text"))
    model = LanguageModel(
        model_dir.location,
        order,
        max(get_shuffle_partitions(spark), count_text_bytes(texts_df) // shard_bytes),
    )

    def compute_partial_counts(count_fn: Callable[[pa.Array], list]) -> DataFrame:
        def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for column in (batch["text"] for batch in batches):
                yield from (
                    list(zip(*count_fn(column[row_slice])))
                    for row_slice in iter_text_slices(column, _SLICE_BYTES)
                )

        return map_batches(texts_df, _PARTIAL_COUNTS_SCHEMA, count_batches)

    with scratch_scope(spark):
        model, _ = _build_count_table(
            model,
            compute_partial_counts(partial(_count_words, model)),
            1,
            partial(_write_vocabulary_shard, model),
        )
        partial_counts_df = compute_partial_counts(
            partial(_count_ngrams, model, MmapCache())
        )
        for n in range(order, 0, -1):
            model, partial_counts_df = _build_count_table(
                model, partial_counts_df, n, partial(_write_ngram_shard, model)
            )
    model_dir.create_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    model_dir = HadoopDirectory(spark, path)
    return LanguageModel(
        **json.loads(model_dir.read_text(_METADATA_FILE))
        | {"folder": model_dir.location}
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score` (log10 probability), `perplexity`, `n_tokens` and `n_known` (in-vocabulary tokens) for each text.

    Also adds `base_score`, the log10 probability under a baseline unigram model with add-one smoothing. Both models
    map all out-of-vocabulary words to a single token. A null or empty text contains only the end-of-text token. A
    model trained on no rows assigns probability 1 to every text.
    """
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored_df = with_text_features(
        docs, schema, partial(_score_batch, model, MmapCache()), _SLICE_BYTES
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


def _build_count_table(
    model: LanguageModel,
    partial_counts_df: DataFrame,
    num_key_columns: int,
    write_shard: _ShardWriter,
) -> tuple[LanguageModel, DataFrame]:
    """Merge and write each shard's partial counts. Return the updated model and the next table's partial counts."""

    def build_shard(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        counts, next_partial_counts = write_shard(
            shard, *merge_partial_counts(group["parcel"], num_key_columns)
        )
        shard_stats = [
            int(counts.sum()),
            *np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:].tolist(),
        ]
        rows = [
            {"shard": shard, "tally": shard_stats},
            *(
                {"shard": target_shard, "parcel": payload}
                for target_shard, payload in next_partial_counts
            ),
        ]
        fields = {
            "shard": pa.int32(),
            "parcel": pa.binary(),
            "tally": pa.list_(pa.int64()),
        }
        return pa.Table.from_pylist(rows, pa.schema(fields))

    # Write a file for every shard, even an empty one, so that a missing file is always an error.
    num_columns = num_key_columns + (
        1 if len(model.tallies) < 2 else 1 + _NUM_CONTEXT_VALUES
    )
    empty_counts_df = partial_counts_df.sparkSession.range(model.shards).select(
        col("id").cast("int"), lit(serialize_empty_counts(num_columns))
    )
    grouped_by_shard = partial_counts_df.union(empty_counts_df).groupBy("shard")
    result_df = materialize_to_scratch(
        grouped_by_shard.applyInArrow(
            build_shard, f"{_PARTIAL_COUNTS_SCHEMA}, tally array<long>"
        ),
        "parcels",
    )
    table_stats = list(
        result_df.select([F.sum(result_df.tally[i]) for i in range(6)]).first()
    )
    # The vocabulary is built first, then the orders from highest to lowest, so insert each right after table 0.
    model = replace(
        model, tallies=(*model.tallies[:1], table_stats, *model.tallies[1:])
    )
    return model, result_df.filter("parcel IS NOT NULL").select("shard", "parcel")


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct tokens, each token's index into them, and the token offsets of the texts."""
    words = split_words(texts)
    terms = [*words.terms.to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))
    return (
        hashes,
        np.insert(words.ids, words.bounds[1:], len(terms) - 1),
        words.bounds + np.arange(len(words.bounds)),
    )


def _lag_within_text(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` at the start of a text."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = fill_value
    return lagged


def _count_words(model: LanguageModel, texts: pa.Array) -> list[tuple[int, bytes]]:
    hashes, tokens, _ = _tokenize_texts(texts)
    return serialize_partial_counts(
        model.table(_VOCABULARY_TABLE), [hashes], [np.bincount(tokens)]
    )


def _write_vocabulary_shard(
    model: LanguageModel, shard: int, hashes: np.ndarray, _: Columns, values: Columns
) -> tuple:
    # Assign small IDs to frequent words, since small integers compress well.
    ranks = np.argsort(np.argsort(-values[0].astype(np.int64), kind="stable"))
    model.table(_VOCABULARY_TABLE).write_shard(
        shard, hashes, [_FIRST_WORD + ranks * model.shards + shard, values[0]]
    )
    return values[0], []


def _count_ngrams(
    model: LanguageModel, files: MmapCache, texts: pa.Array
) -> list[tuple[int, bytes]]:
    hashes, tokens, offsets = _tokenize_texts(texts)
    rows, term_row_indices = model.look_up(files, _VOCABULARY_TABLE, [hashes], 2)
    words = [narrowed(rows[term_row_indices, 0])[tokens]]
    while len(words) < model.order:
        words.insert(0, _lag_within_text(words[0], offsets, _START))
    return serialize_partial_counts(
        model.table(model.order), words, [np.ones(len(tokens), np.uint8)]
    )


def _write_ngram_shard(
    model: LanguageModel,
    shard: int,
    hashes: np.ndarray,
    words: Columns,
    values: Columns,
) -> tuple:
    n, counts = len(words), values[0]
    # An n-gram that starts with two padding tokens is really a lower-order n-gram. It is not stored, and its count is
    # passed to the next lower order unchanged.
    is_full_order = words[1] != _START if n > 1 else np.ones(len(counts), bool)
    model.table(n).write_shard(
        shard, hashes[is_full_order], [column[is_full_order] for column in values]
    )
    if n == 1:
        return counts, []

    is_observed = counts > 0
    stored_indices = np.flatnonzero(is_full_order & (counts > 0))
    continuation_counts = np.where(is_full_order, 1, counts)[is_observed]
    context_stats = [
        counts[stored_indices],
        counts[stored_indices] == 1,
        counts[stored_indices] == 2,
        counts[stored_indices] > 2,
    ]
    lower_order_keys = [
        np.concatenate([suffix[is_observed], context[stored_indices]])
        for suffix, context in zip(words[1:], words)
    ]
    lower_order_values = [
        np.pad(continuation_counts, (0, len(stored_indices))),
        *(np.pad(stat, (len(continuation_counts), 0)) for stat in context_stats),
    ]
    return counts[is_full_order], serialize_partial_counts(
        model.table(n - 1), lower_order_keys, lower_order_values
    )


def _score_batch(model: LanguageModel, files: MmapCache, texts: pa.Array) -> list:
    hashes, tokens, offsets = _tokenize_texts(texts)
    rows, term_row_indices = model.look_up(files, _VOCABULARY_TABLE, [hashes], 2)
    word_ids, word_counts = rows[term_row_indices].T
    baseline_log_probs = np.log10(
        (word_counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
    )

    total, n1, n2, *n3_plus = model.tallies[1]
    context_stats = np.array([[total, n1, n2, sum(n3_plus)]])
    context_indices = np.zeros(len(tokens), np.int32)
    probabilities = np.full(len(tokens), 1 / (model.distinct_tokens + 1))
    words = [narrowed(word_ids)[tokens]]
    for n in range(1, model.order + 1):
        width = 1 if n == model.order else 1 + _NUM_CONTEXT_VALUES
        if n == 1:
            rows, term_row_indices = model.look_up(
                files, n, [np.append(word_ids, _START)], width
            )
            row_indices = term_row_indices[tokens]
            start_row_index = term_row_indices[-1]
        else:
            words.insert(0, _lag_within_text(words[0], offsets, _START))
            (rows, row_indices), start_row_index = (
                model.look_up(files, n, words, width),
                0,
            )
        discounts = model.discounts(n)
        totals = np.maximum(context_stats[:, 0], 1)
        backoff_weights = np.where(
            context_stats[:, 0] > 0, context_stats[:, 1:] @ discounts[1:] / totals, 1.0
        )
        discounted_counts = rows[:, 0] - discounts[np.minimum(rows[:, 0], 3)]
        probabilities = (
            discounted_counts[row_indices] / totals[context_indices]
            + backoff_weights[context_indices] * probabilities
        )
        context_stats = rows[:, 1:]
        context_indices = _lag_within_text(row_indices, offsets, start_row_index)

    token_metrics = (
        (word_counts > 0).astype(np.int64)[tokens],
        baseline_log_probs[tokens],
        np.log10(probabilities),
    )
    return [
        np.diff(offsets),
        *(np.add.reduceat(column, offsets[:-1]) for column in token_metrics),
    ]
