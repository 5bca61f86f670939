"""Test the naive Bayes classifier against a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

from sheetmill.learning.bayes import TokenModel
from tests.support.compare import assert_same_rows, make_df
from tests.test_query_plans import explain


def test_partition_count_scales_with_workload_without_changing_predictions(spark):
    rng = random.Random(1)
    labels = rng.choices("abcde", k=60)
    training_tokens = [
        (label, token)
        for label in labels
        for token in ("shared", f"word {rng.randrange(20)}")
    ]
    tokens = [(doc_id, "shared", 1) for doc_id in range(100)]
    tokens += [
        (rng.randrange(110), f"word {rng.randrange(25)}", rng.randint(1, 3))
        for _ in range(200)
    ]
    tokens += [*tokens[-50:], (111, None, 1), (112, "unknown", 1)]
    priors = {label: count / len(labels) for label, count in Counter(labels).items()}
    counts = Counter(training_tokens)

    def score(doc_id: int, label: str) -> int:
        weights = (
            int(math.log1p(counts[label, token] / priors[label]) * 1e6) * multiplier
            for token_doc_id, token, multiplier in tokens
            if token_doc_id == doc_id
        )
        return int(math.log(priors[label]) * 1e6) + sum(weights)

    model = TokenModel.fit(
        make_df(spark, "label string", zip(labels)),
        make_df(spark, "label string, token string", training_tokens),
    )
    result_df = replace(model, weights_per_task=20).predict(
        spark.range(115),
        make_df(spark, "id long, token string, times int", tokens),
        ["id"],
        emphasis="times",
    )
    matched_weight_count = sum(
        (label, token) in counts for _, token, _ in tokens for label in priors
    )
    assert (
        int(re.search(r"passthrough\(.*, (\d+)\)", explain(result_df))[1])
        >= matched_weight_count / 20
    )
    expected = [
        (doc_id, max((score(doc_id, label), label) for label in priors)[1])
        for doc_id in range(115)
    ]
    assert_same_rows(result_df, expected)
