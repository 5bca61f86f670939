import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from sheetmill.llm.queries import language_model_scores

START, END = ("start",), ("end",)


def reference_tokenize(text: str | None) -> list:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


class ReferenceKneserNey:
    """Pure-Python reference implementation of an n-gram model with modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(
            token for text in texts for token in reference_tokenize(text)
        )
        self.counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 1, -1):
            self.counts.update([ngram[1:] for ngram in self.counts if len(ngram) == n])
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            n: self.estimate([count_of_counts[n, k] for k in range(5)])
            for n in range(1, order + 1)
        }
        self.totals = Counter()
        self.left_over = defaultdict(float)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.left_over[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def estimate(n: list[int]) -> list[float]:
        discounts = (
            [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(n[1:])
            else [0]
        )
        return [0, *discounts] if min(discounts) > 0 else [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        padded = (START, *reference_tokenize(text))
        return [
            padded[max(end - self.order, 0) : end] for end in range(2, len(padded) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.left_over[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_model_beats_unigram_baseline_on_held_out_text(spark, usual_dir):
    held_out = language_model_scores(spark, usual_dir).filter("held_out")
    assert held_out.selectExpr("sum(score) > sum(base_score)").first()[0]
