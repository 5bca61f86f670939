import base64
import random
import re
from collections import Counter

from pyspark.sql.functions import expr

from sheetmill.llm.quality_rules import apply_quality_rules
from sheetmill.llm.queries import compression_verdicts


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    dup_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * dup_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        dup_lines,
        dup_words,
        failed,
    )


def test_default_thresholds_keep_all_high_quality_documents(spark, large_dir):
    positive_labels = spark.read.parquet(f"{large_dir}/labels.parquet").filter(
        "quality = 1"
    )
    results = apply_quality_rules(
        spark.read.parquet(f"{large_dir}/documents.parquet").join(
            positive_labels, "doc_id"
        )
    )
    assert results.filter("NOT base_failed AND NOT kept").isEmpty()


def test_fitted_thresholds_reject_low_quality_documents_that_pass_word_rules(
    spark, large_dir
):
    results = compression_verdicts(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    keep_rate = dict(
        results.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rate[1] > 0.995 and keep_rate[0] < 0.7
