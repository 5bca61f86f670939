"""A naive Bayes classifier that stores its model in DataFrames.

Training is one aggregation and scoring is one join, so neither the vocabulary nor the label set has to
fit on one machine. Examples are passed in long format: each row holds the key columns and one `token`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sheetmill.scratch import stage

# Store log weights as fixed-point integers so that sums do not depend on task completion order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class TokenModel:
    """A trained naive Bayes classifier.

    Attributes:
        priors: One row per `label`, with its fraction of the examples (`share`) and its log prior (`prior`).
        weights: One row per `token`, with an `evidence` array of the `weight` and `prior` of each co-occurring `label`.
        weights_per_task: Approximate number of weights summed per prediction task, which bounds task memory.
    """

    priors: DataFrame
    weights: DataFrame
    weights_per_task: int = 1_000_000

    @classmethod
    def fit(cls, labels: DataFrame, tokens: DataFrame) -> "TokenModel":
        """Train on one `label` row per example and one (`label`, `token`) row per token of each example.

        Each token's label distribution is smoothed towards the priors with a total pseudocount of one. All labels
        that never co-occur with the token then get the same penalty, so they do not need to be stored.
        """
        label_counts = labels.groupBy("label").count()
        label_shares = label_counts.select(
            "label",
            (
                label_counts["count"] / label_counts.select(F.sum("count")).scalar()
            ).alias("share"),
        )
        priors = stage(
            label_shares.withColumn(
                "prior", expr(f"bigint(ln(share) * {_FIXED_POINT_SCALE})")
            ),
            "priors",
        )
        weights = (
            tokens.groupBy("token", "label")
            .count()
            .join(priors, "label")
            .selectExpr(
                "token",
                "label",
                "prior",
                f"bigint(log1p(count / share) * {_FIXED_POINT_SCALE}) AS weight",
            )
            .groupBy("token")
            .agg(collect_list(struct("label", "prior", "weight")).alias("evidence"))
        )
        return cls(priors, stage(weights, "weights"))

    def predict(
        self,
        examples: DataFrame,
        tokens: DataFrame,
        key_cols: Sequence[str],
        emphasis: str = "1",
    ) -> DataFrame:
        """Add a `predicted` label to each example, falling back to the majority class if its tokens are uninformative.

        A high-frequency token, such as a legal form, produces a score for every label on most examples. To avoid
        shuffling those scores, examples are hash-partitioned by key and a token's evidence is shuffled once to each
        partition containing the token. Scores are then expanded only inside the task that selects the top labels for
        that partition. The number of partitions scales with the workload.

        Args:
            emphasis: A SQL expression over `tokens` giving the multiplier for each token's weight.
        """
        majority_class = self.priors.selectExpr(
            "max(struct(prior AS score, label))"
        ).scalar()
        num_partitions = self._count_slices(tokens)
        token_occurrences = (
            tokens.selectExpr(*key_cols, "token", f"{emphasis} AS emphasis")
            .withColumn(
                "slice", pmod(xxhash64(*key_cols), lit(num_partitions)).cast("int")
            )
            .repartition(num_partitions, "slice", "token")
            .groupBy("slice", "token")
            .agg(collect_list(struct(*key_cols, "emphasis")).alias("mentions"))
        )
        top_labels = (
            token_occurrences.join(self.weights, "token")
            .repartitionById(num_partitions, "slice")
            .select("slice", "evidence", inline("mentions"))
            .select("slice", *key_cols, "emphasis", inline("evidence"))
            .groupBy("slice", *key_cols, "label")
            .agg(expr("max(prior) + sum(weight * emphasis) AS score"))
            .groupBy("slice", *key_cols)
            .agg(expr("max(struct(score, label)) AS best"))
            .drop("slice")
        )
        scored = examples.join(top_labels, list(key_cols), "left")
        return scored.withColumn(
            "predicted", greatest("best", majority_class)["label"]
        ).drop("best")

    def _count_slices(self, tokens: DataFrame) -> int:
        token_counts = (
            tokens.groupBy("token").count().join(self.weights, "token", "left")
        )
        num_weights = (
            token_counts.selectExpr(
                "sum(count * coalesce(array_size(evidence), 1))"
            ).first()[0]
            or 0
        )
        return max(
            tokens.sparkSession.sparkContext.defaultParallelism,
            ceil(num_weights / self.weights_per_task),
        )
