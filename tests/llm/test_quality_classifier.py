import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when
from sheetmill.llm.queries import quality_scores
from sheetmill.llm.tables import QUALITY_FOLD, train_quality_model


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_held_out_recall_meets_thresholds(spark, data_root, scale):
    labels = spark.read.parquet(f"{data_root / scale}/labels.parquet")
    predictions = (
        quality_scores(spark, str(data_root / scale))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recall = dict(
        predictions.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] >= 0.98 and recall.get(0, 1) >= 0.9


def test_training_ignores_held_out_and_negative_labels(spark, usual_dir):
    docs, labels = (
        spark.read.parquet(f"{usual_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    altered_quality = when(QUALITY_FOLD.holds(), 1 - col("quality")).otherwise(
        nullif("quality", lit(0))
    )
    models = [
        train_quality_model(docs, df)
        for df in (labels, labels.withColumn("quality", altered_quality))
    ]
    assert np.allclose(models[0].weights, models[1].weights)
