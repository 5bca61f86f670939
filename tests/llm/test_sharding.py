import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr, substring

from sheetmill.llm.queries import mixed_shards
from sheetmill.llm.sharding import interleave_shards


@pytest.fixture
def skewed(spark):
    """Return skewed documents: one source with half of the rows, 800 single-row sources, and a null source."""
    source = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id < 1600 THEN concat('tiny', id) WHEN id % 3 > 0 THEN 'warm' END"
    return spark.range(4_003).selectExpr(
        "id AS doc_id", "'same text' AS text", f"{source} AS source"
    )


def test_each_shard_preserves_source_distribution(skewed):
    rows = (
        interleave_shards(skewed, 7)
        .select("shard", substring("source", 1, 4))
        .collect()
    )
    per_shard = Counter(map(tuple, rows))
    totals = Counter(src for _, src in rows)
    for shard in range(7):
        assert all(
            abs(per_shard[shard, src] / (len(rows) / 7) - totals[src] / len(rows))
            < 0.04
            for src in totals
        )

    counts = (
        interleave_shards(skewed.where("doc_id >= 1600"), 7)
        .groupBy("source", "shard")
        .count()
    )
    assert (
        counts.groupBy("source")
        .agg(expr("max(count) - min(count) AS spread"))
        .where("spread > 2")
        .isEmpty()
    )


def test_assignments_depend_on_seed_not_input_partitioning(skewed, cluster_sized):
    def get_assignments(df, seed):
        return sorted(
            interleave_shards(df, 4, seed=seed)
            .select("doc_id", "shard", "slot")
            .collect()
        )

    assert (
        get_assignments(skewed, 1)
        == get_assignments(skewed.repartition(13), 1)
        != get_assignments(skewed, 2)
    )


def test_assignments_are_independent_of_shuffle_partition_count(spark):
    def get_assignments(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs = session.range(500).selectExpr(
            "id AS doc_id", "'same text' AS text", "string(id % 3) AS source"
        )
        return sorted(interleave_shards(docs, 4).collect())

    assert get_assignments(2) == get_assignments(5)


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    docs = spark.range(6_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'' AS text", "'web' AS source"
    )
    rows = interleave_shards(docs, 4).collect()
    assert sorted(row[-2:] for row in rows) == [
        (shard, slot) for shard in range(4) for slot in range(1_500)
    ]
    duplicate_counts = Counter(row.shard for row in rows if row.doc_id is None)
    assert all(400 < duplicate_counts[shard] < 600 for shard in range(4))


def test_plan_has_no_python_udfs_or_single_partition_exchange(skewed, capsys):
    interleave_shards(skewed, 8).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
