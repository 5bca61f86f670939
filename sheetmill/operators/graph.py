"""Connected components and shortest paths for graphs given as integer `src`, `dst` edge lists.

Each step takes a minimum per node, which benefits from map-side aggregation, and joins a staged table, which
Spark broadcasts if it is small and otherwise splits on skewed keys. A node's neighbours are never joined to
each other, so the cost of a high-degree node is linear in its edges.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from sheetmill.scratch import stage
from sheetmill.threads import run_concurrently

# Without a limit, shortcuts on a cycle would keep doubling indefinitely.
_MAX_SHORTCUT_LENGTH = 2**40
_STEPS_PER_COMPACTION = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Each iteration roughly halves the longest chain.
    """
    # Invariant: every edge points from the larger node ID to the smaller one.
    edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    edges = stage(edges.distinct(), "edges")
    while True:
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes = adjacency.groupBy("node").agg(
            expr("least(node, min(other)) AS root"),
            expr("min(other) < node AND count(*) > 1 AS unsettled"),
        )
        nodes = stage(nodes, "nodes")
        if nodes.filter("unsettled").isEmpty():
            return edges.toDF("node", "root")
        large_star = stage(
            edges.join(nodes, edges.low == nodes.node)
            .select("high", "root")
            .distinct(),
            "large-star",
        )
        min_roots = stage(
            large_star.groupBy("high").agg(F.min("root").alias("low")), "least-roots"
        )
        small_star = large_star.join(min_roots, "high").selectExpr(
            "IF(root = low, high, root) AS high", "low"
        )
        edges = stage(small_star.distinct(), "small-star")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` and the `distance` in hops.

    Ties go to the smallest origin. Improved labels are propagated until convergence. Along chains they also
    follow shortcuts that double in length at each step (pointer jumping), so the number of steps is
    logarithmic in the chain length.

    Args:
        edges: Undirected edges, each listed once.
        origins: The nodes to measure distances from, in a `node` column.
    """
    spark = edges.sparkSession
    bidirectional = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "1L AS length"
    )
    seeds = origins.distinct().selectExpr("node", "0L AS distance", "node AS origin")
    arcs, seeds = run_concurrently(
        spark, partial(stage, bidirectional, "arcs"), partial(stage, seeds, "origins")
    )
    # Nodes that no shortest path needs to pass through are only included in the first and last steps.
    inner_nodes = stage(_find_inner_nodes(arcs), "inner-nodes")
    core = arcs.join(inner_nodes, "src", "left_semi").join(
        inner_nodes.toDF("dst"), "dst", "left_semi"
    )
    core, improved = run_concurrently(
        spark, partial(stage, core, "core"), partial(_spread, seeds, seeds, arcs)
    )
    labels = stage(
        _min_label_per_node(
            _propagate_until_converged(seeds.union(improved), improved, core)
        ),
        "settled",
    )
    return _min_label_per_node(labels.union(_spread(labels, labels, arcs)))


def _find_inner_nodes(arcs: DataFrame) -> DataFrame:
    """Return the non-leaf nodes, deduplicating degree-2 nodes that connect the same two neighbours."""
    nodes = arcs.groupBy("src").agg(
        count("*").alias("degree"), expr("array(min(dst), max(dst)) AS ends")
    )
    dedup_key = expr("IF(degree = 2, ends, array(src))")
    return (
        nodes.filter("degree > 1")
        .groupBy(dedup_key)
        .agg(F.min("src").alias("src"))
        .select("src")
    )


def _propagate_until_converged(
    labels: DataFrame, improved: DataFrame, arcs: DataFrame
) -> DataFrame:
    chain_nodes = stage(arcs.groupBy("src").count().filter("count = 2"), "links")
    chain_arcs = stage(arcs.join(chain_nodes, "src", "left_semi"), "shortcuts")
    shortcuts = chain_arcs.selectExpr("*", "dst AS second", "src AS last_but_one")
    steps = 0
    while not improved.isEmpty():
        propagate = partial(_spread, labels, improved, arcs)
        improved, shortcuts = run_concurrently(
            arcs.sparkSession, propagate, partial(_double_shortcuts, shortcuts)
        )
        labels, steps = labels.union(improved), steps + 1
        if steps % _STEPS_PER_COMPACTION == 0:
            labels = stage(_min_label_per_node(labels), "labels")
        if shortcuts is not None:
            arcs = arcs.unionByName(shortcuts.select(*arcs.columns))
    return labels


def _spread(labels: DataFrame, improved: DataFrame, arcs: DataFrame) -> DataFrame:
    """Propagate labels from the `improved` nodes to their neighbours and stage only those that improve on `labels`."""
    candidates = arcs.join(improved, expr("src = node")).selectExpr(
        "dst", "distance + length", "origin", "true"
    )
    # On a tie the existing label sorts first, so only strict improvements propagate further.
    best_labels = _min_label_per_node(
        labels.withColumn("offered", lit(False)).union(candidates)
    )
    return stage(best_labels.filter("offered").drop("offered"), "improved")


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("node")
        .agg(F.min(struct(*labels.columns[1:])).alias("best"))
        .select("node", "best.*")
    )


def _double_shortcuts(shortcuts: DataFrame | None) -> DataFrame | None:
    """Extend each shortcut with the next one, without backtracking. Return None if none can be extended.

    Shortcuts start only at degree-2 nodes, so each has at most one continuation.
    """
    if shortcuts is None:
        return None
    join_condition = expr("near.dst = far.src AND near.last_but_one <> far.second")
    doubled = (
        shortcuts.alias("near")
        .join(shortcuts.alias("far"), join_condition)
        .selectExpr(
            "near.src",
            "far.dst",
            "near.length + far.length AS length",
            "near.second",
            "far.last_but_one",
        )
        .filter(f"length < {_MAX_SHORTCUT_LENGTH}")
    )
    doubled = stage(doubled, "shortcuts")
    return None if doubled.isEmpty() else doubled
