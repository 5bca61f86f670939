"""Exact similarity joins for fuzzy name matching, without an all-pairs comparison."""

from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from sheetmill.scratch import stage

# A bucket is oversized if a name would be compared with more than this many others in it.
_CROWD = 32
# Oversized buckets that are not worth splitting are joined in tiles of about this many names per side.
_TILE_SIZE = 256


def build_edit_distance_keys(name: str, looking: bool) -> Column:
    """Build join keys that match query names (`looking=True`) to listed names within edit distance 1.

    Returns an array of (`key`, `distance`) structs. Two names that differ by one insertion, deletion or
    substitution share exactly one key, and names further apart share none. Either side can therefore be
    aggregated by key before the join, no matter how many names share a key. Identical names share the key
    with distance 0, among others.
    """
    own_side, other_side = ("looking", "listed") if looking else ("listed", "looking")
    deletion_expr = f"overlay({name} PLACING '' FROM i FOR 1)"
    positions = f"sequence(1, char_length({name}))"

    def build_key(text_expr: str, distance: int) -> str:
        return f"struct(unhex(md5({text_expr})) AS key, {distance} AS distance)"

    exact_key = build_key(f"'equal ' || {name}", 0)
    insertion_key = build_key(f"'{other_side} ' || {name}", 1)
    deletion_key = build_key(f"'{own_side} ' || {deletion_expr}", 1)
    substitution_key = build_key(f"string(i) || ' ' || {deletion_expr}", 1)
    return expr(f"""concat(
        array({exact_key}, {insertion_key}),
        array_distinct(transform({positions}, i -> {deletion_key})),
        transform({positions}, i -> {substitution_key}))""")


def find_similar_pairs(
    names: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of distinct `name`s whose trigram sets have a Jaccard `similarity` of at least `threshold`.

    Applies prefix filtering (Bayardo et al., 2007; Xiao et al., 2008) iteratively. With each set sorted by
    ascending frequency, two similar sets have their first common trigram within a short prefix, so names are
    bucketed by each trigram in their prefix. Oversized buckets are split in the same way on the next common
    trigram, and so on. However, true near-duplicates stay together in every sub-bucket, so splitting only
    replicates them. Once splitting a bucket would cost more than comparing its names pairwise, they are
    compared pairwise instead. Neither approach produces false negatives.
    """
    trigram_sets = _encode_trigrams_by_frequency(names)
    num = threshold.numerator
    denom = threshold.denominator
    # The maximum number of unmatched trigrams a set can have: against any other set, and against a larger one.
    slack = f"size * {denom - num} DIV {denom}"
    slack_if_smaller = f"size * {denom - num} DIV {denom + num}"

    def split_buckets(members: DataFrame, depth: int) -> DataFrame:
        prefix_grams = f"posexplode(slice(grams, {depth} + skipped + 1, int({slack}) - skipped + 1)) AS (gap, gram)"
        sub_bucket_cols = {
            "bucket": xxhash64("bucket", "gram"),
            "skipped": expr("skipped + gap"),
        }
        entries = (
            members.selectExpr("*", prefix_grams)
            .withColumns(sub_bucket_cols)
            .selectExpr(
                "id", "size", "bucket", "skipped", "coalesce(root, bucket) AS root"
            )
        )
        return stage(
            entries.withColumn(
                "may_be_smaller", expr(f"skipped <= {slack_if_smaller}")
            ),
            "entries",
        )

    entries = roots = split_buckets(
        trigram_sets.selectExpr(
            "*", "0L AS bucket", "0 AS skipped", "bigint(NULL) AS root"
        ),
        0,
    )
    sizes = roots.groupBy("root").agg(
        count_if("may_be_smaller").alias("smaller"), F.count("*").alias("larger")
    )
    sizes = sizes.filter(col("smaller") > _CROWD)
    candidates = []
    roots_to_tile = []
    for depth in count(1):
        split_size = expr(f"sum(int({slack}) - skipped + 1) AS parts")
        oversized = entries.groupBy("root", "bucket").agg(
            count_if("may_be_smaller").alias("crowd"), split_size
        )
        oversized = stage(oversized.filter(col("crowd") > _CROWD), "crowded")
        # A set that needs no further common trigram would be missed in a sub-bucket, so pair it at this depth.
        pairable = entries.join(oversized.select("bucket", "crowd"), "bucket", "left")
        pairable = pairable.filter(
            f"may_be_smaller AND (crowd IS NULL OR size - {slack_if_smaller} <= {depth})"
        )
        candidates.append(_generate_candidate_pairs(pairable, entries, threshold))
        if oversized.isEmpty():
            break
        costs = (
            oversized.groupBy("root")
            .agg(F.sum("parts").alias("parts"))
            .join(sizes, "root")
        )
        costs = stage(
            costs.withColumn(
                "pays", expr(f"parts * {depth * _CROWD} < smaller * larger")
            ),
            "costs",
        )
        roots_to_tile.append(costs.filter("NOT pays"))
        to_split = oversized.join(costs.filter("pays"), "root", "left_semi")
        entries = split_buckets(
            entries.join(to_split, "bucket", "left_semi").join(
                trigram_sets.select("id", "grams"), "id"
            ),
            depth,
        )
    if roots_to_tile:
        candidates.append(
            _generate_tiled_candidate_pairs(
                roots.join(reduce(DataFrame.union, roots_to_tile), "root"), threshold
            )
        )

    return (
        reduce(DataFrame.union, candidates)
        .distinct()
        .join(trigram_sets.alias("a"), expr("smaller = a.id"))
        .join(trigram_sets.alias("b"), expr("larger = b.id"))
        .selectExpr(
            "least(a.name, b.name) AS name_a",
            "greatest(a.name, b.name) AS name_b",
            "array_size(array_intersect(a.grams, b.grams)) AS common",
            "a.size + b.size AS both",
        )
        .filter(f"common * {denom}L >= (both - common) * {num}")
        .selectExpr("name_a", "name_b", "common / (both - common) AS similarity")
    )


def _encode_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each distinct name with an `id`, its distinct trigram hashes (`grams`, rarest first) and their `size`."""
    distinct_names = names.select("name").filter("char_length(name) >= 3").distinct()
    names_with_ids = stage(
        distinct_names.withColumn("id", monotonically_increasing_id()), "names"
    )
    trigrams = "array_distinct(transform(sequence(1, char_length(name) - 2), i -> xxhash64(substr(name, i, 3))))"
    occurrences = names_with_ids.selectExpr("id", f"explode({trigrams}) AS gram")
    frequencies = stage(occurrences.groupBy("gram").count(), "trigrams")
    trigram_sets = (
        occurrences.join(frequencies, "gram")
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(count, gram))).gram AS grams"),
            F.count("*").alias("size"),
        )
    )
    return stage(trigram_sets.join(names_with_ids, "id"), "trigram-sets")


def _generate_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs within each bucket that can still reach the threshold, given their skipped trigrams."""
    num = threshold.numerator
    denom = threshold.denominator
    join_condition = expr(
        f"""a.bucket = b.bucket AND (a.size < b.size OR a.size = b.size AND a.id < b.id)
        AND least(a.size - a.skipped, b.size - b.skipped) * {num + denom} >= (a.size + b.size) * {num}"""
    )
    return (
        smaller.alias("a")
        .join(larger.alias("b"), join_condition)
        .selectExpr("a.id AS smaller", "b.id AS larger")
    )


def _generate_tiled_candidate_pairs(
    entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs for buckets of known size (`smaller` by `larger`), tiled to spread across tasks."""
    num_tile_rows, num_tile_cols = (
        f"({side} DIV {_TILE_SIZE} + 1)" for side in ("smaller", "larger")
    )
    smaller = entries.filter("may_be_smaller").selectExpr(
        "*",
        f"pmod(hash(id), {num_tile_rows}) AS tile_row",
        f"explode(sequence(0, {num_tile_cols} - 1)) AS tile_column",
    )
    larger = entries.selectExpr(
        "*",
        f"pmod(hash(id), {num_tile_cols}) AS tile_column",
        f"explode(sequence(0, {num_tile_rows} - 1)) AS tile_row",
    )
    tile = xxhash64("bucket", "tile_row", "tile_column")
    return _generate_candidate_pairs(
        smaller.withColumn("bucket", tile), larger.withColumn("bucket", tile), threshold
    )
