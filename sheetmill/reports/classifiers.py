"""Lookup tables and hierarchies for classifier codes. Duplicate codes resolve to the lowest `line_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, min_by, sort_array


def get_activity_names(classifier_codes_df: DataFrame) -> DataFrame:
    """Return the `name` of each activity `code`, with dots removed from codes to match the register."""
    grouped_activities = classifier_codes_df.filter("classifier = 'OKED'").groupBy(
        expr("replace(code, '.') AS code")
    )
    return grouped_activities.agg(min_by("name_rus", "line_id").alias("name"))


def get_place_names(territories_df: DataFrame) -> DataFrame:
    """Return the `name` of each territory code `te`."""
    return territories_df.groupBy("te").agg(min_by("name_rus", "line_id").alias("name"))


def build_classifier_tree(classifier_codes_df: DataFrame) -> DataFrame:
    """Return each code with its parent, path from the root, depth and descendant count.

    A code's ancestors are exactly those of its prefixes that are also codes, so a single join resolves
    full paths without recursion and skips any missing levels.
    """
    node_key = ["classifier", "code"]
    codes_df = (
        classifier_codes_df.filter("code <> ''")
        .groupBy(*node_key)
        .agg(min_by("name_rus", "line_id").alias("name_rus"))
    )
    known_codes_df = classifier_codes_df.selectExpr("classifier", "code AS prefix")
    prefixes_df = codes_df.selectExpr(
        "*",
        "explode(transform(sequence(1, char_length(code)), n -> left(code, n))) AS prefix",
    )
    paths_df = (
        prefixes_df.join(known_codes_df, ["classifier", "prefix"], "left_semi")
        .groupBy(*node_key, "name_rus")
        .agg(sort_array(collect_list("prefix")).alias("code_path"))
    )
    descendant_counts_df = prefixes_df.groupBy(
        "classifier", col("prefix").alias("code")
    ).agg(expr("count(*) - 1 AS descendants"))
    return paths_df.join(descendant_counts_df, node_key).selectExpr(
        *node_key,
        "name_rus",
        "try_element_at(code_path, -2) AS parent_code",
        "code_path",
        "size(code_path) - 1 AS depth",
        "descendants",
    )
