"""Graph analysis of listed taxpayers linked by shared owners. IDs that are not 12 digits are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lpad, when

from sheetmill.functions.values import is_n_digits
from sheetmill.operators.graph import connected_components, find_nearest_origins
from sheetmill.scratch import stage

_ID_DIGITS = 12
# Offset owner node IDs above the taxpayer range so that an owner and a taxpayer with the same ID never collide.
_OWNER_OFFSET = 10**_ID_DIGITS


def find_owner_groups(listed_df: DataFrame) -> DataFrame:
    """Assign each taxpayer to its connected component of shared owners, identified by the smallest BIN."""
    ownership_df = _build_ownership_edges(listed_df)
    owners_df = stage(
        ownership_df.dropna().groupBy("owner").agg(F.min("node").alias("first_held")),
        "owners",
    )
    # Linking an owner's taxpayers to the one with the smallest ID connects them with only one edge per taxpayer.
    components_df = connected_components(
        ownership_df.join(owners_df, "owner").selectExpr(
            "node AS src", "first_held AS dst"
        )
    )
    # Attribute each owner to its taxpayer with the smallest ID so that it is counted once per group.
    members_df = (
        ownership_df.selectExpr("node", "0 AS owners")
        .union(owners_df.selectExpr("first_held", "1"))
        .groupBy("node")
        .agg(F.sum("owners").alias("owners"))
        .join(components_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    members_df = stage(members_df, "members")
    groups_df = members_df.groupBy("root").agg(
        count("*").alias("group_size"), F.sum("owners").alias("group_owners")
    )
    return members_df.join(stage(groups_df, "groups"), "root").select(
        _format_id("node").alias("bin"),
        _format_id("root").alias("group_bin"),
        "group_size",
        "group_owners",
    )


def compute_distance_to_list(
    listed_df: DataFrame, list_name: str = "PSEUDO_COMPANY"
) -> DataFrame:
    """For each taxpayer, find the nearest taxpayer on `list_name` and the distance in shared-owner `hops`."""
    ownership_df = _build_ownership_edges(listed_df)
    shared_owners_df = stage(
        ownership_df.dropna().groupBy("owner").count().filter("count > 1"),
        "shared-owners",
    )
    edges_df = ownership_df.join(shared_owners_df, "owner", "left_semi").selectExpr(
        "node AS src", "owner AS dst"
    )
    origins_df = (
        listed_df.filter(listed_df.list_name == list_name)
        .select(_number("bin").alias("node"))
        .dropna()
    )
    # The graph is bipartite, so one hop is two edges: taxpayer -> owner -> taxpayer.
    return (
        ownership_df.select("node")
        .distinct()
        .join(find_nearest_origins(edges_df, origins_df), "node", "left")
        .select(
            _format_id("node").alias("bin"),
            expr("int(distance DIV 2) AS hops"),
            _format_id("origin").alias("nearest_bin"),
        )
    )


def _build_ownership_edges(listed_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of taxpayer `node` and nullable `owner`."""
    edges_df = listed_df.select(
        _number("bin").alias("node"),
        (_number("owner_iin") + _OWNER_OFFSET).alias("owner"),
    )
    return stage(edges_df.filter("node IS NOT NULL").distinct(), "holdings")


def _number(column: str) -> Column:
    return when(is_n_digits(col(column), _ID_DIGITS), col(column).try_cast("bigint"))


def _format_id(column: str) -> Column:
    return lpad(col(column).cast("string"), _ID_DIGITS, "0")
