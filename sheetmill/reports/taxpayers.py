"""Reports on the lists of unreliable taxpayers and their matches in the company register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    collect_set,
    count,
    expr,
    inline_outer,
    lag,
    md5,
    sort_array,
    unhex,
)

from sheetmill.functions.charset import unescape_unicode
from sheetmill.functions.text import normalize_name
from sheetmill.operators.latest import get_latest_snapshots
from sheetmill.operators.similarity import build_edit_distance_keys
from sheetmill.reports.arrears import normalize_arrears
from sheetmill.reports.register import MIN_NAME_LENGTH, get_current_companies
from sheetmill.scratch import stage


def count_list_movements(list_entries: DataFrame) -> DataFrame:
    """Count the taxpayers that stayed, entered, departed and returned in each list snapshot since the previous one."""
    snapshot_key = ["list_name", "snapshot_date"]
    # Both windows contain at most one row per date.
    member_window = Window.partitionBy("list_name", "bin").orderBy("snapshot_date")
    list_window = Window.partitionBy("list_name").orderBy("snapshot_date")
    return (
        list_entries.select(*snapshot_key, "bin")
        .distinct()
        .withColumn("seen_before", lag("snapshot_date").over(member_window))
        .groupBy(*snapshot_key, "seen_before")
        .agg(count("bin").alias("members"))
        .groupBy(*snapshot_key)
        .agg(
            F.sum("members").alias("members"),
            expr("sum(IF(seen_before IS NULL, 0, members)) AS known"),
            expr("max(struct(seen_before, members)) AS most_recent"),
        )
        .withColumn("date_before", lag("snapshot_date").over(list_window))
        .withColumn("members_before", lag("members", default=0).over(list_window))
        .withColumn(
            "stayed",
            expr("IF(most_recent.seen_before = date_before, most_recent.members, 0)"),
        )
        .selectExpr(
            *snapshot_key,
            "members",
            "stayed",
            "members - stayed AS entered",
            "members_before - stayed AS departed",
            "known - stayed AS returned",
        )
    )


def screen_companies(
    register: DataFrame, list_entries: DataFrame, arrears: DataFrame
) -> DataFrame:
    """Return each company with the `lists` it currently appears on and its total tax debt `due`."""
    debts = normalize_arrears(get_latest_snapshots(arrears)).select(
        "bin", "list_name", "due"
    )
    findings = (
        debts.unionByName(
            get_latest_snapshots(list_entries).select("bin", "list_name"),
            allowMissingColumns=True,
        )
        .groupBy("bin")
        .agg(
            sort_array(collect_set("list_name")).alias("lists"),
            F.sum("due").alias("due"),
        )
    )
    return (
        get_current_companies(register, ["full_name_ru"])
        .join(findings, "bin", "left")
        .selectExpr(
            "bin",
            "full_name_ru",
            "coalesce(lists, array()) AS lists",
            "due",
            "lists IS NOT NULL AS flagged",
        )
    )


def match_listed_by_name(list_entries: DataFrame, register: DataFrame) -> DataFrame:
    """Fuzzy-match list entries with a missing or unknown BIN to registered companies by name.

    Matching ignores escapes, case and punctuation, and allows an edit distance of one. For each entry, return
    the minimum `distance`, the number of `candidates` at that distance, and the lowest BIN among them.
    """
    has_min_length = char_length("name") >= MIN_NAME_LENGTH
    companies = get_current_companies(register, ["full_name_ru"])
    companies = stage(
        companies.select("bin", normalize_name(companies.full_name_ru).alias("name")),
        "companies",
    )
    normalized_name = normalize_name(unescape_unicode(col("taxpayer_organization")))
    unmatched_entries = stage(
        list_entries.join(companies, "bin", "left_anti").select(
            "entry_id", normalized_name.alias("name")
        ),
        "entries",
    )
    unmatched_entries = unmatched_entries.filter(has_min_length).withColumn(
        "name_id", unhex(md5("name"))
    )

    candidate_aggs = [
        F.sum("candidates").alias("candidates"),
        F.min("matched_bin").alias("matched_bin"),
    ]
    candidate_keys = (
        companies.filter(has_min_length)
        .groupBy("name")
        .agg(count("*").alias("candidates"), F.min("bin").alias("matched_bin"))
        .select(
            inline_outer(build_edit_distance_keys("name", looking=False)),
            "candidates",
            "matched_bin",
        )
    )
    distinct_names = unmatched_entries.select("name_id", "name").distinct()
    probe_keys = stage(
        distinct_names.select(
            "name_id", inline_outer(build_edit_distance_keys("name", looking=True))
        ),
        "sought-keys",
    )
    best_matches = (
        candidate_keys.join(probe_keys, "key", "left_semi")
        .groupBy("key")
        .agg(*candidate_aggs)
        .join(probe_keys, "key")
        .groupBy("name_id", "distance")
        .agg(*candidate_aggs)
        .groupBy("name_id")
        .agg(expr("min(struct(distance, candidates, matched_bin)) AS best"))
    )
    return unmatched_entries.join(
        stage(best_matches, "nearest"), "name_id", "left"
    ).selectExpr(
        "entry_id",
        "best.matched_bin",
        "best.distance",
        "coalesce(best.candidates, 0) AS candidates",
    )
