"""Reports on weekly snapshots of the company register. Companies are identified by a non-null `bin`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    char_length,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    struct,
)

from sheetmill.functions.text import normalize_name
from sheetmill.functions.values import is_n_digits
from sheetmill.layouts import REGISTER
from sheetmill.operators.frequent import find_frequent_values
from sheetmill.operators.latest import get_latest_rows, global_max
from sheetmill.operators.similarity import find_similar_pairs
from sheetmill.reports.classifiers import get_activity_names, get_place_names
from sheetmill.scratch import stage

COMPANY_TEXT_COLUMNS = [name for name in REGISTER.columns if name != "bin"]
# Normalized names shorter than this are too ambiguous for fuzzy matching.
MIN_NAME_LENGTH = 5

_SECONDARY_ACTIVITIES_EXPR = (
    "array_remove(transform(split(oked_2, ','), piece -> trim(piece)), '')"
)


def get_current_companies(register_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `bin` and `columns` from the last record in each company's latest snapshot."""
    return get_latest_rows(
        register_df.filter("bin IS NOT NULL"),
        ["bin"],
        ["snapshot_date", "record_id"],
        columns,
    )


def collect_snapshot_dates(snapshots_df: DataFrame) -> list[date]:
    """Collect the snapshot dates in ascending order. There is at most one per day, regardless of data volume."""
    return sorted(snapshots_df.select(collect_set("snapshot_date")).first()[0])


def get_weekly_states(register_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the last record per company and snapshot.

    `state` is a struct of the text columns, and `step` is the snapshot's 1-based index in `dates`.
    """
    records_df = register_df.filter("bin IS NOT NULL").withColumn(
        "state", struct(*COMPANY_TEXT_COLUMNS)
    )
    states_df = get_latest_rows(
        records_df, ["bin", "snapshot_date"], ["record_id"], ["record_id", "state"]
    )
    return states_df.withColumn(
        "step", array_position(date_array(dates), states_df.snapshot_date).cast("int")
    )


def date_array(dates: Sequence[date]) -> Column:
    return lit(list(dates)).cast("array<date>")


def diff_register_snapshots(register_df: DataFrame) -> DataFrame:
    """Return companies `added`, `removed` or `changed` between consecutive snapshots, with the changed columns."""
    dates = collect_snapshot_dates(register_df)
    # Each company has at most one row per snapshot here, so every window partition is small.
    company_window = Window.partitionBy("bin").orderBy("step")
    column_diffs_sql = ", ".join(
        f"IF(state.{name} <=> before.{name}, NULL, '{name}')"
        for name in COMPANY_TEXT_COLUMNS
    )
    changes_expr = """stack(2,
        snapshot_date,
        CASE WHEN step_before < step - 1 THEN 'added' WHEN step > 1 AND size(differing) > 0 THEN 'changed' END,
        next_date,
        CASE WHEN next_date IS NOT NULL AND NOT step_after <=> step + 1 THEN 'removed' END
    ) AS (snapshot_date, change_kind)"""
    return (
        get_weekly_states(register_df, dates)
        .withColumns(
            {
                "before": lag("state").over(company_window),
                "step_before": lag("step", default=0).over(company_window),
                "step_after": lead("step").over(company_window),
                "next_date": get(date_array(dates), "step"),
            }
        )
        .withColumn("differing", expr(f"array_compact(array({column_diffs_sql}))"))
        .selectExpr("bin", "differing", changes_expr)
        .filter("change_kind IS NOT NULL")
        .selectExpr(
            "snapshot_date",
            "bin",
            "change_kind",
            "IF(change_kind = 'changed', differing, array()) AS changed_columns",
        )
    )


def find_unknown_codes(
    register_df: DataFrame, classifier_codes_df: DataFrame, territories_df: DataFrame
) -> DataFrame:
    """Find activity and territory codes in the register that are missing from the classifiers."""
    known_codes_df = get_activity_names(classifier_codes_df).selectExpr(
        "explode(array('oked_1', 'oked_2')) AS column_name", "code"
    )
    known_codes_df = known_codes_df.union(territories_df.selectExpr("'kato'", "te"))
    codes_by_column = f"map('oked_1', array(trim(oked_1)), 'oked_2', {_SECONDARY_ACTIVITIES_EXPR}, 'kato', array(trim(kato)))"
    return (
        register_df.selectExpr(
            "bin",
            "snapshot_date",
            f"explode({codes_by_column}) AS (column_name, codes)",
        )
        .withColumn("code", explode(array_distinct("codes")))
        .filter("code <> ''")
        .join(known_codes_df, ["column_name", "code"], "left_anti")
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("row_total"),
            count_distinct("bin").alias("companies"),
            F.min("snapshot_date").alias("first_seen"),
        )
    )


def enrich_register(
    register_df: DataFrame, classifier_codes_df: DataFrame, territories_df: DataFrame
) -> DataFrame:
    """Enrich each company with the official names of its activities, settlement and region."""
    activities_df = stage(get_activity_names(classifier_codes_df), "activities")
    places_df = stage(get_place_names(territories_df), "places")
    company_cols = ["bin", "record_id", "oked_1", "kato"]
    ordered_activities_expr = "sort_array(collect_list(struct(nth, name)) FILTER (WHERE nth IS NOT NULL)).name AS other_activities"
    return (
        get_current_companies(register_df, ["record_id", "oked_1", "oked_2", "kato"])
        .selectExpr(
            *company_cols,
            f"posexplode_outer({_SECONDARY_ACTIVITIES_EXPR}) AS (nth, code)",
        )
        .join(activities_df, "code", "left")
        .groupBy(*company_cols)
        .agg(expr(ordered_activities_expr))
        .withColumn("region", expr("left(kato, 2) || '0000000'"))
        .join(activities_df.toDF("oked_1", "activity_name"), "oked_1", "left")
        .join(places_df.toDF("kato", "place_name"), "kato", "left")
        .join(places_df.toDF("region", "region_name"), "region", "left")
        .select(
            "bin",
            "record_id",
            "activity_name",
            "other_activities",
            "place_name",
            "region_name",
        )
    )


def add_listed_flag(companies_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Add `is_listed`, which is true if a company ever appeared on any list of unreliable taxpayers."""
    listed_bins_df = listed_df.selectExpr("bin", "true AS is_listed").distinct()
    return companies_df.join(listed_bins_df, "bin", "left").fillna(False, ["is_listed"])


def territory_rollup(
    register_df: DataFrame, listed_df: DataFrame, territories_df: DataFrame
) -> DataFrame:
    """Count total and `listed` companies per region, district, rural area and settlement."""
    companies_df = get_current_companies(register_df, ["kato"]).filter(
        is_n_digits(col("kato"), 9)
    )
    # The four hierarchy levels correspond to the first 2, 4, 6 and 9 digits of a territory code.
    levels_expr = "stack(4, 1, 2, 2, 4, 3, 6, 4, 9) AS (depth, digits)"
    return (
        add_listed_flag(companies_df, listed_df)
        .selectExpr("kato", "is_listed", levels_expr)
        .groupBy("depth", expr("rpad(left(kato, digits), 9, '0') AS te"))
        .agg(count("*").alias("companies"), count_if("is_listed").alias("listed"))
        .join(get_place_names(territories_df).toDF("te", "place_name"), "te", "left")
        .select("depth", "te", "place_name", "companies", "listed")
    )


def mass_values(register_df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find frequent addresses, company heads and codes in the latest snapshot.

    The result is approximate. `min_support` is the minimum fraction of rows in which a value must occur.
    """
    latest_df = register_df.filter(
        register_df.snapshot_date == global_max(register_df, "snapshot_date")
    )
    return find_frequent_values(
        latest_df,
        ["legal_address", "head_fio", "kato", "oked_1"],
        min_support,
        error=min_support / 10,
    )


def find_similar_company_names(register_df: DataFrame) -> DataFrame:
    """Find all pairs of similar company names, which may indicate misspellings, duplicates or impersonation."""
    raw_names_df = register_df.select("full_name_ru").distinct()
    normalized_df = stage(
        raw_names_df.select(normalize_name(raw_names_df.full_name_ru).alias("name")),
        "simplified",
    )
    return find_similar_pairs(
        normalized_df.filter(char_length("name") >= MIN_NAME_LENGTH)
    )
