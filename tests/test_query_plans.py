"""Physical plan checks that verify the queries can scale."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from sheetmill.queries import (
    files,
    learning,
    quality,
    register,
    runs,
    sheets,
    taxpayers,
    text,
)
from sheetmill.session import WORKLOAD_SETTINGS, apply_workload_settings


def explain(frame: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


@pytest.fixture
def plans(spark, odd_dir, monkeypatch) -> Callable[[Callable], str]:
    """Return a function that collects the physical plans of a query's intermediate writes and final result."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda frame: written_dfs.append(frame) or get_writer(frame)),
    )

    def collect_plans(query: Callable) -> str:
        result_df = query(spark, odd_dir)
        return "\n".join(map(explain, [*written_dfs, result_df]))

    return collect_plans


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"\) Exchange\nInput[^:]*: (.*)", plan)


@pytest.mark.parametrize(
    "query",
    [
        text.scrub_null_tokens,
        text.sanitize_text,
        text.escape_unicode,
        text.unescape_unicode,
        text.decode_keyword_columns,
        text.replace_unencodable,
        files.recover_attachment_names,
        quality.validate_arrears,
    ],
)
def test_row_wise_queries_avoid_python_udfs_and_shuffles(plans, query):
    assert not re.search("Python|Arrow|Exchange", plans(query))


def test_prepare_tables_shuffles_cells_once_and_partitions_windows_by_slice(
    plans, cluster_sized
):
    plan = plans(sheets.prepare_tables)
    assert sum("cells" in columns for columns in get_shuffle_columns(plan)) == 1
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "query", [files.changed_sources, files.expand_zip, files.fetch_urls]
)
def test_response_bodies_are_not_shuffled(plans, query):
    assert not any("body" in columns for columns in get_shuffle_columns(plans(query)))


def test_row_numbering_prunes_cells_column(plans):
    assert "cells" not in plans(sheets.number_rows)


def test_log_scan_uses_predicate_pushdown_and_column_pruning(plans):
    plan = plans(runs.reconcile_counts)
    assert "In(stage, [prepare,verify])" in plan and "message" not in plan


def test_top_debtors_applies_partial_limit_before_shuffle(plans):
    assert re.search(r"row_number\(\), 10, Partial", plans(taxpayers.top_debtors))


@pytest.mark.parametrize(
    "query",
    [
        register.similar_company_names,
        register.classifier_tree,
        taxpayers.match_listed_by_name,
        runs.table_freshness,
    ],
)
def test_queries_avoid_cartesian_products_and_forced_broadcasts(
    plans, cluster_sized, query
):
    assert not re.search("CartesianProduct|Broadcast", plans(query))


def test_workload_settings_preserve_session_overrides(spark):
    session, (overridden_key, *other_keys) = spark.newSession(), WORKLOAD_SETTINGS
    session.conf.set(overridden_key, "false")
    apply_workload_settings(session)
    assert session.conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == WORKLOAD_SETTINGS[key] for key in other_keys)


@pytest.mark.parametrize(
    "query", [learning.learn_activity_division, learning.learn_sheet_layout]
)
def test_per_label_scores_are_not_shuffled(spark, odd_dir, query):
    shuffle_columns = get_shuffle_columns(explain(query(spark, odd_dir)))
    assert shuffle_columns and not any(
        "label#" in columns for columns in shuffle_columns
    )
