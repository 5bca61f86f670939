"""Test approximate aggregations against exact results, and models against held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import count_distinct, lit

from sheetmill.learning import companies, messages, sheets
from sheetmill.queries import learning, quality, register, taxpayers
from sheetmill.queries.inputs import read_decoded_sheets
from sheetmill.queries.quality_sql import parse_amount_sql
from sheetmill.sources.tables import read_tables
from tests.support import plain
from tests.support.compare import assert_same_rows, make_df, collect_rows, run_sql


@pytest.fixture(params=["large", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    values_by_column = defaultdict(list)
    for row in plain.table(data_dir, "sheet_rows"):
        for col_index, text in enumerate(row["cells"] or []):
            if text:
                values_by_column[row["table_name"], col_index].append(text)
    estimates = collect_rows(quality.approx_column_distincts(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*column, len(values)) for column, values in values_by_column.items()],
    )
    for table, col_index, non_empty_count, estimate in estimates:
        assert 1 <= estimate <= non_empty_count
        assert estimate == pytest.approx(
            len(set(values_by_column[table, col_index])), rel=0.05, abs=2
        )


def test_approx_frequent_values_are_within_tolerance(spark, data_dir):
    rows = plain.table(data_dir, "register_rows")
    latest_date = max(row["snapshot_date"] for row in rows)
    estimates = collect_rows(register.approx_frequent_values(spark, data_dir))
    for column in ("legal_address", "head_fio", "kato", "oked_1"):
        counts = Counter(
            row[column]
            for row in rows
            if row["snapshot_date"] == latest_date and row[column] is not None
        )
        column_estimates, non_null_count = [
            row[1:] for row in estimates if row[0] == column
        ], counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.005 * non_null_count
        } <= {row[0] for row in column_estimates}
        for value, total, estimate in column_estimates:
            assert total == non_null_count and counts[
                value
            ] >= 0.0025 * non_null_count >= abs(estimate - counts[value])


def test_approx_arrears_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT list_name, snapshot_date, lower(trim(coalesce(economic_sector, ''), ' ')), list(due ORDER BY due)
        FROM (SELECT *, {parse_amount_sql("total_due")} AS due FROM tax_arrears) WHERE due IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:3]: row[3] for row in collect_rows(run_sql(data_dir, sql))}
    estimates = collect_rows(taxpayers.approx_arrears_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*group, len(amounts)) for group, amounts in amounts_by_group.items()],
    )
    for row in estimates:
        amounts, total = amounts_by_group[row[:3]], row[3]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * total) <= 0.005 * total + 1 for rank in ranks
            )


@pytest.mark.parametrize("scale", ["usual_dir", "large_dir"])
@pytest.mark.parametrize(
    ("query", "label", "required"),
    [
        (learning.learn_skip_rows, "configured", 0.85),
        (learning.learn_sheet_layout, "configured", 0.75),
        (learning.learn_activity_division, "division", 0.55),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, request, scale, query, label, required
):
    result = query(spark, request.getfixturevalue(scale)).toPandas()
    test_set = result[
        result.held_out & result[label].isin(result[~result.held_out][label].dropna())
    ]
    assert result.predicted.notna().all() and len(test_set) >= 25
    assert (test_set.predicted == test_set[label]).mean() >= required


def test_listing_risk_held_out_auc_meets_threshold(spark, large_dir):
    result = learning.learn_listing_risk(spark, large_dir).toPandas()
    test_set = result[result.held_out]
    positives = test_set.is_listed.sum()
    negatives = (~test_set.is_listed).sum()
    roc_auc = (
        test_set.score.rank()[test_set.is_listed].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert result.score.between(0, 1).all() and roc_auc >= 0.7


@pytest.mark.parametrize("learn", [sheets.learn_skip_rows, sheets.learn_sheet_layout])
def test_sheet_models_ignore_held_out_labels_and_row_order(spark, odd_dir, learn):
    sources_df, rows_df = read_decoded_sheets(spark, odd_dir)
    predictions = collect_rows(learn(sources_df, rows_df).drop("configured"))
    assert len(predictions) == len(
        {tuple(row.values())[:4] for row in plain.table(odd_dir, "sheet_rows")}
    )
    assert all(row[-1] is not None for row in predictions)
    assert_same_rows(
        learn(sources_df.where("md5(table_name) >= '4'"), rows_df.repartition(5)).drop(
            "configured"
        ),
        predictions,
    )


def test_company_models_handle_edge_case_rows_and_missing_labels(spark, odd_dir):
    register_df, listed_df = read_tables(
        spark, odd_dir, "register_rows", "listed_taxpayers"
    )
    company_count = register_df.select(count_distinct("bin")).first()[0]
    assert (
        companies.predict_activity_division(register_df)
        .where("predicted IN ('05', '07', '99')")
        .count()
        == company_count
    )
    unlabelled_df = register_df.withColumn("oked_1", lit(""))
    assert (
        companies.predict_activity_division(unlabelled_df)
        .where("predicted IS NULL")
        .count()
        == company_count
    )
    for listed_subset_df in (
        listed_df.where("list_name = 'PSEUDO_COMPANY'"),
        listed_df.where("false"),
    ):
        assert (
            companies.predict_listing_risk(register_df, listed_subset_df)
            .where("score BETWEEN 0 AND 1")
            .count()
            == company_count
        )


def test_groups_error_messages_by_template(spark):
    # These log messages are synthetic.
    words = ["alpha", "beta", "gamma", "delta"]
    texts = [f"user {word} was refused" for word in words] + [
        "disk is full",
        "disk is gone",
        "T: disk is gone",
        "",
    ]
    texts += [
        f"sheet {i} not found in {word}.xlsx\n  in step {word}"
        for i, word in enumerate(words)
    ]
    texts += [
        f"no answer from https://{word}.example/a?b=1 after 1.5 s" for word in words[:2]
    ]
    base_event = {
        "run_id": 1,
        "ts": datetime(2024, 1, 1, tzinfo=UTC),
        "table_name": "T",
        "severity": "ERROR",
    }
    log_rows = [
        base_event | {"log_id": i, "message": text} for i, text in enumerate(texts)
    ]
    log_rows += [
        log_rows[0],
        base_event | {"log_id": -1, "severity": "INFO", "message": "all is well"},
    ]
    templates_df = messages.group_error_messages(make_df(spark, "run_log", log_rows))
    assert_same_rows(
        templates_df.select("template", "event_total", "usual_detail"),
        [
            ("user <*> was refused", 4, None),
            ("disk is full", 1, None),
            ("disk is gone", 2, None),
            ("", 1, None),
            ("sheet <n> not found in <file>", 4, "in step <*>"),
            ("no answer from <url> after <n> s", 2, None),
        ],
    )


def test_few_templates_cover_all_warnings_and_errors(spark, data_dir):
    error_log_ids = {
        row["log_id"]
        for row in plain.table(data_dir, "run_log")
        if row["severity"] in ("WARNING", "ERROR", "CRITICAL")
    }
    totals = [
        total
        for (total,) in collect_rows(
            learning.group_error_messages(spark, data_dir).select("event_total")
        )
    ]
    assert sum(totals) == len(error_log_ids) and len(totals) < 10
