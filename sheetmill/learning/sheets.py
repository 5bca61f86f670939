"""Infer job settings using models trained on already configured sources.

About a quarter of the tables, selected by a hash of the table name, form the holdout set (`held_out`), so
their predictions show how well the models generalize to new tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    get,
    octet_length,
    transform,
    when,
    xxhash64,
)

from sheetmill.functions.text import normalize_heading
from sheetmill.learning.bayes import TokenModel
from sheetmill.operators.sheets import SHEET_KEY, SOURCE_KEY
from sheetmill.scratch import stage

_TRAINING_FILTER = "NOT held_out AND configured IS NOT NULL"
_BLANK, _WORDS, _MIXED, _NUMBER, _IDENTIFIER, _DATE, _FIGURE = range(7)
# Features that each row contributes to the boundaries directly below and above it.
_BOUNDARY_FEATURES_EXPR = """stack(7,
    row_idx + 1, xxhash64('shape above', shape),
    row_idx + 1, xxhash64('outline above', outline),
    row_idx + 1, xxhash64('opening above', opening),
    row_idx, xxhash64('shape below', shape),
    row_idx, xxhash64('outline below', outline),
    row_idx, xxhash64('depth', int(log2(row_idx + 1))),
    row_idx, IF(row_idx = 0, xxhash64('outline on top', outline), NULL)
) AS (boundary, clue)"""


def learn_skip_rows(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict `skip_row` for every sheet.

    Each boundary between two rows is a candidate, with features taken from the rows above and below it.
    A feature's weight is the log ratio of its likelihood at a configured boundary to its likelihood at any
    boundary. The highest-scoring boundary in each sheet is selected.
    """
    sheets = _build_labelled_sheets(sources, rows, col("skip_row"))
    row_features = rows.withColumn("kinds", _classify_cells()).select(
        *SHEET_KEY,
        "row_idx",
        xxhash64("kinds").alias("shape"),
        expr(
            "xxhash64(get(kinds, 0), sort_array(array_distinct(kinds)), least(size(kinds), 3)) AS outline"
        ),
        when(
            get("kinds", 0) == _WORDS, xxhash64(normalize_heading(get("cells", 0)))
        ).alias("opening"),
    )
    row_features = stage(row_features, "row-shapes")
    feature_counts = (
        row_features.join(sheets.filter(_TRAINING_FILTER), list(SHEET_KEY))
        .selectExpr("configured", _BOUNDARY_FEATURES_EXPR)
        .groupBy("clue")
        .agg(count("*").alias("seen"), expr("count_if(boundary = configured) AS hits"))
    )
    feature_counts = stage(
        feature_counts.filter("clue IS NOT NULL AND seen > 1"), "clues"
    )
    base_rate = feature_counts.selectExpr(
        "try_divide(sum(hits) + 1, sum(seen))"
    ).scalar()
    # Fixed-point weights make the sum order-independent, so predictions are deterministic.
    weight_expr = (
        "bigint(ln((hits + base_rate) / ((seen + 1) * base_rate)) * 1e6) AS weight"
    )
    predictions = (
        row_features.selectExpr(*SHEET_KEY, _BOUNDARY_FEATURES_EXPR)
        .join(
            feature_counts.withColumn("base_rate", base_rate).selectExpr(
                "clue", weight_expr
            ),
            "clue",
        )
        .groupBy(*SHEET_KEY, "boundary")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*SHEET_KEY)
        .agg(
            expr(
                "try_cast(max_by(boundary, struct(score, -boundary)) AS int) AS predicted"
            )
        )
    )
    return sheets.join(predictions, list(SHEET_KEY), "left").fillna(0, ["predicted"])


def learn_sheet_layout(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict which known `structure`, as a comma-separated string, each sheet follows.

    Text-only rows are likely headers and contribute one token per column. All other rows contribute only their
    sequence of cell types, which has a much lower weight but is the only signal for sheets without a header.
    """
    sheets = _build_labelled_sheets(sources, rows, array_join("structure", ","))
    header_tokens = transform(
        "cells", lambda cell, col_idx: xxhash64(col_idx, normalize_heading(cell))
    )
    row_tokens = when(col("is_header"), header_tokens).otherwise(
        array(xxhash64("kinds"))
    )
    tokens = (
        rows.withColumn("kinds", _classify_cells())
        .withColumn(
            "is_header",
            expr(f"size(kinds) > 1 AND array_distinct(kinds) = array({_WORDS})"),
        )
        .select(*SHEET_KEY, "is_header", explode_outer(row_tokens).alias("token"))
    )
    tokens = stage(tokens.distinct(), "tokens")
    labels = sheets.filter(_TRAINING_FILTER).withColumnRenamed("configured", "label")
    model = TokenModel.fit(labels, tokens.join(labels, list(SHEET_KEY)))
    return model.predict(sheets, tokens, SHEET_KEY, emphasis="IF(is_header, 10, 1)")


def _build_labelled_sheets(
    sources: DataFrame, rows: DataFrame, label: Column
) -> DataFrame:
    labels = sources.select(*SOURCE_KEY, label.alias("configured"))
    sheets = rows.select(*SHEET_KEY).distinct().join(labels, list(SOURCE_KEY), "left")
    return stage(
        sheets.selectExpr(
            *SHEET_KEY, "md5(table_name) < '4' AS held_out", "configured"
        ),
        "labelled-sheets",
    )


def _classify_cells() -> Column:
    """Infer a coarse type for each value in `cells`, based on its leading and trailing digits."""

    def infer_cell_type(cell: Column) -> Column:
        return (
            when(cell.isNull() | (cell == ""), _BLANK)
            .when(
                ~_starts_with_digit(cell),
                when(_starts_with_digit(cell.substr(-1, 1)), _MIXED).otherwise(_WORDS),
            )
            .when(
                cell.rlike(r"^\d++\z"),
                when(octet_length(cell) <= 8, _NUMBER).otherwise(_IDENTIFIER),
            )
            .when(cell.rlike(r"^\d++[-.]\d\d[-.]\d\d"), _DATE)
            .otherwise(_FIGURE)
        )

    return transform(coalesce("cells", array()), infer_cell_type)


def _starts_with_digit(text: Column) -> Column:
    return (text >= "0") & (text < chr(ord("9") + 1))
