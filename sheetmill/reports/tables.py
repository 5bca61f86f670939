"""Data quality checks for what a load assumes: unique keys, gapless sequences, stable headers and column contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    min_by,
    rtrim,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetmill.functions.text import hash_cells, normalize_heading
from sheetmill.functions.values import (
    DOTTED_DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    is_full_match,
    read_date,
)
from sheetmill.operators.latest import global_max
from sheetmill.operators.ordering import with_running_aggregates
from sheetmill.operators.prepare import PreparedTables
from sheetmill.operators.sheets import (
    SHEET_KEY,
    SHEET_ORDER_COLUMNS,
    SOURCE_KEY,
    join_source_options,
    filter_selected_sheets,
)
from sheetmill.scratch import stage

_COLUMN_KEY = ["table_name", "col_idx"]
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"


def find_duplicate_keys(prepared: PreparedTables) -> DataFrame:
    """Return each table's duplicate keys, with the number of distinct row `variants` and the first and last row."""
    rows = prepared.keyed_rows()
    key_columns = ["table_name", "key_text"]
    rows = stage(
        rows.select(
            *key_columns,
            "source_idx",
            "row_no",
            hash_cells(rows.fields).alias("variant"),
        ),
        "keys",
    )
    # Nearly all keys are unique, so filter to the duplicates before the shuffles needed to count variants.
    duplicate_keys = stage(
        rows.groupBy(*key_columns).count().filter("count > 1"), "repeated-keys"
    )
    return (
        rows.join(duplicate_keys, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            count("*").alias("copies"),
            count_distinct("variant").alias("variants"),
            count_distinct("source_idx").alias("sources"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )


def find_key_gaps(prepared: PreparedTables, sequence_column: str = "Num") -> DataFrame:
    """Return the missing ranges between 1 and the maximum key, for tables keyed by `sequence_column`."""
    rows = prepared.keyed_rows(
        prepared.loadable().filter(col("index_col") == sequence_column)
    )
    numbers = rows.selectExpr(
        "table_name",
        r"CAST(regexp_substr(key_text, r'^[0-9]{1,18}\z') AS bigint) AS number",
    )
    with_previous = with_running_aggregates(
        numbers.distinct(),
        ["table_name"],
        ["number"],
        lasts={"previous": col("number")},
    )
    return (
        with_previous.selectExpr(
            "table_name",
            "coalesce(previous, 0) + 1 AS gap_from",
            "number - 1 AS gap_to",
        )
        .filter("gap_from <= gap_to")
        .withColumn("missing", expr("gap_to - gap_from + 1"))
    )


def detect_header_drift(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each sheet's header (its last title row) with the most common header in its table.

    Columns are mapped by position, so a `wider`, `narrower`, `reordered` or `renamed` header means that
    values may be loaded into the wrong column.
    """
    header_positions = sources.selectExpr(
        *SOURCE_KEY, "sheet", "skip_row - 1L AS row_idx"
    )
    title_rows = rows.filter(col("row_idx") < global_max(sources, "skip_row"))
    # Normalized headings contain no newlines, so a newline delimiter makes trailing blank headings easy to trim.
    header_line = rtrim(
        array_join(transform("cells", normalize_heading), "\n"), lit("\n")
    )
    headers = filter_selected_sheets(
        join_source_options(title_rows, header_positions, [*SOURCE_KEY, "row_idx"])
    ).select(*SHEET_KEY, header_line.alias("line"))
    headers = stage(
        headers.selectExpr(
            *SHEET_KEY, r"IF(line <> '', split(line, '\n'), array()) AS header"
        ),
        "headers",
    )
    baseline_headers = (
        headers.groupBy("table_name", "header")
        .agg(struct(-count("*"), F.min(struct(*SHEET_ORDER_COLUMNS))).alias("standing"))
        .groupBy("table_name")
        .agg(min_by("header", "standing").alias("usual"))
    )
    drift_expr = """CASE
        WHEN header = usual THEN 'none'
        WHEN size(header) > size(usual) THEN 'wider'
        WHEN size(header) < size(usual) THEN 'narrower'
        WHEN sort_array(header) = sort_array(usual) THEN 'reordered'
        ELSE 'renamed' END AS drift"""
    return headers.join(
        stage(baseline_headers, "usual-headers"), "table_name"
    ).selectExpr(*SHEET_KEY, "header", drift_expr)


def profile_columns(prepared: PreparedTables) -> DataFrame:
    """Return the blank count, distinct count, maximum length and most frequent value of each table column."""
    non_blank_filter = "FILTER (WHERE text <> '')"
    profiles = (
        _cells(prepared)
        .groupBy(*_COLUMN_KEY, "text")
        .agg(count("*").alias("uses"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr("sum(uses) AS row_total"),
            expr("sum(IF(text = '', uses, 0)) AS blanks"),
            expr("count_if(text <> '') AS distinct_values"),
            expr("max(char_length(text)) AS max_chars"),
            expr("max(octet_length(text)) AS max_bytes"),
            expr(f"(min(struct(-uses, text)) {non_blank_filter}).text AS top_value"),
            expr("max(IF(text = '', 0, uses)) AS top_total"),
        )
    )
    return _with_column_names(profiles, prepared)


def infer_column_types(
    prepared: PreparedTables, min_match_percent: int = 95
) -> DataFrame:
    """Infer `boolean`, `integer`, `decimal`, `timestamp` or `text` for each column, and count nonconforming values.

    A single value with a leading zero marks the column as an identifier column, which must remain text.
    """
    text = col("text")
    value_format = (
        when(text.isin("True", "False"), "boolean")
        .when(~expr("ascii(text) BETWEEN ascii('-') AND ascii('9')"), "text")
        .when(is_full_match(text, _INTEGER_PATTERN), "integer")
        .when(is_full_match(text, "0[0-9]+"), "identifier")
        .when(is_full_match(text, rf"{_INTEGER_PATTERN}\.[0-9]+"), "fraction")
        .when(
            read_date(text, (ISO_TIMESTAMP_PATTERN, DOTTED_DATE_PATTERN)).isNotNull(),
            "timestamp",
        )
    )
    formats_by_type = {
        "boolean": ["boolean"],
        "integer": ["integer"],
        "decimal": ["integer", "fraction"],
        "timestamp": ["timestamp"],
    }
    match_counts = (
        struct(
            lit(type_name).alias("name"),
            count_if(col("form").isin(formats)).alias("total"),
        )
        for type_name, formats in formats_by_type.items()
    )
    first_matching_type = f"get(filter(fits, fit -> fit.total * 100 >= filled * {min_match_percent:d}), 0)"
    inferred_types = (
        _cells(prepared)
        .withColumn("form", value_format)
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr("count_if(text <> '') AS filled"),
            expr("bool_or(form <=> 'identifier') AS has_identifiers"),
            array(*match_counts).alias("fits"),
        )
        .withColumn(
            "fit",
            expr(f"IF(filled = 0 OR has_identifiers, NULL, {first_matching_type})"),
        )
        .selectExpr(
            *_COLUMN_KEY,
            "filled",
            "coalesce(fit.name, 'text') AS suggested_type",
            "coalesce(filled - fit.total, 0) AS misfits",
        )
    )
    return _with_column_names(inferred_types, prepared)


def approx_column_distincts(rows: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column in raw sheets. Only HLL sketches of a few KB are shuffled."""
    # 2^13 buckets give a standard error of about 1.2%.
    estimate = hll_sketch_estimate(hll_sketch_agg("value", 13))
    return (
        rows.selectExpr("table_name", "posexplode(cells) AS (col_idx, text)")
        .filter("text <> ''")
        .select(*_COLUMN_KEY, xxhash64("text").alias("value"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            count("*").alias("filled"),
            least(estimate, count("*")).alias("distinct_estimate"),
        )
    )


def _cells(prepared: PreparedTables) -> DataFrame:
    # posexplode_outer stops Spark from inferring a non-empty filter that would evaluate the row cleaning twice.
    return prepared.rows().selectExpr(
        "table_name", "posexplode_outer(fields) AS (col_idx, text)"
    )


def _with_column_names(column_stats: DataFrame, prepared: PreparedTables) -> DataFrame:
    column_names = prepared.loadable().selectExpr(
        "table_name", "posexplode(structure) AS (col_idx, column_name)"
    )
    return column_names.join(column_stats, _COLUMN_KEY)
