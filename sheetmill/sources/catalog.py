"""Parse and validate the job catalog, which defines each table's source URLs and read options."""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)

from sheetmill.formats.job_file import read_definitions
from sheetmill.sources.expand import try_read, expand_rows, repartition_across_cores
from sheetmill.sources.files import list_files, read_files

SETTING_TYPES = {
    "urls": "array<string>",
    "structure": "array<string>",
    "index_col": "string",
    "store": "string",
    "sheet": "array<string>",
    "skip_row": "array<int>",
    "last_row": "array<int>",
}

# SQL predicates that a definition must satisfy, keyed by the problem code reported on failure.
_VALIDATION_RULES = {
    "bad_urls": "array_size(urls) > 0 AND array_compact(urls) = urls",
    "bad_structure": (
        "array_size(structure) > 0 AND array_size(structure) = "
        "array_size(array_distinct(transform(array_compact(structure), name -> lower(name))))"
    ),
    "bad_index_col": "array_contains(structure, index_col)",
    "short_sheet": "coalesce(array_size(sheet), 0) >= coalesce(array_size(urls), 0)",
    "short_skip_row": "coalesce(array_size(skip_row), 0) >= coalesce(array_size(urls), 0)",
}


def read_job_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's job files as `job_file` name and text `content`, which is null if not valid UTF-8."""
    files = read_files(list_files(spark, folder).filter(_is_job_file("file_name")))
    return files.selectExpr(
        "file_name AS job_file", "try_validate_utf8(CAST(content AS string)) AS content"
    )


def parse_job_files(job_files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per table definition, plus one per unreadable file with an `error` and a null `table_name`."""
    setting_names = list(SETTING_TYPES)

    def parse_definitions(job_file: str, content: str | None) -> Iterator[tuple]:
        tables, error = (
            (None, "no text")
            if content is None
            else try_read(read_definitions, job_file, content)
        )
        if error:
            yield job_file, None, error, *(None for _ in setting_names)
            return
        for table_name, settings in tables.items():
            yield job_file, table_name, None, *(
                settings[name] for name in setting_names
            )

    settings_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in SETTING_TYPES.items()
    )
    return expand_rows(
        repartition_across_cores(
            job_files.filter(_is_job_file("job_file")).select(
                *keep, "job_file", "content"
            ),
            "job_file",
        ),
        ["job_file", "content"],
        parse_definitions,
        f"job_file string, table_name string, error string, {settings_ddl}",
    )


def merge_catalogs(*definitions: DataFrame) -> DataFrame:
    """Deduplicate definitions by table, taking all settings from the `job_file` that sorts last."""
    return (
        resolve_definitions(reduce(DataFrame.unionByName, definitions))
        .filter("error IS NULL")
        .drop("error")
    )


def resolve_definitions(definitions: DataFrame) -> DataFrame:
    """Deduplicate like `merge_catalogs`, but also keep a row with the `error` for each unreadable file."""
    effective_definition = max_by(
        struct("job_file", *SETTING_TYPES, "error"), "job_file"
    )
    return (
        definitions.groupBy("table_name", when(isnull("table_name"), col("job_file")))
        .agg(effective_definition.alias("winner"), count("*").alias("definitions"))
        .select(
            "table_name",
            "winner.job_file",
            "definitions",
            *(f"winner.{name}" for name in (*SETTING_TYPES, "error")),
        )
    )


def job_problems() -> Column:
    """Return an array of the problem codes that prevent a catalog row from loading; empty for a valid row."""
    checks = ", ".join(
        f"IF({predicate}, NULL, '{problem}')"
        for problem, predicate in _VALIDATION_RULES.items()
    )
    return expr(f"array_compact(array({checks}))")


def filter_valid_jobs(catalog: DataFrame) -> DataFrame:
    return catalog.filter(size(job_problems()) == 0)


def validate_jobs(definitions: DataFrame) -> DataFrame:
    """Return one row per problem in a resolved definition, plus one per unreadable file with `table_name` ''."""
    return list_problems(resolve_definitions(definitions))


def list_problems(resolved_df: DataFrame) -> DataFrame:
    """Like `validate_jobs`, but take the output of `resolve_definitions`."""
    problems = when(isnull("error"), job_problems()).otherwise(lit(["unreadable_file"]))
    return resolved_df.fillna("", ["table_name"]).select(
        "job_file", "table_name", explode(problems).alias("problem")
    )


def expand_sources(catalog: DataFrame, *keep: str) -> DataFrame:
    """Build the source manifest: one row per table and `urls` entry, with the options at the same index."""
    # Zip the arrays before exploding to avoid copying a table's full arrays onto every output row.
    sources_expr = """inline(transform(urls, (url, i) -> named_struct(
        'source_idx', CAST(i AS bigint),
        'url', url,
        'sheet', get(sheet, i),
        'skip_row', get(skip_row, i),
        'last_row', get(last_row, i),
        'has_options', coalesce(i < array_size(sheet) AND i < array_size(skip_row), false))))"""
    return catalog.selectExpr(
        "table_name", sources_expr, "structure", "index_col", "store", *keep
    )


def _is_job_file(col_name: str) -> Column:
    return col(col_name).rlike(r"\.(json|ini)\z")
