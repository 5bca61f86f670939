"""Regenerate a job folder from specs that define each table's source URLs and layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    collect_list,
    concat,
    format_string,
    lit,
    replace,
    size,
    sort_array,
    struct,
    to_json,
)

from sheetmill.folders import HadoopDirectory
from sheetmill.layouts import Layout
from sheetmill.plans.job_updates import get_latest_page_links
from sheetmill.sources.files import write_files
from sheetmill.sources.links import Portal
from sheetmill.threads import run_concurrently


@dataclass(frozen=True)
class TableSpec:
    """Specification of one table. `name` defaults to the layout's name.

    Attributes:
        urls: Static URLs, or a DataFrame with a `url` column. A DataFrame is sorted by its other columns, then `url`.
    """

    layout: Layout
    urls: Sequence[str] | DataFrame
    name: str | None = None


def get_linked_urls(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return the links in each page's latest snapshot, for a `TableSpec` to sort by page URL and link position."""
    links = get_latest_page_links(pages, portal).selectExpr(
        "url AS page_url", "posexplode(hrefs) AS (link_idx, href)"
    )
    return links.select("page_url", "link_idx", portal.url_of(links.href).alias("url"))


def regenerate_jobs(
    spark: SparkSession, specs: Mapping[str, Sequence[TableSpec]], job_folder: str
) -> dict[str, str | None]:
    """Atomically write each spec's tables to the job file `<spec name>.ini`. Other files are left untouched.

    Returns:
        A mapping of spec name to error message, or None on success. A failed spec keeps its existing file and does
        not affect the other specs.
    """
    folder = HadoopDirectory(spark, job_folder)
    folder.create()

    def write_spec(spec_name: str) -> str | None:
        try:
            if "/" in spec_name or not specs[spec_name]:
                raise ValueError("a spec needs a table, and a name without a slash")
            sections = (
                _build_ini_section(spark, position, table)
                for position, table in enumerate(specs[spec_name])
            )
            ini_text = array_join(
                sort_array(collect_list(struct("place", "text")))["text"], "\n"
            )
            path = lit(f"{folder.location}/{spec_name}.ini").alias("path")
            write_files(
                reduce(DataFrame.union, sections).select(
                    path, ini_text.cast("binary").alias("content")
                )
            ).collect()
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        return None

    return dict(
        zip(
            specs,
            run_concurrently(
                spark, *(partial(write_spec, spec_name) for spec_name in specs)
            ),
        )
    )


def _build_ini_section(
    spark: SparkSession, position: int, table: TableSpec
) -> DataFrame:
    layout = table.layout
    name = table.name or table.layout.name
    if name == "DEFAULT" or not name.isprintable():
        raise ValueError(f"{name!r} cannot name a section")
    if isinstance(table.urls, DataFrame):
        sorted_urls = sort_array(
            collect_list(struct(*table.urls.drop("url").columns, "url"))
        )
        urls_df = table.urls.filter("url IS NOT NULL").select(
            sorted_urls["url"].alias("urls")
        )
    else:
        urls_df = spark.range(1).select(
            lit(list(table.urls)).cast("array<string>").alias("urls")
        )

    def repeat_per_url(value: object) -> Column:
        return format_string(
            "[%s]", array_join(array_repeat(lit(repr(value)), size("urls")), ", ")
        )

    settings = {
        "urls": to_json("urls"),
        "structure": lit(repr(list(layout.structure))),
        "index_col": lit(layout.index_col),
        "store": lit(f"data/{name}"),
        "sheet": repeat_per_url(layout.sheet),
        "skip_row": repeat_per_url(layout.skip_row),
        "last_row": repeat_per_url(None),
    }
    escaped = {
        key: replace(value, lit("%"), lit("%%")) for key, value in settings.items()
    }
    lines = (format_string(f"{key} = %s\n", value) for key, value in escaped.items())
    return urls_df.select(
        lit(position).alias("place"), concat(lit(f"[{name}]\n"), *lines).alias("text")
    )
