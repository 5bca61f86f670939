"""Extract download links from a publisher's portal pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from sheetmill.formats.page import extract_container_links
from sheetmill.functions.file_names import build_source_location
from sheetmill.sources.expand import expand_rows, repartition_across_cores


@dataclass(frozen=True)
class Portal:
    """Link extraction settings for a portal. The defaults match the company register.

    Attributes:
        root_url: The base URL prepended to each link.
        container_tag: The tag of the HTML element that contains the links.
        container_id: The id of that element. Only the first matching element is used.
        link_pattern: A regular expression that selects links; it may match anywhere in the href.
    """

    root_url: str
    # The element that lists the register's files on its portal, and the pattern shared by their links.
    container_tag: str = "div"
    container_id: str = "pt1:r1:0:j_id__ctru0pc3:pgl4"
    link_pattern: str = "ESTAT"

    def url_of(self, href: Column) -> Column:
        return build_source_location(lit(self.root_url), href)


def extract_page_links(pages: DataFrame, portal: Portal) -> DataFrame:
    """Replace `html` with `hrefs`: the matching links in document order, or null if the container is missing."""

    def parse_links(html: str | None) -> list[tuple]:
        return [
            (extract_container_links(html, portal.container_tag, portal.container_id),)
        ]

    parsed_df = expand_rows(
        repartition_across_cores(pages, "page_id"),
        ["html"],
        parse_links,
        "hrefs array<string>",
    )
    return parsed_df.withColumn(
        "hrefs", F.filter("hrefs", lambda href: href.rlike(portal.link_pattern))
    )


def discover_links(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return one row per page and matching link, with `page_id`, `link_idx`, `href` and the full `url`."""
    return (
        extract_page_links(pages.select("page_id", "html"), portal)
        .select("page_id", posexplode("hrefs").alias("link_idx", "href"))
        .withColumn("url", portal.url_of(col("href")))
    )
