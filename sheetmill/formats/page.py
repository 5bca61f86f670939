"""Extract links from a container element of an HTML page."""

import re
from html.parser import HTMLParser

# In `?id=1&region=2`, browsers parse `&region` as a query parameter rather than the entity `&reg`.
_QUERY_AMPERSAND_PATTERN = re.compile(r"&(?=[A-Za-z]\w*=)")


def extract_container_links(
    html: str | None, tag: str, element_id: str
) -> list[str] | None:
    """Return every link's `href` in the first element with the given tag and id, or None if no element matches."""
    collector = _LinkCollector(tag.lower(), element_id)
    collector.feed(_QUERY_AMPERSAND_PATTERN.sub("&amp;", html or ""))
    return collector.links


class _LinkCollector(HTMLParser):
    def __init__(self, tag: str, element_id: str):
        super().__init__()
        self.tag, self.element_id = tag, element_id
        self.links: list[str] | None = None
        self.depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Keep the first occurrence of a duplicate attribute.
        attributes = dict(reversed(attrs))
        if self.depth:
            self.depth += tag == self.tag
            if tag == "a" and attributes.get("href") is not None:
                self.links.append(attributes["href"])
        elif (
            self.links is None
            and tag == self.tag
            and attributes.get("id") == self.element_id
        ):
            self.links, self.depth = [], 1

    def handle_endtag(self, tag: str) -> None:
        if self.depth and tag == self.tag:
            self.depth -= 1

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do, instead of failing on unknown keywords."""
        return self.parse_bogus_comment(start, report)
