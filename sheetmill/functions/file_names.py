"""Naming a download from its Content-Disposition header or its URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    trim,
    url_decode,
)

# The two header formats supported by strict parsing, in order of precedence. Both patterns are greedy.
# `(?d)` makes the line feed the only character that a dot does not match.
_EXTENDED_FILENAME_PATTERN = r"(?d)UTF-8''(.*);"
_QUOTED_FILENAME_PATTERN = r'(?d)filename="(.+)"'

_HEADER_PARAMETER_PATTERN = r'(?:[^;"]++|"[^"]*+"?)++'
_URL_PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def percent_decode(text: Column) -> Column:
    """Decode `%XX` as UTF-8. Plus signs and unescaped percent signs are preserved; invalid bytes become U+FFFD."""
    sanitized = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java treats an encoded surrogate as one invalid character; the Unicode standard treats it as three invalid bytes.
    sanitized = regexp_replace(sanitized, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(replace(sanitized, lit("+"), lit("%2B")))


def attachment_name(header: Column) -> Column:
    """Extract the file name from the header using strict parsing. Returns null if neither format matches."""
    decoded = percent_decode(header)
    extended_matches = regexp_extract_all(decoded, lit(_EXTENDED_FILENAME_PATTERN))
    quoted_matches = regexp_extract_all(decoded, lit(_QUOTED_FILENAME_PATTERN))
    return coalesce(get(extended_matches, 0), get(quoted_matches, 0))


def resolve_file_name(header: Column, url: Column) -> Column:
    """Return the first non-empty file name as a struct of `file_name` and `origin`.

    In order of precedence, the origin is `extended` (the `filename*` parameter), `plain` (`filename`), `url` or `none`.
    """
    candidates = {
        "extended": regexp_extract(
            _extract_header_parameter(header, r"filename\*"), r"(?is)^UTF-8''(.*)", 1
        ),
        "plain": _extract_header_parameter(header, "filename"),
        "url": substring_index(regexp_extract(url, _URL_PATH_PATTERN, 1), "/", -1),
    }
    candidate_structs = array(
        *(
            _build_file_name_struct(percent_decode(name), origin)
            for origin, name in candidates.items()
        )
    )
    non_empty = F.filter(
        candidate_structs, lambda candidate: candidate["file_name"] != ""
    )
    return coalesce(
        get(non_empty, 0), _build_file_name_struct(lit(None).cast("string"), "none")
    )


def file_extension(name: Column) -> Column:
    """Return the base name's extension including the dot, or '' if it has none. Leading dots are ignored."""
    base_name = ltrim(substring_index(name, "/", -1), lit("."))
    return regexp_extract(base_name, r"\.[^.]*+\z", 0)


def build_source_location(
    root: Column, relative_path: Column, separator: str = ""
) -> Column:
    """Concatenate a root URL or folder and a relative path without normalizing. Returns null if either is null."""
    return concat(root, lit(separator), relative_path)


def _extract_header_parameter(header: Column, name_pattern: str) -> Column:
    prefix_pattern = f"(?i)^ *{name_pattern} *="
    matches = F.filter(
        regexp_extract_all(header, lit(_HEADER_PARAMETER_PATTERN), 0),
        lambda param: param.rlike(prefix_pattern),
    )
    value = trim(regexp_replace(get(matches, 0), prefix_pattern, ""))
    return regexp_replace(value, r'(?s)^"(.*)"\z', "$1")


def _build_file_name_struct(name: Column, origin: str) -> Column:
    return struct(name.alias("file_name"), lit(origin).alias("origin"))
