r"""Escape and unescape Unicode text for storage in a database with a limited character set.

Each UTF-16 code unit is escaped as a backslash and four hex digits, the format used by SQL's `UNISTR`:
`Қ` becomes `\049a`.
"""

import sys
from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from sheetmill.rules import UNICODE_KEYWORDS

DATABASE_CHARSET = "iso-8859-5"

# Matches an escaped surrogate pair or a single non-surrogate code unit.
_UNICODE_ESCAPE_PATTERN = (
    r"(?i)\\(?:d[89ab][0-9a-f]{2}\\d[c-f][0-9a-f]{2}|(?!d[89a-f])[0-9a-f]{4})"
)


def escape_unicode(text: Column, charset: str = DATABASE_CHARSET) -> Column:
    """Escape characters that `charset` cannot encode. Backslashes are escaped too, so the encoding is lossless."""
    safe_class = _build_encodable_char_class(charset, without="\\")
    # Prepend a backslash so that every token is one character to escape followed by a run of safe characters.
    escaped = _rewrite_tokens(
        concat(lit("\\"), text),
        f"(?s).{safe_class}*+",
        lambda token: concat(escape_first_char(token), substr(token, lit(2))),
    )
    return when(text.rlike(rf"^{safe_class}*+\z"), text).otherwise(
        substr(escaped, lit(len(r"\005c") + 1))
    )


def escape_first_char(text: Column) -> Column:
    """Return the escape sequence for the first character."""
    code_point = F.ascii(text)
    surrogate_pair = regexp_replace(
        F.hex(encode(substring(text, 1, 1), "UTF-16BE")), "....", r"\\$0"
    )
    return lower(
        when(code_point <= 0xFFFF, lpad(F.hex(code_point), 5, r"\000")).otherwise(
            surrogate_pair
        )
    )


def unescape_unicode(text: Column) -> Column:
    """Decode escape sequences in a single pass. Lone surrogates and invalid escapes are left unchanged."""

    def decode_token(token: Column) -> Column:
        utf16_bytes = unhex(replace(token, lit("\\")))
        return when(
            token.rlike(f"^{_UNICODE_ESCAPE_PATTERN}"), decode(utf16_bytes, "UTF-16BE")
        ).otherwise(token)

    return when(
        text.contains("\\"),
        _rewrite_tokens(text, rf"{_UNICODE_ESCAPE_PATTERN}|[^\\]+|\\", decode_token),
    ).otherwise(text)


def count_escapes(text: Column) -> Column:
    """Count the characters that `unescape_unicode` would decode. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(_UNICODE_ESCAPE_PATTERN)), lit(0))


def extract_unencodable_chars(text: Column, charset: str = DATABASE_CHARSET) -> Column:
    """Return only the characters that `charset` cannot encode."""
    return regexp_replace(text, f"{_build_encodable_char_class(charset)}++", "")


def replace_unencodable(text: Column, charset: str = DATABASE_CHARSET) -> Column:
    """Replace each code point that `charset` cannot encode with a question mark."""
    return regexp_replace(
        text, rf"(?s)\G({_build_encodable_char_class(charset)}*+).", "$1?"
    )


def is_unicode_column(column_name: Column, keywords: Sequence[str] = ()) -> Column:
    """Check by name whether the database decodes escapes in a column. Empty `keywords` means `UNICODE_KEYWORDS`."""
    return reduce(
        or_,
        (
            lower(column_name).contains(keyword)
            for keyword in keywords or UNICODE_KEYWORDS
        ),
    )


def _rewrite_tokens(
    text: Column, token_pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    return array_join(
        transform(regexp_extract_all(text, lit(token_pattern), 0), rewrite), ""
    )


@cache
def _build_encodable_char_class(charset: str, without: str = "") -> str:
    """Build a regex character class that matches every character a Python codec can encode."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    encodable = (
        all_chars.replace(without, "")
        .encode(charset, "ignore")
        .decode(charset, "ignore")
    )
    code_points = np.unique(np.frombuffer(encodable.encode("utf-32-le"), dtype="<u4"))
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    range_patterns = [
        rf"\x{{{span[0]:x}}}-\x{{{span[-1]:x}}}"
        for span in sorted(ranges, key=len, reverse=True)
    ]
    # Java evaluates nested classes outermost first, so leading with the widest ranges short-circuits most matches.
    levels = [
        level for level in (*range_patterns[:3], "".join(range_patterns[3:])) if level
    ]
    return "".join(f"[{level}" for level in levels) + "]" * len(levels)
