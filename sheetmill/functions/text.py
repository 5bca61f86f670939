"""Column functions for cleaning, normalizing and hashing cell text."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    to_json,
    trim,
    unhex,
    when,
)

# String representations of missing values in spreadsheet text exports, in removal order.
NULL_TOKENS = ("nan", "None")


def scrub_null_tokens(text: Column, whole_cell: bool = False) -> Column:
    """Remove the null tokens; null becomes ''.

    By default, tokens are removed as substrings, so `Finance` becomes `Fice`. With `whole_cell`, only
    cells that exactly match a token are emptied.
    """
    if whole_cell:
        return when(~text.isin(*NULL_TOKENS), text).otherwise("")
    return coalesce(_apply_replacements(text, dict.fromkeys(NULL_TOKENS, "")), lit(""))


def sanitize_text(text: Column) -> Column:
    """Replace backslashes with `//` to reserve them for escaping, then remove `nan` substrings."""
    return _apply_replacements(text, {"\\": "//", "nan": ""})


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and keep only its letters and digits."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", "")


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a category label so that its variants compare equal; null becomes ''."""
    return coalesce(lower(trim(label)), lit(""))


def normalize_heading(heading: Column) -> Column:
    """Collapse consecutive whitespace to a single space, then apply `normalize_label`."""
    return normalize_label(regexp_replace(heading, r"[ \t\r\n\xA0]+", " "))


def hash_cells(cells: Column) -> Column:
    """Return the 32-byte SHA-256 hash of a string array, to compare rows without shuffling their contents."""
    return unhex(sha2(to_json(cells), 256))


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    replaced = text
    for old, new in replacements.items():
        replaced = replace(replaced, lit(old), lit(new))
    # Most values need no replacement, so check first with `contains`, which is several times faster than `replace`.
    return when(reduce(or_, map(text.contains, replacements)), replaced).otherwise(text)
