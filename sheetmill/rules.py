"""Data cleaning rules applied during a load."""

from dataclasses import dataclass

# A column is stored as Unicode text in the database if its lowercase name contains one of these keywords.
UNICODE_KEYWORDS = ("kaz", "kz", "name", "address", "activity", "fio")


@dataclass(frozen=True)
class Rules:
    """Options for file name resolution, end-of-data detection and text storage.

    Attributes:
        recover_names: Parse Content-Disposition leniently, fall back to the URL, and match file
            extensions case-insensitively.
        whole_cell_tokens: Treat `nan` and `None` as blank only when they are the entire cell value, rather
            than also removing them as substrings.
        cut_per_sheet: Truncate only the current sheet at a blank key, rather than the whole table.
        honour_last_row: Stop reading each sheet at the source's `last_row`.
        escape_text: Store text as it would be stored in a database limited to ISO-8859-5.
        unicode_keywords: Column name keywords that exempt a column from escaping when `escape_text` is set.
    """

    recover_names: bool
    whole_cell_tokens: bool
    cut_per_sheet: bool
    honour_last_row: bool
    escape_text: bool
    unicode_keywords: tuple[str, ...] = UNICODE_KEYWORDS


# Backward compatible with existing consumers of these tables, at the cost of dropping some data.
LEGACY = Rules(
    recover_names=False,
    whole_cell_tokens=False,
    cut_per_sheet=False,
    honour_last_row=False,
    escape_text=True,
)

# Keeps every data row and preserves text as published.
LOSSLESS = Rules(
    recover_names=True,
    whole_cell_tokens=True,
    cut_per_sheet=True,
    honour_last_row=True,
    escape_text=False,
)
