"""Cell value formatting shared by the XLS and XLSX readers."""

import math
import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal

# Row, column, text, type ("text", "number", "date" or "boolean") and whether the value is a formula result.
Cell = tuple[int, int, str, str, bool]

# Built-in date and time number formats: general, East Asian and Thai (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
# Literals and modifiers in a format code: quoted text, escapes, padding, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_DATE_FIELD_PATTERN = re.compile("[ymdhs]", re.IGNORECASE)


def date_styles(
    format_ids: Iterable[int], custom_formats: Mapping[int, str]
) -> set[int]:
    """Return the indices of the cell styles that use a date or time format."""

    def is_date_format(format_id: int) -> bool:
        if format_id in custom_formats:
            return bool(
                _DATE_FIELD_PATTERN.search(
                    _FORMAT_LITERAL_PATTERN.sub("", custom_formats[format_id])
                )
            )
        return format_id in _DATE_FORMAT_IDS

    return {
        style_idx
        for style_idx, format_id in enumerate(format_ids)
        if is_date_format(format_id)
    }


def format_numeric_cell(
    value: float, is_date: bool, from_1904: bool
) -> tuple[str, str]:
    """Return the text and type of a numeric cell. Out-of-range dates are formatted as numbers."""
    if not math.isfinite(value):
        return "", "number"
    if is_date:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if value < 60 else 30)
        )
        try:
            return format_datetime(epoch + timedelta(days=value)), "date"
        except OverflowError:
            pass
    if value == int(value):
        return str(int(value)), "number"
    value_repr = repr(value)
    return (
        format(Decimal(value_repr), "f") if "e" in value_repr else value_repr
    ), "number"


def format_datetime(timestamp: datetime) -> str:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`, rounded to the nearest second."""
    return (timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)).isoformat(
        " ", "seconds"
    )
