"""Parse identifiers, amounts and dates from strings. Invalid input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    regexp_substr,
    translate,
    when,
)

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = f"{ISO_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DOTTED_DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}"

AMOUNT_TYPE = "decimal(17,2)"
TOTAL_TYPE = "decimal(27,2)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex `pattern`; false for null."""
    return coalesce(text.rlike(rf"^(?:{pattern})\z"), lit(False))


def is_n_digits(text: Column, num_digits: int) -> Column:
    """Return whether the string consists of exactly `num_digits` ASCII digits."""
    return is_full_match(text, f"[0-9]{{{num_digits}}}")


def read_amount(text: Column) -> Column:
    """Parse a decimal amount from formats such as `1234.5` and `1 234,50`. Values are never rounded."""
    normalized = translate(text, ", \N{NO-BREAK SPACE}", ".")
    return regexp_substr(normalized, lit(r"^-?[0-9]{1,15}(?:\.[0-9]{1,2})?\z")).cast(
        AMOUNT_TYPE
    )


def read_date(
    text: Column,
    forms: tuple[str, ...] = (
        ISO_DATE_PATTERN,
        ISO_TIMESTAMP_PATTERN,
        DOTTED_DATE_PATTERN,
    ),
) -> Column:
    """Parse a date from a string matching one of the regexes in `forms`, regardless of the session time zone."""
    iso_text = regexp_replace(text, r"^(..)\.(..)\.(....)", "$3-$2-$1")
    return when(is_full_match(text, "|".join(forms)), iso_text.try_cast("date"))
