"""Parse dates from a column that mixes `yyyy-MM-dd`, `MM/dd/yyyy` and `dd-MM-yyyy`.

Slashes and hyphens are interchangeable. Input is not trimmed, and only ASCII digits are accepted.
Values are rearranged into ISO format and cast, so results are independent of the locale, time zone
and parser settings.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, trunc, when


class AmbiguousDateOrder(Enum):
    """How to parse `nn-nn-yyyy` when either number could be the month."""

    MONTH_FIRST = "month_first"
    DAY_FIRST = "day_first"
    DAY_FIRST_UNLESS_SLASHED = "day_first_unless_slashed"


def has_year_first(text: Column) -> Column:
    """Return whether the text matches `yyyy-nn-nn`, without validating the date."""
    return text.rlike(r"\A[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}\z")


def has_year_last(text: Column) -> Column:
    """Return whether the text matches `nn-nn-yyyy`, without validating the date."""
    return text.rlike(r"\A[0-9]{2}[-/][0-9]{2}[-/][0-9]{4}\z")


def is_ambiguous_date(text: Column) -> Column:
    """Return whether swapping the day and month gives a different valid date."""
    month_pattern = "(?:0[1-9]|1[0-2])"
    return text.rlike(rf"\A({month_pattern})[-/](?!\1){month_pattern}[-/][0-9]{{4}}\z")


def is_day_first(
    text: Column, ambiguous: AmbiguousDateOrder = AmbiguousDateOrder.MONTH_FIRST
) -> Column:
    """Return whether the first number in `nn-nn-yyyy` should be parsed as the day."""
    first = text.substr(1, 2)
    second = text.substr(4, 2)
    prefer_day_first = {
        AmbiguousDateOrder.MONTH_FIRST: lit(False),
        AmbiguousDateOrder.DAY_FIRST: lit(True),
        AmbiguousDateOrder.DAY_FIRST_UNLESS_SLASHED: ~text.contains("/"),
    }[ambiguous]
    return (first > "12") | (prefer_day_first & (second <= "12"))


def parse_iso_date(text: Column) -> Column:
    """Cast `yyyy-MM-dd` text to a date; return null for invalid dates, including year 0000."""
    return when(~text.startswith("0000"), text.try_cast("date"))


def parse_date(
    text: Column, ambiguous: AmbiguousDateOrder = AmbiguousDateOrder.MONTH_FIRST
) -> Column:
    """Parse the text as a date; return null for unsupported formats and invalid dates."""
    first = text.substr(1, 2)
    second = text.substr(4, 2)
    year = text.substr(7, 4)
    return when(
        has_year_first(text), parse_iso_date(replace(text, lit("/"), lit("-")))
    ).when(
        has_year_last(text),
        when(
            is_day_first(text, ambiguous),
            parse_iso_date(concat_ws("-", year, second, first)),
        ).otherwise(parse_iso_date(concat_ws("-", year, first, second))),
    )


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")
