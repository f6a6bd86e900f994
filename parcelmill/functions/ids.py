"""Normalize and validate identifiers of the form prefix + integer."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, trim, upper, when

_INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"


def is_integer(text: Column) -> Column:
    """Return whether the text is a 32-bit integer in ASCII digits; false for null."""
    # Check the regex first, because each failed cast incurs the cost of an exception.
    is_numeric = text.rlike(rf"\A{_INTEGER_PATTERN}\z")
    return when(is_numeric, text.try_cast("int").isNotNull()).otherwise(False)


def repaired_id(raw_id: Column, prefix: str) -> Column:
    """Trim the id, add the prefix if it is a bare integer, and uppercase it. Does not pad."""
    trimmed = trim(raw_id)
    return upper(
        when(is_integer(trimmed), concat(lit(prefix), trimmed)).otherwise(trimmed)
    )


def is_valid_id(identifier: Column, prefix: str, lengths: Sequence[int]) -> Column:
    """Return whether the id is prefix + integer with an allowed total length; false for null."""
    # Combine all three checks in one regex so a pushed-down filter repairs each id only once.
    length_pattern = "|".join(f".{{{length}}}" for length in lengths)
    pattern = rf"(?s)\A(?=(?:{length_pattern})\z)\Q{prefix}\E{_INTEGER_PATTERN}\z"
    return coalesce(identifier.rlike(pattern), lit(False))
