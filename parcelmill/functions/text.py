"""Standardize labels and parse location strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    nullif,
    substring_index,
    trim,
    try_element_at,
    upper,
)


def standardize_label(text: Column, labels: Mapping[str, str]) -> Column:
    """Map the text to its label, ignoring case; unmapped values pass through unchanged."""
    entries = [
        lit(part) for code, label in labels.items() for part in (code.upper(), label)
    ]
    return coalesce(try_element_at(create_map(*entries), upper(text)), text)


def extract_city(location: Column) -> Column:
    """Return the untrimmed text before the first comma in `City, Country`."""
    return substring_index(location, ",", 1)


def extract_stated_country(location: Column) -> Column:
    """Return the trimmed second comma-separated field, or an empty string if there is none."""
    first_two_fields = substring_index(concat(location, lit(",")), ",", 2)
    return trim(substring_index(first_two_fields, ",", -1))


def resolve_country(location: Column) -> Column:
    """Return the stated country, falling back to the city (assumed to be a city-state)."""
    return coalesce(
        nullif(extract_stated_country(location), lit("")), extract_city(location)
    )
