"""Null-safe predicates that always evaluate to true or false."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(operator.and_, [col(column).isNotNull() for column in columns])


def is_in(value: Column, allowed_values: Sequence[str]) -> Column:
    """Return whether the value exactly matches one of the allowed values."""
    return coalesce(value.isin(*allowed_values), lit(False))


def is_missing(text: Column, placeholders: Sequence[str]) -> Column:
    """Return whether the text is null or exactly matches one of the placeholders."""
    return text.isNull() | text.isin(*placeholders)
