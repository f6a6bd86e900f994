"""Conditional aggregates and rates.

Counts and sums are returned as lists of expressions so they can be combined in one `groupBy`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import DataType

from parcelmill.functions.numbers import percent_sql


def conditional_counts(
    conditions: Mapping[str, Column], weight: Column | int = 1
) -> list[Column]:
    """Return a row count per condition, weighted by `weight`; 0 if no rows match."""
    return [
        coalesce(F.sum(when(condition, weight)), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def conditional_sums(
    amount: Column, conditions: Mapping[str, Column], data_type: DataType
) -> list[Column]:
    """Return a sum per condition; null rather than 0 if no matching row has a non-null amount."""
    return [
        F.sum(when(condition, amount)).cast(data_type).alias(name)
        for name, condition in conditions.items()
    ]


def add_rate(
    df: DataFrame, numerator: str, denominator: str, output_col: str
) -> DataFrame:
    """Add `numerator` as a percentage of `denominator`, exact to two decimal places."""
    return df.withColumn(
        output_col, expr(percent_sql(f"`{numerator}`", f"`{denominator}`"))
    )
