"""Decimal percentages and strict casts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DataType


def percent_sql(numerator: str, denominator: str) -> str:
    """Build a Spark SQL percentage expression that evaluates to null if `denominator` is 0.

    Uses decimal arithmetic, rounding the quotient to six places and the percentage to two:
    23 out of 160 gives 14.38, whereas floating point would give 14.37.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(19, 0)), CAST({denominator} AS DECIMAL(19, 0)))"
    return f"CAST(round({quotient}, 6) * 100 AS DECIMAL(5, 2))"


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast to `data_type`, failing the job on an invalid cast regardless of ANSI mode."""
    error_message = concat(
        value.cast("string"), lit(f" does not fit {data_type.simpleString()}")
    )
    return coalesce(
        value.try_cast(data_type), when(value.isNotNull(), raise_error(error_message))
    )
