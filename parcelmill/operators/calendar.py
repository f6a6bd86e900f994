"""Date dimension helpers and time series gap filling."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    date_add,
    dayname,
    dayofmonth,
    dayofweek,
    explode,
    expr,
    lit,
    map_from_entries,
    month,
    monthname,
    quarter,
    sequence,
    struct,
    try_element_at,
    weekofyear,
    when,
    year,
)


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(f"There are no days from {self.start} up to {self.end}.")

    @property
    def last(self) -> date:
        return self.end - timedelta(days=1)

    def contains(self, column: str) -> Column:
        return col(column).between(self.start, self.last)

    def days(self) -> Column:
        """Return an array of all dates in the range."""
        return sequence(lit(self.start), lit(self.last))

    def months(self) -> Column:
        """Return an array of the start dates of all months that overlap the range."""
        first_month = lit(self.start.replace(day=1))
        return sequence(first_month, lit(self.last), expr("INTERVAL 1 MONTH"))


def date_spine(spark: SparkSession, date_range: DateRange, column: str) -> DataFrame:
    """Return one row per date in the range."""
    offsets = spark.range((date_range.end - date_range.start).days, numPartitions=1)
    return offsets.select(
        date_add(lit(date_range.start), col("id").cast("int")).alias(column)
    )


def add_calendar_columns(df: DataFrame, column: str) -> DataFrame:
    """Prepend a `yyyyMMdd` date key and append calendar attributes. Sunday is weekday 0."""
    day = col(column)
    weekday = dayofweek(day) - 1
    return df.select(
        (year(day) * 10_000 + month(day) * 100 + dayofmonth(day)).alias("date_key"),
        "*",
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        monthname(day).alias("month_name"),
        weekofyear(day).alias("week_of_year"),
        dayofmonth(day).alias("day_of_month"),
        weekday.alias("day_of_week"),
        dayname(day).alias("day_name"),
        weekday.isin(0, 6).alias("is_weekend"),
    )


def fill_periods(
    counts: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Fill gaps so that every key has exactly one row per element of the `periods` array.

    `counts` must have at most one row per key and period. Its other columns are filled with 0 for
    missing periods. Rows outside `periods` contribute their key but are otherwise ignored.
    """
    measures = [name for name in counts.columns if name not in (*keys, period_col)]
    entry = when(
        array_contains(periods, col(period_col)), struct(period_col, struct(*measures))
    )
    # The size of each key's map is bounded by the number of periods.
    series = counts.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_series")
    )
    values = try_element_at("_series", col(period_col))
    return series.withColumn(period_col, explode(periods)).select(
        *keys,
        period_col,
        *[coalesce(values[name], lit(0)).alias(name) for name in measures],
    )
