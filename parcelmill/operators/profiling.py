"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DateType, DoubleType, FloatType, StructField


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts and min/max statistics per column, using a single scan.

    `blank_count` and `max_length` apply to string columns, `min_date` and `max_date` to dates.
    """
    structs = array(*[_to_profile_struct(field) for field in df.schema])
    value_counts_df = (
        df.select(inline(structs)).groupBy("column_name", "text", "day").count()
    )
    row_count = col("count")
    is_not_null = col("text").isNotNull() | col("day").isNotNull()
    stats_df = value_counts_df.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(~is_not_null, row_count)).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.sum(when(trim("text") == "", row_count)).alias("blank_count"),
        F.max(length("text")).alias("max_length"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
    )

    columns_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    count_cols = ["row_count", "null_count", "distinct_count", "blank_count"]
    profile_df = columns_df.join(stats_df, "column_name", "left").fillna(0, count_cols)
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return profile_df.withColumns(
        {name: when(is_string, col(name)) for name in ("blank_count", "max_length")}
    )


def _to_profile_struct(field: StructField) -> Column:
    value = col(field.name)
    is_date = field.dataType == DateType()
    if field.dataType in (DoubleType(), FloatType()):
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        value += 0.0
    return struct(
        lit(field.name).alias("column_name"),
        (lit(None) if is_date else value).cast("string").alias("text"),
        (value if is_date else lit(None)).cast("date").alias("day"),
    )
