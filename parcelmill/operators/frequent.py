"""Find a column's most frequent values in a single scan, without shuffling the values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# Merge sketches in two stages so that no single task reads a sketch from every partition.
_N_MERGE_GROUPS = 256


def estimate_item_counts(df: DataFrame, counters: int) -> DataFrame:
    """Estimate item frequencies, returning `column_name`, `item`, `count` and `total_rows`.

    All columns must have the same type. Each uses a Misra-Gries sketch with `counters` entries.
    Counts are overestimated by at most 3.5 * total_rows / counters, and every item whose count is
    at least twice that bound is included.
    """

    def apply_to_columns(func_name: str) -> list[Column]:
        return [
            expr(f"{func_name}(`{name}`, {counters})").alias(name)
            for name in df.columns
        ]

    sketches_df = df.groupBy(pmod(spark_partition_id(), lit(_N_MERGE_GROUPS))).agg(
        count("*").alias("total_rows"), *apply_to_columns("approx_top_k_accumulate")
    )
    # Group by a constant so that an empty table, which has no sketches to combine, yields no row.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        F.sum("total_rows").alias("total_rows"),
        *apply_to_columns("approx_top_k_combine"),
    )
    estimates_df = merged_df.select(
        "total_rows", *apply_to_columns("approx_top_k_estimate")
    )
    unpivoted_df = estimates_df.unpivot(
        "total_rows", df.columns, "column_name", "items"
    )
    return unpivoted_df.select("column_name", inline("items"), "total_rows")


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return each column's non-null values with a relative frequency of at least `share`.

    Values below half that threshold are never returned, and the error in `estimated_rows` is less
    than a fifth of the threshold.
    """
    counts_df = estimate_item_counts(df.select(*columns), counters=round(20 / share))
    is_frequent = col("count") >= col("total_rows") * share * 0.75
    return counts_df.filter(col("item").isNotNull() & is_frequent).withColumnsRenamed(
        {"item": "frequent_value", "count": "estimated_rows"}
    )
