"""Detect, rank and remove duplicates by key. Null keys are treated as equal."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    when,
)

from parcelmill.operators.ordered import OrderedGroups, over_ordered_groups
from parcelmill.operators.skew import route_hot_keys, salt, repartition_by_groups
from parcelmill.sources.workspace import checkpoint


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key shuffles at most
    `limit` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def flag_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add a flag per condition that marks each key's first matching row, keeping all rows.

    Among identical rows, the same row gets every flag. Hot keys are flagged within salt buckets
    first, so only the candidates from each bucket are shuffled to a single task.
    """

    def flag_first(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return input_df.withColumns(
            {
                name: cond & (count_if(cond).over(frame) == 1)
                for name, cond in conditions.items()
            }
        )

    def flag_first_salted(hot_df: DataFrame) -> DataFrame:
        salted_df = repartition_by_groups(
            hot_df.withColumn("_heat", salt(hot_df, *hot_df.columns)), *keys, "_heat"
        )
        flagged_df = checkpoint(flag_first(salted_df, "_heat").drop("_heat"), "heats")
        is_candidate = coalesce(reduce(operator.or_, map(col, conditions)), lit(False))
        return flag_first(flagged_df.filter(is_candidate)).union(
            flagged_df.filter(~is_candidate)
        )

    return route_hot_keys(df, keys, flag_first, flag_first_salted)


def rank_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add `duplicate_rank` (1-based row number per key) and `occurrences` (row count per key)."""

    def add_row_counts(input_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.with_sums(input_df, {"rows": lit(1)})

    ranked_df = over_ordered_groups(df, keys, order, add_row_counts)
    return ranked_df.withColumnsRenamed(
        {"running_rows": "duplicate_rank", "total_rows": "occurrences"}
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Apply `rank_duplicates` and set `is_duplicate` on every row whose key is not unique."""
    return rank_duplicates(df, keys, order).withColumn(
        "is_duplicate", col("occurrences") > 1
    )


def compare_versions(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Summarize each duplicate key with `row_count`, `version_count` and `conflicting_columns`.

    A version is a distinct combination of the non-key columns, using null-safe equality.
    `extra_aggs` are additional aggregates, evaluated over the distinct versions.
    """
    conflicts = [
        when(_has_multiple_values(column), column)
        for column in df.columns
        if column not in keys
    ]

    def summarize(input_df: DataFrame) -> DataFrame:
        versions_df = input_df.groupBy(*input_df.columns).agg(
            count("*").alias("_copies")
        )
        return versions_df.groupBy(*keys).agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            concat_ws(",", *conflicts).alias("conflicting_columns"),
            *extra_aggs,
        )

    def summarize_in_one_shuffle(input_df: DataFrame) -> DataFrame:
        counted_df = input_df.withColumn(
            "_rows", count("*").over(Window.partitionBy(*keys))
        )
        return summarize(counted_df.filter(col("_rows") > 1).drop("_rows"))

    summary_df = route_hot_keys(df, keys, summarize_in_one_shuffle, summarize)
    return summary_df.filter(col("row_count") > 1)


def _has_multiple_values(column: str) -> Column:
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | (F.min(column) != F.max(column))
