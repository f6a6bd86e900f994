"""Replay archived exports and feeds into an inbox directory, e.g. for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, regexp_replace

from parcelmill.sources.workspace import new_scratch_dir


def land_lines(lines_df: DataFrame, inbox: str) -> None:
    """Write archived lines unchanged, as one directory of CSV part files per `file_name`.

    Part files are used because a single export file may be too large for one task.
    """
    partition_col = regexp_replace("file_name", r"[^A-Za-z0-9._-]", "_").alias("file")
    sorted_df = lines_df.select(
        partition_col, "line_no", "line_text"
    ).sortWithinPartitions("file", "line_no")
    sorted_df.drop("line_no").write.mode("append").partitionBy("file").text(inbox)


def land_export(lines_df: DataFrame) -> str:
    """Write a full archived export to a new shared directory and return its path."""
    inbox = new_scratch_dir(lines_df.sparkSession, "export")
    land_lines(lines_df, inbox)
    return inbox


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into `num_batches` consecutive ranges of the non-null integer `order_col`.

    Each batch has roughly the same number of distinct `order_col` values. Fewer batches are
    returned only if there are fewer distinct values than `num_batches`.
    """
    fractions = [i / num_batches for i in range(1, num_batches)]
    positions_df = df.select(order_col.alias("position")).distinct()
    bounds_df = positions_df.agg(
        percentile_approx("position", fractions), F.max("position")
    )
    quantiles, max_position = bounds_df.first()
    batches, remaining_df = [], df
    for upper_bound in sorted(set(quantiles or []) - {max_position}):
        batches.append(remaining_df.filter(order_col <= upper_bound))
        remaining_df = df.filter(order_col > upper_bound)
    return [*batches, remaining_df]
