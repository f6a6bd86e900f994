"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
    xxhash64,
)

from parcelmill.functions.keys import deterministic_uniform
from parcelmill.operators.duplicates import ascending, top_per_key


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows per stratum, uniformly and without replacement.

    Adds `sample_no` (1-based) and `stratum_rows`. The result depends on the seed and the data,
    not on row order or partitioning.

    Each row gets an exponentially distributed sort key derived from its values, and the rows with
    the smallest keys are selected. Identical rows hash to the same value, so they are counted and
    their smallest keys are generated directly as order statistics (Rényi, 1953).
    """
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *[isnull(column) for column in df.columns])
    # Wrap the strata in a struct to make the join null-safe.
    distinct_df = distinct_df.withColumns(
        {"_digest": row_hash, "_stratum": struct(*strata)}
    )

    def add_exponential_spacing(acc: Column, step: Column) -> Column:
        remaining_copies = col("_copies") - step + 1
        return (
            acc
            - log(deterministic_uniform(seed, col("_digest"), step)) / remaining_copies
        )

    copy_numbers = sequence(lit(1), least("_copies", lit(size)).cast("int"))
    candidates_df = distinct_df.withColumn("_copy", explode(copy_numbers)).withColumn(
        "_wait", aggregate(sequence(lit(1), "_copy"), lit(0.0), add_exponential_spacing)
    )
    sample_df = top_per_key(
        candidates_df, strata, ascending("_wait", *df.columns), size, "sample_no"
    )
    stratum_sizes_df = distinct_df.groupBy("_stratum").agg(
        F.sum("_copies").alias("stratum_rows")
    )
    other_cols = [column for column in df.columns if column not in strata]
    return sample_df.join(stratum_sizes_df, "_stratum").select(
        *strata, "sample_no", "stratum_rows", *other_cols
    )
