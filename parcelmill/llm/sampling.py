"""Size-bounded sampling for model fitting."""

from pyspark.sql import Column, DataFrame

from parcelmill.llm.columns import hash_to_unit_interval


def bounded_sample(df: DataFrame, limit: int, digest: Column) -> DataFrame:
    """Return up to `limit` rows with the smallest 64-bit `digest`, regardless of partitioning."""
    # Pre-filter so that each task does not have to send its own top `limit` rows.
    fraction = (2 * limit + 50) / max(df.count(), 1)
    return (
        df.filter(hash_to_unit_interval(digest) < fraction).orderBy(digest).limit(limit)
    )
