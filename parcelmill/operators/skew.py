"""Mitigate data skew in windows and joins.

Adaptive query execution (AQE) cannot split a window partition, and it splits a skewed join only
after a full shuffle. These helpers detect hot keys with a small sketch and route their rows to a
separate plan. Both plans are exact, so hot key detection affects only performance.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from parcelmill import settings
from parcelmill.operators.frequent import estimate_item_counts

# A sketch with n counters finds every key with at least 7 / n of the rows. Spark caps n at 1M.
_COUNTERS_PER_PARTITION = 7
_FEWEST_COUNTERS = 49_000
_MOST_COUNTERS = 1_000_000
_SALTS_PER_PARTITION = 4

Transform = Callable[[DataFrame], DataFrame]


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Scan the key columns and return a predicate matching hot keys, or None if there are none.

    A key with at least `HOT_KEY_ROWS` rows is always detected if it also accounts for 1 in 7,000
    rows or fills an average shuffle partition (for up to 140,000 partitions). A missed key can
    therefore at most double the work of its task.
    """
    target_counters = _COUNTERS_PER_PARTITION * shuffle_partitions(df)
    counters = min(max(target_counters, _FEWEST_COUNTERS), _MOST_COUNTERS)
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    counts_df = estimate_item_counts(df.select(key_hash.alias("digest")), counters)
    hot_keys_df = counts_df.filter(
        col("count") >= settings.HOT_KEY_ROWS.get(df.sparkSession)
    )
    hot_hashes = [row.item for row in hot_keys_df.select("item").collect()]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def route_hot_keys(
    df: DataFrame, keys: Sequence[str], default: Transform, hot: Transform
) -> DataFrame:
    """Apply the `hot` transform to rows with hot keys and `default` to the rest."""
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return default(df)
    return default(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))


def repartition_by_groups(df: DataFrame, *group_cols: str) -> DataFrame:
    """Repartition by `group_cols` into the session's full shuffle partition count.

    A hot key's rows compress so well that, without an explicit count, AQE would coalesce the
    partitions back into a single task.
    """
    return df.repartition(shuffle_partitions(df), *group_cols)


def salt(df: DataFrame, *columns: str) -> Column:
    """Return a salt in [0, `salt_count`) that spreads a key's rows, including exact duplicates.

    The salt is derived from the input partition ID and `columns` rather than row position, so a
    retried task sends every row to the same partition as the failed attempt.
    """
    return pmod(F.hash(spark_partition_id(), *columns), lit(salt_count(df)))


def salt_count(df: DataFrame) -> int:
    """Return the number of salt values needed to spread one key evenly across partitions."""
    return _SALTS_PER_PARTITION * shuffle_partitions(df)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_count = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or conf.get("spark.sql.shuffle.partitions"))
