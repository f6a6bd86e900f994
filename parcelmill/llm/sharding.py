"""Shard a corpus by proportional stratified interleaving, preserving the source mix in each shard.

Rows are ranked within each source by a seeded hash. Dividing the rank by the source's row count
spreads every source evenly over [0, 1), so any contiguous range of rows sorted by this fractional
rank contains each source in proportion. Shards are equal-sized ranges. Only keys are ranked; the
texts are shuffled once, when they are joined to their shard assignments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from parcelmill.llm.columns import (
    index_range,
    pack,
    row_hash,
    hash_to_unit_interval,
    unpack,
)
from parcelmill.llm.scratch import store, store_and_clean_up
from parcelmill.operators.joins import skewed_join
from parcelmill.operators.skew import shuffle_partitions
from parcelmill.sources.parquet import write_parquet

_ROW_KEY = ["draw", "content"]
_SLICES_PER_PARTITION = 16
_MAX_COPIES_PER_ARRAY = 1 << 16


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one row. Assignments depend on the row contents and the seed, not
    on input order or partitioning.

    A null `source` is treated as a separate source. Null ids and null, empty or long texts are
    assigned like any other. Each duplicate row gets its own slot. With fewer rows than shards, the
    trailing shards are empty. Existing `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = pack(docs, xxhash64(lit(seed), "doc_id", "text").alias("draw"))
    packed = packed.withColumn("content", row_hash(packed))

    assignments = store_and_clean_up(
        docs.sparkSession, "places", lambda: _assign_shard_slots(packed, n_shards, seed)
    )
    sharded = skewed_join(
        assignments, packed.dropDuplicates(_ROW_KEY), _ROW_KEY, "inner"
    )
    return unpack(sharded, {"shard": col("shard"), "slot": col("slot")})


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned as `shard=<n>`; reading files in name order gives slot order."""
    write_parquet(df.sort("shard", "slot"), output_dir, partition_by=["shard"])


def _assign_shard_slots(df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    keys = store(_number_duplicates(df), "shard-keys")
    key_cols = [*_ROW_KEY, "copy"]
    sort_key = hash_to_unit_interval(xxhash64("draw", "copy"))
    ranked = _rank_uniform_values(keys, col("stratum"), sort_key, key_cols)

    # Offset each source differently; otherwise all single-row sources land in the middle shard.
    source_offset = hash_to_unit_interval(xxhash64(lit(seed), "stratum"))
    fraction = (col("rank") + source_offset) / col("total")
    fractional_ranks = store(
        ranked.select(*key_cols, fraction.alias("fraction")), "fractional-ranks"
    )
    interleaved = _rank_uniform_values(
        fractional_ranks, lit(0), col("fraction"), key_cols
    )

    shard_count = f"least({n_shards}, total)"
    sharded = interleaved.withColumn(
        "shard", expr(f"int(rank * {shard_count} div total)")
    )
    first_rank = expr(f"(shard * total + {shard_count} - 1) div {shard_count}")
    return sharded.select(*_ROW_KEY, "shard", (col("rank") - first_rank).alias("slot"))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Return each row's key and `stratum`, with a `copy` index that distinguishes duplicates."""
    key_counts = df.groupBy(struct("row_source").alias("stratum"), *_ROW_KEY).count()
    count = col("count")
    chunk_start = col("first")
    chunk_starts = explode(sequence(lit(0), count - 1, lit(_MAX_COPIES_PER_ARRAY)))
    offsets = explode(
        index_range(least(count - chunk_start, lit(_MAX_COPIES_PER_ARRAY)))
    )
    copies = key_counts.withColumn("first", chunk_starts).withColumn("offset", offsets)
    return copies.select(
        "stratum", *_ROW_KEY, (chunk_start + col("offset")).alias("copy")
    )


def _rank_uniform_values(
    df: DataFrame, group: Column, value: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add the zero-based `rank` of `value` within its group, and the group's `total` row count.

    `value` is uniform on [0, 1), so equal-width buckets split a group of any size evenly. Rows are
    numbered within each bucket, then offset by the cumulative count of the preceding buckets.
    """
    n_buckets = _SLICES_PER_PARTITION * shuffle_partitions(df)
    bucket_key = struct(group.alias("group"), floor(value * n_buckets).alias("slice"))
    bucketed = df.withColumns({"cell": bucket_key, "value": value})

    group_window = Window.partitionBy("cell.group")
    counts = bucketed.groupBy("cell").count()
    offsets = counts.select(
        "cell",
        (F.sum("count").over(group_window.orderBy("cell.slice")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    local_rank = row_number().over(
        Window.partitionBy("cell").orderBy("value", *tiebreakers)
    )
    ranked = bucketed.join(offsets, "cell").withColumn(
        "rank", col("before") + local_rank - 1
    )
    return ranked.drop("cell", "value", "before")
