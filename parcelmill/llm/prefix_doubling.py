"""Rank suffixes by prefix doubling, with one distributed sort per round.

This is prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008). A suffix
is discarded once its rank is unique or its prefix is long enough, so later sorts shrink quickly.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema

from parcelmill.llm.batches import Batches, map_batches
from parcelmill.llm.scratch import store

_RUN_FIELDS = {"rank": pa.int64(), "tied": pa.bool_(), "seam": pa.binary()}


def iter_doubling_rounds(symbols: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each prefix length (1, 2, 4, ...) with the suffixes still tied at that length.

    `symbols` has a unique `position` (consecutive within a text), the symbol's `name`, and
    `reach`, the maximum prefix length to compare for that suffix. Within a text, `position + reach`
    must never decrease or pass the end. Suffixes share a `rank` if and only if their first
    `least(length, reach)` symbols are equal. Other columns pass through.
    """
    length, ranked = 1, rank_ties(symbols, ["name"])
    while True:
        yield length, ranked
        active = ranked.where(col("reach") > length)
        if active.isEmpty():
            return
        # In a suffix's final round the two halves overlap, so the prefix ends exactly at `reach`.
        span = least("reach", lit(2 * length))
        first_halves = active.withColumns(
            {"span": span, "ahead": col("position") + span - length}
        )
        second_halves = ranked.select(
            col("position").alias("ahead"), col("rank").alias("second")
        )
        # A suffix with a unique second half is itself unique, and the inner join drops it.
        pairs = first_halves.join(second_halves.hint("shuffle_hash"), "ahead").drop(
            "ahead"
        )
        length = 2 * length
        ranked = rank_ties(pairs, ["rank", "second", "span"])


def rank_ties(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with duplicate integer keys, replacing the key columns with a single `rank`.

    The rank is the `position` of one of the rows with those keys. Range partitioning includes
    `position`, so a skewed key is spread across many partitions. Each partition ranks its own runs
    of equal keys, and split runs are then merged using each partition's first and last row.
    """
    payload_schema = to_arrow_schema(df.drop(*keys).schema)
    schema = pa.schema([*payload_schema, *_RUN_FIELDS.items()])
    sorted_df = df.repartitionByRange(*keys, "position").sortWithinPartitions(*keys)
    rank_partition = partial(_rank_runs, keys=list(keys), schema=schema)
    runs = store(map_batches(sorted_df, rank_partition, schema), "ranks")

    boundaries = runs.where(col("seam").isNotNull()).groupBy("seam")
    split_runs = boundaries.agg(collect_set("rank").alias("ranks")).where(
        size("ranks") > 1
    )
    rank_mapping = split_runs.select(array_min("ranks").alias("joined"), "ranks")
    rank_mapping = rank_mapping.select("joined", explode("ranks").alias("rank"))
    # Safe to broadcast: the mapping has at most two rows per sorted partition.
    merged = runs.join(
        broadcast(store(rank_mapping.coalesce(1), "seams")), "rank", "left"
    )
    tied = merged.where(col("tied") | col("joined").isNotNull())
    return tied.select(*payload_schema.names, coalesce("joined", "rank").alias("rank"))


def _rank_runs(batches: Batches, keys: list[str], schema: pa.Schema) -> Batches:
    """Rank runs of equal keys in a sorted partition, dropping unique rows not on its boundary."""

    def to_key_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[key].to_numpy() for key in keys])

    prev_key, prev_rank = None, -1
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        key_values = to_key_matrix(batch)
        next_key = (
            None if next_batch is None else to_key_matrix(next_batch.slice(0, 1))[0]
        )
        same_key = np.r_[
            np.array_equal(prev_key, key_values[0]),
            (key_values[:-1] == key_values[1:]).all(axis=1),
            np.array_equal(key_values[-1], next_key),
        ]
        is_run_start = ~same_key[:-1]
        is_tied = same_key[:-1] | same_key[1:]
        ranks = np.r_[prev_rank, batch["position"].to_numpy()[is_run_start]][
            np.cumsum(is_run_start)
        ]

        boundary_keys = np.full(len(batch), None)
        is_boundary = np.zeros(len(batch), bool)
        for index, adjacent_key in ((0, prev_key), (-1, next_key)):
            if adjacent_key is None:
                boundary_keys[index], is_boundary[index] = (
                    key_values[index].tobytes(),
                    True,
                )
        columns = [
            *batch.drop_columns(keys).columns,
            ranks,
            is_tied,
            pa.array(boundary_keys, pa.binary()),
        ]
        yield pa.record_batch(columns, schema=schema).filter(is_tied | is_boundary)
        prev_key, prev_rank = key_values[-1], ranks[-1]
