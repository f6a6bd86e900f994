"""Bucket shingle sets by parity sketch blocks so that every similar pair shares a bucket.

If two sets differ by at most `d` shingles, their sketches differ in at most `d` blocks, so by the
pigeonhole principle the `d + 1` rarest blocks of each have one in common. Most texts have at least
that many unique blocks and are not assigned to any bucket.

Blocks still shared by many sets, such as those from boilerplate, are refined: the affected sets get
one block per shingle. This identifies which side a difference is on, which halves the bound.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    explode_outer,
    expr,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parcelmill.llm.batches import Batches, rebatch_by_size, map_batches, map_texts
from parcelmill.llm.parity_sketches import SimilarityConfig, mix_hash_bits
from parcelmill.llm.scratch import store
from parcelmill.operators.skew import repartition_by_groups

_BUNDLE_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "blocks": pa.binary(),
        "owners": pa.binary(),
        "runs": pa.binary(),
    }
)
_SHARED_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["block", "count", "node", "band", "spare"], pa.int64())
)
_OWNER_DTYPE = np.dtype([("node", "<i8"), ("band", "u1"), ("spare", "<i4")])

_TEXT_BYTES_PER_RANGE = 1 << 23
_MIN_RANGES = 128
_CROWDED_BLOCK_THRESHOLD = 16
_PROBED_ONE_IN = 256
_MOST_HOT_BLOCKS = 200_000


def find_rarest_shared_blocks(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's rarest shared blocks as `node`, `block` and the block's set `count`.

    `texts` must have a unique `node`, a `text` with at least one word, and its `n_bytes`.
    """
    total_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    n_ranges = max(_MIN_RANGES, total_bytes // _TEXT_BYTES_PER_RANGE)
    hot_blocks = _find_hot_blocks(texts, similarity)
    bundle_fn = partial(
        _bundle_blocks, similarity=similarity, hot=hot_blocks, n_ranges=n_ranges
    )
    bundles = map_batches(texts.select("node", "text"), bundle_fn, _BUNDLE_SCHEMA)
    shared_blocks = bundles.groupBy("range").applyInArrow(
        _find_shared_blocks, from_arrow_schema(_SHARED_BLOCK_SCHEMA)
    )

    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), "block"
    )
    ranked = shared_blocks.withColumn("place", row_number().over(frequency_window))
    return ranked.where(col("place") > col("spare")).select("node", "block", "count")


def assign_buckets(
    blocks: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of `bucket`, `node`, `size` and the `largest` set size it can match there."""
    crowded_flags = blocks.groupBy("node").agg(
        (F.max("count") > _CROWDED_BLOCK_THRESHOLD).alias("crowded")
    )
    nodes = store(
        crowded_flags.join(shingle_sets.select("node", "size"), "node"), "crowding"
    )
    rare_blocks = blocks.where(col("count") <= _CROWDED_BLOCK_THRESHOLD).join(
        nodes, "node"
    )
    flagged_blocks = rare_blocks.withColumn(
        "refined", F.min("crowded").over(Window.partitionBy("block"))
    )
    unrefined_buckets = flagged_blocks.where(~col("refined")).select(
        col("block").alias("bucket"),
        "node",
        "size",
        _max_match_size("size", similarity),
    )
    crowded_sets = shingle_sets.join(nodes.where("crowded"), "node", "left_semi")
    return unrefined_buckets.unionByName(_refine_buckets(crowded_sets, similarity))


def _refine_buckets(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingles = repartition_by_groups(shingle_sets, "node").select(
        "node", "size", explode("shingles").alias("bucket")
    )
    counts = store(
        shingles.groupBy("bucket").count().where("count > 1"), "shingle-counts"
    )
    # If this is the rarest shingle two sets share, its frequency rank bounds their overlap.
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    ranked = shingles.join(counts, "bucket").withColumn("overlap", max_overlap)
    bounded = ranked.select(
        "bucket", "node", "size", _max_match_size("overlap", similarity)
    )
    return bounded.where(100 * col("largest") >= similarity.percent * col("size"))


def _max_match_size(overlap_col: str, similarity: SimilarityConfig) -> Column:
    percent = similarity.percent
    return expr(f"{overlap_col} * {100 + percent}L div {percent} - size").alias(
        "largest"
    )


def _find_hot_blocks(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Sample the texts to find blocks so frequent that counting them would overload a task.

    These are treated as crowded without being counted. The selection only affects performance,
    never the resulting links.
    """

    def compute_blocks(text: bytes) -> np.ndarray:
        shingles = similarity.shingles(text)
        bands = similarity.meetings(len(shingles))
        return np.concatenate(
            [similarity.blocks(shingles, band, 0) for band in bands]
        ).view("i8")

    sample = texts.where(xxhash64("node") % _PROBED_ONE_IN == 0)
    blocks = map_texts(
        texts.sparkSession, col("text"), compute_blocks, pa.list_(pa.int64())
    )
    counts = (
        sample.select(explode_outer(blocks).alias("block")).groupBy("block").count()
    )
    hot_blocks = counts.where(col("count") > _CROWDED_BLOCK_THRESHOLD).orderBy(
        desc("count")
    )
    return np.array(
        [row.block for row in hot_blocks.take(_MOST_HOT_BLOCKS)], "i8"
    ).view("u8")


def _bundle_blocks(
    batches: Batches, similarity: SimilarityConfig, hot: np.ndarray, n_ranges: int
) -> Batches:
    """Pack the blocks of many sets into one row per hash range.

    There is nearly one block per word in the corpus, and nearly all are unique. One row per block
    would take several times the space and dominate the job's runtime.
    """
    for batch in rebatch_by_size(batches):
        sketches, owner_records = [], []
        for node, text in zip(batch["node"].to_pylist(), batch["text"]):
            shingles = similarity.shingles(text.as_py())
            for band, max_difference in similarity.meetings(len(shingles)).items():
                sketches.append(
                    similarity.blocks(shingles, band, at_least=max_difference + 1)
                )
                owner_records.append(
                    (node, band, len(sketches[-1]) - max_difference - 1)
                )
        blocks = np.concatenate(sketches)
        owners = np.array(owner_records, _OWNER_DTYPE)
        owner_indices = np.arange(len(owners), dtype=np.int32).repeat(
            list(map(len, sketches))
        )

        # Hot blocks count against a set's spare blocks. Emit a sentinel if `spare` goes negative.
        is_hot = pc.is_in(pa.array(blocks), pa.array(hot)).to_numpy(
            zero_copy_only=False
        )
        owners["spare"] -= np.bincount(owner_indices[is_hot], minlength=len(owners))
        sentinel_owners = np.flatnonzero(owners["spare"] < 0)
        blocks = np.concatenate(
            (blocks[~is_hot], mix_hash_bits(owners["node"][sentinel_owners].view("u8")))
        )
        yield _partition_by_hash_range(
            blocks,
            np.concatenate((owner_indices[~is_hot], sentinel_owners)),
            owners,
            n_ranges,
        )


def _partition_by_hash_range(
    blocks: np.ndarray, owner_indices: np.ndarray, owners: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Group blocks by hash range, keeping their low 32 bits. Collisions can only add candidates."""
    ranges = ((blocks >> 32) * np.uint64(n_ranges) >> 32).astype(
        np.min_scalar_type(n_ranges)
    )
    order = ranges.argsort(kind="stable")
    ranges = ranges[order]
    owner_indices = owner_indices[order]
    is_range_start = np.r_[True, ranges[1:] != ranges[:-1], True]
    is_run_start = (
        is_range_start | np.r_[True, owner_indices[1:] != owner_indices[:-1], True]
    )
    range_starts = np.flatnonzero(is_range_start)
    run_starts = np.flatnonzero(is_run_start)
    first_run_indices = run_starts.searchsorted(range_starts)
    columns = {
        "range": ranges[range_starts[:-1]].astype(np.int32),
        "blocks": _split_to_binary_array(blocks[order].astype("<u4"), range_starts),
        "owners": _split_to_binary_array(
            owners[owner_indices[run_starts[:-1]]], first_run_indices
        ),
        "runs": _split_to_binary_array(
            np.diff(run_starts).astype("<i4"), first_run_indices
        ),
    }
    return pa.record_batch(columns, schema=_BUNDLE_SCHEMA)


def _split_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _find_shared_blocks(bundles: pa.Table) -> pa.Table:
    """Return one row per set and shared block in this hash range."""

    def decode_column(column: str, dtype: np.dtype | str) -> np.ndarray:
        return np.frombuffer(b"".join(bundles[column].to_pylist()), dtype)

    blocks = decode_column("blocks", "<u4")
    owners = decode_column("owners", _OWNER_DTYPE).repeat(decode_column("runs", "<i4"))
    _, inverse, counts = np.unique(blocks, return_inverse=True, return_counts=True)
    counts = counts[inverse]
    is_sentinel = blocks == mix_hash_bits(owners["node"].astype("u8")).astype("u4")
    counts[is_sentinel & (owners["spare"] < 0)] = _CROWDED_BLOCK_THRESHOLD + 1
    shared_indices = np.flatnonzero(counts > 1)
    columns = {
        "block": blocks[shared_indices].astype(np.int64)
        + (bundles["range"][0].as_py() << 32),
        "count": counts[shared_indices],
        **{
            name: owners[name][shared_indices].astype(np.int64)
            for name in _OWNER_DTYPE.names
        },
    }
    return pa.table(columns, schema=_SHARED_BLOCK_SCHEMA)
