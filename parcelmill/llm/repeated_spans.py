"""Remove long repeated substrings from a corpus using distributed prefix doubling.

Each distinct text is split into phrases of a few dozen bytes. Suffixes that start at a phrase are
ranked by their first 1, 2, 4, ... phrases until they are unique or exceed the length threshold.
This resolves nearly every window of `min_length` bytes:

- A window is unique if the phrases it contains have a unique rank.
- A window is repeated if the phrases that span it still have a tied rank.

The remaining windows lie at the boundaries of a repeat. Only these are ranked at byte level, within
their equivalence class from prefix doubling, which makes the spans exact. Phrases and boundary
windows are identified by 64-bit hashes; a collision matters only if adjacent phrases also match.
"""

from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from parcelmill.llm.batches import Batches, rebatch_by_size, map_batches, text_bytes
from parcelmill.llm.columns import let, pack, unpack
from parcelmill.llm.phrases import PhraseChunker
from parcelmill.llm.prefix_doubling import iter_doubling_rounds, rank_ties
from parcelmill.llm.scratch import store, store_and_clean_up
from parcelmill.operators.joins import salted_join
from parcelmill.operators.skew import repartition_by_groups

# A text's phrases are stored in consecutive blocks. A phrase's position encodes its block and
# index, so the sorts only need to carry the position. Phrase `i` of a block owns the windows whose
# start offset is in `(bounds[i], bounds[i + 1]]`.
_BLOCK_SIZE = 64
_BLOCKS_PER_TASK = 1 << 28
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "digest": pa.binary(),
        "has_copies": pa.bool_(),
        "name": pa.list_(pa.int64()),
        **dict.fromkeys(["core", "reach", "bounds"], pa.list_(pa.int32())),
    }
)


def remove_repeated_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. A match may be in the same document and may overlap itself,
    but never crosses a document boundary. All occurrences are removed, including the first. Adds
    `removed_spans`, the maximal spans as `start` and exclusive `end`, and `kept_bytes`, which may
    be split mid-character.

    Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate rows
    count as repeats of each other. Ids are only used for salting, so they may be null. Empty input
    gives empty output. Existing columns with the output names are overwritten.
    """
    texts = docs.select(text_bytes("text").alias("text")).filter(
        F.length("text") >= min_length
    )
    find_spans = partial(_find_spans_to_remove, texts, PhraseChunker(min_length))
    spans = store_and_clean_up(docs.sparkSession, "removed-spans", find_spans)

    packed = pack(docs, _text_digest(text_bytes("text")))
    joined = salted_join(packed, spans, ["digest"], "left", ["row_doc_id"])
    removed_spans = coalesce("spans", array())
    kept_bytes = _remove_spans(text_bytes(col("row_text")), removed_spans)
    return unpack(joined, {"removed_spans": removed_spans, "kept_bytes": kept_bytes})


def _text_digest(text: Column | str) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _find_spans_to_remove(texts: DataFrame, phrasing: PhraseChunker) -> DataFrame:
    spark = texts.sparkSession
    deduped = texts.groupBy("text").agg((count("*") > 1).alias("has_copies"))
    split = partial(_split_into_blocks, phrasing=phrasing)
    blocks = store(
        map_batches(deduped.select("*", _text_digest("text")), split, _BLOCK_SCHEMA),
        "phrases",
    )
    candidates = store_and_clean_up(
        spark, "suspects", partial(_find_candidate_phrases, blocks)
    )
    boundary_ranges = store_and_clean_up(
        spark, "ends", partial(_find_repeat_bounds, candidates, blocks, texts, phrasing)
    )

    ranges = sort_array(collect_list(struct("first", "last"))).alias("ranges")
    by_text = (
        _find_confirmed_ranges(candidates, blocks)
        .union(boundary_ranges)
        .groupBy("digest")
        .agg(ranges)
    )
    return by_text.select(
        "digest", _merge(col("ranges"), phrasing.min_length).alias("spans")
    )


def _split_into_blocks(batches: Batches, phrasing: PhraseChunker) -> Batches:
    next_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for batch in rebatch_by_size(batches, size=1 << 20):
        row_indices, columns = [], defaultdict(list)
        for row_index, text in enumerate(batch["text"]):
            phrases = phrasing.cut(text.as_py())
            for start in range(0, len(phrases["name"]), _BLOCK_SIZE):
                row_indices.append(row_index)
                for name in ("name", "core", "reach"):
                    columns[name].append(phrases[name][start : start + _BLOCK_SIZE])
                columns["bounds"].append(
                    phrases["bounds"][start : start + _BLOCK_SIZE + 1]
                )
        columns.update(
            {name: batch[name].take(row_indices) for name in ("digest", "has_copies")}
        )
        columns["block"] = next_block_id + np.arange(len(row_indices))
        next_block_id += len(row_indices)
        yield pa.record_batch(columns, schema=_BLOCK_SCHEMA)


def _find_candidate_phrases(blocks: DataFrame) -> DataFrame:
    """Return the `position` of each phrase whose windows may be repeated.

    Identical windows share a `class`. If `proof` is non-null, all of the phrase's windows are
    confirmed repeats and match those of the phrase at that position.
    """
    index = col("index")
    phrases = blocks.select(
        "block", "core", "reach", posexplode("name").alias("index", "name")
    )
    symbols = phrases.select(
        (col("block") * _BLOCK_SIZE + index).alias("position"),
        "name",
        *[col(name)[index].alias(name) for name in ("core", "reach")],
    )
    candidate_dfs, spanning_dfs = [], []
    for length, ranked in iter_doubling_rounds(symbols):
        candidate_dfs.append(ranked.filter(col("core") == length))
        spanning_dfs.append(ranked.filter(col("reach") <= length))
    candidates = reduce(DataFrame.unionByName, candidate_dfs).selectExpr(
        "position", "rank AS class"
    )
    spanning = reduce(DataFrame.unionByName, spanning_dfs)
    confirmed = spanning.selectExpr("position + 1 AS position", "rank + 1 AS proof")
    return candidates.join(confirmed.hint("shuffle_hash"), "position", "left")


def _with_block(phrases: DataFrame) -> DataFrame:
    index = expr(f"int(position % {_BLOCK_SIZE})")
    return phrases.withColumns(
        {"block": expr(f"position div {_BLOCK_SIZE}"), "index": index}
    )


def _find_confirmed_ranges(suspects: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the `first` and `last` window of each run of confirmed repeats, per `digest`."""
    confirmed = _with_block(suspects.filter(col("proof").isNotNull()))
    masks = confirmed.groupBy("block").agg(
        expr("bit_or(shiftleft(1L, index))").alias("mask")
    )
    full_mask = expr(f"shiftrightunsigned(-1L, {_BLOCK_SIZE} + 1 - size(bounds))")
    mask = col("mask")
    masked_blocks = (
        blocks.join(masks, "block", "left")
        .withColumn("mask", when(col("has_copies"), full_mask).otherwise(mask))
        .filter(mask.isNotNull())
    )

    def find_run_edges(shifted_mask: Column) -> Column:
        edge_bits = mask.bitwiseAND(bitwise_not(shifted_mask))
        return F.filter(
            lit(list(range(_BLOCK_SIZE))), lambda i: getbit(edge_bits, i) == 1
        )

    def to_window_range(start: Column, end: Column) -> Column:
        bounds = col("bounds")
        return struct((bounds[start] + 1).alias("first"), bounds[end + 1].alias("last"))

    runs = zip_with(
        find_run_edges(shiftleft(mask, 1)),
        find_run_edges(shiftrightunsigned(mask, 1)),
        to_window_range,
    )
    return masked_blocks.select("digest", inline(runs)).filter("first <= last")


def _find_repeat_bounds(
    suspects: DataFrame, blocks: DataFrame, texts: DataFrame, phrasing: PhraseChunker
) -> DataFrame:
    """Return the `first` and `last` repeated window of each unconfirmed candidate, per `digest`."""
    unresolved = suspects.filter(col("proof").isNull())
    # These may match confirmed phrases, so include one representative per `proof` value.
    unresolved_classes = store(unresolved.select("class").distinct(), "open-classes")
    representatives = suspects.filter("proof = position").join(
        unresolved_classes, "class", "left_semi"
    )
    with_blocks = _with_block(unresolved.unionByName(representatives)).join(
        blocks, "block"
    )
    window_ranges = with_blocks.selectExpr(
        "digest",
        "position",
        "class",
        "bounds[index] + 1 AS first",
        "bounds[index + 1] AS last",
        "proof IS NULL AND NOT has_copies AS is_open",
    )
    segments = store(_with_bytes(window_ranges, texts, phrasing), "stretches")

    offset = col("shift")
    offsets = explode(sequence(lit(0), col("last") - col("first")))
    windows = repartition_by_groups(segments, "position").withColumn("shift", offsets)
    windows = windows.select(
        "class",
        xxhash64(substring("bytes", offset + 1, phrasing.min_length)).alias("name"),
        (col("position") * phrasing.spacing + offset).alias("position"),
    )
    repeated = rank_ties(windows, ["class", "name"]).selectExpr(
        f"position div {phrasing.spacing} AS position",
        f"int(position % {phrasing.spacing}) shift",
    )
    offset_bounds = repeated.groupBy("position").agg(
        F.min(offset).alias("low"), F.max(offset).alias("high")
    )
    resolved = segments.filter("is_open").join(offset_bounds, "position")
    return resolved.selectExpr("digest", "first + low AS first", "first + high AS last")


def _with_bytes(
    phrases: DataFrame, texts: DataFrame, phrasing: PhraseChunker
) -> DataFrame:
    """Add the `bytes` covered by windows `first` to `last`, shuffling each text only once."""

    def add_bytes(text: Column, phrase: Column) -> Column:
        size = phrase["last"] - phrase["first"] + phrasing.min_length
        return phrase.withField("bytes", substring(text, phrase["first"] + 1, size))

    phrase_list = collect_list(struct(*phrases.drop("digest").columns)).alias("wanted")
    by_text = store(phrases.groupBy("digest").agg(phrase_list), "wanted-stretches")
    segments = let(
        col("text"), lambda text: transform("wanted", lambda x: add_bytes(text, x))
    )
    deduped = texts.select("text", _text_digest("text")).dropDuplicates(["digest"])
    return deduped.join(by_text, "digest").select("digest", inline(segments))


def _merge(ranges: Column, min_length: int) -> Column:
    """Merge sorted, disjoint ranges of window start offsets into maximal byte spans."""

    def has_gap_before(index: Column) -> Column:
        previous_end = get(ranges, index - 1)["last"] + min_length
        return coalesce(get(ranges, index)["first"] > previous_end, lit(True))

    def to_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + min_length).alias("end"))

    start_ranges = F.filter(ranges, lambda _, index: has_gap_before(index))
    end_ranges = F.filter(ranges, lambda _, index: has_gap_before(index + 1))
    return zip_with(start_ranges["first"], end_ranges["last"], to_span)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_kept_segments(full_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(full_text, start + 1, end - start).cast("string")

        starts = array_prepend(spans["end"], 0)
        return zip_with(
            starts, array_append(spans["start"], F.length(full_text)), slice_text
        )

    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return array_join(let(text, extract_kept_segments), "").cast("binary")
