"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Identical texts are deduplicated first. Bucketing parity sketches by size band then puts every
similar pair in a common bucket, by the pigeonhole principle. Candidate pairs are filtered by the
Hamming distance of their bit sketches and verified on the shingle sets. No pair is missed unless
64-bit shingle hashes collide.

To avoid enumerating all pairs in a bucket, its members are first compared with one pivot, which
connects a cluster of near-duplicates with a linear number of links. After that, only members of
different components are compared.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from parcelmill.llm.batches import (
    Batches,
    rebatch_by_size,
    map_batches,
    map_texts,
    text_bytes,
)
from parcelmill.llm.columns import WORD_PATTERN, pack, row_hash, unpack
from parcelmill.llm.jaccard_buckets import assign_buckets, find_rarest_shared_blocks
from parcelmill.llm.parity_sketches import SimilarityConfig, bit_sketch
from parcelmill.llm.scratch import store, store_and_clean_up
from parcelmill.operators.joins import salted_join
from parcelmill.operators.linkage import connected_components

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "size": pa.int64(),
        "sketch": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
    }
)


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the connected component.

    Words are split on ASCII whitespace, ASCII case is ignored, and long texts are not truncated.
    A text that is null or has no words has no shingles and forms its own component. Duplicate rows
    are preserved and link to each other. Null ids link like any other, but are used as the
    component id only if there is no other id. Empty input gives an empty result, and existing
    columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    n_shingles = map_texts(
        spark,
        text_bytes("text"),
        lambda text: len(similarity.shingles(text)),
        pa.int64(),
    )
    packed = pack(docs, _text_digest(), n_shingles.alias("size"))
    clustered = salted_join(
        packed, _cluster_texts(docs, similarity), ["digest"], "left", ["row_doc_id"]
    )
    component_id = coalesce("component_id", "row_doc_id")
    return unpack(clustered, {"n_shingles": col("size"), "component_id": component_id})


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each component of `jaccard_components`.

    Ties are broken by content hash, so duplicate rows are kept once. Distinct rows without words
    are all kept, even if their ids are equal or null.
    """
    packed = pack(docs, _text_digest())
    order = [col("row_doc_id").asc_nulls_last(), row_hash(packed)]
    blank_text_key = when(col("row_text").rlike(WORD_PATTERN), 0).otherwise(
        row_hash(packed)
    )
    dedup_window = Window.partitionBy("digest", blank_text_key).orderBy(order)
    ranked = packed.withColumn("copy", row_number().over(dedup_window))
    near_duplicates = _cluster_texts(docs, similarity).filter(~col("is_first"))
    return unpack(
        ranked.filter(col("copy") == 1).join(near_duplicates, "digest", "left_anti"), {}
    )


def jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and the member documents of each text.

    A text is represented by its minimum `doc_id`. Links contain the representatives `a` and `b`,
    smaller set first, with `n_shared` and `n_union`. Members are the input rows with their
    `representative`. Mutually similar texts produce a quadratic number of links, so prefer
    `jaccard_components` if only clusters are needed. Edge cases are handled as in that function.
    """
    texts = store(_distinct_texts(docs), "distinct-texts")

    def build_links() -> DataFrame:
        shingle_sets, buckets = _build_index(texts, similarity)
        pairs = _generate_cross_component_pairs(
            buckets.withColumn("component", col("node"))
        )
        links = _join_pair_columns(
            _verify_pairs(pairs, shingle_sets, similarity), texts, "doc_id"
        )
        return links.selectExpr("a_doc_id AS a", "b_doc_id AS b", "n_shared", "n_union")

    members = pack(docs, _text_digest()).join(
        texts.select("digest", "doc_id"), "digest", "left"
    )
    members = unpack(members, {"representative": coalesce("doc_id", "row_doc_id")})
    return store_and_clean_up(docs.sparkSession, "all-links", build_links), members


def _text_digest() -> Column:
    """Return the deduplication key: the text's SHA-256, or the `doc_id` if it has no words."""
    text_hash = unhex(sha2("text", 256))
    id_bytes = col("doc_id").cast("string").cast("binary")
    return (
        when(col("text").rlike(WORD_PATTERN), text_hash)
        .otherwise(id_bytes)
        .alias("digest")
    )


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `digest`, `component_id` and the representative flag `is_first` per non-blank text."""

    def build_clusters() -> DataFrame:
        texts = store(_distinct_texts(docs), "distinct-texts")
        shingle_sets, buckets = _build_index(texts, similarity)
        links = store(
            _verify_pairs(_generate_pivot_pairs(buckets), shingle_sets, similarity),
            "links",
        )
        components = store(connected_components(links), "components")
        members = store(_with_component(buckets, components), "members")
        cross_links = store(
            _verify_pairs(
                _generate_cross_component_pairs(members), shingle_sets, similarity
            ),
            "bridges",
        )
        if not cross_links.isEmpty():
            components = store(
                connected_components(links.union(cross_links)), "components"
            )

        labelled = _with_component(texts.select("node", "digest", "doc_id"), components)
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
        representatives = store(
            labelled.groupBy("component").agg(F.min(sort_key).alias("first")), "firsts"
        )
        return labelled.join(representatives, "component").select(
            "digest",
            col("first.doc_id").alias("component_id"),
            (col("first.digest") == col("digest")).alias("is_first"),
        )

    return store_and_clean_up(docs.sparkSession, "text-groups", build_clusters)


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Return distinct non-blank texts with their minimum `doc_id` and a `node` id.

    The `node` id is only stable once the result is stored.
    """
    non_blank_docs = docs.filter(col("text").rlike(WORD_PATTERN))
    return (
        non_blank_docs.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            monotonically_increasing_id().alias("node"),
            "doc_id",
            _text_digest(),
            octet_length("text").alias("n_bytes"),
            text_bytes("text").alias("text"),
        )
    )


def _build_index(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets and bucket assignments of the texts that may have a match."""
    blocks = store(find_rarest_shared_blocks(texts, similarity), "shared-blocks")
    nodes = blocks.select("node").distinct()
    candidates = texts.select("node", "text").join(nodes, "node", "left_semi")
    shingle_sets = store(
        map_batches(
            candidates,
            partial(_compute_shingle_sets, similarity=similarity),
            _SHINGLE_SET_SCHEMA,
        ),
        "sets",
    )
    return shingle_sets, store(
        assign_buckets(blocks, shingle_sets, similarity), "buckets"
    )


def _compute_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in rebatch_by_size(batches):
        shingle_sets = [similarity.shingles(text.as_py()) for text in batch["text"]]
        columns = {
            "node": batch["node"],
            "size": [len(shingles) for shingles in shingle_sets],
            "sketch": [bit_sketch(shingles) for shingles in shingle_sets],
            "shingles": [shingles.view("i8") for shingles in shingle_sets],
        }
        yield pa.record_batch(columns, schema=_SHINGLE_SET_SCHEMA)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _select_hosts(buckets: DataFrame) -> DataFrame:
    """Select members that can be the smaller set of a pair in their bucket, as a `host` struct."""
    max_size_ratio = col("largest") / col("size")
    host = struct(max_size_ratio.alias("room"), "size", "node", "largest")
    return buckets.filter(max_size_ratio >= 1).withColumn("host", host)


def _generate_pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each member with its bucket's pivot, the host with the highest `largest / size`."""
    pivots = store(
        _select_hosts(buckets).groupBy("bucket").agg(F.max("host").alias("host")),
        "pivots",
    )
    return _filter_pairs_by_size(buckets.join(pivots, "bucket"))


def _generate_cross_component_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with every host in its bucket that belongs to another component."""
    hosts = _select_hosts(members).select(
        "bucket", col("component").alias("other"), "host"
    )
    component_bounds = hosts.groupBy("bucket", "other").agg(
        F.min("host.size").alias("least_size"), F.max("host.largest").alias("most_room")
    )
    candidates = members.join(store(component_bounds, "parties"), "bucket").filter(
        (col("component") != col("other"))
        & col("size").between(col("least_size"), col("most_room"))
        & (col("largest") >= col("least_size"))
    )
    host_is_smaller = struct("host.size", "host.node") < struct("size", "node")
    return _filter_pairs_by_size(
        candidates.join(hosts, ["bucket", "other"]).filter(host_is_smaller)
    )


def _filter_pairs_by_size(candidates: DataFrame) -> DataFrame:
    """Return distinct member-host pairs whose sizes allow a link, with the smaller set as `a`."""
    endpoints = struct("size", "node"), struct("host.size", "host.node")
    compatible = candidates.filter(
        (col("node") != col("host.node"))
        & (col("size") <= col("host.largest"))
        & (col("host.size") <= col("largest"))
    )
    smaller = least(*endpoints)["node"]
    larger = greatest(*endpoints)["node"]
    return compatible.select(smaller.alias("a"), larger.alias("b")).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold.

    Sketches prune most non-matching pairs before any shingle sets are shuffled.
    """
    percent = similarity.percent
    total_size = col("a_size") + col("b_size")
    distance = _hamming_distance(col("a_sketch"), col("b_sketch"))
    with_sketches = _join_pair_columns(pairs, shingle_sets, "size", "sketch")
    candidates = with_sketches.filter(
        (100 + percent) * distance <= (100 - percent) * total_size
    )

    n_shared = size(array_intersect("a_shingles", "b_shingles")).cast("long")
    links = _join_pair_columns(candidates, shingle_sets, "shingles").filter(
        (100 + percent) * n_shared >= percent * total_size
    )
    return links.select(
        "a", "b", n_shared.alias("n_shared"), (total_size - n_shared).alias("n_union")
    )


def _join_pair_columns(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join `columns` onto both sides of each pair, as `a_<column>` and `b_<column>`."""
    for side in "ab":
        renamed = [col(name).alias(f"{side}_{name}") for name in columns]
        pairs = pairs.join(nodes.select(col("node").alias(side), *renamed), side)
    return pairs


def _hamming_distance(narrow: Column, wide: Column) -> Column:
    """Count differing bits, XOR-folding the wide sketch in half if it is from the next band."""

    def count_differing_bits(word: Column, index: Column) -> Column:
        upper_half = coalesce(get(wide, index + size(narrow)), lit(0))
        return bit_count(word.bitwiseXOR(get(wide, index)).bitwiseXOR(upper_half))

    counts = transform(narrow, count_differing_bits)
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
