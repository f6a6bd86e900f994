"""Cluster near-duplicate strings without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    inline_outer,
    least,
    left,
    lit,
    md5,
    sequence,
    struct,
    substr,
    substring,
    transform,
    unhex,
    xxhash64,
)

from parcelmill.operators.joins import ensure_size_stats, skewed_join
from parcelmill.sources.workspace import checkpoint

_N_SEGMENTS = 32
_STEPS_PER_HASH = 3


def find_single_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Return edges (`a`, `b`) connecting strings one insertion, deletion or substitution apart.

    Such strings are identical outside a gap of one character in the shorter string and one or two
    in the other. For every possible gap, a hash of the surrounding text is the blocking key.
    Strings with one character in the same gap are linked to a single representative rather than
    pairwise, which gives the same connected components with a linear number of edges.
    """
    texts_df = (
        df.select(col(column).alias("text")).filter(F.length("text") > 0).distinct()
    )
    texts_df = checkpoint(
        texts_df.withColumn("a", _text_digest("text")), "distinct-texts"
    )
    gaps_df = checkpoint(_gaps(texts_df), "gaps")

    single_char_df = gaps_df.filter(F.length("inside") == 1)
    blocks_df = single_char_df.groupBy("around").agg(
        F.min("a").alias("b"), count("*").alias("size")
    )
    substitutions_df = single_char_df.join(blocks_df.filter(col("size") > 1), "around")
    remaining_char = explode(
        array(substring("inside", 1, 1), substring("inside", 2, 1))
    )
    shortened_df = gaps_df.filter(F.length("inside") == 2).withColumn(
        "inside", remaining_char
    )
    deletions_df = shortened_df.join(
        single_char_df.withColumnRenamed("a", "b"), ["around", "inside"]
    )

    edges_df = substitutions_df.select("a", "b").union(deletions_df.select("a", "b"))
    edges_df = edges_df.filter(col("a") != col("b")).distinct()
    for endpoint in "ab":
        edges_df = edges_df.join(texts_df.toDF(f"{endpoint}_text", endpoint), endpoint)
    return edges_df.selectExpr("a_text AS a", "b_text AS b")


def _gaps(texts_df: DataFrame) -> DataFrame:
    """Return each gap of string `a`: its 1-2 characters (`inside`) and context hash (`around`).

    Gaps are narrowed iteratively and kept only while another string shares their context. Each
    iteration hashes only the previous gap's contents, because hashing the whole string for each
    character would take quadratic time.
    """
    gap_text = col("inside")
    extra_chars = col("extra")
    variants_df = texts_df.withColumn("extra", explode(array(lit(0), lit(1))))
    length = F.length("text") - extra_chars
    gaps_df = variants_df.filter(length > 0).select(
        "a",
        "extra",
        _text_digest(length.cast("string")).alias("around"),
        col("text").alias("inside"),
        length.cast("long").alias("width"),
    )
    width = col("width")
    n_segments = least("width", lit(_N_SEGMENTS))

    def narrow_gap(segment: Column) -> Column:
        start, end = (
            (width * i / n_segments).cast("int") for i in (segment, segment + 1)
        )
        prefix = left(gap_text, start)
        suffix = substr(gap_text, end + extra_chars + 1)
        context_hash = _text_digest(
            concat_ws(":", F.hex("around"), segment.cast("string"), prefix, suffix)
        )
        return struct(
            context_hash.alias("around"),
            substr(gap_text, start + 1, end - start + extra_chars).alias("inside"),
            (end - start).cast("long").alias("width"),
        )

    max_width = texts_df.agg(F.max(F.length("text"))).first()[0] or 1
    while max_width > 1:
        segments = transform(sequence(lit(0), n_segments - 1), narrow_gap)
        gaps_df = checkpoint(
            gaps_df.select("a", "extra", inline_outer(segments)), "gaps"
        )
        shared_df = gaps_df.groupBy("around").count().filter(col("count") > 1)
        gaps_df = gaps_df.join(shared_df, "around", "left_semi")
        max_width = -(-max_width // _N_SEGMENTS)
    return gaps_df.select("a", "around", "inside")


def _text_digest(text: Column | str) -> Column:
    return unhex(md5(text))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a `component`, named after an arbitrary node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    lowest-hash neighbour. Each new hash seed shrinks the graph by a constant factor, so even a long
    chain takes a logarithmic number of steps. A seed is reused for a few steps, which fully
    contracts a star graph.
    """
    edges_df = checkpoint(_to_undirected(edges_df), "edges")
    merge_history = []
    while not edges_df.isEmpty():
        seed = lit(len(merge_history) // _STEPS_PER_HASH)
        hashed_nodes = [
            struct(xxhash64(endpoint, seed), col(endpoint).alias("node"))
            for endpoint in "ab"
        ]
        merges_df = checkpoint(
            edges_df.groupBy("a").agg(F.min(least(*hashed_nodes)).node.alias("into")),
            "merges",
        )
        edges_df = checkpoint(
            _to_undirected(
                _relabel_nodes(_relabel_nodes(edges_df, "a", merges_df), "b", merges_df)
            ),
            "edges",
        )
        merge_history.append(merges_df)

    # Propagate labels in reverse order so that each join is only as large as that step's graph.
    labels_df = (merge_history.pop() if merge_history else edges_df).toDF(
        "node", "component"
    )
    for merges_df in reversed(merge_history):
        next_labels_df = ensure_size_stats(
            labels_df.selectExpr("node AS a", "component AS into"), "labels"
        )
        labels_df = _relabel_nodes(
            merges_df.toDF("node", "component"), "component", next_labels_df
        )
    return labels_df.select("node", "component")


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    forward = struct("a", "b")
    backward = struct(col("b").alias("a"), col("a").alias("b"))
    no_self_loops_df = edges_df.filter(col("a") != col("b"))
    return no_self_loops_df.select(inline(array(forward, backward))).distinct()


def _relabel_nodes(df: DataFrame, column: str, merges_df: DataFrame) -> DataFrame:
    joined_df = skewed_join(
        df, merges_df.withColumnRenamed("a", column), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("into", column)).drop("into")
