"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with offsets. A document can contain a window
only if it contains all of its shingles, so the prefix filter needs just one: the rarest in the
corpus. Only that shingle is used as the join key. Its offset gives the candidate start position,
candidates outside the document's bounds are pruned, and the rest are verified by exact match.
This prevents common phrases from causing a many-to-many join explosion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from parcelmill.llm.columns import (
    DOCUMENT_KEY,
    ascii_lower,
    document_key,
    index_range,
    let,
    pack,
    unpack,
    word_ngrams,
    extract_words,
)
from parcelmill.llm.scratch import store, store_and_clean_up
from parcelmill.operators.joins import fits_broadcast, skewed_join

# A word is a sequence of ASCII letters, digits and non-ASCII characters. List separators one by
# one: Java matches such a character class with a single table lookup, while ranges are much slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SHINGLE_WORDS = 5
# The Bloom filter used for large benchmarks has at most 2 ** 21 rows of two longs.
_BLOOM_ADDRESS_BITS = 21


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Add columns measuring each document's overlap with `benchmark_df` (`item_id`, `text`).

    Matching ignores ASCII case and punctuation. A window is `window_words` consecutive words of a
    benchmark item, or the whole item if it is shorter. A hit is a document word covered by any
    matching window. Adds `n_words`, `n_hit`, `item_ids` (sorted ids of the matching items) and
    `contaminated` (true if there are hits and they cover at least `min_hit_percent` of the words).

    Null and empty texts have no words, and an empty benchmark produces no hits. Duplicate items
    count once; items with a null id produce hits but are omitted from `item_ids`. Duplicate
    documents are preserved and get identical results. New columns replace any with the same name.
    """
    hits_df = _materialize_hits(docs, benchmark_df, window_words).drop("n_words")
    n_words = size(extract_words("text", _WORD_PATTERN)).cast("long").alias("n_words")
    joined_df = skewed_join(
        pack(docs, *document_key(), n_words), hits_df, DOCUMENT_KEY, "left"
    )
    return unpack(
        joined_df.fillna(0, ["n_hit"]),
        {
            "n_words": col("n_words"),
            "n_hit": col("n_hit"),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": _is_contaminated(min_hit_percent),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    hits_df = _materialize_hits(docs, benchmark_df, window_words)
    contaminated_df = hits_df.filter(_is_contaminated(min_hit_percent)).select(
        DOCUMENT_KEY
    )
    return unpack(
        skewed_join(
            pack(docs, *document_key()), contaminated_df, DOCUMENT_KEY, "left_anti"
        ),
        {},
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_hit_percent * col("n_words"))


def _words() -> Column:
    return extract_words(ascii_lower("text"), _WORD_PATTERN)


def _materialize_hits(
    docs: DataFrame, benchmark_df: DataFrame, window_words: int
) -> DataFrame:
    """Materialize `n_words`, `n_hit` and `item_ids` for each document key with at least one hit."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts_df = docs.select(*document_key(), "text")

    def compute_hits() -> DataFrame:
        windows_df = store(
            _build_benchmark_windows(benchmark_df, window_words), "windows"
        )
        shingles_df = store(_window_shingles(windows_df), "window-shingles")
        occurrences_df = store(_find_shingles(texts_df, shingles_df), "found-shingles")
        candidates_df = store(
            _find_candidates(
                occurrences_df, _select_rarest_shingles(shingles_df, occurrences_df)
            ),
            "candidates",
        )
        return _aggregate_hits(_verify_candidates(texts_df, candidates_df, windows_df))

    return store_and_clean_up(docs.sparkSession, "benchmark-hits", compute_hits)


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as a `phrase`, with the `item_ids` that contain it."""

    def build_phrases(tokens: Column) -> Column:
        n_windows = size(tokens) - least(size(tokens), lit(window_words)) + 1
        return transform(
            index_range(n_windows),
            lambda start: _extract_phrase(tokens, start, window_words),
        )

    windows_df = benchmark_df.select(
        "item_id", explode(let(_words(), build_phrases)).alias("phrase")
    )
    non_empty_df = windows_df.filter(col("phrase") != "")
    return non_empty_df.groupBy("phrase").agg(collect_set("item_id").alias("item_ids"))


def _extract_phrase(tokens: Column, start: Column, length: Column | int) -> Column:
    # Avoid `slice`: inside a lambda, it would copy the whole token array for each phrase.
    indices = sequence(start, start + length - 1)
    return array_join(transform(indices, lambda index: get(tokens, index)), " ")


def _hash_shingle(width: int) -> Column:
    # `xxhash64` skips nulls, so a null-padded shingle hashes the same as its unpadded equivalent.
    return xxhash64(*[col("run")[str(offset)] for offset in range(width)])


def _window_shingles(windows_df: DataFrame) -> DataFrame:
    """Explode each window into one row per `shingle`, with its `offset` and the window `length`."""
    tokenized_df = windows_df.select("phrase", split("phrase", " ").alias("words"))
    ngrams = posexplode(word_ngrams("words", _SHINGLE_WORDS)).alias("offset", "run")
    ngrams_df = tokenized_df.select("phrase", size("words").alias("length"), ngrams)
    in_bounds_df = ngrams_df.filter(
        col("offset") <= greatest(col("length") - _SHINGLE_WORDS, lit(0))
    )
    return in_bounds_df.withColumn("shingle", _hash_shingle(_SHINGLE_WORDS)).drop("run")


def _find_shingles(texts_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return every `position` in the corpus where a benchmark shingle occurs."""
    widths = (
        shingles_df.select(least("length", lit(_SHINGLE_WORDS))).distinct().collect()
    )
    widths = [width for (width,) in widths] or [_SHINGLE_WORDS]
    # Tokenize inside a generator so the optimizer does not repeat the work in an inferred filter.
    tokenized_df = texts_df.select(
        *DOCUMENT_KEY, explode(array(_words())).alias("words")
    )
    ngrams = posexplode(word_ngrams("words", max(widths))).alias("position", "run")
    ngrams_df = tokenized_df.select(
        *DOCUMENT_KEY, size("words").cast("long").alias("n_words"), ngrams
    )
    corpus_df = ngrams_df.withColumn(
        "shingle", explode(array(*map(_hash_shingle, widths)))
    ).drop("run")
    lookup_df = store(shingles_df.select("shingle").distinct(), "wanted-shingles")
    if not fits_broadcast(lookup_df):
        corpus_df = _apply_bloom_filter(corpus_df, lookup_df)
    return skewed_join(corpus_df, lookup_df, ["shingle"], "left_semi")


def _apply_bloom_filter(corpus_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Drop most non-matching shingles before the shuffle using a fixed-size Bloom filter."""
    word_index = expr(f"shiftrightunsigned(shingle, {64 - _BLOOM_ADDRESS_BITS})").alias(
        "word"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = store(
        lookup_df.groupBy(word_index).agg(bit_or(bitmask).alias("bits")),
        "shingle-filter",
    )
    joined_df = corpus_df.select("*", word_index).join(broadcast(bloom_df), "word")
    return joined_df.filter(col("bits").bitwiseAND(bitmask) == bitmask).select(
        corpus_df.columns
    )


def _select_rarest_shingles(
    shingles_df: DataFrame, occurrences_df: DataFrame
) -> DataFrame:
    """Return the rarest `shingle`, its `offset` and the `length` of each window that could match."""
    counts_df = store(occurrences_df.groupBy("shingle").count(), "shingle-counts")
    with_counts_df = skewed_join(shingles_df, counts_df, ["shingle"], "left").fillna(
        0, ["count"]
    )
    rarest = F.min(struct("count", "shingle", "offset", "length")).alias("rarest")
    prefixes_df = with_counts_df.groupBy("phrase").agg(rarest).select("rarest.*")
    return store(
        prefixes_df.filter(col("count") > 0).drop("count").distinct(), "prefixes"
    )


def _find_candidates(occurrences_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Collect each document's candidate spans (`stretches`), aligned on a window's prefix shingle."""
    start = col("position") - col("offset")
    is_in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    spans = collect_set(struct(start.alias("start"), "length")).alias("stretches")
    matches_df = skewed_join(occurrences_df, prefixes_df, ["shingle"], "inner").filter(
        is_in_bounds
    )
    return matches_df.groupBy(*DOCUMENT_KEY, "n_words").agg(spans)


def _verify_candidates(
    texts_df: DataFrame, candidates_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Return the candidate spans that exactly match a window, with that window's `item_ids`."""

    def add_phrases(tokens: Column) -> Column:
        return transform(
            "stretches",
            lambda span: span.withField(
                "phrase", _extract_phrase(tokens, span.start, span.length)
            ),
        )

    candidate_docs_df = skewed_join(texts_df, candidates_df, DOCUMENT_KEY, "inner")
    spans_df = candidate_docs_df.select(
        *DOCUMENT_KEY, "n_words", inline(let(_words(), add_phrases))
    )
    return skewed_join(spans_df, windows_df, ["phrase"], "inner")


def _aggregate_hits(matches_df: DataFrame) -> DataFrame:
    start = col("start")
    grouped_df = matches_df.groupBy(*DOCUMENT_KEY, "n_words").agg(
        collect_set(struct(start, (start + col("length") - 1).alias("last"))).alias(
            "spans"
        ),
        collect_set("item_ids").alias("id_lists"),
    )
    hit_positions = flatten(
        transform("spans", lambda span: sequence(span.start, span.last))
    )
    return grouped_df.select(
        *DOCUMENT_KEY,
        "n_words",
        size(array_distinct(hit_positions)).cast("long").alias("n_hit"),
        sort_array(array_distinct(flatten("id_lists"))).alias("item_ids"),
    )
