"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill.llm import jaccard_buckets, queries
from parcelmill.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from parcelmill.llm.parity_sketches import SimilarityConfig, get_size_band, bit_sketch
from tests.comparison import assert_matches_statement, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_edge_case_rows,
    assert_preserves_extra_columns,
    apply_random_edits,
    make_df,
    make_edge_case_df,
    random_words,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def make_near_threshold_rows() -> list[tuple]:
    """Build small and large near-duplicate clusters, plus templated, chained and very short texts."""
    texts = []
    for seed, size in enumerate([8, 12, 20, 33, 38, 60, 70, 130, 140, 262, 600]):
        base_words = random_words(seed, size)
        texts += [
            apply_random_edits(base_words, 100 * seed + n, n * size // 150)
            for n in range(7)
        ]
        texts += [
            " ".join(base_words[: size * percent // 100])
            for percent in (58, 74, 77, 80)
        ]
    texts += [
        apply_random_edits(random_words(50, 150), 5000 + n, n % 9) for n in range(120)
    ]
    texts += [
        " ".join(random_words(60, 100) + random_words(n, 5 + n % 40))
        for n in range(600, 680)
    ]
    texts += [
        " ".join(random_words(70, 500)[start : start + 100])
        for start in range(0, 400, 12)
    ]
    texts += [
        "a",
        "A",
        "a b",
        "a  B\n",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a b c d e f",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("size", "percent"), [(5, 75), (3, 50), (1, 90)])
def test_components_match_brute_force(spark, size, percent):
    rows = make_near_threshold_rows()
    result_df = jaccard_components(
        make_df(spark, rows), SimilarityConfig(size, percent)
    )
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        brute_force.jaccard_components(rows, size, percent),
    )


def test_hot_block_handling_preserves_components(cluster_like, monkeypatch):
    monkeypatch.setattr(jaccard_buckets, "_PROBED_ONE_IN", 2)
    rows = make_near_threshold_rows()
    result_df = jaccard_components(make_df(cluster_like, rows))
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), brute_force.jaccard_components(rows)
    )


def test_links_match_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_threshold_rows()
    links_df, members_df = jaccard_links(make_df(spark, rows))
    min_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    assert_same_rows(
        members_df.select("doc_id", "representative"),
        [(n, min_id_by_text[t]) for n, t in rows],
    )

    shingle_sets = sorted(
        (doc_id, brute_force.shingles(text)) for text, doc_id in min_id_by_text.items()
    )
    all_pairs = [
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    ]
    actual_df = links_df.selectExpr(
        "least(a, b)", "greatest(a, b)", "n_shared", "n_union"
    )
    assert_same_rows(
        actual_df, [pair for pair in all_pairs if 4 * pair[2] >= 3 * pair[3]]
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:78])
    ]
    result_df = jaccard_components(make_df(spark, list(enumerate(texts))))
    assert_same_rows(
        result_df.select(RESULT_COLUMNS),
        [(0, 100, 0), (1, 75, 0), (2, 100, 2), (3, 74, 3)],
    )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.integers(1, 600), st.floats(0, 1), st.integers(0, 2**32))
def test_sketch_filters_have_no_false_negatives_at_threshold(
    num_shared, split_ratio, seed
):
    num_different = num_shared // 3
    tokens = np.random.default_rng(seed).integers(
        1, 2**64, num_shared + num_different, np.uint64
    )
    num_left_only = int(num_different * split_ratio)
    small, large = sorted(
        [tokens[: num_left_only + num_shared], tokens[num_left_only:]], key=len
    )

    small_sketch = bit_sketch(small)
    folded_sketch = np.bitwise_xor.reduce(
        bit_sketch(large).reshape(-1, len(small_sketch))
    )
    assert (
        np.bitwise_count((small_sketch ^ folded_sketch).view(np.uint64)).sum()
        <= num_different
    )

    config = SimilarityConfig()
    band = get_size_band(len(small))
    prefixes = []
    for token_set in (small, large):
        prefix_length = config.meetings(len(token_set))[band] + 1
        prefixes.append(
            set(np.sort(config.blocks(token_set, band, prefix_length))[:prefix_length])
        )
    assert prefixes[0] & prefixes[1]


def test_edge_case_components_match_brute_force(spark):
    rows = assert_preserves_edge_case_rows(
        jaccard_components(make_edge_case_df(spark)), RESULT_COLUMNS[1:]
    )
    actual = [[row[name] for name in RESULT_COLUMNS] for row in rows]
    assert_same_rows(
        actual, brute_force.jaccard_components([row[:2] for row in EDGE_CASE_ROWS])
    )


def test_deduplication_keeps_one_edge_case_row_per_group(spark):
    blank_rows = [(None, "", "web"), (None, None, "news"), (1, " ", "web")]
    deduplicated_df = drop_near_duplicates(
        make_edge_case_df(spark, *blank_rows, blank_rows[0])
    )
    rows = assert_preserves_extra_columns(deduplicated_df, [])
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (3, 6, 8)]
    assert_same_rows([row[:3] for row in rows], expected + blank_rows)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(make_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_statement(result_df, "near_duplicate_groups", sample_dir)
