"""Test repeated span removal by prefix doubling against brute-force window counting."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmill.llm import queries
from parcelmill.llm.phrases import PhraseChunker
from parcelmill.llm.prefix_doubling import iter_doubling_rounds, rank_ties
from parcelmill.llm.repeated_spans import remove_repeated_spans
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    make_df,
    make_edge_case_df,
    prose,
    read_table_rows,
)


def assert_matches_brute_force(rows: list, min_length: int) -> None:
    expected = brute_force.repeated_spans([row.text for row in rows], min_length)
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows
    ] == expected


def group_positions_by_rank(ranked_df) -> list[list[int]]:
    """Group positions by rank, asserting that each rank is one of its group's positions."""
    positions_by_rank = defaultdict(list)
    for row in ranked_df.collect():
        positions_by_rank[row.rank].append(row.position)
    assert all(rank in positions for rank, positions in positions_by_rank.items())
    return sorted(map(sorted, positions_by_rank.values()))


def random_string(seed: int, length: int, alphabet: str = "abcdefghijklmnop ") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_min_span_length_boundary(spark):
    at_threshold, too_short, repeated_in_doc, split_across_docs = (
        random_string(n, k) for n, k in enumerate([200, 199] * 2)
    )
    texts = [
        f"<{at_threshold}>",
        f"[[{at_threshold}",
        f"<{too_short}>",
        f"[{too_short}]",
        f"{repeated_in_doc}-{repeated_in_doc}",
        f"{at_threshold}{repeated_in_doc}",
        random_string(4, 150) + split_across_docs[:100],
        split_across_docs[100:] + "!" + random_string(5, 150),
        split_across_docs + "!",
    ]
    rows = (
        remove_repeated_spans(make_df(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept_bytes.decode()) for row in rows
    ] == [
        ([(1, 201)], "<>"),
        ([(2, 202)], "[["),
        *[([], text) for text in texts[2:4]],
        ([(0, 200), (201, 401)], "-"),
        ([(0, 400)], ""),
        *[([], text) for text in texts[6:]],
    ]


@pytest.mark.parametrize("min_length", [9, 40, 200])
def test_matches_brute_force_on_spliced_and_periodic_texts(cluster_like, min_length):
    rng = random.Random(min_length)
    source = random_string(0, 40 * min_length, "abcé\U0001f4e6")

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * min_length)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(5))) for _ in range(40)
    ]
    full_texts = [random_string(seed, 3 * min_length) for seed in range(100, 250)]
    texts += full_texts + [
        text[: rng.randrange(min_length, len(text))] for text in full_texts
    ]
    texts += ["y" * min_length, "z" * (min_length + 1), "q" + "xy" * min_length + "q"]
    texts += [
        sample_substring()
        + random_string(n, n) * (2 * min_length // n)
        + sample_substring()
        for n in (3, 7, 60)
    ]
    result_df = remove_repeated_spans(
        make_df(cluster_like, list(enumerate(texts))), min_length
    )
    assert_matches_brute_force(result_df.collect(), min_length)


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    result_df = remove_repeated_spans(make_edge_case_df(spark))
    assert_matches_brute_force(
        assert_preserves_edge_case_rows(result_df, ["removed_spans", "kept_bytes"]), 200
    )
    boilerplate_rows = [
        (n, prose(n, n % 9) + prose(0, 60) + prose(1000 + n, n % 7)) for n in range(300)
    ]
    assert_matches_brute_force(
        remove_repeated_spans(make_df(spark, boilerplate_rows)).collect(), 200
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_spans(make_df(spark, [])).isEmpty()


def test_key_spanning_partitions_and_batches_gets_single_rank(cluster_like):
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    keys = [7] * 150 + [key // 2 for key in range(100, 200)] + list(range(1000, 1050))
    random.Random(0).shuffle(keys)
    keys_df = make_df(cluster_like, list(enumerate(keys)), "position long, key long")
    position_groups = [
        [pos for pos, key in enumerate(keys) if key == group_key]
        for group_key in set(keys)
    ]
    assert group_positions_by_rank(rank_ties(keys_df, ["key"])) == sorted(
        group for group in position_groups if len(group) > 1
    )


def test_each_doubling_round_keeps_only_tied_suffixes(spark):
    text = "mississippi$"
    rows = [(pos, ord(char), len(text) - pos) for pos, char in enumerate(text)]
    symbols_df = make_df(spark, rows, "position long, name long, reach int")
    assert {
        length: group_positions_by_rank(ranked_df)
        for length, ranked_df in iter_doubling_rounds(symbols_df)
    } == {
        1: [[1, 4, 7, 10], [2, 3, 5, 6], [8, 9]],
        2: [[1, 4], [2, 5], [3, 6]],
        4: [[1, 4]],
        8: [],
    }


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("ab", min_size=60, max_size=300), st.binary(max_size=30), st.integers(4, 60)
)
def test_anchors_have_bounded_spacing_and_are_shift_invariant(text, prefix, min_length):
    chunker = PhraseChunker(min_length)
    data = text.encode()
    anchors = chunker.anchors(data)
    assert (
        np.diff(np.r_[-1, anchors, len(data) - chunker.context + 1]).max()
        <= chunker.spacing
    )
    shifted = chunker.anchors(prefix + data) - len(prefix)
    assert shifted[shifted >= 0].tolist() == anchors.tolist()


def test_suffixes_matching_within_reach_have_equal_reach():
    chunker = PhraseChunker(200)
    data = random_string(0, 1000).encode()
    full_chunks = chunker.cut(data)
    for length in range(200, 1000):
        prefix_chunks = chunker.cut(data[:length])
        for i, reach in enumerate(prefix_chunks["reach"]):
            if np.array_equal(
                prefix_chunks["name"][i : i + reach], full_chunks["name"][i : i + reach]
            ):
                assert reach == full_chunks["reach"][i]


def test_query_matches_brute_force(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, brute_force.repeated_spans(texts, 200)
        )
    ]
    assert_same_rows(queries.repeated_span_removal(spark, sample_dir), expected)
