"""Test the prefix-filtered join against a brute-force window lookup. All items are synthetic."""

import random

import pytest

from parcelmill.llm import queries
from parcelmill.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_matches_statement, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    assert_preserves_extra_columns,
    make_df,
    make_edge_case_df,
    prose,
)

ADDED_COLUMNS = ["n_words", "n_hit", "item_ids", "contaminated"]
ITEMS_SCHEMA = "item_id long, text string"


def assert_matches_brute_force(
    rows: list, items: list[tuple], window_words: int = 13
) -> None:
    expected = brute_force.contamination(
        [row.text for row in rows], items, window_words
    )
    assert [tuple(row[name] for name in ADDED_COLUMNS) for row in rows] == expected


def test_window_size_and_contamination_threshold_boundaries(spark):
    item_words = [f"w{i}" for i in range(20)]
    texts = [
        " ".join(item_words[:12]),
        "?! ".join(item_words[3:16]).upper() + " filler" * 247,
        " ".join(item_words[3:16]) + " filler" * 248,
        " ".join(item_words[:10] + ["changed"] + item_words[11:]),
        " ".join(item_words + ["and"] + item_words[:14]),
    ]
    benchmark_df = make_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA)
    result_df = find_contamination(make_df(spark, list(enumerate(texts))), benchmark_df)
    assert [row[3:] for row in result_df.sort("doc_id").collect()] == [
        (12, 0, [], False),
        (260, 13, [7], True),
        (261, 13, [7], False),
        (20, 0, [], False),
        (35, 34, [7], True),
    ]


@pytest.mark.parametrize(("session", "size"), [("spark", 13), ("cluster_like", 7)])
def test_matches_brute_force_with_high_frequency_shingles(request, session, size):
    spark = request.getfixturevalue(session)
    rng = random.Random(size)

    def random_text(num_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é"], weights=[10, 10, 1], k=num_words))

    items = [(item_id, random_text(rng.randrange(7, 30))) for item_id in range(25)]
    items += [(100, "é é"), (101, "é a é b"), (102, "absent")]
    docs_df = make_df(
        spark, [(doc_id, random_text(rng.randrange(120))) for doc_id in range(150)]
    )
    result_df = find_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA), window_words=size
    )
    assert_matches_brute_force(result_df.collect(), items, size)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, prose(2, 16)),
        (1, prose(2, 16)),
        (10, prose(2, 24)),
        (None, "ONE"),
        (3, None),
    ]
    items += [(4, "?!"), (5, prose(4, 40_000)[-300:]), (6, "it s")]
    docs_df = make_edge_case_df(spark)
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    rows = assert_preserves_edge_case_rows(
        find_contamination(docs_df, benchmark_df), ADDED_COLUMNS
    )
    assert_matches_brute_force(rows, items)
    clean_rows = assert_preserves_extra_columns(
        drop_contaminated(docs_df, benchmark_df), []
    )
    assert_same_rows(
        [row[:3] for row in clean_rows],
        [row[:3] for row in rows if not row.contaminated],
    )


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(
        find_contamination(
            make_edge_case_df(spark), make_df(spark, [], ITEMS_SCHEMA)
        ).collect(),
        [],
    )
    assert find_contamination(
        make_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_statement(result_df, "benchmark_contamination", sample_dir)
