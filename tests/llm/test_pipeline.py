"""Test each pipeline stage on known bad records, edge-case rows and empty input."""

import pytest

import corpus_pipeline
from parcelmill.llm.encoding import load_word_bpe
from parcelmill.llm.scratch import store
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_df,
    junk,
    make_edge_case_df,
    prose,
)

CLEAN = [(n, prose(100 + n, 80 + n), "web" if n % 10 else "books") for n in range(100)]
JUNK = [(n, junk(n), "web") for n in range(100, 130)]
DUPLICATES = [
    (200, CLEAN[5][1], "books"),
    (201, CLEAN[60][1] + " One more sentence.", "web"),
]
CONTAMINATED = [(300, f"{prose(300)}\n{prose(301, 24)}", "web")]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN] + [(row[0], 0) for row in JUNK]
    tables = {
        "documents": make_df(spark, CLEAN + JUNK + DUPLICATES + CONTAMINATED),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, [(1, prose(301, 24))], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_drop_expected_rows_and_tokens_match_mixture(spark, data_dir):
    *filter_stages, (_, mix_stage), _ = corpus_pipeline.STAGES
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected_rows in zip(
        filter_stages, [CLEAN + DUPLICATES + CONTAMINATED, CLEAN + CONTAMINATED, CLEAN]
    ):
        docs_df = store(stage(spark, docs_df, data_dir), name)
        assert_same_rows(docs_df, expected_rows)

    mixed_rows = mix_stage(spark, docs_df, data_dir).collect()
    assert set(mixed_rows) < set(CLEAN)
    assert sum(row.source == "books" for row in mixed_rows) > 15
    expected_stream = brute_force.token_stream(
        [row[:2] for row in mixed_rows], load_word_bpe().path, 1
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        brute_force.with_checksums(expected_stream),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    assert stage(spark, make_df(spark, []), data_dir).isEmpty()
    result_df = stage(spark, make_edge_case_df(spark), data_dir)
    if name == "token_output":
        assert_same_rows(
            result_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS]
        )
    else:
        assert {
            row[:3] for row in assert_preserves_extra_columns(result_df, [])
        } <= set(EDGE_CASE_ROWS)
