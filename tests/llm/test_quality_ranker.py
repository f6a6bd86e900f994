"""Test the Bradley-Terry ranker against known weights and held-out labels."""

import zlib

import numpy as np
import pytest

from parcelmill.llm import queries
from parcelmill.llm.quality_ranker import (
    fit_bradley_terry,
    train_on_labels,
    train_on_preferences,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    assert_preserves_extra_columns,
    make_df,
    junk,
    make_edge_case_df,
    prose,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"
QUALITY_LABELS = {doc_id: int(doc_id % 5 > 0) for doc_id in range(1000, 1400)}


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(
        spark,
        [
            (n, (prose if q else junk)(n, 60 + n % 90))
            for n, q in QUALITY_LABELS.items()
        ],
    )


@pytest.fixture(scope="module")
def ranker(spark, docs):
    edge_case_labels = [(None, 1), (1001, None), (1001, 7), (1000, 0), (99, 0)]
    return train_on_labels(
        docs,
        make_df(
            spark,
            [*list(QUALITY_LABELS.items())[:150], *edge_case_labels],
            LABELS_SCHEMA,
        ),
    )


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.7, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_unlabelled_documents(docs, ranker):
    assert_same_rows(
        ranker.score(docs).select("doc_id", "predicted"), QUALITY_LABELS.items()
    )
    assert ranker.reject_share == pytest.approx(0.2)


def test_rejects_configured_share_of_corpus(spark, docs):
    pairs = [(doc_id + 1, doc_id) for doc_id in range(1000, 1200, 5)] + [
        (None, 1000),
        (7, 8),
    ]
    ranker = train_on_preferences(
        docs, make_df(spark, pairs, "winner long, loser long"), 0.5
    )
    accepted_ids = [row.doc_id for row in ranker.keep(docs).collect()]
    assert len(accepted_ids) == round(400 * (1 - ranker.reject_share))
    assert 200 <= len(accepted_ids) < 230 and all(
        QUALITY_LABELS[doc_id] for doc_id in accepted_ids
    )


def test_capped_training_sample_is_independent_of_partitioning(spark, docs):
    labels_df = make_df(spark, list(QUALITY_LABELS.items()), LABELS_SCHEMA)
    ranker_a, ranker_b = (
        train_on_labels(docs.repartition(n), labels_df, max_labelled=60) for n in (1, 5)
    )
    assert ranker_a == ranker_b != train_on_labels(docs, labels_df)


def test_edge_case_scores_depend_only_on_text(spark, ranker):
    rows = assert_preserves_edge_case_rows(
        ranker.score(make_edge_case_df(spark)), ["score", "predicted"]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    accepted_rows = assert_preserves_extra_columns(
        ranker.keep(make_edge_case_df(spark)), []
    )
    assert_same_rows(
        [row[:3] for row in accepted_rows], [row[:3] for row in rows if row.predicted]
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 1)]), ([(1, "a")], []), ([(1, "a"), (2, "b")], [(1, 0), (2, 0)])],
)
def test_keeps_all_documents_when_no_training_pairs_exist(spark, docs, rows, labels):
    ranker = train_on_labels(
        make_df(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        ranker.score(docs).select("score", "predicted").distinct(), [(0.5, 1)]
    )
    assert ranker.score(make_df(spark, [])).isEmpty()


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_labels_do_not_leak_into_training(spark, docs, tmp_path):
    rankers = []
    for flip in (0, 1):
        labels = [
            (n, quality ^ (flip and is_held_out(n)))
            for n, quality in QUALITY_LABELS.items()
        ]
        make_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        rankers.append(queries.train_quality_ranker(docs, f"{tmp_path}/{flip}"))
    assert rankers[0] == rankers[1]


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(
        row.held_out == is_held_out(row.doc_id) for row in rows
    )
    label_by_id = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in rows
            if r.held_out and label_by_id.get(r.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.93
