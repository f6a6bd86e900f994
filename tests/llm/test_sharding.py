"""Tests that shards are complete, balanced, deterministic and stratified by source."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from parcelmill.llm import queries
from parcelmill.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    make_df,
    make_edge_case_df,
    read_table_rows,
)

SOURCES = {"hot": 2000, "books": 700, None: 290, "rare": 13}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return make_df(
        spark, [(doc_id, "same text", source) for doc_id, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(min(n_shards, len(rows))))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_and_shard_prefixes_match_source_distribution(docs):
    rows = assign_shards(docs, 7).collect()
    total = sum(SOURCES.values())
    assert sorted(row.doc_id for row in rows) == list(range(total))
    assert_balanced_and_contiguous(rows, 7)
    for prefix_length in (50, total // 7):
        counts = Counter(
            (row.shard, row.source) for row in rows if row.slot < prefix_length
        )
        for shard in range(7):
            for source, size in SOURCES.items():
                assert abs(counts[shard, source] - prefix_length * size / total) < 3


def test_assignment_depends_on_seed_not_partitioning(docs, cluster_like):
    assigned = sorted(assign_shards(docs, 7).collect())
    cluster_like.conf.set("spark.sql.shuffle.partitions", 3)
    reversed_docs = make_df(cluster_like, [row[:3] for row in assigned[::-1]])
    assert sorted(assign_shards(reversed_docs, 7).collect()) == assigned
    reseeded = sorted(assign_shards(docs, 7, seed=1).collect())
    assert (
        sum(a.shard == b.shard for a, b in zip(assigned, reseeded)) < len(assigned) / 5
    )


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [(n, "text", f"site {n}" if n % 2 else "hot") for n in range(2000)]
    hot_rows = assign_shards(make_df(spark, rows), 4).filter("source = 'hot'").collect()
    assert all(
        200 < count < 300 for count in Counter(row.shard for row in hot_rows).values()
    )


def test_heavily_duplicated_rows_get_distinct_slots(cluster_like):
    duplicates_df = cluster_like.range(70_000).selectExpr(
        "1L AS doc_id", "'x' AS text", "'s' AS source"
    )
    rows = assign_shards(duplicates_df, 3).collect()
    assert len(rows) == 70_000
    assert_balanced_and_contiguous(rows, 3)


@pytest.mark.parametrize("n_shards", [4, 40])
def test_edge_case_rows_each_get_one_slot(spark, n_shards):
    rows = assert_preserves_edge_case_rows(
        assign_shards(make_edge_case_df(spark), n_shards), ["shard", "slot"]
    )
    assert_balanced_and_contiguous(rows, n_shards)


def test_empty_table_has_no_shards(spark):
    assert assign_shards(make_df(spark, []), 4).isEmpty()


def test_written_shards_are_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(1001))


def test_stratified_shards_query_returns_every_document(spark, sample_dir):
    rows = queries.stratified_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 40)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:4] for row in rows], expected)
