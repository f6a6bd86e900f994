"""Test that skew-aware operators match standard results while spreading hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from parcelmill import settings
from parcelmill.operators import duplicates
from parcelmill.operators.duplicates import ascending
from parcelmill.operators.joins import fits_broadcast, skewed_join
from parcelmill.operators.ordered import over_ordered_groups
from parcelmill.operators.skew import build_hot_key_predicate
from parcelmill.sources.workspace import checkpoint
from tests.comparison import assert_same_rows, physical_plan

SCHEMA = "key string, value int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return shuffled rows with a hot key, a hot null key, many duplicates and many rare keys."""
    rng = random.Random(1)
    records = [(key, rng.choice([None, *range(300)])) for key in ["hot", None] * 900]
    records += [("copies", 5)] * 1200
    records += [(f"k{rng.randrange(300)}", rng.randrange(5)) for _ in range(600)]
    rng.shuffle(records)
    return records


def sort_and_group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1] is None, row[1] or 0)
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def get_max_partition_share(df, key: str) -> float:
    rows_with_partition_id = df.withColumn("task", spark_partition_id()).collect()
    partition_sizes = Counter(
        row.task for row in rows_with_partition_id if row.key == key
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_key_predicate_matches_only_high_frequency_keys(spark, cluster_like, rows):
    df = cluster_like.createDataFrame(rows, SCHEMA)
    hot_keys_df = (
        df.filter(build_hot_key_predicate(df, ["key"])).select("key").distinct()
    )
    assert {row.key for row in hot_keys_df.collect()} == {"hot", "copies", None}
    assert build_hot_key_predicate(spark.createDataFrame(rows, SCHEMA), ["key"]) is None


def test_duplicate_ranks_are_consecutive_across_hot_key_slices(cluster_like, rows):
    df = cluster_like.createDataFrame(rows, SCHEMA)
    flagged_df = duplicates.flag_duplicates(df, ["key"], ascending("value"))
    expected = [
        (*row, rank, len(group), len(group) > 1)
        for group in sort_and_group_by_key(rows)
        for rank, row in enumerate(group, 1)
    ]
    columns = ["key", "value", "duplicate_rank", "occurrences", "is_duplicate"]
    assert_same_rows(flagged_df.select(*columns), expected)
    assert get_max_partition_share(flagged_df, "hot") < 0.8
    assert get_max_partition_share(flagged_df, "copies") < 0.8


def test_lag_and_lead_cross_slice_boundaries(cluster_like, rows):
    def add_lag_and_lead(df, groups):
        return groups.with_next(
            groups.with_previous(df, "value", "before"), "value", "after"
        )

    df = cluster_like.createDataFrame(rows, SCHEMA)
    expected = []
    for group in sort_and_group_by_key(rows):
        values = [value for _, value in group]
        shifted = zip(group, [None, *values], [*values[1:], None])
        expected += [(*row, lag, lead) for row, lag, lead in shifted]
    assert_same_rows(
        over_ordered_groups(df, ["key"], ascending("value"), add_lag_and_lead), expected
    )


def test_global_running_sum_avoids_single_partition(cluster_like):
    def add_sums(df, groups):
        return groups.with_sums(df, {"id": col("id")})

    sums_df = over_ordered_groups(cluster_like.range(1000), [], [desc("id")], add_sums)
    numbers = range(999, -1, -1)
    expected = [
        (n, running_sum, sum(numbers))
        for n, running_sum in zip(numbers, accumulate(numbers))
    ]
    assert_same_rows(sums_df.select("id", "running_id", "total_id"), expected)
    assert get_max_partition_share(sums_df.withColumn("key", lit("all")), "all") < 0.6


def test_flag_first_per_key_flags_one_row_despite_duplicates(cluster_like, rows):
    df = cluster_like.createDataFrame(rows, SCHEMA)
    flag_conditions = {
        "first": lit(True),
        "first_odd": (col("value") % 2).eqNullSafe(1),
    }
    flagged_df = duplicates.flag_first_per_key(
        df, ["key"], ascending("value"), flag_conditions
    )
    expected = []
    for group in sort_and_group_by_key(rows):
        first_odd_index = next(
            (i for i, (_, value) in enumerate(group) if (value or 0) % 2), None
        )
        expected += [
            (*row, i == 0, i == first_odd_index) for i, row in enumerate(group)
        ]
    assert_same_rows(flagged_df, expected)
    assert get_max_partition_share(flagged_df, "hot") < 0.5
    assert get_max_partition_share(flagged_df, "copies") < 0.6


def test_keep_first_per_key_prunes_before_shuffle(spark, rows):
    deduplicated_df = duplicates.keep_first_per_key(
        spark.createDataFrame(rows, SCHEMA), ["key"], ascending("value")
    )
    assert "Partial" in physical_plan(deduplicated_df).split("Exchange")[1]
    assert_same_rows(
        deduplicated_df, [group[0] for group in sort_and_group_by_key(rows)]
    )


@pytest.mark.parametrize("long_tail", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_standard_join(cluster_like, rows, how, long_tail):
    left_df = cluster_like.createDataFrame(rows, SCHEMA)
    right_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("k1", 4),
        ("k1", 4),
        ("absent", 5),
    ]
    right_df = cluster_like.createDataFrame(right_rows, "key string, extra int")
    joined_df = skewed_join(left_df, right_df, ["key"], how, long_tail)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_salting_spreads_duplicate_rows_across_partitions(cluster_like, rows):
    left_df = cluster_like.createDataFrame(rows, SCHEMA)
    right_df = cluster_like.createDataFrame([("copies", 1)], "key string, extra int")
    assert (
        get_max_partition_share(
            skewed_join(left_df, right_df, ["key"], "left"), "copies"
        )
        < 0.6
    )


def test_skewed_join_broadcasts_only_hot_keys_of_large_table(cluster_like):
    cluster_like.conf.set(settings.BROADCAST_BYTES.key, 5000)
    large_df = checkpoint(
        cluster_like.range(20_000).selectExpr("id AS key", "md5(string(id))"), "test"
    )
    left_df = cluster_like.range(3000).selectExpr("if(id < 2000, 7, id) AS key")
    joined_df = skewed_join(left_df, large_df, ["key"], "left", long_tail=True)
    plan = physical_plan(joined_df)
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)
    assert_same_rows(joined_df, left_df.join(large_df, "key", "left"))


def test_fits_broadcast_rejects_long_compressible_strings(cluster_like):
    cluster_like.conf.set(settings.BROADCAST_BYTES.key, 20_000)

    def make_remarks_df(length: int):
        df = cluster_like.range(1000, numPartitions=1)
        return checkpoint(df.withColumn("remark", lit("x" * length)), "test")

    assert fits_broadcast(make_remarks_df(10))
    assert not fits_broadcast(make_remarks_df(1000))


def test_fits_broadcast_rejects_large_zstd_compressed_table_at_default_threshold(
    spark, tmp_path
):
    remarks_df = spark.range(40_000).selectExpr(
        "concat(id, repeat('late again ', 800)) AS remark"
    )
    remarks_df.write.parquet(str(tmp_path / "remarks"), compression="zstd")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 1 << 20
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "remarks")))


def test_skewed_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skewed_join(spark.range(1), spark.range(1), ["id"], "full")
