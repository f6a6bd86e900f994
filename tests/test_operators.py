"""Test general-purpose operators on small synthetic inputs."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from threading import Barrier

import pytest
from pyspark.sql.functions import col, lit

from parcelmill.operators import checks
from parcelmill.operators.calendar import (
    DateRange,
    add_calendar_columns,
    date_spine,
    fill_periods,
)
from parcelmill.operators.iteration import solve_fixed_point
from parcelmill.operators.linkage import connected_components, find_single_edit_edges
from parcelmill.operators.sampling import stratified_sample
from parcelmill.parallel import run_concurrently
from parcelmill.sources.landing import split_into_batches
from tests.comparison import assert_same_rows


def group_by_component(labels) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in labels.collect():
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_calendar_columns_match_python_across_leap_year(spark):
    spine_df = date_spine(
        spark, DateRange(date(2026, 12, 25), date(2028, 3, 2)), "full_date"
    )
    rows = add_calendar_columns(spine_df, "full_date").collect()
    assert (len(rows), rows[-1].full_date) == (433, date(2028, 3, 1))
    for row in rows:
        day = row.full_date
        assert tuple(row) == (
            *(
                int(f"{day:%Y%m%d}"),
                day,
                day.year,
                (day.month + 2) // 3,
                day.month,
                f"{day:%b}",
            ),
            *(
                day.isocalendar().week,
                day.day,
                int(f"{day:%w}"),
                f"{day:%a}",
                day.weekday() > 4,
            ),
        )


def test_date_range_cannot_be_empty():
    with pytest.raises(ValueError, match="no days"):
        DateRange(date(2026, 1, 1), date(2026, 1, 1))


def test_fill_periods_zero_fills_gaps_and_keeps_keys_from_out_of_range_periods(spark):
    counts_df = spark.createDataFrame(
        [("a", 2, 7), (None, 9, 1)], "key string, period int, n long"
    )
    filled_df = fill_periods(counts_df, ["key"], "period", lit([1, 2]))
    assert_same_rows(filled_df, [("a", 1, 0), ("a", 2, 7), (None, 1, 0), (None, 2, 0)])


def test_each_check_type_reports_its_failure_count(spark):
    child_df = spark.createDataFrame(
        [("a",), ("a",), ("x",), ("x",), ("",), (None,), (None,)], ["v"]
    )
    tables = {
        "child": child_df,
        "parent": spark.createDataFrame([("a",), ("a",), (None,)], ["id"]),
    }
    quality_checks = [
        checks.NotNull("child", "v", severity=checks.WARN),
        checks.Unique("child", "v"),
        checks.AcceptedValues("child", "v", ("a", "x", "")),
        checks.Relationship("child", "v", "parent", "id"),
    ]
    report = checks.run_checks(tables, quality_checks)
    assert {
        row.check_name: (row.failures, row.verdict) for row in report.collect()
    } == {
        "not_null": (2, "warn"),
        "unique": (2, "error"),
        "accepted_values": (0, "pass"),
        "relationships": (3, "error"),
    }
    assert [check.violations(tables).count() for check in quality_checks] == [
        2,
        2,
        0,
        3,
    ]
    assert checks.has_errors(report)
    assert not checks.has_errors(checks.run_checks(tables, quality_checks[::2]))


def test_check_rejects_unknown_severity():
    with pytest.raises(ValueError, match="fatal"):
        checks.NotNull("table", "column", severity="fatal")


def test_single_edit_clusters_match_brute_force(spark):
    rng = random.Random(5)
    words = {
        "".join(rng.choices("ab\U0001f30a", k=rng.randint(1, 9))) for _ in range(400)
    }

    def is_one_edit_apart(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    clusters = {word: frozenset([word]) for word in words}
    for a, b in combinations(words, 2):
        if is_one_edit_apart(a, b):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    edges = find_single_edit_edges(
        spark.createDataFrame([(word,) for word in words], ["word"]), "word"
    )
    expected = {cluster for cluster in clusters.values() if len(cluster) > 1}
    assert group_by_component(connected_components(edges)) == expected


def test_single_edit_edge_count_is_linear_in_cluster_size(spark):
    words_df = spark.createDataFrame(
        [(f"stem{chr(0x4E00 + n)}",) for n in range(500)], ["word"]
    )
    assert find_single_edit_edges(words_df, "word").count() == 499


def test_single_edit_edges_are_exact_for_long_strings(spark):
    base = "".join(random.Random(0).choices("abcdefgh", k=100_000))
    one_edit = [
        base[:-1],
        "x" + base,
        base[:3125] + "x" + base[3126:],
        base[:777] + base[778:],
    ]
    two_edits = [base[:50_000] + "xy" + base[50_002:], "y" + base[1:-1] + "y"]
    words_df = spark.createDataFrame(
        [(text,) for text in [base, *one_edit, *two_edits]], ["word"]
    )
    edges = find_single_edit_edges(words_df, "word").collect()
    assert set(map(frozenset, edges)) == {frozenset([base, text]) for text in one_edit}


def test_connected_components_handles_long_chains(spark):
    edges = spark.range(600).filter("id != 299").selectExpr("id AS a", "id + 1 AS b")
    expected = {frozenset(range(300)), frozenset(range(300, 601))}
    assert group_by_component(connected_components(edges)) == expected


def test_components_converging_at_different_iterations_do_not_require_broadcast(
    cluster_like,
):
    star = [(0, n) for n in range(1, 200)]
    chain = [(n, n + 1) for n in range(300, 312)]
    edges = cluster_like.createDataFrame(
        [*star, *chain, (400, 401), (500, 500)], ["a", "b"]
    )
    expected = {
        frozenset(range(200)),
        frozenset(range(300, 313)),
        frozenset([400, 401]),
    }
    assert group_by_component(connected_components(edges)) == expected


def test_stratified_sample_is_deterministic_and_without_replacement(spark):
    rows = [("big", n % 40) for n in range(100)] + [(None, None)] * 2 + [(None, 1)]
    df = spark.createDataFrame(rows, "stratum string, value int")
    sample = stratified_sample(df, ["stratum"], 10, seed=1).collect()

    assert sorted(row.sample_no for row in sample if row.stratum) == list(range(1, 11))
    assert Counter((r.stratum, r.stratum_rows) for r in sample) == {
        ("big", 100): 10,
        (None, 3): 3,
    }
    assert Counter((row.stratum, row.value) for row in sample) <= Counter(rows)
    shuffled_df = spark.createDataFrame(rows[::-1], df.schema).repartition(5)
    assert_same_rows(stratified_sample(shuffled_df, ["stratum"], 10, seed=1), sample)
    assert set(stratified_sample(df, ["stratum"], 10, seed=2).collect()) != set(sample)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    # In each of the 1,000 strata, 30 of the 40 rows are exact duplicates.
    df = spark.range(40_000).selectExpr(
        "id DIV 40 AS stratum", "least(id % 40, 10) AS value"
    )
    sample = stratified_sample(df, ["stratum"], 8, seed=42)
    assert sample.filter("value = 10").count() / 8000 == pytest.approx(0.75, abs=0.02)


def test_fixed_point_acceleration_converges_quickly_on_slow_contraction(spark):
    def update(state):
        return state.select(
            "id", (col("value") * 0.9999 + col("id") / 10_000).alias("image")
        )

    initial_state = spark.range(3).withColumn("value", lit(0.0))
    solution = solve_fixed_point(initial_state, "id", update, max_steps=12)
    assert dict(solution.collect()) == pytest.approx({0: 0, 1: 1, 2: 2}, abs=1e-7)
    with pytest.raises(ArithmeticError):
        solve_fixed_point(initial_state, "id", update, max_steps=1)


@pytest.mark.parametrize("positions", [0, 1, 2, 3, 4, 100])
def test_batches_cover_all_rows_in_order(spark, positions):
    df = spark.range(positions * 2).selectExpr("id DIV 2 AS arrival")
    batches = [
        sorted(batch.collect()) for batch in split_into_batches(df, col("arrival"), 3)
    ]
    assert [row for batch in batches for row in batch] == df.collect()
    assert sum(map(bool, batches)) == min(positions, 3)


def test_actions_run_concurrently_with_isolated_job_properties(spark):
    barrier = Barrier(2, timeout=60)

    def set_and_get_description(description: str) -> str:
        spark.sparkContext.setJobDescription(description)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    assert run_concurrently(
        spark,
        [lambda: set_and_get_description("a"), lambda: set_and_get_description("b")],
    ) == ["a", "b"]
