"""Test Poisson replication against the theoretical distribution and target source proportions."""

import math
from collections import Counter

import pytest

from parcelmill.llm import queries
from parcelmill.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
    with_shuffle_keys,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_df,
    make_edge_case_df,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 10-byte documents: 16,000 from web, 3,000 from books and 1,000 with a null source."""
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'0123456789' AS text", source_expr
    )


def reference_quantile(probability: float, mean: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    cases = [
        (probability, mean)
        for probability in (1e-9, 0.01, 0.3, 0.5, 0.77, 0.999, 1 - 1e-7)
        for mean in (0.0, 0.001, 0.7, 1.0, 12.5, 499.0, 501.0, 20_000.0)
    ]
    cases_df = spark.createDataFrame(cases, "probability double, mean double")
    result_df = cases_df.select(
        "*", poisson_quantile(cases_df.probability, cases_df.mean)
    )
    assert_same_rows(result_df, [(*case, reference_quantile(*case)) for case in cases])


def test_repetition_rates_reflect_weights_sizes_and_epochs(skewed):
    rates_df = compute_repetition_rates(
        skewed, {"web": 2, None: 2, "absent": 9}, epochs=2
    )
    expected = [
        ("web", 160_000, 0.5, 1.25),
        ("books", 30_000, 0.0, 0.0),
        (None, 10_000, 0.5, 20.0),
    ]
    assert_same_rows(rates_df, expected)
    assert_same_rows(
        compute_repetition_rates(skewed, exponent=1).select("rate"), [(1.0,)] * 3
    )


def test_mixture_has_target_shares_poisson_counts_and_shuffled_order(skewed):
    rows = mix_sources(skewed, {"web": 0.4, "books": 0.3, None: 0.3}).collect()
    shares = {
        source: n / 20_000 for source, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"web": 0.4, "books": 0.3, None: 0.3}, abs=0.015)

    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "books").values()
    )
    for count in range(1, 6):
        expected = math.exp(-2) * 2**count / math.factorial(count)
        assert copy_histogram[count] / 3000 == pytest.approx(expected, abs=0.03)

    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert sum(row.source == "web" for row in rows[:2000]) == pytest.approx(800, abs=90)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 15


def test_mixture_is_deterministic_per_seed_and_order_is_recoverable(skewed):
    mixed_rows = mix_sources(skewed).collect()
    assert mix_sources(skewed.repartition(5)).collect() == mixed_rows
    assert mix_sources(skewed, seed=1).collect() != mixed_rows
    recovered_df = with_shuffle_keys(mix_sources(skewed, with_keys=False)).sort(
        "shuffle_key"
    )
    assert [row.doc_id for row in recovered_df.collect()] == [
        row.doc_id for row in mixed_rows
    ]


def test_upsamples_tiny_source_thousands_of_times(spark):
    docs_df = make_df(spark, [(1, "a", "tiny"), (2, "b" * 9999, "large")])
    copy_indices = [row.copy for row in mix_sources(docs_df, {"tiny": 1}).collect()]
    assert sorted(copy_indices) == list(range(len(copy_indices)))
    assert len(copy_indices) == pytest.approx(10_000, abs=450)


def test_replicates_edge_case_rows_unchanged(cluster_like):
    mixed_df = mix_sources(make_edge_case_df(cluster_like), exponent=1, epochs=15)
    counts = Counter(
        row[:3]
        for row in assert_preserves_extra_columns(mixed_df, ["copy", "shuffle_key"])
    )
    assert set(counts) == set(EDGE_CASE_ROWS)
    assert counts[EDGE_CASE_ROWS[5]] % 2 == 0


@pytest.mark.parametrize("rows", [[], [(1, None, "web"), (2, "", None)]])
def test_input_without_text_returns_empty_mixture(spark, rows):
    assert mix_sources(make_df(spark, rows)).isEmpty()


def test_rejects_negative_weights(skewed):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(skewed, {"web": -1})


def test_query_returns_approximately_one_epoch(spark, sample_dir):
    assert queries.source_mixture(spark, sample_dir).count() == pytest.approx(
        1000, abs=120
    )
