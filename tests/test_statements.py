"""Compare queries with their reference SQL statements on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from parcelmill import specs
from parcelmill.queries import QUERIES
from tests.comparison import assert_matches_statement, physical_plan

QUERIES_WITH_STATEMENTS = [name for name in QUERIES if specs.has_statement(name)]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_no_slow_operators(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every Parquet write, since a materialized result's plan is only a scan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_no_slow_operators(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(
    request, checked_writes, spark, skewed_spark, sample_dir, odd_dir, empty_dir
):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    scenarios = {
        "sample": (spark, sample_dir),
        "odd": (skewed_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, tables: str) -> None:
        session, data_dir = scenarios[tables]
        result_df = QUERIES[name](session, data_dir)
        assert_no_slow_operators(result_df)
        assert_matches_statement(result_df, name, data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
