"""Compare Spark results with their reference SQL run in DuckDB, or with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from parcelmill import specs

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each Parquet file in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Execute the DataFrame and count the rows scanned under `directory` after data skipping."""

    def count_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_rows(node.plan())
        if (
            name.startswith("Scan parquet")
            and directory in node.relation().inputFiles()[0]
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())


def assert_matches_statement(result_df: DataFrame, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(specs.render_statement(name))
        types = [str(dtype).lower() for dtype in expected.types]
        types = [_SPARK_TYPES.get(dtype, dtype) for dtype in types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point values."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
