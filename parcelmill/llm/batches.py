"""Apply this package's Python functions to Arrow batches on the executors."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from parcelmill.llm.columns import null_to_empty

Batches = Iterator[pa.RecordBatch]


def text_bytes(text: Column | str) -> Column:
    """Cast text to binary so Python can receive even malformed UTF-8; null becomes empty."""
    return null_to_empty(text).cast("binary")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    _make_importable(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[bytes], object],
    return_type: pa.DataType,
) -> Column:
    """Apply `func` to each value of a binary column via an Arrow UDF. Values must be non-null."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    _make_importable(spark)
    return arrow_udf(apply_to_batch, from_arrow_type(return_type))(text)


def rebatch_by_size(batches: Batches, size: int = 1 << 23) -> Batches:
    """Split batches into chunks of about `size` bytes of `text` to limit memory usage."""
    for batch in batches:
        start, chunk_bytes = 0, 0
        for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            chunk_bytes += length
            if chunk_bytes >= size or end == len(batch):
                yield batch.slice(start, end - start)
                start, chunk_bytes = end, 0


def _make_importable(spark: SparkSession) -> None:
    """Add the repository root to `PYTHONPATH` so local workers can import an uninstalled checkout."""
    repo_root = str(Path(__file__).resolve().parents[2])
    worker_env = spark.sparkContext.environment
    python_paths = worker_env.get("PYTHONPATH", "").split(os.pathsep)
    if repo_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, repo_root])
        )
