"""Read and write Parquet directories, using `_SUCCESS` markers to detect completed writes."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmill.sources import files

SUCCESS_MARKER = "_SUCCESS"

# Part files from the same Spark write share a random job ID in their names.
PART_FILE = re.compile(r"part-\d+-([0-9a-f-]{36})[^/]*$")

# Pin these Spark defaults: reruns rely on them and some clusters override them.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a DataFrame as Parquet using the given Spark save mode."""
    writer = df.write.options(**_WRITE_OPTIONS, **(options or {}))
    writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, overwriting any previous or partial output, and read it back."""
    write_parquet(df, path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker from a completed write."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")
