"""Helpers for listing, creating and streaming files on any Hadoop-compatible file system."""

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether the paths are equal or one is nested under the other."""
    shorter, longer = sorted(
        (f"{qualify_path(spark, path)}/" for path in (path_a, path_b)), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List paths under `base_dir` that match a glob pattern; empty if the directory is missing."""
    return [status.getPath().toString() for status in _glob(spark, base_dir, pattern)]


def list_hidden_paths(spark: SparkSession, base_dir: str) -> list[str]:
    """Recursively list hidden files and directories that Spark skips, relative to `base_dir`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, base_dir)
    is_hidden_file = hadoop_path.getName().startswith(
        ("_", ".")
    ) and file_system.isFile(hadoop_path)
    hidden_paths, depth = [hadoop_path.getName()] if is_hidden_file else [], 1
    while len(_glob(spark, base_dir, "/".join("*" * depth))):
        paths = glob_paths(spark, base_dir, "*/" * (depth - 1) + "[_.]*")
        hidden_paths += ["/".join(path.split("/")[-depth:]) for path in paths]
        depth += 1
    return [path for path in hidden_paths if not re.search(r"(^|/)_[^/]*=[^/]*$", path)]


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age; Spark's default `maxFileAge` is one week."""
    return spark.readStream.option("maxFileAge", "100000d")


def _glob(spark: SparkSession, base_dir: str, pattern: str) -> Sequence[JavaObject]:
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base_dir)
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return file_system.globStatus(hadoop_path) or []
