"""Shared scratch space that is accessible to all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelmill.sources import files
from parcelmill.sources.parquet import read_parquet, write_parquet

_checkpoint_paths: ContextVar[list[str] | None] = ContextVar("stashed", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelmill-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{get_checkpoint_dir(spark)}/parcelmill/{label}-{uuid.uuid4().hex}"


def checkpoint(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch space and read it back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    The files are deleted when the application or an enclosing `short_lived_stashes` block exits.
    `options` are passed to the Parquet writer.
    """
    path = new_scratch_dir(df.sparkSession, label)
    file_system, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (tracked_paths := _checkpoint_paths.get()) is not None:
        tracked_paths.append(path)
    write_parquet(df, path, mode="append", options=options)
    return read_parquet(df.sparkSession, path, df.schema)


@contextmanager
def short_lived_stashes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `checkpoint` created inside this block."""
    tracked_paths: list[str] = []
    token = _checkpoint_paths.set(tracked_paths)
    try:
        yield
    finally:
        _checkpoint_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
