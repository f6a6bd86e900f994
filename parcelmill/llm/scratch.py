"""Checkpointing with cleanup, for jobs whose scratch data would otherwise outgrow the corpus."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from parcelmill.sources.workspace import short_lived_stashes, checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch data is mostly hashes and positions, which do not benefit from dictionary encoding.
_FAST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df, label, _FAST_WRITE_OPTIONS)
    finally:
        if original_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def store_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `compute`, then delete its intermediate checkpoints."""
    outer_context = copy_context()
    with short_lived_stashes(spark):
        return outer_context.run(store, compute(), label)
