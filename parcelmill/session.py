"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Capturing a Python call site for every column expression dominates small jobs' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # HotSpot won't JIT-compile larger methods, so skipping whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs do not depend on these defaults."""
    builder = SparkSession.builder.appName("parcelmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()
