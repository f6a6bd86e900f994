"""Tuning thresholds, read from the Spark config so they can be overridden with `--conf`."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum compressed size of the broadcast side of a join. Its uncompressed size is limited to
# a small multiple of this value.
BROADCAST_BYTES = Setting("spark.parcelmill.broadcastBytes", 16 * 1024 * 1024)

# Minimum row count for a hot key. Below this, one task is cheaper than splitting the key.
HOT_KEY_ROWS = Setting("spark.parcelmill.hotKeyRows", 50_000)
