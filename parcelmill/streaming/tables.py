"""Parquet tables for `foreachBatch` sinks.

Spark may replay a batch after a restart, so writes are idempotent: each batch writes only to its
own directory, the directory becomes visible only once complete, and a batch reads only the state
that preceded it. No batch overwrites the output of an earlier one.
"""

import re
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import StructType

from parcelmill import schemas
from parcelmill.operators.joins import key_list_join
from parcelmill.sources import files
from parcelmill.sources.parquet import (
    SUCCESS_MARKER,
    is_complete,
    read_parquet,
    write_parquet,
)
from parcelmill.streaming.keys import KeySet

_SNAPSHOTS, _BATCHES = "snapshots", "batches"

# Streaming batch ids start at 0.
_INITIAL_BATCH_ID = -1

# Keep Parquet pages small, since a page is the smallest unit a key lookup can read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class BatchLog:
    """An append-only table stored as an optional snapshot plus one directory per later batch.

    Files are sorted by the `sorted_by` columns, and snapshots are also range-partitioned on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sorted_by = list(sorted_by)

    def initialize(self, rows: DataFrame) -> DataFrame:
        """Write the initial snapshot unless it already exists, and return the stored rows."""
        if self._has(_BATCHES, 0) and not self._has(_SNAPSHOTS, _INITIAL_BATCH_ID):
            raise ValueError(
                f"{self.path} already has batches that started from no rows."
            )
        return self._store(_SNAPSHOTS, _INITIAL_BATCH_ID, rows)

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch unless an earlier attempt committed it, and return the stored rows."""
        if batch_id and not self._has(_BATCHES, batch_id - 1):
            raise ValueError(f"{self.path} lacks the batch before number {batch_id}.")
        return self._store(_BATCHES, batch_id, rows)

    def read(self, before: int | None = None, only: KeySet | None = None) -> DataFrame:
        """Read the current rows, or those preceding batch `before`; `only` filters them by key."""
        snapshot_ids, batch_ids = self._visible(before)
        df = self._load(_SNAPSHOTS, snapshot_ids, only).union(
            self._load(_BATCHES, batch_ids, only)
        )
        return df.drop("batch")

    def as_sql(self, columns: Sequence[str]) -> str:
        """Return a SQL query for the current rows, to publish as a view."""
        snapshot_ids, batch_ids = self._visible(before=None)
        union_sql = f"{self._sql(_SNAPSHOTS, snapshot_ids)} UNION ALL {self._sql(_BATCHES, batch_ids)}"
        return f"SELECT {', '.join(columns)} FROM ({union_sql})"

    def compact(self) -> None:
        """Write a snapshot so that reads can skip the batches committed so far."""
        for last_batch_id in self._visible(before=None)[1][-1:]:
            self._store(_SNAPSHOTS, last_batch_id, self.read(before=last_batch_id + 1))

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/batch={batch_id}"

    def _has(self, subdir: str, batch_id: int) -> bool:
        return is_complete(self.spark, self._folder(subdir, batch_id))

    def _store(self, subdir: str, batch_id: int, rows: DataFrame) -> DataFrame:
        if not self._has(subdir, batch_id):
            rows = rows.select(
                *[col(field.name).cast(field.dataType) for field in self.schema]
            )
            if self.sorted_by:
                sort = rows.sort if subdir == _SNAPSHOTS else rows.sortWithinPartitions
                rows = sort(self.sorted_by)
            options = _SMALL_PAGE_OPTIONS if self.sorted_by else {}
            write_parquet(
                rows, self._folder(subdir, batch_id), mode="overwrite", options=options
            )
        return read_parquet(self.spark, self._folder(subdir, batch_id), self.schema)

    def _visible(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the ids of the latest snapshot, if any, and of the committed batches after it."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/{_SNAPSHOTS}", f"batch=*/{SUCCESS_MARKER}"
        )
        all_snapshot_ids = [
            int(re.search(r"batch=(-?\d+)/[^/]+$", marker).group(1))
            for marker in markers
        ]
        snapshot_ids = sorted(
            n for n in all_snapshot_ids if before is None or n < before
        )[-1:]
        candidate_ids = count(max(snapshot_ids, default=_INITIAL_BATCH_ID) + 1)
        return snapshot_ids, list(
            takewhile(lambda n: n != before and self._has(_BATCHES, n), candidate_ids)
        )

    def _load(
        self, subdir: str, batch_ids: Sequence[int], only: KeySet | None
    ) -> DataFrame:
        """Read the given batch directories, with the batch id in the `batch` partition column."""
        schema = schemas.build_schema(self.schema, batch=schemas.LONG)
        if not batch_ids:
            return self.spark.sql(self._sql(subdir, batch_ids))
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{subdir}"
        )
        df = reader.parquet(*[self._folder(subdir, batch_id) for batch_id in batch_ids])
        return df if only is None else only.restrict(df)

    def _sql(self, subdir: str, batch_ids: Sequence[int]) -> str:
        null_columns = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        selects = [f"SELECT {', '.join(null_columns)}, 0L AS batch WHERE false"]
        for batch_id in batch_ids:
            batch_dir = files.qualify_path(
                self.spark, self._folder(subdir, batch_id)
            ).replace("`", "``")
            selects.append(
                f"SELECT {', '.join(self.schema.names)}, {batch_id} FROM parquet.`{batch_dir}`"
            )
        return " UNION ALL ".join(selects)


class KeyedTable(BatchLog):
    """An upsert table in which a batch replaces all rows for the keys it writes.

    Written keys are non-null and have few rows each, so a window finds their latest batch. The
    initial rows may have null or heavily duplicated keys, and are excluded from that window.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, sorted_by=keys)
        self.keys = list(keys)

    def read(self, before: int | None = None, only: KeySet | None = None) -> DataFrame:
        snapshot_ids, batch_ids = self._visible(before)
        changes_df = self._load(_BATCHES, batch_ids, only)
        snapshot_df = self._load(_SNAPSHOTS, snapshot_ids, only)
        if snapshot_ids and batch_ids:
            snapshot_df = key_list_join(
                snapshot_df, changes_df.select(*self.keys), "left_anti"
            )
        if len(batch_ids) > 1:
            latest_batch = F.max("batch").over(Window.partitionBy(*self.keys))
            changes_df = changes_df.withColumn("latest", latest_batch).filter(
                col("batch") == col("latest")
            )
        return snapshot_df.select(*self.schema.names).union(
            changes_df.select(*self.schema.names)
        )

    def as_sql(self, columns: Sequence[str]) -> str:
        snapshot_ids, batch_ids = self._visible(before=None)
        columns_sql = ", ".join(columns)
        keys_sql = ", ".join(self.keys)
        changes_sql = self._sql(_BATCHES, batch_ids)
        return f"""SELECT {columns_sql} FROM ({self._sql(_SNAPSHOTS, snapshot_ids)})
            LEFT ANTI JOIN (SELECT {keys_sql} FROM ({changes_sql})) USING ({keys_sql})
            UNION ALL
            SELECT {columns_sql}
            FROM (SELECT *, max(batch) OVER (PARTITION BY {keys_sql}) AS latest FROM ({changes_sql}))
            WHERE batch = latest"""


class TotalsTable(KeyedTable):
    """A table of running totals per key; every non-key column is an additive measure."""

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add one delta row per key to the totals, writing only the affected keys."""
        previous_df = self.read(before=batch_id).withColumn("_touched", lit(False))
        combined_df = previous_df.unionByName(
            deltas_df.withColumn("_touched", lit(True))
        )
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        totals_df = combined_df.groupBy(*self.keys).agg(
            *sums, bool_or("_touched").alias("_touched")
        )
        self.write(batch_id, totals_df.filter("_touched"))
