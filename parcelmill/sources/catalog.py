"""Tables and views in the session catalog, backed by Parquet directories."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Mapping
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmill.parallel import run_concurrently
from parcelmill.sources import files
from parcelmill.sources.parquet import PART_FILE, read_parquet, write_parquet
from parcelmill.sources.workspace import new_scratch_dir

TARGETS = ("dev", "prod")

_RELEASE_MARKER = "_released"

# Disable partition discovery: partitions only organize files and must not add table columns.
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}

PartitionSpec = Mapping[str, Column]


class LoadError(RuntimeError):
    """Staged files are incompatible with a table, or the loaded rows do not match them."""


class Namespace:
    """A catalog namespace whose tables are stored under one directory."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a valid namespace name.")
        self.spark = spark
        self.name = name
        self.path = files.qualify_path(spark, path)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_string(self.path)}"
        )

    def full_name(self, table: str) -> str:
        return f"{self.name}.{table}"

    def has(self, table: str) -> bool:
        """Return whether the table or view exists.

        Re-registers a published table if it is missing from the session catalog.
        """
        return self.spark.catalog.tableExists(self.full_name(table)) or bool(
            self._attach(table)
        )

    def table(self, table: str) -> DataFrame:
        """Read a table or view by name."""
        if not self.has(table):
            raise LookupError(f"{self.full_name(table)} has not been built.")
        return self.spark.table(self.full_name(table))

    def is_stored(self, table: str) -> bool:
        """Return whether the table has a published version. Views are not stored."""
        return bool(self._history(table))

    def attach(self, tables: Iterable[str]) -> None:
        """Register each table's latest published version, overriding any existing catalog entry."""
        for table in tables:
            self._attach(table)

    def materialize(
        self, table: str, df: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version.

        Uses a blue/green swap. Rows are written to the inactive directory and published only
        after the write completes, so a failure at any point leaves the previous version readable.
        `partition_spec` partitions the files by derived values, which do not become columns.
        """
        self._publish(
            table, self._write_idle(table, df, partition_spec or {}), df.schema
        )
        return self.table(table)

    def materialize_together(
        self,
        tables: Mapping[str, DataFrame],
        partition_specs: Mapping[str, PartitionSpec],
    ) -> None:
        """Overwrite a few tables atomically, publishing all new versions with one marker file."""
        writes = [
            partial(self._write_idle, n, df, partition_specs.get(n, {}))
            for n, df in tables.items()
        ]
        versions = dict(zip(tables, run_concurrently(self.spark, writes)))
        entries = [
            f"{n}-{len(self._history(n))}-{version}" for n, version in versions.items()
        ]
        files.touch(self.spark, f"{self.path}/{_RELEASE_MARKER}/{'+'.join(entries)}")
        self.attach(tables)

    def publish_view(self, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def load_table(
        self, table: str, staging_dir: str, schema: StructType, version: str = "current"
    ) -> int:
        """Append newly staged Parquet files to the table and return the total staged row count.

        A streaming checkpoint tracks loaded files, so repeated or resumed loads are idempotent.
        A new `version` starts from an empty table. Raises `LoadError` if a file's columns or
        types differ from `schema`, if loaded files have been replaced, or if the staged and
        loaded row counts differ.
        """
        self._require_own(table)
        version_dir = f"{self.path}/{table}/{version}"
        log_dir = f"{self.path}/{table}/_loads/{version}"
        staged_df = read_parquet(self.spark, staging_dir, schema)
        self._admit(staged_df.inputFiles(), schema, f"{log_dir}/admitted")
        stream_df = (
            files.file_stream_reader(self.spark).schema(schema).parquet(staging_dir)
        )
        writer = stream_df.writeStream.trigger(availableNow=True)
        writer.start(
            version_dir, "parquet", checkpointLocation=f"{log_dir}/progress"
        ).awaitTermination()

        staged_count = staged_df.count()
        loaded_count = read_parquet(self.spark, version_dir, schema).count()
        if staged_count != loaded_count:
            name = self.full_name(table)
            raise LoadError(
                f"{name} has {loaded_count} rows, but {staging_dir} has {staged_count}."
            )
        self._publish(table, version, schema)
        return staged_count

    def _require_own(self, table: str) -> None:
        name = self.full_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and was not made by this library.")

    def _admit(self, paths: list[str], schema: StructType, marker_dir: str) -> None:
        """Validate the schema of one staged file per write job and record the validated jobs."""
        paths_by_write_id = {
            hashlib.sha256(PART_FILE.sub(r"\1", path).encode()).hexdigest(): path
            for path in paths
        }
        validated_ids = set(
            map(
                posixpath.basename,
                files.glob_paths(self.spark, marker_dir, "[0-9a-f]*"),
            )
        )
        if validated_ids - paths_by_write_id.keys():
            raise LoadError(
                "Files loaded earlier are no longer staged; load a new version."
            )
        for write_id in paths_by_write_id.keys() - validated_ids:
            actual_schema = self.spark.read.parquet(
                unquote(paths_by_write_id[write_id])
            ).schema.simpleString()
            if actual_schema != schema.simpleString():
                raise LoadError(
                    f"{paths_by_write_id[write_id]} holds {actual_schema}, not {schema.simpleString()}."
                )
        for write_id in paths_by_write_id.keys() - validated_ids:
            files.touch(self.spark, f"{marker_dir}/{write_id}")

    def _write_idle(
        self, table: str, df: DataFrame, partition_spec: PartitionSpec
    ) -> str:
        self._require_own(table)
        inactive_version = "green" if self._attach(table) == "blue" else "blue"
        path = f"{self.path}/{table}/{inactive_version}"
        write_parquet(
            df.withColumns(dict(partition_spec)),
            path,
            "overwrite",
            list(partition_spec),
        )
        if partition_spec and not files.glob_paths(self.spark, path, "*=*"):
            # An empty partitioned write produces no files to infer the schema from.
            write_parquet(df.limit(0), path, "append")
        return inactive_version

    def _history(self, table: str) -> list[str]:
        """List the table's published versions, oldest first, from `<number>-<version>` markers."""
        table_marker_paths = files.glob_paths(
            self.spark, f"{self.path}/{table}/_published", "[0-9]*"
        )
        markers = [
            posixpath.basename(marker).split("-", 1) for marker in table_marker_paths
        ]
        for release in files.glob_paths(
            self.spark, f"{self.path}/{_RELEASE_MARKER}", "[A-Za-z]*"
        ):
            entries = [
                entry.split("-") for entry in posixpath.basename(release).split("+")
            ]
            markers += [marker for name, *marker in entries if name == table]
        return [
            version for _, version in sorted(markers, key=lambda marker: int(marker[0]))
        ]

    def _publish(self, table: str, version: str, schema: StructType) -> None:
        sequence_number = len(self._history(table))
        files.touch(
            self.spark,
            f"{self.path}/{table}/_published/{sequence_number:09d}-{version}",
        )
        self._point(table, f"{self.path}/{table}/{version}", schema)

    def _attach(self, table: str) -> str | None:
        """Register and return the table's latest published version, or None if there is none."""
        history = self._history(table)
        if not history:
            return None
        version_dir = f"{self.path}/{table}/{history[-1]}"
        self._point(
            table,
            version_dir,
            self.spark.read.parquet(version_dir, **_RECURSIVE_READ_OPTIONS).schema,
        )
        return history[-1]

    def _point(self, table: str, location: str, schema: StructType) -> None:
        name = self.full_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if self.spark.table(name).schema.simpleString() == schema.simpleString():
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}"
                )
                catalog.refreshTable(name)
                return
            # The table is external, so dropping it removes only metadata, not data files.
            self.spark.sql(f"DROP TABLE {name}")
        catalog.createTable(
            name, location, "parquet", schema.toNullable(), **_RECURSIVE_READ_OPTIONS
        )


class Target:
    """A warehouse environment with one namespace per layer, such as `shipments_dev_gold`.

    Each target has its own namespaces and directories, so builds are isolated from each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "dev",
        project: str = "shipments",
    ):
        if name not in TARGETS:
            raise ValueError(
                f"Unknown target {name!r}; choose from {', '.join(TARGETS)}."
            )
        self.spark = spark
        self._root, self._project = root, project
        self.prefix = f"{project}_{name}"
        self.path = f"{root}/{self.prefix}"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Target":
        """Create an empty development target in the shared scratch space."""
        project = f"scratch_{uuid.uuid4().hex[:12]}"
        return cls(spark, new_scratch_dir(spark, "warehouse"), project=project)

    def sibling(self, name: str) -> "Target":
        """Return the target for another environment of the same warehouse."""
        return Target(self.spark, self._root, name, self._project)

    @cached_property
    def silver(self) -> Namespace:
        return self._namespace("silver")

    @cached_property
    def quarantine(self) -> Namespace:
        return self._namespace("quarantine")

    @cached_property
    def gold(self) -> Namespace:
        return self._namespace("gold")

    @cached_property
    def audit(self) -> Namespace:
        return self._namespace("audit")

    def _namespace(self, layer: str) -> Namespace:
        return Namespace(self.spark, f"{self.prefix}_{layer}", f"{self.path}/{layer}")


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
