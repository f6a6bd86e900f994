"""Tests for replacing, loading and discovering catalog tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelmill import schemas
from parcelmill.parallel import run_concurrently
from parcelmill.sources.catalog import LoadError, Namespace, Target
from parcelmill.sources.parquet import write_parquet
from parcelmill.sources.workspace import (
    get_checkpoint_dir,
    short_lived_stashes,
    checkpoint,
)

SAMPLE_SCHEMA = schemas.build_schema(id=schemas.LONG, note=schemas.STRING)


@pytest.fixture
def namespace(spark, tmp_path):
    """Return a namespace whose directory name requires quoting."""
    return Namespace(
        spark, Target.scratch(spark).prefix, str(tmp_path / "team's tables")
    )


def create_sample_df(spark, count: int):
    return spark.range(count, numPartitions=2).selectExpr(
        "id DIV 2 AS id", "'x' AS note"
    )


def test_failed_rebuild_preserves_previous_table(spark, namespace):
    namespace.materialize("numbers", create_sample_df(spark, 3))
    with pytest.raises(Exception, match="stopped"):
        namespace.materialize(
            "numbers", spark.sql("SELECT string(raise_error('stopped')) AS id")
        )
    assert spark.table(namespace.full_name("numbers")).count() == 3

    assert namespace.materialize("numbers", create_sample_df(spark, 5)).count() == 5
    assert namespace.materialize("numbers", spark.range(1)).columns == ["id"]
    assert (
        len(list(Path(namespace.path.removeprefix("file:")).glob("numbers/[!_]*"))) == 2
    )


def test_unregistered_table_resolves_to_latest_version(spark, namespace):
    for count in (1, 2, 3):
        namespace.materialize("numbers", create_sample_df(spark, count))
    new_namespace = Namespace(spark, f"{namespace.name}_again", namespace.path)
    assert new_namespace.table("numbers").count() == 3
    with pytest.raises(LookupError, match="has not been built"):
        new_namespace.table("other")


def test_materialize_does_not_overwrite_unowned_table(spark, namespace):
    create_sample_df(spark, 2).write.saveAsTable(namespace.full_name("theirs"))
    with pytest.raises(ValueError, match="not made by this library"):
        namespace.materialize("theirs", spark.range(1))
    assert namespace.table("theirs").count() == 2


def test_load_ingests_each_file_once_and_preserves_duplicate_rows(
    spark, namespace, tmp_path
):
    staging = str(tmp_path / "staged files")
    create_sample_df(spark, 4).write.parquet(staging)
    assert namespace.load_table("numbers", staging, SAMPLE_SCHEMA) == 4
    assert namespace.load_table("numbers", staging, SAMPLE_SCHEMA) == 4
    create_sample_df(spark, 2).write.parquet(staging, mode="append")
    assert namespace.load_table("numbers", staging, SAMPLE_SCHEMA) == 6
    assert sorted(row.id for row in namespace.table("numbers").collect()) == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]


def test_uncommitted_files_from_interrupted_load_are_ignored(
    spark, namespace, tmp_path
):
    staging = str(tmp_path / "staged")
    create_sample_df(spark, 4).write.parquet(staging)
    namespace.load_table("numbers", staging, SAMPLE_SCHEMA)
    create_sample_df(spark, 9).write.parquet(
        f"{namespace.path}/numbers/current", mode="append"
    )
    assert namespace.load_table("numbers", staging, SAMPLE_SCHEMA) == 4


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "note", "1 AS extra"], ["int(id) id", "note"]]
)
def test_load_rejects_schema_mismatch(spark, namespace, tmp_path, columns):
    staging = str(tmp_path / "staged")
    create_sample_df(spark, 4).write.parquet(staging)
    create_sample_df(spark, 1).selectExpr(*columns).write.parquet(
        staging, mode="append"
    )
    with pytest.raises(LoadError, match="holds struct"):
        namespace.load_table("numbers", staging, SAMPLE_SCHEMA)
    assert not namespace.has("numbers")


def test_load_rejects_replaced_files_before_duplicating_data(
    spark, namespace, tmp_path
):
    staging = str(tmp_path / "staged")
    create_sample_df(spark, 4).write.parquet(staging)
    namespace.load_table("numbers", staging, SAMPLE_SCHEMA)
    create_sample_df(spark, 3).write.parquet(staging, mode="overwrite")
    with pytest.raises(LoadError, match="no longer staged"):
        namespace.load_table("numbers", staging, SAMPLE_SCHEMA)
    assert namespace.table("numbers").count() == 4
    assert (
        namespace.load_table("numbers", staging, SAMPLE_SCHEMA, version="afresh") == 3
    )


def test_load_fails_on_row_count_mismatch(namespace, tmp_path):
    (staging := tmp_path / "staged").mkdir()
    pq.write_table(pa.table({"id": [1], "note": ["x"]}), staging / "day.parquet")
    namespace.load_table("numbers", str(staging), SAMPLE_SCHEMA)
    pq.write_table(
        pa.table({"id": [1, 2], "note": ["x", "y"]}), staging / "day.parquet"
    )
    with pytest.raises(LoadError, match="has 1 rows, but .* has 2"):
        namespace.load_table("numbers", str(staging), SAMPLE_SCHEMA)


def test_partitioned_overwrite_removes_stale_partitions(spark, tmp_path):
    dynamic_spark = spark.newSession()
    dynamic_spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for count in (4, 2):
        write_parquet(
            create_sample_df(dynamic_spark, count),
            str(tmp_path),
            "overwrite",
            partition_by=["id"],
        )
    assert [partition_dir.name for partition_dir in tmp_path.glob("id=*")] == ["id=0"]


def test_target_and_namespace_names_are_validated(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown target"):
        Target(spark, str(tmp_path), "production")
    with pytest.raises(ValueError, match="not a valid namespace"):
        Namespace(spark, "two words", str(tmp_path))


def test_checkpoint_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in checkpoint(spark.range(3), "test").inputFiles()
    )


def test_checkpoint_scope_deletes_only_its_own_checkpoints(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = checkpoint(spark.range(1), "test")
    with short_lived_stashes(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: checkpoint(outer_df, "test")])
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scoped_df)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
