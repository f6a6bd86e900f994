"""Tests for the corpus CLI and its scratch storage."""

from parcelmill.llm.__main__ import main
from parcelmill.llm.scratch import store, store_and_clean_up


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["quality_ledger", sample_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1000


def test_cleanup_keeps_only_final_result_in_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    result_df = store_and_clean_up(
        session, "kept", lambda: store(session.range(5), "passing").limit(3)
    )
    assert result_df.count() == 3
    assert [
        path.name.split("-")[0] for path in (tmp_path / "parcelmill").iterdir()
    ] == ["kept"]
