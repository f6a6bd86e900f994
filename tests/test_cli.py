"""End-to-end CLI tests, from a synthetic export to a report."""

from functools import partial

import pytest

from parcelmill import cli, schemas
from parcelmill.cli import main
from parcelmill.queries import QUERIES
from parcelmill.sources.catalog import Target
from parcelmill.sources.csv import write_csv
from tests.comparison import assert_matches_statement
from tests.rows import to_csv_text, make_df, bronze_row, record, silver_row


@pytest.fixture(autouse=True)
def own_namespaces(spark, monkeypatch):
    """Isolate namespaces per test, since tests have separate warehouses but share the session catalog."""
    monkeypatch.setattr(
        cli, "Target", partial(Target, project=Target.scratch(spark).prefix)
    )


def test_pipeline_stages_run_individually(spark, tmp_path, capsys):
    export, cleaned, warehouse = (
        str(tmp_path / name) for name in ("csv", "cleaned", "warehouse")
    )
    failed_row = bronze_row(
        "S0000002", status="FAILED", failure_reason="Package lost", carrier="Birch"
    )
    write_csv(
        make_df(spark, [bronze_row(), failed_row, bronze_row("junk")], schemas.BRONZE),
        export,
    )
    feed = str(tmp_path / "feed")
    make_df(
        spark, [record(1, 0, "S0000003", carrier="Cedar")], schemas.FEED
    ).write.parquet(feed)
    commands = [
        ["clean", export, cleaned],
        ["load", cleaned, warehouse],
        ["build", warehouse],
        ["build", warehouse, "--select", "dim_carrier"],
        ["check", warehouse],
        ["check", warehouse, "--source", f"{cleaned}/silver"],
        ["report", "carrier_failure_summary", warehouse],
        ["report", "failures_by_reason", warehouse],
        ["extend", feed, warehouse],
        ["key", feed, str(tmp_path / "job"), warehouse],
        ["mend", f"{cleaned}/silver", warehouse, "--target", "prod"],
        ["release", warehouse],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("Birch", "Package lost", "Cedar", "S0000003", "kept")
    )


def test_update_propagates_new_files_to_reports(tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "monday.csv").write_text(to_csv_text([bronze_row()]))
    assert main(["update", str(tmp_path / "csv"), str(tmp_path / "warehouse")]) == 0
    assert "Alder" in capsys.readouterr().out


def test_resent_rows_are_replayed(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text(
        to_csv_text([bronze_row(delivery_date="UNKNOWN")])
    )
    cleaned = str(tmp_path / "cleaned")
    resent = str(tmp_path / "resent")
    make_df(spark, [bronze_row()], schemas.BRONZE).write.parquet(resent)
    main(["clean", str(tmp_path / "export.csv"), cleaned])
    main(["replay", resent, cleaned, "monday"])
    assert capsys.readouterr().out == "0 rows in Silver, 1 in quarantine\n1 released\n"


def test_inbox_job_can_bootstrap_from_silver_table(spark, tmp_path, capsys):
    inbox = str(tmp_path / "inbox")
    silver = str(tmp_path / "silver")
    make_df(
        spark, [record(1, 0, "S0000002", carrier="Birch")], schemas.FEED
    ).write.parquet(inbox)
    make_df(spark, [silver_row()], schemas.SILVER).write.parquet(silver)
    args = [inbox, str(tmp_path / "job"), "--start-from", silver, "--compact"]
    main(["follow", "carrier-failures", *args])
    stdout = capsys.readouterr().out
    assert "Alder" in stdout and "Birch" in stdout
    with pytest.raises(SystemExit, match="cannot start"):
        main(["follow", "quality", *args])


def test_run_with_failed_check_exits_nonzero_and_can_be_catalogued(tmp_path, capsys):
    (tmp_path / "export.csv").write_text(to_csv_text([bronze_row(carrier=None)]))
    run_command = [
        "run",
        str(tmp_path / "export.csv"),
        str(tmp_path / "warehouse"),
        "--target",
        "prod",
    ]
    catalog_command = ["catalog", *run_command[1:3], "night-shift", *run_command[3:]]
    with pytest.raises(LookupError, match="no finished run"):
        main(catalog_command)
    assert (main(run_command), main(catalog_command)) == (1, 0)
    assert capsys.readouterr().out.count("night-shift") == 12


def test_query_writes_results_to_output_path(spark, odd_dir, tmp_path):
    assert (
        main(["query", "overall_kpis", odd_dir, "--output", str(tmp_path / "out")]) == 0
    )
    assert_matches_statement(
        spark.read.parquet(str(tmp_path / "out")), "overall_kpis", odd_dir
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
