"""Test the star schema, gold builds and the full refresh, using synthetic shipments."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from parcelmill import schemas
from parcelmill.functions.keys import NULL_KEY_TOKEN
from parcelmill.operators.calendar import DateRange
from parcelmill.plans.analytics import kpis
from parcelmill.plans.analytics.facts import SilverFacts, StarFacts
from parcelmill.plans.cleaning import export
from parcelmill.plans.warehouse import gold, loading, members, queries, refresh, star
from parcelmill.plans.warehouse.reports import run_report
from parcelmill.sources import tables
from parcelmill.sources.catalog import Target
from parcelmill.sources.workspace import checkpoint
from tests.comparison import (
    assert_matches_statement,
    assert_same_rows,
    physical_plan,
    count_scanned_rows,
)
from tests.rows import to_csv_text, make_df, bronze_row, record, silver_row


def create_silver_df(spark, rows):
    return checkpoint(make_df(spark, rows, schemas.SILVER), "test")


@pytest.fixture(scope="module")
def built(spark, odd_dir) -> Target:
    target = Target.scratch(spark)
    gold.build_gold(tables.warehouse_shipments(spark, odd_dir), target)
    return target


def test_location_join_matches_full_name_or_city_and_can_fan_out(spark):
    origins = {
        "state": "Freeport",
        "full": "London, UK",
        "city": "London",
        "long": "A, B, C",
    }
    rows = [
        silver_row(shipment_id, origin=origin)
        for shipment_id, origin in origins.items()
    ]
    fact_df = star.build_star_schema(
        create_silver_df(spark, [*rows, silver_row("none", origin=None)])
    )[star.FACT]

    def hash_key(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    expected = [
        *[("state", hash_key("Freeport-")), ("full", hash_key("London-UK"))],
        *[
            ("city", hash_key("London-UK")),
            ("city", hash_key("London-")),
            ("long", None),
            ("none", None),
        ],
    ]
    assert_same_rows(fact_df.select("shipment_id", "origin_key"), expected)


def test_carrier_summary_rounds_exactly_and_has_null_cost_without_failures(spark):
    rows = [silver_row(status="Failed")] * 23 + [
        silver_row(shipment_date=date(1999, 1, 1))
    ] * 137
    # This carrier's surrogate key collides with the null member's; the join must not duplicate its rows.
    rows += [
        silver_row(carrier=NULL_KEY_TOKEN),
        silver_row(carrier=None),
        silver_row(status=None),
    ]
    summary_df = run_report(
        "carrier_failure_summary", star.build_star_schema(create_silver_df(spark, rows))
    )
    expected = [
        ("Alder", 160, 23, 230, Decimal("14.38")),
        (NULL_KEY_TOKEN, 1, 0, None, 0),
    ]
    assert sorted(map(tuple, summary_df.collect())) == expected


def test_monthly_report_excludes_shipments_outside_date_dimension(spark):
    silver_df = create_silver_df(
        spark, [silver_row(), silver_row(shipment_date=date(2027, 5, 1))]
    )
    models = star.build_star_schema(
        silver_df, DateRange(date(2027, 1, 1), date(2028, 1, 1))
    )
    assert_same_rows(
        run_report("shipment_performance", models).select("month_name"), [("May",)]
    )


def test_fact_build_broadcasts_small_stored_dimensions_without_shuffle(
    spark, odd_dir, built
):
    silver_df = tables.warehouse_shipments(spark, odd_dir)
    plan = physical_plan(star.fact_shipments(silver_df, gold.read_models(built)))
    assert plan.count("BroadcastHashJoin") == 7 and "hashpartitioning" not in plan


def test_fact_table_is_unchanged_when_no_dimension_can_be_broadcast(
    cluster_like, odd_dir
):
    fact_df = star.build_star_schema(tables.warehouse_shipments(cluster_like, odd_dir))[
        star.FACT
    ]
    plan = physical_plan(fact_df)
    assert "Broadcast" not in plan and plan.count("Union") == 1
    assert_matches_statement(fact_df, "fact_shipments", odd_dir)


@pytest.mark.parametrize("report", ["carrier_failure_summary", "shipment_performance"])
def test_published_report_views_match_reference_sql(odd_dir, built, report):
    assert_matches_statement(built.gold.table(report), report, odd_dir)


@pytest.mark.parametrize("figure", [kpis.overall, kpis.by_weekday, kpis.dashboard_cube])
def test_kpis_from_stored_star_schema_match_silver(spark, odd_dir, built, figure):
    silver_kpis_df = figure(SilverFacts(tables.warehouse_shipments(spark, odd_dir)))
    assert_same_rows(figure(StarFacts(gold.read_models(built))), silver_kpis_df)


def test_build_updates_only_selected_target_and_model(spark, tmp_path):
    project = Target.scratch(spark).prefix
    dev, prod = (
        Target(spark, str(tmp_path), name, project) for name in ("dev", "prod")
    )
    models = ["dim_carrier", "dim_status"]
    for target in (dev, prod):
        gold.build_gold(create_silver_df(spark, [silver_row()]), target, models)

    updated_silver_df = create_silver_df(
        spark, [silver_row(), silver_row(carrier="Birch", status="Failed")]
    )
    gold.build_gold(updated_silver_df, dev, ["dim_carrier"])

    row_counts = [
        target.gold.table(model).count() for target in (dev, prod) for model in models
    ]
    assert row_counts == [2, 1, 1, 1]
    with pytest.raises(LookupError, match="dim_status_reason"):
        gold.build_gold(updated_silver_df, dev, [star.FACT])
    with pytest.raises(ValueError, match="dim_weather"):
        gold.build_gold(updated_silver_df, dev, ["dim_weather"])


def test_new_dimension_members_are_inserted_once_after_interruption(spark, monkeypatch):
    silver_df = create_silver_df(spark, [silver_row()])
    target = Target.scratch(spark)
    gold.build_gold(silver_df, target, star.DIMENSIONS)
    new_records = [
        record(1, 2, carrier=" Birch ", origin="Northport,Aland"),
        record(2, 1, carrier="Birch"),
        record(3, 0, "junk", carrier="Cedar"),
    ]
    feed_df = make_df(spark, new_records, schemas.FEED)

    with monkeypatch.context() as patch:
        patch.setattr(members, "_insert_missing", lambda *_: None)
        members.add_members(feed_df, silver_df, target)
    members.add_members(feed_df, silver_df, target)
    member_log_df = members.add_members(feed_df, silver_df, target)

    first_day_by_member = {
        row.member: row.first_received_at.day for row in member_log_df.collect()
    }
    assert first_day_by_member == {"Birch": 2, "Northport,Aland": 3}
    updated_silver_df = create_silver_df(
        spark, [silver_row(), silver_row(carrier="Birch", origin="Northport,Aland")]
    )
    for model, expected_df in star.build_dimensions(updated_silver_df).items():
        assert_same_rows(target.gold.table(model), expected_df)


def test_catalog_lists_all_datasets_for_empty_export(spark, empty_dir):
    entries = queries.stage_catalog(spark, empty_dir).collect()
    assert sorted(entry.row_count for entry in entries) == [0] * 11 + [365]
    assert sum(entry.checks_passed for entry in entries) == 40


def test_single_month_filter_skips_other_fact_partitions(built):
    fact_df = built.gold.table(star.FACT)
    assert fact_df.columns == schemas.FACT.names
    assert any("/shipment_month=202603/" in path for path in fact_df.inputFiles())
    march_df = fact_df.filter("shipment_date_key BETWEEN 20260301 AND 20260331")
    assert count_scanned_rows(march_df, star.FACT) == march_df.count() > 0


def test_refresh_resumes_at_any_stage_and_restarts_for_new_files(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(
        to_csv_text(
            [bronze_row(), bronze_row(), bronze_row("S0000002", status="FAILED")]
        )
    )
    target, calls = Target.scratch(spark), []

    def interrupt_once_after(module, name: str) -> None:
        original_stage = getattr(module, name)

        def failing_stage(*args, **kwargs):
            original_stage(*args, **kwargs)
            calls.append(name)
            if calls.count(name) == 1:
                raise InterruptedError

        monkeypatch.setattr(module, name, failing_stage)

    stages = {
        "clean_export": export,
        "load_layers": loading,
        "build_gold": gold,
        "check_target": refresh,
    }
    for name, module in stages.items():
        interrupt_once_after(module, name)
        with pytest.raises(InterruptedError):
            refresh.refresh(str(tmp_path), target)
    refresh.refresh(str(tmp_path), target)
    check_results_df = refresh.refresh(str(tmp_path), target)

    assert calls == [name for name in stages for _ in range(2)]
    assert [row.verdict for row in check_results_df.collect()] == ["pass"] * 40
    assert target.quarantine.table(loading.TABLE).count() == 1
    assert target.gold.table("shipment_performance").first().total_shipments == 2

    (tmp_path / "b.csv").write_text(to_csv_text([bronze_row("S0000003", origin=None)]))
    check_results_df = refresh.refresh(str(tmp_path), target)
    assert check_results_df.filter("verdict = 'error'").count() == 4
    assert target.gold.table("shipment_performance").first().total_shipments == 3
