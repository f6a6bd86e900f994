"""Boundary tests for analytics reports, using synthetic shipments and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from parcelmill import schemas
from parcelmill.operators.calendar import DateRange
from parcelmill.plans.analytics import kpis, lanes, recovery, restatements, timelines
from parcelmill.plans.analytics.facts import SilverFacts
from parcelmill.sources import tables
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import make_df, march, record, silver_row


def make_status_rows(failed: int, total: int, **overrides) -> list[dict]:
    return [silver_row(status="Failed", **overrides)] * failed + [
        silver_row(**overrides)
    ] * (total - failed)


def create_silver_df(spark, *groups: list[dict]):
    return make_df(spark, [row for group in groups for row in group], schemas.SILVER)


def test_carriers_are_dense_ranked_by_failure_rate(spark):
    counts = {"A": (1, 2), "B": (2, 4), "C": (0, 1)}
    silver = create_silver_df(
        spark, *[make_status_rows(*pair, carrier=name) for name, pair in counts.items()]
    )
    ranks = kpis.ranked_carriers(SilverFacts(silver)).select("carrier", "failure_rank")
    assert dict(ranks.collect()) == {"A": 1, "B": 1, "C": 2}


def test_failure_reason_with_constant_rate_is_not_rising(spark):
    monthly_rows = [
        make_status_rows(month, 7 * month, shipment_date=date(2026, month, 1))
        for month in (1, 2, 4)
    ]
    (row,) = kpis.reason_slopes(
        SilverFacts(create_silver_df(spark, *monthly_rows))
    ).collect()
    assert row[2:] == (7, 3, 0.0, False)


def test_lane_is_vital_only_if_preceding_share_is_below_pareto_threshold(spark):
    costs = {"A": 50, "B": 30, "C": 20}
    failures = [
        make_status_rows(1, 1, origin=lane, shipping_cost=Decimal(c))
        for lane, c in costs.items()
    ]
    pareto = lanes.cost_pareto(create_silver_df(spark, *failures))
    expected = [("A", 0.5, True), ("B", 0.8, True), ("C", 1.0, False)]
    assert_same_rows(pareto.select("origin", "cumulative_share", "is_vital"), expected)


def test_hotspots_use_inclusive_lift_threshold_and_exclude_nulls(spark):
    null_dimensions = {"origin": None, "destination": None, "shipment_date": None}
    silver = create_silver_df(
        spark,
        make_status_rows(9, 20, carrier="Hot", **null_dimensions),
        make_status_rows(9, 20, carrier=None, **null_dimensions),
        make_status_rows(0, 20, carrier="Cool", **null_dimensions),
    )
    assert_same_rows(
        lanes.hotspots(silver), [("Hot", None, None, None, 20, 9, 1.5, 3.0)]
    )


def test_consecutive_high_failure_days_merge_into_one_outage(spark):
    daily_counts = {1: (10, 100), 10: (10, 10), 11: (10, 10), 13: (10, 10)}
    rows = [
        make_status_rows(*counts, shipment_date=march(day))
        for day, counts in daily_counts.items()
    ]
    outages = timelines.detect_outages(create_silver_df(spark, *rows)).select(
        "first_day", "last_day"
    )
    assert_same_rows(outages, [(march(10), march(11)), (march(13), march(13))])


def test_transit_time_quantiles_use_nearest_rank(spark):
    rows = [
        silver_row(delivery_date=march(1) + timedelta(days=days))
        for days in range(-1, 10)
    ]
    (row,) = timelines.get_transit_time_quantiles(
        create_silver_df(spark, rows)
    ).collect()
    assert row[2:] == (10, 4.5, 4, 8, 9, 9)


def test_recovery_counts_only_first_outcome_after_first_failure(spark):
    records = [
        record(1, 0),
        record(2, 1, status="FAILED"),
        record(3, 1.5, carrier="Birch"),
        record(4, 2, status="RETURNED"),
        record(5, 0, "S0000002", status="FAILED"),
    ]
    recovery_stats = recovery.get_failure_recovery_stats(
        make_df(spark, records * 2, schemas.FEED)
    )
    assert_same_rows(recovery_stats, [("Alder", 2, 1, 0, 1, 12.0)])


def test_hours_to_delivery_ignore_session_time_zone_dst(skewed_spark):
    # New York skips from 02:00 to 03:00 on 8 March 2026.
    records = [record(1, 7 + 2.5 / 24, status="FAILED"), record(2, 7 + 3 / 24)]
    recovery_stats = recovery.get_failure_recovery_stats(
        make_df(skewed_spark, records, schemas.FEED)
    )
    assert recovery_stats.first().mean_hours_to_delivery == 0.5


def test_best_carrier_per_lane_requires_ten_rows_and_breaks_ties_by_volume(spark):
    counts = {"Few": (0, 9), "Small": (1, 10), "Large": (2, 20), "Poor": (5, 30)}
    silver = create_silver_df(
        spark, *[make_status_rows(*pair, carrier=name) for name, pair in counts.items()]
    )
    assert lanes.performance(silver).first()[-2:] == ("Large", 0.1)


def test_month_end_snapshots_are_point_in_time_correct(spark):
    records = [
        record(1, 0, status="PENDING"),
        record(2, 31, status="FAILED"),
        record(3, 1, status="IN_TRANSIT") | {"received_at": datetime(2026, 5, 9)},
        record(4, 100, carrier="Birch"),
    ]
    date_range = DateRange(date(2026, 1, 1), date(2026, 8, 1))
    snapshots = restatements.get_month_end_snapshots(
        make_df(spark, records * 2, schemas.FEED), date_range
    )
    assert [(row.known_on.month, *row[2:]) for row in sorted(snapshots.collect())] == [
        (4, "Alder", 1, 1, 0, 1, 0),
        (5, "Alder", 1, 0, 1, 0, 1),
        (6, "Alder", 1, 0, 1, 0, 0),
        (7, "Alder", 0, 0, 0, -1, -1),
        (7, "Birch", 1, 0, 0, 1, 0),
        (8, "Birch", 1, 0, 0, 0, 0),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    verbose_spark = spark.newSession()
    verbose_spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(
        timelines.get_transit_time_quantiles(
            tables.warehouse_shipments(verbose_spark, sample_dir)
        )
    )
    pushed_filters, read_schema = plan.split("PushedFilters")[1].split("ReadSchema")
    assert (
        "EqualTo(status,Delivered)" in pushed_filters
        and "IsNotNull(carrier)" in pushed_filters
    )
    assert (
        "struct<shipment_date:date,delivery_date:date,status:string,carrier:string>"
        in read_schema
    )
