"""Test streaming jobs under interruptions, replays and late-arriving records, using synthetic data."""

import os
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelmill import schemas, settings
from parcelmill.plans.cleaning import layers
from parcelmill.plans.warehouse import star
from parcelmill.plans.warehouse.reports import REPORTS, run_report
from parcelmill.sources import tables
from parcelmill.sources.catalog import Target
from parcelmill.streaming.exports import IncrementalCleaning
from parcelmill.streaming.history import StatusHistory
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.latest import (
    CarrierFailures,
    LatestStatus,
    MonthlyPerformance,
)
from parcelmill.streaming.overdue import OverdueAlerts
from parcelmill.streaming.tables import BatchLog, KeyedTable
from parcelmill.streaming.validation import FactRows, QualityMonitor, Validation
from parcelmill.streaming.warehouse import IncrementalWarehouseJob
from tests.comparison import (
    assert_matches_statement,
    assert_same_rows,
    physical_plan,
    count_scanned_rows,
)
from tests.rows import to_csv_text, make_df, march, bronze_row, record, silver_row

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.STRING, value=schemas.LONG)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.fixture(scope="module")
def large_state(spark, tmp_path_factory) -> KeyedTable:
    """Return a table initialized with 300,000 unsorted keys, with every third key updated by a batch."""
    table = KeyedTable(
        spark, str(tmp_path_factory.mktemp("state")), KEY_VALUE_SCHEMA, ["key"]
    )
    df = (
        spark.range(300_000)
        .sort(F.hash("id"))
        .selectExpr("printf('S%07d', id) AS key", "id")
    )
    table.initialize(df.withColumn("value", col("id")))
    table.write(0, df.filter("id % 3 = 0").withColumn("value", -col("id")).coalesce(1))
    return table


@pytest.fixture
def scaled_down(spark) -> SparkSession:
    """Return a session where a few thousand keys count as a large key set but still fit in a broadcast."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 200_000)
    session.conf.set(settings.HOT_KEY_ROWS.key, 100)
    return session


def process_records(job, *records: dict) -> list:
    make_df(job.spark, list(records), schemas.FEED).write.parquet(
        job.inbox, mode="append"
    )
    job.catch_up()
    return sorted(job.result().collect())


def interrupt_batch_around_write(job_factory, table_name: str) -> None:
    """Interrupt the next batch twice: just before it writes the table, and just after."""
    original_write = BatchLog.write
    for fail_after_write in (False, True):

        def failing_write(log, batch_id, df, should_write=fail_after_write):
            if not log.path.endswith(table_name):
                return original_write(log, batch_id, df)
            if should_write:
                original_write(log, batch_id, df)
            raise InterruptedError("stopped")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(BatchLog, "write", failing_write)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job_factory().catch_up()


def test_batch_log_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 0, 1):
        log.write(batch_id, df)
    incomplete_batch_dir = tmp_path / "batches" / "batch=2"
    incomplete_batch_dir.mkdir()
    (incomplete_batch_dir / "part-left-by-a-stop.parquet").write_text("half a file")
    assert (log.read().count(), log.read(before=1).count()) == (2, 1)
    log.compact()
    log.write(2, df)
    assert (log.read().count(), log.read(before=1).count()) == (3, 1)
    with pytest.raises(ValueError, match="already has batches"):
        log.initialize(df)


def test_upsert_replaces_all_rows_for_matching_keys_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    unchanged_rows = [(None, 0), (None, 0), ("c", 0), ("c", 0)]
    table.initialize(
        spark.createDataFrame([("a", 0), ("a", 0), *unchanged_rows], KEY_VALUE_SCHEMA)
    )
    table.write(0, spark.createDataFrame([("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    table.compact()
    assert all("snapshots" in path for path in table.read().inputFiles())
    table.write(1, spark.createDataFrame([("b", 2), ("b", 3)], KEY_VALUE_SCHEMA))

    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("b", 3), *unchanged_rows])
    key_filter = KeySet(spark.sql("SELECT 'a' AS key"), "key")
    assert_same_rows(table.read(before=0, only=key_filter), [("a", 0)] * 2)
    assert_same_rows(spark.sql(table.as_sql(KEY_VALUE_SCHEMA.names)), table.read())
    with pytest.raises(ValueError, match="lacks the batch"):
        table.write(3, table.read())


@pytest.mark.parametrize(
    ("numbers", "most_rows"),
    [
        ([], 0),
        ([123_456], 3000),
        ([7, 70_001, 299_999], 9000),
        (range(5000, 9000), 25_000),
    ],
)
def test_small_batch_prunes_scan_of_large_state(large_state, numbers, most_rows):
    keys_df = large_state.spark.createDataFrame(
        [(f"S{n:07d}", n) for n in numbers], KEY_VALUE_SCHEMA
    )
    matched_df = large_state.read(only=KeySet(keys_df, "key"))
    assert count_scanned_rows(matched_df, large_state.path) <= most_rows
    assert_same_rows(
        matched_df, [(f"S{n:07d}", -n if n % 3 == 0 else n) for n in numbers]
    )


def test_small_batch_does_not_shuffle_large_state(large_state):
    keys_df = large_state.spark.createDataFrame(
        [("S0000003", 0), ("S0299999", 0)], KEY_VALUE_SCHEMA
    )
    assert "hashpartitioning" not in physical_plan(
        large_state.read(only=KeySet(keys_df, "key"))
    )


def test_large_batches_are_read_and_published_without_broadcasting_keys(
    scaled_down, tmp_path
):
    table = KeyedTable(scaled_down, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected_state = {}
    for batch_id in range(3):
        rows = [(f"S{1000 * batch_id + n:07d}", batch_id) for n in range(3000)]
        table.write(batch_id, scaled_down.createDataFrame(rows, KEY_VALUE_SCHEMA))
        expected_state.update(rows)

    for result_df in (
        table.read(),
        scaled_down.sql(table.as_sql(KEY_VALUE_SCHEMA.names)),
    ):
        assert_same_rows(result_df, expected_state.items())
        assert "Broadcast" not in physical_plan(result_df)


def test_large_key_set_handles_duplicate_and_null_keys_without_broadcast(
    scaled_down, tmp_path
):
    table = KeyedTable(scaled_down, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    unchanged_rows = [(None, 0), ("hot", 0)] * 300
    upserts = [(f"S{n:07d}", 1) for n in range(3000)]
    table.initialize(
        scaled_down.createDataFrame(
            [("S0000000", 0)] * 300 + unchanged_rows, KEY_VALUE_SCHEMA
        )
    )
    table.write(0, scaled_down.createDataFrame(upserts, KEY_VALUE_SCHEMA))
    key_filter = KeySet(
        scaled_down.createDataFrame(upserts[:2500] + unchanged_rows, KEY_VALUE_SCHEMA),
        "key",
    )

    full_df = table.read()
    filtered_df = table.read(only=key_filter)
    assert_same_rows(full_df, upserts + unchanged_rows)
    assert_same_rows(filtered_df, upserts[:2500] + [("hot", 0)] * 300)
    assert "Broadcast" not in physical_plan(full_df) + physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("job_type", "statement", "last_table"),
    [
        (Validation, "stream_validate_shipments", "quarantine"),
        (QualityMonitor, "stream_quality_monitor", "days"),
        (CarrierFailures, "stream_carrier_failures", "report"),
        (StatusHistory, "shipment_status_history", "periods"),
        (OverdueAlerts, "stream_overdue_shipments", "alerts"),
        (LatestStatus, "upsert_latest_status", "shipments"),
        (MonthlyPerformance, "refresh_monthly_performance", "report"),
        (FactRows, "stream_fact_rows", "fact"),
    ],
)
def test_results_are_unaffected_by_restarts_redelivery_and_arrival_order(
    spark, odd_dir, folders, job_type, statement, last_table
):
    feed_df = tables.shipment_feed(spark, odd_dir)
    silver_df = tables.warehouse_shipments(spark, odd_dir)
    if job_type in (LatestStatus, MonthlyPerformance):
        job_type(spark, *folders).initialize(silver_df)
    if job_type is FactRows:
        job_type = partial(FactRows, dims=star.build_dimensions(silver_df))
    feed_df.filter(F.hash("record_id") < 0).write.parquet(folders[0], mode="append")
    job_type(spark, *folders).catch_up()
    feed_df.write.parquet(folders[0], mode="append")

    interrupt_batch_around_write(lambda: job_type(spark, *folders), last_table)

    resumed_job = job_type(spark, *folders)
    resumed_job.catch_up()
    resumed_job.compact()
    assert_matches_statement(resumed_job.result(), statement, odd_dir)


def test_late_record_splits_period_and_earlier_periods_are_not_rewritten(
    spark, folders
):
    job = StatusHistory(spark, *folders)
    assert (
        len(
            process_records(
                job, record(1, 0, status="PENDING"), record(3, 2, status="PENDING")
            )
        )
        == 1
    )
    periods = process_records(job, record(2, 1, status="IN_TRANSIT"))
    assert [(row.version, row.status, row.is_current) for row in periods] == [
        (1, "Pending", False),
        (2, "In Transit", False),
        (3, "Pending", True),
    ]

    assert process_records(job, record(4, 3))[:2] == periods[:2]
    rewritten_df = spark.read.parquet(f"{job.folder}/periods/batches/batch=2")
    assert sorted(row.version for row in rewritten_df.collect()) == [3, 4]


def test_overdue_alert_is_raised_on_timeout_then_updated_then_retracted(spark, folders):
    job = OverdueAlerts(spark, *folders)
    assert (
        process_records(job, record(1, 0, status="PENDING"), record(2, 9, "junk")) == []
    )
    (alert,) = process_records(job, record(3, 9.5, "junk"))
    assert (alert.due_at, alert.closed_at) == (datetime(2026, 3, 10), None)
    (alert,) = process_records(job, record(4, 11))
    assert alert.closed_at == datetime(2026, 3, 12)
    assert process_records(job, record(5, 9, status="CANCELLED")) == []


def test_report_rewrites_only_changed_groups(spark, folders):
    job = MonthlyPerformance(spark, *folders)
    initial_rows = [silver_row(status="Failed")] * 2 + [
        silver_row("S0000002", carrier="Cedar")
    ]
    job.initialize(make_df(spark, initial_rows, schemas.SILVER))

    report = process_records(
        job, record(1, 0, carrier="Birch", status="FAILED", shipping_cost=None)
    )

    assert [tuple(row)[1:] for row in report] == [
        ("Birch", 1, 1, 0, None, None),
        ("Cedar", 1, 0, 1, None, 10),
    ]
    written_df = spark.read.parquet(f"{job.folder}/report/batches")
    assert {row.carrier for row in written_df.collect()} == {"Alder", "Birch"}


def test_polling_job_ingests_new_files_and_auto_compacts(spark, folders):
    job = QualityMonitor(spark, *folders)
    job.compact_every = 1
    streaming_query = job.start(every="100 milliseconds")
    try:
        make_df(spark, [record(1, 0, "junk")], schemas.FEED).write.parquet(
            job.inbox, mode="append"
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert job.result().first().is_alert
    assert all("/snapshots/" in path for path in job.result().inputFiles())


@pytest.mark.parametrize("job_type", [LatestStatus, CarrierFailures])
@pytest.mark.parametrize("deliveries", [[[1, 2]], [[1], [2]], [[2], [1]]])
def test_cost_overflow_raises_only_for_latest_record(
    spark, folders, job_type, deliveries
):
    job = job_type(spark, *folders)
    costs = {1: 1e6, 2: 12.0}
    for record_ids in deliveries:
        records = [
            record(n, n, status="FAILED", shipping_cost=costs[n]) for n in record_ids
        ]
        if record_ids == deliveries[0] == [1]:
            with pytest.raises(SparkRuntimeException, match="does not fit"):
                process_records(job, *records)
        else:
            (row,) = process_records(job, *records)
            assert [row[name] for name in row.asDict() if name.endswith("cost")] == [12]


def test_redelivered_invalid_record_is_rejected_once(spark, folders):
    job = LatestStatus(spark, *folders)
    process_records(job, record(1, 0, "junk"), record(1, 0, "junk"))
    process_records(job, record(1, 0, "junk"), record(2, 0, "junk"))
    assert_same_rows(job.rejected.read().select("record_id"), [(1,), (2,)])


def test_incremental_cleaning_matches_batch_cleaning(spark, tmp_path, folders):
    batches = [
        [
            bronze_row(shipment_date=march(9), shipping_cost=1e6),
            bronze_row("S0000002"),
            bronze_row("junk"),
        ],
        [
            bronze_row(shipment_date=march(5)),
            bronze_row("S0000002"),
            bronze_row("S0000003", status="LOST"),
            bronze_row("junk"),
        ],
        [
            bronze_row(delivery_date=None),
            bronze_row("S0000003", shipment_date=march(2)),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        source_file = tmp_path / "inbox" / f"{batch_id}.csv"
        source_file.write_text(to_csv_text(rows) + "broken line\n")
        if batch_id == 1:
            os.utime(source_file, (1, 1))
        job = IncrementalCleaning(spark, *folders)
        if batch_id:
            interrupt_batch_around_write(
                lambda: job, ["silver", "first_rows"][batch_id - 1]
            )
        job.catch_up()
        source_file.write_text("a file that has been read is not read again\n")
    job.catch_up()

    bronze_df = make_df(
        spark, [row for rows in batches for row in rows], schemas.BRONZE
    )
    assert_same_rows(job.result(), layers.silver_from_bronze(bronze_df))
    assert_same_rows(job.quarantine.read(), layers.quarantine(bronze_df))
    source_names = sorted(
        row.source_file[-5:] for row in job.malformed_lines().collect()
    )
    assert source_names == ["0.csv", "1.csv", "2.csv"]


def test_large_batches_load_into_silver_without_broadcasting_ids(
    scaled_down, tmp_path, folders
):
    job = IncrementalCleaning(scaled_down, *folders)
    plans = []
    ingested_rows = []
    original_write = job.silver.write

    def capture_plan_and_write(batch_id, rows):
        plans.append(physical_plan(rows))
        return original_write(batch_id, rows)

    job.silver.write = capture_plan_and_write
    for start_id, day in [(0, 4), (1000, 2)]:
        rows = [
            bronze_row(f"S{start_id + n:07d}", shipment_date=march(day))
            for n in range(3000)
        ]
        (tmp_path / "inbox" / f"{start_id}.csv").write_text(to_csv_text(rows))
        job.catch_up()
        ingested_rows += rows

    silver_df = job.result()
    assert_same_rows(
        silver_df,
        layers.silver_from_bronze(make_df(scaled_down, ingested_rows, schemas.BRONZE)),
    )
    assert ["Broadcast" in plan for plan in (*plans, physical_plan(silver_df))] == [
        False
    ] * 3


def test_incremental_warehouse_matches_full_rebuild_after_each_batch(spark, tmp_path):
    later_shipment_fields = {
        "shipment_date": march(9),
        "carrier": "Birch",
        "failure_reason": None,
    }
    batches = [
        [
            bronze_row(origin="London"),
            bronze_row("S0000002", **later_shipment_fields),
            bronze_row("S0000004"),
        ],
        # "London, UK" gives the first shipment a second location match until the next batch replaces this row.
        [
            bronze_row("S0000003", shipment_date=march(9), origin="London, UK"),
            bronze_row("junk"),
        ],
        [bronze_row("S0000002", status="FAILED"), bronze_row("S0000003")],
    ]
    target, ingested_rows = Target.scratch(spark), []
    for batch_id, rows in enumerate(batches):
        (tmp_path / f"{batch_id}.csv").write_text(to_csv_text(rows))
        job, ingested_rows = (
            IncrementalWarehouseJob(str(tmp_path), target),
            ingested_rows + rows,
        )
        if batch_id == 2:
            interrupt_batch_around_write(lambda: job, "fact")
        job.catch_up()
        (tmp_path / f"{batch_id}.csv").write_text(
            "a file that has been read is not read again\n"
        )

        bronze_df = make_df(spark, ingested_rows, schemas.BRONZE)
        rebuilt_models = star.build_star_schema(layers.silver_from_bronze(bronze_df))
        for model, expected_df in {
            **rebuilt_models,
            **{r: run_report(r, rebuilt_models) for r in REPORTS},
        }.items():
            assert_same_rows(target.gold.table(model), expected_df)

    assert_same_rows(
        target.silver.table("shipments"), layers.silver_from_bronze(bronze_df)
    )
    assert_same_rows(target.quarantine.table("shipments"), layers.quarantine(bronze_df))
    fact_writes_df = spark.read.parquet(f"{job.folder}/fact/batches").filter(
        "shipment_id = 'S0000004'"
    )
    assert fact_writes_df.count() == 1
    assert [row.verdict for row in job.verify().collect()] == ["pass"] * 40
