"""Backfill the inbox jobs from the archived feed or export in a data directory.

The archive is replayed in three batches. The job restarts for each batch and resumes from its
checkpoint. The inbox and tables are written to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from parcelmill.plans.warehouse import gold, star
from parcelmill.sources import tables
from parcelmill.sources.catalog import Target
from parcelmill.sources.landing import land_lines, split_into_batches
from parcelmill.sources.parquet import write_parquet
from parcelmill.sources.workspace import new_scratch_dir
from parcelmill.streaming.exports import IncrementalCleaning
from parcelmill.streaming.history import StatusHistory
from parcelmill.streaming.job import InboxJob
from parcelmill.streaming.latest import (
    CarrierFailures,
    LatestStatus,
    MonthlyPerformance,
)
from parcelmill.streaming.overdue import OverdueAlerts
from parcelmill.streaming.validation import FactRows, QualityMonitor, Validation
from parcelmill.streaming.warehouse import IncrementalWarehouseJob

NUM_BATCHES = 3


def _new_job_dirs(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = new_scratch_dir(spark, "backfill")
    return f"{scratch_dir}/inbox", f"{scratch_dir}/job"


def _backfill(job: InboxJob, data_dir: str) -> DataFrame:
    arrival_micros = unix_micros(col("received_at").cast("timestamp"))
    for batch_df in split_into_batches(
        tables.shipment_feed(job.spark, data_dir), arrival_micros, NUM_BATCHES
    ):
        write_parquet(batch_df, job.inbox, mode="append")
        job.catch_up()
    return job.result()


def _replay_export(job: IncrementalCleaning, data_dir: str) -> None:
    export_df = tables.export_lines(job.spark, data_dir)
    for batch_df in split_into_batches(export_df, F.hash("file_name"), NUM_BATCHES):
        land_lines(batch_df, job.inbox)
        job.catch_up()


def incremental_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CSV files into Silver and quarantine as they arrive, reading each only once."""
    job = IncrementalCleaning(spark, *_new_job_dirs(spark))
    _replay_export(job, data_dir)
    return job.result()


def incremental_export_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load CSV files into the star schema and return the monthly report."""
    job = IncrementalWarehouseJob(
        new_scratch_dir(spark, "inbox"), Target.scratch(spark)
    )
    _replay_export(job, data_dir)
    job.verify()
    return job.target.gold.table("shipment_performance")


def upsert_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each shipment's most recently sent record into a copy of the warehouse table."""
    job = LatestStatus(spark, *_new_job_dirs(spark))
    job.initialize(tables.warehouse_shipments(spark, data_dir))
    return _backfill(job, data_dir)


def refresh_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the warehouse's monthly carrier report from the shipment feed."""
    job = MonthlyPerformance(spark, *_new_job_dirs(spark))
    job.initialize(tables.warehouse_shipments(spark, data_dir))
    return _backfill(job, data_dir)


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each shipment's status history, correcting validity periods for late records."""
    return _backfill(StatusHistory(spark, *_new_job_dirs(spark)), data_dir)


def stream_validate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each record exactly once to either the trusted or the quarantine output."""
    return _backfill(Validation(spark, *_new_job_dirs(spark)), data_dir)


def stream_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from valid records, looking up keys in the warehouse's stored dimensions."""
    target = Target.scratch(spark)
    gold.build_gold(
        tables.warehouse_shipments(spark, data_dir), target, star.DIMENSIONS
    )
    dims = gold.read_models(target, star.DIMENSIONS)
    return _backfill(FactRows(spark, *_new_job_dirs(spark), dims), data_dir)


def stream_carrier_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a failure summary per carrier based on each shipment's latest state."""
    return _backfill(CarrierFailures(spark, *_new_job_dirs(spark)), data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of bad and late records, alerting when more than 10% are bad."""
    return _backfill(QualityMonitor(spark, *_new_job_dirs(spark)), data_dir)


def stream_overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for shipments that are still open nine days after their first record."""
    return _backfill(OverdueAlerts(spark, *_new_job_dirs(spark)), data_dir)
