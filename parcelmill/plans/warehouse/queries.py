"""Warehouse builds, data quality checks and audits over the tables in a data directory.

By default, persisted output goes to a new target in the shared scratch space.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelmill.operators.checks import run_checks
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning import export
from parcelmill.plans.cleaning.layers import upsert_latest_states
from parcelmill.plans.warehouse import audits, expectations, gold, loading, places, star
from parcelmill.plans.warehouse.datasets import build_run_catalog
from parcelmill.plans.warehouse.members import add_members
from parcelmill.plans.warehouse.reconciliation import (
    get_daily_activity,
    reconcile_layer_counts,
    get_carrier_overcounts,
)
from parcelmill.plans.warehouse.refresh import refresh
from parcelmill.plans.warehouse.releases import promote
from parcelmill.plans.warehouse.repair import repair
from parcelmill.plans.warehouse.reports import run_report
from parcelmill.sources import tables
from parcelmill.sources.catalog import Target
from parcelmill.sources.landing import land_export
from parcelmill.sources.workspace import new_scratch_dir


def _build_target(spark: SparkSession, data_dir: str, *models: str) -> Target:
    target = Target.scratch(spark)
    gold.build_gold(tables.warehouse_shipments(spark, data_dir), target, models)
    return target


def dim_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the carrier dimension with deterministic surrogate keys."""
    return _build_target(spark, data_dir, "dim_carrier").gold.table("dim_carrier")


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the status dimension with deterministic keys, including non-standard values."""
    return _build_target(spark, data_dir, "dim_status").gold.table("dim_status")


def dim_status_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the status reason dimension with deterministic keys and untruncated text."""
    return _build_target(spark, data_dir, "dim_status_reason").gold.table(
        "dim_status_reason"
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one dimension with the city and country of every origin and destination."""
    return _build_target(spark, data_dir, "dim_location").gold.table("dim_location")


def fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the five dimensions, then the fact table that references them."""
    return _build_target(spark, data_dir, *gold.TABLES).gold.table(star.FACT)


def carrier_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipment count, failure count, failure cost and failure rate per carrier."""
    silver = tables.warehouse_shipments(spark, data_dir)
    models = star.build_star_schema(silver, without=["dim_status_reason", "dim_date"])
    return run_report("carrier_failure_summary", models)


def shipment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and delivered shipment counts and costs by shipment month and carrier."""
    silver = tables.warehouse_shipments(spark, data_dir)
    models = star.build_star_schema(silver, without=["dim_status_reason"])
    return run_report("shipment_performance", models)


def build_gold_layer(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    model: str | None = None,
) -> DataFrame:
    """Materialize the star schema, publish its two report views, and return each model's size."""
    target = target or Target.scratch(spark)
    models = [model] if model else gold.MODELS
    gold.build_gold(tables.warehouse_shipments(spark, data_dir), target, models)
    return gold.describe_models(target, models)


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dimensions, insert new members from the feed, and return those members."""
    target = _build_target(
        spark, data_dir, *(name for name in star.DIMENSIONS if name != "dim_date")
    )
    return add_members(
        tables.shipment_feed(spark, data_dir),
        tables.warehouse_shipments(spark, data_dir),
        target,
    )


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Silver and quarantine files twice to verify that the load is idempotent."""
    staged_paths = export.Outputs(new_scratch_dir(spark, "staged"))
    target = Target.scratch(spark)
    export.write_layers(tables.bronze_shipments(spark, data_dir), staged_paths)
    loading.load_layers(staged_paths, target)
    return loading.load_layers(staged_paths, target)


def export_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on a CSV export and return the monthly report."""
    target = Target.scratch(spark)
    refresh(land_export(tables.export_lines(spark, data_dir)), target)
    return target.gold.table("shipment_performance")


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and catalog the contents and location of each layer and model."""
    target = Target.scratch(spark)
    csv_dir = land_export(tables.export_lines(spark, data_dir))
    refresh(csv_dir, target)
    return build_run_catalog(csv_dir, target, owner="data-engineering")


def promote_gold_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold in dev with the feed's latest states and promote to prod if no check regresses."""
    dev = Target.scratch(spark)
    silver = tables.warehouse_shipments(spark, data_dir)
    prod = dev.sibling("prod")
    updated_silver = upsert_latest_states(silver, tables.shipment_feed(spark, data_dir))
    build_tasks = [
        partial(gold.build_gold, silver, prod),
        partial(gold.build_gold, updated_silver, dev),
    ]
    run_concurrently(spark, build_tasks)
    return promote(dev, prod)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate rows, normalize place names, and rebuild the star schema."""
    return repair(tables.warehouse_shipments(spark, data_dir), Target.scratch(spark))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver table's data quality checks and return the results."""
    source = {expectations.SOURCE: tables.warehouse_shipments(spark, data_dir)}
    return run_checks(source, expectations.SOURCE_CHECKS).drop("table_name")


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema, run its data quality checks, and return the results."""
    models = gold.read_models(_build_target(spark, data_dir, *gold.TABLES))
    return run_checks(models, expectations.GOLD_CHECKS).withColumnRenamed(
        "table_name", "model"
    )


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Silver rows that fail a null check, once per offending column."""
    return expectations.find_null_violations(
        tables.warehouse_shipments(spark, data_dir)
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and keys in the Silver table and the star schema."""
    return expectations.find_uniqueness_violations(
        tables.warehouse_shipments(spark, data_dir)
    )


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-standard statuses in the Silver table with their row counts."""
    source = {expectations.SOURCE: tables.warehouse_shipments(spark, data_dir)}
    return expectations.KNOWN_STATUSES.violations(source)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in incoming records that have no matching dimension member."""
    return audits.find_unknown_references(
        tables.shipment_feed(spark, data_dir),
        tables.warehouse_shipments(spark, data_dir),
    )


def implausible_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Silver rows whose dates, status, reason and cost are inconsistent."""
    return audits.find_inconsistent_rows(tables.warehouse_shipments(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each layer and the rows dropped at each step."""
    return reconcile_layer_counts(tables.bronze_shipments(spark, data_dir))


def report_overcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much duplicate IDs and ambiguous places inflate each carrier's reported counts."""
    return get_carrier_overcounts(tables.warehouse_shipments(spark, data_dir))


def shipment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily dispatched and closed counts to expose data gaps."""
    return get_daily_activity(tables.warehouse_shipments(spark, data_dir))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize counts and min/max statistics for every Bronze and Silver column."""
    source_tables = {
        "bronze_shipments": tables.bronze_shipments(spark, data_dir),
        "warehouse_shipments": tables.warehouse_shipments(spark, data_dir),
    }
    profile = audits.profile_tables(source_tables)
    return Target.scratch(spark).audit.materialize("catalog_profile", profile)


def place_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the places that cause null foreign keys or join fan-out in the fact table."""
    return places.find_mismatched_places(tables.warehouse_shipments(spark, data_dir))


def place_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for each cluster of similar place names."""
    return places.cluster_place_spellings(tables.warehouse_shipments(spark, data_dir))
