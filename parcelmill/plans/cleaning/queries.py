"""Cleaning jobs and audits over the tables in a data directory.

Any output they persist is written to a new directory in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmill import schemas
from parcelmill.operators.frequent import frequent_values
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning import audits, corrections, export, layers, volumes
from parcelmill.plans.cleaning.rules import REVISED_RULES
from parcelmill.sources import csv, tables
from parcelmill.sources.catalog import Target
from parcelmill.sources.landing import land_export
from parcelmill.sources.parquet import materialize_parquet
from parcelmill.sources.workspace import new_scratch_dir


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an export's CSV files as uncleaned Bronze rows, separating out malformed lines."""
    lines_df = csv.read_lines(spark, land_export(tables.export_lines(spark, data_dir)))
    return export.ingest(lines_df, export.Outputs(new_scratch_dir(spark, "ingested")))


def write_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write half of Bronze as CSV, append the other half, and read all of it back unchanged."""
    bronze = tables.bronze_shipments(spark, data_dir)
    output_dir = new_scratch_dir(spark, "bronze-csv")
    in_first_batch = F.hash(*bronze.columns) < 0
    csv.write_csv(bronze.filter(in_first_batch), output_dir)
    csv.write_csv(bronze.filter(~in_first_batch), output_dir, mode="append")
    return csv.read_csv(spark, output_dir, schemas.BRONZE)


def quarantine_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with a missing delivery date, a malformed id or a duplicate id."""
    quarantine_df = layers.quarantine(tables.bronze_shipments(spark, data_dir))
    return materialize_parquet(quarantine_df, new_scratch_dir(spark, "quarantine"))


def stage_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and deduplicate raw rows, keeping the earliest eligible row per id."""
    return layers.build_staging(tables.bronze_shipments(spark, data_dir))


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver layer, with one typed row per valid shipment id."""
    silver = layers.silver_from_bronze(tables.bronze_shipments(spark, data_dir))
    return materialize_parquet(silver, new_scratch_dir(spark, "silver"))


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean an export's CSV files, write Silver and quarantine, and return their union."""
    csv_dir = land_export(tables.export_lines(spark, data_dir))
    return export.union_layers(
        *export.clean_export(spark, csv_dir, new_scratch_dir(spark, "cleaned"))
    )


def export_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table with the lineage of every line in the export."""
    lineage_df = export.trace_lines(tables.export_lines(spark, data_dir))
    return Target.scratch(spark).audit.materialize("export_line_lineage", lineage_df)


def flag_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw rows within each repaired id and flag those with a duplicated id."""
    return audits.rank_duplicate_ids(tables.bronze_shipments(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per duplicated id, whether its rows are identical or which columns conflict."""
    return audits.find_duplicate_conflicts(tables.bronze_shipments(spark, data_dir))


def id_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw ids that are changed by the repair or remain invalid after it."""
    return audits.audit_id_repairs(tables.bronze_shipments(spark, data_dir))


def status_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each status spelling with its standard label and the cleaning outcome of its rows."""
    return audits.audit_status_spellings(tables.bronze_shipments(spark, data_dir))


def delivery_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw delivery date and how it is parsed, or why parsing fails."""
    return audits.audit_date_parsing(tables.bronze_shipments(spark, data_dir))


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous delivery dates using the shipment date, and report month-first errors."""
    return audits.ambiguous_dates(tables.bronze_shipments(spark, data_dir))


def quarantine_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows and their causes per month and carrier."""
    return audits.count_quarantine_causes(tables.bronze_shipments(spark, data_dir))


def row_disposition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows routed to both Silver and quarantine, or to neither."""
    return audits.find_routing_anomalies(tables.bronze_shipments(spark, data_dir))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 quarantined rows per rule and carrier."""
    return audits.sample_quarantined_rows(tables.bronze_shipments(spark, data_dir))


def approx_distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids and lanes per day, month and overall from stored daily sketches."""
    daily_sketches_df = volumes.build_daily_sketches(
        tables.bronze_shipments(spark, data_dir)
    )
    return volumes.estimate_distinct_counts(
        materialize_parquet(daily_sketches_df, new_scratch_dir(spark, "daily-sketches"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: raw values that occur in at least 1% of rows."""
    columns = ["shipment_id", "delivery_date", "failure_reason", "destination"]
    return frequent_values(
        tables.bronze_shipments(spark, data_dir), columns, share=0.01
    )


def reprocess_with_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver under both the standard and the revised rules, and return the diff."""
    bronze = tables.bronze_shipments(spark, data_dir)
    output_dir = new_scratch_dir(spark, "reprocessed")
    baseline_df = layers.silver_from_bronze(bronze)
    candidate_df = layers.silver_from_bronze(bronze, REVISED_RULES)
    materialized_dfs = run_concurrently(
        spark,
        [
            lambda: materialize_parquet(baseline_df, f"{output_dir}/silver"),
            lambda: materialize_parquet(candidate_df, f"{output_dir}/silver_candidate"),
        ],
    )
    return corrections.diff_silver(*materialized_dfs)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move quarantined shipments that were resent with valid data into the Silver table."""
    outputs = export.Outputs(new_scratch_dir(spark, "cleaned"))
    export.write_layers(tables.bronze_shipments(spark, data_dir), outputs)
    return corrections.replay(
        tables.resent_shipments(spark, data_dir), outputs, "resent"
    )
