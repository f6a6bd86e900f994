"""Readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from parcelmill import schemas
from parcelmill.sources.parquet import read_parquet


def bronze_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, typed but not cleaned."""
    return read_parquet(spark, f"{data_dir}/bronze_shipments.parquet", schemas.BRONZE)


def resent_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows that the source system resent on request."""
    return read_parquet(spark, f"{data_dir}/resent_shipments.parquet", schemas.BRONZE)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived CSV export, one row per unparsed line."""
    return read_parquet(spark, f"{data_dir}/export_lines.parquet", schemas.EXPORT_LINES)


def warehouse_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's Silver table, which does not enforce constraints."""
    return read_parquet(
        spark, f"{data_dir}/warehouse_shipments.parquet", schemas.SILVER
    )


def shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived feed records, each a raw point-in-time snapshot of one shipment."""
    return read_parquet(spark, f"{data_dir}/shipment_feed.parquet", schemas.FEED)
