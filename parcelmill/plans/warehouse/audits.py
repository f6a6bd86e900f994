"""Warehouse audits for data quality issues that single-column checks do not detect."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelmill import statuses
from parcelmill.functions.conditions import is_missing
from parcelmill.operators.calendar import DateRange
from parcelmill.operators.checks import check_relationships
from parcelmill.operators.cleaning import clean_text, list_violations
from parcelmill.operators.dimensions import distinct_members, union_members
from parcelmill.operators.joins import ensure_size_stats
from parcelmill.operators.profiling import profile_columns
from parcelmill.plans.warehouse import star
from parcelmill.statuses import has_status


def find_inconsistent_rows(silver: DataFrame) -> DataFrame:
    """Return rows that fail consistency checks, once per violated `rule_name`."""
    shipment_date = col("shipment_date")
    delivery_date = col("delivery_date")
    has_no_reason = is_missing(col("status_reason"), [""])
    created_at = col("created_at")
    updated_at = col("updated_at")
    rules = {
        "delivered_before_shipped": delivery_date < shipment_date,
        "closed_without_date": has_status(*statuses.OUTCOMES) & delivery_date.isNull(),
        "open_with_date": has_status(*statuses.OPEN) & delivery_date.isNotNull(),
        "failed_without_reason": has_status(statuses.FAILED) & has_no_reason,
        "cost_not_positive": col("shipping_cost") <= 0,
        "audit_dates_differ": ~created_at.eqNullSafe(shipment_date)
        | ~updated_at.eqNullSafe(delivery_date),
    }
    return list_violations(silver, rules, into="rule_name")


def find_unknown_references(
    records: DataFrame, silver: DataFrame, calendar: DateRange = star.REPORTING_YEAR
) -> DataFrame:
    """Find carriers, reasons, locations and dates in feed records with no warehouse match."""
    locations_df = ensure_size_stats(
        union_members(silver, list(star.PLACE_ROLES), "place"), "places"
    )
    parent_tables = {
        "carrier": ensure_size_stats(distinct_members(silver, ["carrier"]), "carriers"),
        "failure_reason": ensure_size_stats(
            distinct_members(silver, ["status_reason"]), "reasons"
        ),
        "origin": locations_df,
        "destination": locations_df,
        "shipment_date": star.dim_date(silver.sparkSession, calendar).select(
            "full_date"
        ),
    }
    trimmed_df = clean_text(
        records, ["carrier", "failure_reason", "origin", "destination"]
    )

    def find_orphans(column: str, parent_df: DataFrame) -> DataFrame:
        references_df = trimmed_df.select("record_id", column)
        return check_relationships(
            references_df, column, parent_df, parent_df.columns[0]
        ).select(
            "record_id",
            lit(column).alias("column_name"),
            col(column).cast("string").alias("orphan_value"),
        )

    # Rows sharing a record id are exact duplicates, so only the few orphans need deduplicating.
    return reduce(
        DataFrame.union, map(find_orphans, parent_tables, parent_tables.values())
    ).distinct()


def profile_tables(tables: star.Models) -> DataFrame:
    """Profile each table, returning one row per column."""
    profiles = [
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profiles)
