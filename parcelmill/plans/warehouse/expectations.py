"""Data quality expectations for the Silver table and the star schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from parcelmill import statuses
from parcelmill.functions.conditions import all_not_null
from parcelmill.operators.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from parcelmill.operators.cleaning import list_violations
from parcelmill.plans.warehouse.places import with_fact_row_count
from parcelmill.plans.warehouse.star import FACT, build_dimensions

SOURCE = "warehouse_shipments"

KNOWN_STATUSES = AcceptedValues(SOURCE, "status", statuses.ALL)

SOURCE_CHECKS = (
    NotNull(SOURCE, "shipment_id"),
    NotNull(SOURCE, "shipment_date"),
    NotNull(SOURCE, "status", severity=WARN),
    NotNull(SOURCE, "status_reason", severity=WARN),
    NotNull(SOURCE, "origin"),
    NotNull(SOURCE, "destination"),
    NotNull(SOURCE, "carrier"),
    NotNull(SOURCE, "shipping_cost"),
    NotNull(SOURCE, "created_at", severity=WARN),
    Unique(SOURCE, "shipment_id"),
    KNOWN_STATUSES,
)

GOLD_CHECKS = (
    NotNull("dim_carrier", "carrier_key"),
    NotNull("dim_carrier", "carrier"),
    Unique("dim_carrier", "carrier_key"),
    NotNull("dim_status", "status_key"),
    NotNull("dim_status", "status"),
    Unique("dim_status", "status_key"),
    NotNull("dim_status_reason", "status_reason_key"),
    NotNull("dim_status_reason", "status_reason", severity=WARN),
    Unique("dim_status_reason", "status_reason_key"),
    NotNull("dim_location", "location_key"),
    NotNull("dim_location", "city"),
    NotNull("dim_location", "country"),
    Unique("dim_location", "location_key"),
    NotNull(FACT, "shipment_id"),
    NotNull(FACT, "shipment_date"),
    NotNull(FACT, "shipment_date_key"),
    NotNull(FACT, "status_reason_key", severity=WARN),
    NotNull(FACT, "origin_key"),
    NotNull(FACT, "destination_key"),
    NotNull(FACT, "carrier_key"),
    NotNull(FACT, "shipping_cost"),
    Unique(FACT, "shipment_id"),
    Relationship(FACT, "shipment_date_key", "dim_date", "date_key"),
    Relationship(FACT, "delivery_date_key", "dim_date", "date_key"),
    Relationship(FACT, "status_key", "dim_status", "status_key"),
    Relationship(FACT, "status_reason_key", "dim_status_reason", "status_reason_key"),
    Relationship(FACT, "origin_key", "dim_location", "location_key"),
    Relationship(FACT, "destination_key", "dim_location", "location_key"),
    Relationship(FACT, "carrier_key", "dim_carrier", "carrier_key"),
)

ALL_CHECKS = (*SOURCE_CHECKS, *GOLD_CHECKS)


def find_null_violations(
    df: DataFrame, checks: Sequence[Check] = SOURCE_CHECKS
) -> DataFrame:
    """Return rows that fail a table's not-null checks, once per null column, in a single scan."""
    null_checks = [check for check in checks if isinstance(check, NotNull)]
    rules = {check.column: col(check.column).isNull() for check in null_checks}
    warn_columns = [check.column for check in null_checks if check.severity == WARN]
    severity = when(col("column_name").isin(warn_columns), WARN).otherwise(ERROR)
    violations_df = list_violations(df, rules, into="column_name")
    return violations_df.select("column_name", severity.alias("severity"), *df.columns)


def find_uniqueness_violations(silver: DataFrame) -> DataFrame:
    """Return the duplicate values that fail uniqueness checks in Silver and its star schema.

    Only the location joins fan out rows, so one aggregation by shipment id also covers the fact
    table without building it.
    """
    by_shipment_id = (
        with_fact_row_count(silver)
        .filter(all_not_null("shipment_id"))
        .groupBy("shipment_id")
    )
    counts_df = by_shipment_id.agg(
        count("*").alias(SOURCE), F.sum("fact_rows").alias(FACT)
    )
    table_counts_df = counts_df.unpivot(
        "shipment_id", [SOURCE, FACT], "table_name", "row_count"
    )
    violation_dfs = [
        _format_violations(
            table_counts_df.filter("row_count > 1"), col("table_name"), "shipment_id"
        )
    ]

    dims = build_dimensions(silver)
    for check in GOLD_CHECKS:
        if isinstance(check, Unique) and check.table in dims:
            violation_dfs.append(
                _format_violations(
                    check.violations(dims), lit(check.table), check.column
                )
            )
    return reduce(DataFrame.union, violation_dfs)


def _format_violations(
    duplicates_df: DataFrame, table_name: Column, column: str
) -> DataFrame:
    return duplicates_df.select(
        table_name.alias("table_name"),
        lit(column).alias("column_name"),
        col(column).cast("string").alias("repeated_value"),
        col("row_count").alias("occurrences"),
    )
