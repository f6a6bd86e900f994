"""Transformations from Bronze to the quarantine, staging and Silver layers.

Quarantine and Silver are not complements. Quarantine detects duplicates across all rows of an id,
while Silver deduplicates only the eligible ones, so a row can be in both. An otherwise valid row
with an unknown status is in neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, replace, when

from parcelmill import schemas
from parcelmill.functions.dates import AmbiguousDateOrder
from parcelmill.functions.ids import is_valid_id
from parcelmill.operators import cleaning
from parcelmill.operators.duplicates import keep_first_per_key, flag_first_per_key
from parcelmill.operators.joins import skewed_join
from parcelmill.plans.cleaning.rules import (
    STANDARD_RULES,
    CleaningRules,
    apply_rules,
    is_usable,
    dedup_order,
)
from parcelmill.sources.workspace import checkpoint

QUARANTINE_RULES = ("invalid_id", "missing_date", "duplicate")

_FREE_TEXT_COLUMNS = ("failure_reason", "origin", "destination", "carrier")


def quarantine(bronze: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Return rows with a missing delivery date, a malformed id or a duplicate id."""
    flagged_df = flag_rule_violations(bronze, rules)
    return to_quarantine_schema(
        cleaning.filter_violations(flagged_df, map(col, QUARANTINE_RULES))
    )


def build_staging(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate eligible rows by repaired id and standardise them; ids may still be malformed."""
    eligible_df = apply_rules(bronze, rules).filter("eligible")
    return to_staging_schema(
        keep_first_per_key(eligible_df, ["repaired_id"], dedup_order()), rules
    )


def silver(staging_df: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Filter staging rows to valid ids, cast dates and cost, and add audit columns."""
    has_valid_id = is_valid_id(col("shipment_id"), rules.id_prefix, rules.id_lengths)
    return _cast_to_silver(staging_df.filter(has_valid_id), rules)


def silver_from_bronze(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Build Silver from Bronze via staging, with a single shuffle."""
    return silver(build_staging(bronze, rules), rules)


def clean_records(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Convert usable feed records to the Silver schema, preceded by their envelope columns.

    Records of one shipment are successive states, so they are not deduplicated.
    """
    return to_silver_schema(
        apply_rules(records, rules).filter(is_usable()), rules, *schemas.ENVELOPE.names
    )


def upsert_latest_states(
    silver: DataFrame, records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Upsert each shipment's latest usable record into Silver, replacing all its existing rows."""
    usable_df = apply_rules(records, rules).filter(is_usable())
    latest_df = keep_first_per_key(
        usable_df, ["repaired_id"], [desc("sent_at"), desc("record_id")]
    )
    updates_df = checkpoint(to_silver_schema(latest_df, rules), "latest-states")
    unchanged_df = skewed_join(
        silver, updates_df.select("shipment_id"), ["shipment_id"], "left_anti"
    )
    return unchanged_df.unionByName(updates_df)


def flag_rule_violations(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Apply the cleaning rules and add `duplicate`, giving one flag column per quarantine rule."""
    flagged_df = flag_first_per_key(
        apply_rules(bronze, rules),
        ["repaired_id"],
        dedup_order(),
        {"is_first": lit(True)},
    )
    return flagged_df.withColumn("duplicate", ~col("is_first"))


def route_rows(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES, *tiebreakers: Column
) -> DataFrame:
    """Apply the rules and add `in_staging`, `in_silver` and `in_quarantine`, in a single shuffle.

    `tiebreakers` orders rows whose raw values are identical.
    """
    flag_conditions = {"is_first": lit(True), "in_staging": col("eligible")}
    flagged_df = flag_first_per_key(
        apply_rules(bronze, rules),
        ["repaired_id"],
        [*dedup_order(), *tiebreakers],
        flag_conditions,
    )
    return flagged_df.withColumns(
        {
            "in_silver": col("in_staging") & ~col("invalid_id"),
            "in_quarantine": is_defective() | ~col("is_first"),
        }
    )


def disposition() -> Column:
    """Label each row from `route_rows` as `silver`, `quarantine`, `both` or `neither`."""
    in_silver = col("in_silver")
    in_quarantine = col("in_quarantine")
    return (
        when(in_silver & in_quarantine, "both")
        .when(in_silver, "silver")
        .when(in_quarantine, "quarantine")
        .otherwise("neither")
    )


def is_defective() -> Column:
    """Return whether a row from `apply_rules` is quarantined even if it is not a duplicate."""
    return col("invalid_id") | col("missing_date")


def to_quarantine_schema(flagged_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert `apply_rules` output to the quarantine schema, with `extra_columns` first."""
    df = flagged_df.withColumn("shipment_id", col("repaired_id"))
    df = cleaning.clean_text(df, ["status", *_FREE_TEXT_COLUMNS], upper=["status"])
    return df.select(*extra_columns, *schemas.QUARANTINE.names)


def to_staging_schema(
    flagged_df: DataFrame, rules: CleaningRules, *extra_columns: str
) -> DataFrame:
    """Convert `apply_rules` output to the staging schema, with `extra_columns` first."""
    standardized_columns = {
        "shipment_id": col("repaired_id"),
        "status": col("status_label"),
    }
    if rules.ambiguous_dates is not AmbiguousDateOrder.DAY_FIRST_UNLESS_SLASHED:
        standardized_columns["delivery_date"] = replace(
            "delivery_date", lit("/"), lit("-")
        )
    df = cleaning.clean_text(
        flagged_df.withColumns(standardized_columns),
        _FREE_TEXT_COLUMNS,
        rename={"failure_reason": "status_reason"},
    )
    return df.select(*extra_columns, *schemas.STAGING.names)


def to_silver_schema(
    flagged_df: DataFrame, rules: CleaningRules, *extra_columns: str
) -> DataFrame:
    """Convert `apply_rules` output to the Silver schema, with `extra_columns` first."""
    return _cast_to_silver(
        to_staging_schema(flagged_df, rules, *extra_columns), rules, *extra_columns
    )


def _cast_to_silver(
    staging_df: DataFrame, rules: CleaningRules, *extra_columns: str
) -> DataFrame:
    df = cleaning.normalize_dates(staging_df, "delivery_date", rules.ambiguous_dates)
    df = cleaning.cast_columns(df, {"shipping_cost": schemas.COST})
    df = cleaning.add_audit_columns(
        df, {"created_at": "shipment_date", "updated_at": "delivery_date"}
    )
    return df.select(*extra_columns, *schemas.SILVER.names)
