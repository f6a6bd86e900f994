"""Data quality audits of the raw data and the effects of the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, trim, when

from parcelmill import schemas
from parcelmill.functions import dates
from parcelmill.functions.conditions import is_missing
from parcelmill.operators.cleaning import normalize_dates
from parcelmill.operators.duplicates import compare_versions, flag_duplicates
from parcelmill.operators.sampling import stratified_sample
from parcelmill.plans.cleaning import layers
from parcelmill.plans.cleaning.rules import (
    STANDARD_RULES,
    CleaningRules,
    apply_rules,
    dedup_order,
)


def audit_id_repairs(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count rows for each raw ID that is changed by the repair or remains malformed."""
    is_changed = col("shipment_id") != col("repaired_id")
    affected = apply_rules(bronze, rules).filter(col("invalid_id") | is_changed)
    return affected.groupBy(
        col("shipment_id").alias("raw_id"),
        "repaired_id",
        col("id_format").alias("quality_flag"),
    ).agg(count("*").alias("row_count"))


def audit_status_spellings(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count total, eligible and missing-date rows per raw status and normalized label."""
    grouped = apply_rules(bronze, rules).groupBy(
        col("status").alias("raw_status"), "status_label"
    )
    return grouped.agg(
        count("*").alias("row_count"),
        count_if("eligible").alias("eligible_rows"),
        count_if("missing_date").alias("missing_date_rows"),
    )


def audit_date_parsing(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return each raw delivery date with its parsed value, parse category (`reading`) and count."""
    raw_date = col("raw_date")
    date_counts = bronze.groupBy(col("delivery_date").alias("raw_date")).count()
    parse_category = (
        when(is_missing(raw_date, rules.missing_dates), "missing")
        .when(
            ~dates.has_year_first(raw_date) & ~dates.has_year_last(raw_date),
            "unrecognised",
        )
        .when(col("parsed_date").isNull(), "impossible")
        .when(dates.has_year_first(raw_date), "year_first")
        .when(dates.is_ambiguous_date(raw_date), "ambiguous")
        .when(dates.is_day_first(raw_date, rules.ambiguous_dates), "day_first")
        .otherwise("month_first")
    )
    parsed = normalize_dates(
        date_counts, "raw_date", rules.ambiguous_dates, into="parsed_date"
    )
    return parsed.select(
        "raw_date",
        "parsed_date",
        parse_category.alias("reading"),
        col("count").alias("row_count"),
    )


def ambiguous_dates(bronze: DataFrame) -> DataFrame:
    """Return rows with an ambiguous day/month delivery date, resolved using the dispatch date.

    Picks the earliest candidate on or after dispatch, falling back to month-first if there is none.
    """
    raw_date = col("delivery_date")
    candidates = bronze.filter(dates.is_ambiguous_date(raw_date)).select(
        "shipment_id",
        "shipment_date",
        raw_date.alias("raw_date"),
        dates.parse_date(raw_date, dates.AmbiguousDateOrder.MONTH_FIRST).alias(
            "default_date"
        ),
        dates.parse_date(raw_date, dates.AmbiguousDateOrder.DAY_FIRST).alias(
            "swapped_date"
        ),
    )
    plausible_dates = [
        when(col(col_name) >= col("shipment_date"), col(col_name))
        for col_name in ("default_date", "swapped_date")
    ]
    resolved_date = coalesce(least(*plausible_dates), "default_date")
    is_changed = ~resolved_date.eqNullSafe(col("default_date"))
    resolved = candidates.withColumns(
        {"resolved_date": resolved_date, "is_changed": is_changed}
    )
    return resolved.drop("swapped_date")


def rank_duplicate_ids(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return every raw row with its duplicate rank and the occurrence count of its repaired ID."""
    return flag_duplicates(
        apply_rules(bronze, rules), ["repaired_id"], dedup_order()
    ).select(
        col("repaired_id").alias("shipment_id"),
        "duplicate_rank",
        "occurrences",
        "is_duplicate",
        "shipment_date",
        "status",
        "carrier",
    )


def find_duplicate_conflicts(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Report which columns, if any, conflict between raw rows that share a valid ID."""
    valid = apply_rules(bronze, rules).filter(~col("invalid_id"))
    repaired = valid.withColumn("shipment_id", col("repaired_id")).select(
        *schemas.BRONZE.names
    )
    return compare_versions(
        repaired,
        ["shipment_id"],
        F.min("shipment_date").alias("first_shipment_date"),
        F.max("shipment_date").alias("last_shipment_date"),
    )


def count_quarantine_causes(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count violations of each rule and total quarantined rows per dispatch month and carrier."""
    grouped = layers.flag_rule_violations(bronze, rules).groupBy(
        dates.month_start("shipment_date").alias("month_start"),
        trim("carrier").alias("carrier"),
    )
    counts = grouped.agg(
        count("*").alias("total_rows"),
        count_if("missing_date").alias("missing_date_rows"),
        count_if("invalid_id").alias("invalid_id_rows"),
        count_if("duplicate").alias("duplicate_rows"),
        count_if(layers.is_defective() | col("duplicate")).alias("quarantined_rows"),
    )
    return counts.withColumn(
        "quarantine_share", col("quarantined_rows") / col("total_rows")
    )


def find_routing_anomalies(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return raw rows that are routed to both Silver and quarantine, or to neither."""
    anomalies = layers.route_rows(bronze, rules).filter(
        col("in_silver") == col("in_quarantine")
    )
    disposition = layers.disposition().alias("disposition")
    return anomalies.select("repaired_id", disposition, *schemas.BRONZE.names)


def sample_quarantined_rows(
    bronze: DataFrame,
    size: int = 20,
    seed: int = 42,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Sample up to `size` quarantined rows per carrier and first violated rule."""
    first_violation = coalesce(
        *[when(col(rule), rule) for rule in layers.QUARANTINE_RULES]
    )
    flagged = layers.flag_rule_violations(bronze, rules).withColumn(
        "rule_name", first_violation
    )
    quarantined = layers.to_quarantine_schema(
        flagged.filter(col("rule_name").isNotNull()), "rule_name"
    )
    return stratified_sample(quarantined, ["rule_name", "carrier"], size, seed)
