"""Approximate distinct counts of ids and lanes in Bronze, from mergeable daily sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trim,
    when,
    xxhash64,
)

from parcelmill.functions.dates import month_start
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules, apply_rules

# 2**13 HyperLogLog registers: at most 8 kB per sketch, with a standard error of about 1.1%.
_LOG_REGISTERS = 13


def build_daily_sketches(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Compute the row count and HLL sketches of repaired ids and lanes per shipment date."""

    def build_sketch(*columns: Column) -> Column:
        # HLL sketches ignore empty strings, which must be counted here, so hash the values first.
        has_no_nulls = concat(*columns).isNotNull()
        return hll_sketch_agg(when(has_no_nulls, xxhash64(*columns)), _LOG_REGISTERS)

    dated_df = apply_rules(bronze, rules).filter(col("shipment_date").isNotNull())
    return dated_df.groupBy(col("shipment_date").alias("period_start")).agg(
        count("*").alias("row_count"),
        build_sketch(col("repaired_id")).alias("ids"),
        build_sketch(trim("origin"), trim("destination")).alias("lanes"),
    )


def estimate_distinct_counts(daily_df: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct counts using only the daily sketches."""
    merge_aggs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("ids").alias("ids"),
        hll_union_agg("lanes").alias("lanes"),
    ]
    monthly_df = daily_df.groupBy(
        month_start("period_start").alias("period_start")
    ).agg(*merge_aggs)
    overall_df = daily_df.agg(lit(None).cast("date").alias("period_start"), *merge_aggs)

    def select_estimates(sketches_df: DataFrame, grain: str) -> DataFrame:
        return sketches_df.select(
            lit(grain).alias("grain"),
            "period_start",
            "row_count",
            hll_sketch_estimate("ids").alias("distinct_ids"),
            hll_sketch_estimate("lanes").alias("distinct_lanes"),
        )

    period_estimates_df = select_estimates(daily_df, "day").union(
        select_estimates(monthly_df, "month")
    )
    return period_estimates_df.union(select_estimates(overall_df, "all"))
