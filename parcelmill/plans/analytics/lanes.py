"""Failure and cost analysis by lane and segment. Every Silver row counts as one shipment."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    grouping,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from parcelmill import schemas
from parcelmill.functions.conditions import all_not_null
from parcelmill.functions.dates import month_start
from parcelmill.functions.text import resolve_country
from parcelmill.operators.duplicates import ascending, top_per_key
from parcelmill.operators.ordered import OrderedGroups, over_ordered_groups
from parcelmill.plans.analytics.measures import failure_share, measures
from parcelmill.statuses import FAILED, has_status

LANE_KEY = ["origin", "destination"]


def performance(silver: DataFrame, min_carrier_shipments: int = 10) -> DataFrame:
    """Return volume, failures, failure cost and the carrier with the lowest failure rate per lane.

    Ties between carriers are broken by higher volume, then by name.
    """
    agg_exprs = measures("total_shipments", "failed_shipments", "failed_shipping_cost")
    per_carrier = (
        silver.filter(all_not_null(*LANE_KEY))
        .groupBy(*LANE_KEY, "carrier")
        .agg(*agg_exprs)
    )
    is_eligible = col("carrier").isNotNull() & (
        col("total_shipments") >= min_carrier_shipments
    )
    sort_key = struct(
        failure_share().alias("share"), -col("total_shipments"), "carrier"
    )
    best = F.min(when(is_eligible, sort_key))
    return per_carrier.groupBy(*LANE_KEY).agg(
        F.sum("total_shipments").alias("total_shipments"),
        F.sum("failed_shipments").alias("failed_shipments"),
        (F.sum("failed_shipments") / F.sum("total_shipments")).alias("failure_share"),
        F.sum("failed_shipping_cost")
        .cast(schemas.COST_TOTAL)
        .alias("failed_shipping_cost"),
        best.carrier.alias("best_carrier"),
        best.share.alias("best_carrier_share"),
    )


def country_flows(silver: DataFrame) -> DataFrame:
    """Aggregate shipments, failures and cost by quarter, origin country and destination country."""
    flows = silver.filter(all_not_null(*LANE_KEY, "shipment_date")).groupBy(
        trunc("shipment_date", "quarter").alias("quarter_start"),
        *[
            resolve_country(col(col_name)).alias(f"{col_name}_country")
            for col_name in LANE_KEY
        ],
    )
    measure_cols = [
        "total_shipments",
        "failed_shipments",
        "total_cost",
        "failed_shipping_cost",
    ]
    is_domestic = (col("origin_country") == col("destination_country")).alias(
        "is_domestic"
    )
    return flows.agg(*measures(*measure_cols)).select(
        "quarter_start",
        "origin_country",
        "destination_country",
        is_domestic,
        *measure_cols,
    )


def cost_pareto(silver: DataFrame, threshold_percent: int = 80) -> DataFrame:
    """Rank lanes by descending failure cost; `is_vital` flags those needed to reach `threshold_percent`."""
    failures = silver.filter(
        has_status(FAILED) & all_not_null(*LANE_KEY) & (col("shipping_cost") > 0)
    )
    lanes = failures.groupBy(*LANE_KEY).agg(
        *measures("failed_shipments", "failed_shipping_cost")
    )
    cost = col("failed_shipping_cost")

    def add_running_totals(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.with_sums(
            df, {"lanes": lit(1), "cents": (cost * 100).cast("long")}
        )

    running_cents = col("running_cents")
    total_cents = col("total_cents")
    return over_ordered_groups(
        lanes, [], [cost.desc(), *ascending(*LANE_KEY)], add_running_totals
    ).select(
        *lanes.columns,
        col("running_lanes").alias("cost_rank"),
        (running_cents / total_cents).alias("cumulative_share"),
        (
            (running_cents - cost * 100) * 100
            < _widen_count(total_cents) * threshold_percent
        ).alias("is_vital"),
    )


def costliest_failures(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` failed shipments by cost per carrier and dispatch month."""
    is_rankable = all_not_null("carrier", "shipment_date", "shipping_cost")
    failures = silver.filter(has_status(FAILED) & is_rankable)
    detail_cols = ["shipment_id", "shipment_date", "status_reason", "destination"]
    ranked = top_per_key(
        failures.withColumn("month_start", month_start("shipment_date")),
        ["carrier", "month_start"],
        [desc("shipping_cost"), *ascending(*detail_cols)],
        limit,
        "cost_rank",
    )
    return ranked.select(
        "carrier", "month_start", "cost_rank", *detail_cols, "shipping_cost"
    )


def hotspots(
    silver: DataFrame, min_shipments: int = 20, min_lift: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Find segments whose failure rate is at least `min_lift` times the overall rate.

    A segment groups by one to three of carrier, origin, destination and month; the other
    dimensions are null. `excess_failures` is actual failures minus those expected at the overall rate.
    """
    dimensions = ["carrier", *LANE_KEY, "month_start"]
    count_cols = ["total_shipments", "failed_shipments"]
    # Pre-aggregate, because each input row is expanded into 14 grouping sets.
    with_month = silver.withColumn("month_start", month_start("shipment_date"))
    cells = with_month.groupBy(*dimensions).agg(*measures(*count_cols))
    grouping_sets = [
        list(subset) for size in (1, 2, 3) for subset in combinations(dimensions, size)
    ]
    segments = cells.groupingSets(grouping_sets, *dimensions).agg(
        *[F.sum(col_name).alias(col_name) for col_name in count_cols],
        sum(grouping(dim) for dim in dimensions).alias("free_axes"),
    )
    has_no_null_keys = sum(col(dim).isNull().cast("int") for dim in dimensions) == col(
        "free_axes"
    )

    total, failed = map(col, count_cols)
    overall_counts = silver.agg(struct(*measures(*count_cols))).scalar()
    overall_total, overall_failed = (col("table")[col_name] for col_name in count_cols)
    meets_min_lift = (
        _widen_count(failed) * overall_total * min_lift.denominator
        >= _widen_count(total) * overall_failed * min_lift.numerator
    )
    candidates = segments.filter(
        has_no_null_keys & (total >= min_shipments) & (failed > 0)
    )
    overall_rate = try_divide(overall_failed, overall_total)
    return (
        candidates.withColumn("table", overall_counts)
        .filter(meets_min_lift)
        .select(
            *dimensions,
            *count_cols,
            (failure_share() / overall_rate).alias("lift"),
            (failed - total * overall_rate).alias("excess_failures"),
        )
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to a wide decimal so multiplication is exact and does not overflow."""
    return count.cast("decimal(38, 0)")
