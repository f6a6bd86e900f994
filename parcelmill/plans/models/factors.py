"""Separate a carrier's effect on failures from that of the destinations it serves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, log

from parcelmill.functions.conditions import all_not_null
from parcelmill.operators.dimensions import lookup_key
from parcelmill.operators.iteration import solve_fixed_point
from parcelmill.operators.joins import fits_broadcast, ensure_size_stats
from parcelmill.plans.analytics.measures import failure_share, measures
from parcelmill.sources.workspace import checkpoint
from parcelmill.statuses import DELIVERED, FAILED, has_status

_COUNT_COLUMNS = ("total_shipments", "failed_shipments")


def fit_failure_factors(silver: DataFrame, prior_failures: float = 10.0) -> DataFrame:
    """Fit a multiplicative failure `factor` for each carrier and destination; 1 is average.

    The expected failure rate of a delivery attempt is the overall rate times both factors. Each
    factor is the ratio of observed failures to those expected from the other dimension alone,
    with `prior_failures` added to both to shrink low-volume members towards 1. Silver is scanned
    once; the iteration runs on the counts per carrier and destination.
    """
    attempts_df = silver.filter(
        has_status(DELIVERED, FAILED) & all_not_null("carrier", "destination")
    )
    pair_counts_df = checkpoint(
        attempts_df.groupBy("carrier", "destination").agg(*measures(*_COUNT_COLUMNS)),
        "attempts",
    )
    count_aggs = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    overall_rate = (
        pair_counts_df.agg(*count_aggs).select(failure_share()).first()[0] or 0.0
    )
    can_broadcast = fits_broadcast(pair_counts_df)

    def join_factors(dimension: str, factors_df: DataFrame) -> DataFrame:
        # A factor table has no more rows than the pair counts, so one size check covers every join.
        if can_broadcast:
            return pair_counts_df.join(
                broadcast(factors_df.select(dimension, "factor")), dimension
            )
        return lookup_key(
            pair_counts_df,
            ensure_size_stats(factors_df, "factors"),
            dimension,
            "factor",
        )

    def fit_dimension(
        dimension: str, other_dimension: str, other_factors_df: DataFrame
    ) -> DataFrame:
        joined_df = join_factors(other_dimension, other_factors_df)
        expected_failures = overall_rate * F.sum(col("total_shipments") * col("factor"))
        factor = (F.sum("failed_shipments") + prior_failures) / (
            expected_failures + prior_failures
        )
        return joined_df.groupBy(dimension).agg(*count_aggs, factor.alias("factor"))

    def fit_both_dimensions(log_factors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        carriers_df = log_factors_df.withColumn("factor", exp("value"))
        destinations_df = fit_dimension("destination", "carrier", carriers_df)
        return fit_dimension("carrier", "destination", destinations_df), destinations_df

    def update_log_factors(log_factors_df: DataFrame) -> DataFrame:
        return fit_both_dimensions(log_factors_df)[0].select(
            "carrier", log("factor").alias("image")
        )

    initial_df = (
        pair_counts_df.select("carrier").distinct().withColumn("value", lit(0.0))
    )
    carriers_df, destinations_df = fit_both_dimensions(
        solve_fixed_point(initial_df, "carrier", update_log_factors)
    )
    return _to_member_rows(carriers_df, "carrier").union(
        _to_member_rows(destinations_df, "destination")
    )


def _to_member_rows(factors_df: DataFrame, dimension: str) -> DataFrame:
    return factors_df.select(
        lit(dimension).alias("member_kind"),
        col(dimension).alias("member"),
        *_COUNT_COLUMNS,
        "factor"
    )
