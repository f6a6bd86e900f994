"""Summary statistics for shipping costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from parcelmill.functions.conditions import all_not_null


def estimate_cost_quantiles(
    silver: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute the exact min and max cost and approximate quantiles per carrier and status.

    Each estimate is an observed cost whose rank is within `rank_error` of the true rank.
    Only mergeable summaries are shuffled, not the individual costs.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("shipping_cost", probabilities, round(1 / rank_error))
    grouped = silver.filter(all_not_null("shipping_cost")).groupBy("carrier", "status")
    return grouped.agg(
        count("*").alias("priced_shipments"),
        F.min("shipping_cost").alias("min_cost"),
        *[
            quantiles[index].alias(f"p{percentile}_cost")
            for index, percentile in enumerate(percentiles)
        ],
        F.max("shipping_cost").alias("max_cost"),
    )
