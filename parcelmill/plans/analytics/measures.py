"""Measure definitions shared across reports, keyed by output column name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, try_divide

from parcelmill import schemas, statuses
from parcelmill.operators.metrics import conditional_counts, conditional_sums
from parcelmill.statuses import has_status

# Statuses included in each measure. An empty tuple matches all rows, even with a null status.
COUNT_MEASURES = {
    "total_shipments": (),
    "open_shipments": statuses.OPEN,
    "failed_shipments": (statuses.FAILED,),
    "delivered_shipments": (statuses.DELIVERED,),
}
COST_MEASURES = {
    "total_cost": (),
    "failed_shipping_cost": (statuses.FAILED,),
    "successful_shipping_cost": (statuses.DELIVERED,),
}


def matches_measure(measure: str) -> Column:
    """Return a predicate for rows whose status counts towards the measure."""
    included_statuses = (COUNT_MEASURES | COST_MEASURES)[measure]
    return has_status(*included_statuses) if included_statuses else lit(True)


def measures(*names: str, weight: Column | int = 1) -> list[Column]:
    """Build aggregate expressions over `status` and `shipping_cost`, with counts before costs."""
    count_conditions = {
        name: matches_measure(name) for name in names if name not in COST_MEASURES
    }
    cost_conditions = {
        name: matches_measure(name) for name in names if name in COST_MEASURES
    }
    return [
        *conditional_counts(count_conditions, weight),
        *conditional_sums(col("shipping_cost"), cost_conditions, schemas.COST_TOTAL),
    ]


def failure_share() -> Column:
    """Return the failure rate as an unrounded fraction, or null if there are no shipments."""
    return try_divide("failed_shipments", "total_shipments")
