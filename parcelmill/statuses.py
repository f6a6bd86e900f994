"""Canonical shipment statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import col

DELIVERED = "Delivered"
FAILED = "Failed"
RETURNED = "Returned"
PENDING = "Pending"
IN_TRANSIT = "In Transit"
CANCELLED = "Cancelled"

OPEN = (PENDING, IN_TRANSIT)
OUTCOMES = (DELIVERED, FAILED, RETURNED)
ALL = (*OUTCOMES, *OPEN, CANCELLED)

# Maps source system codes, which may arrive in any letter case, to canonical statuses.
BY_CODE = {
    "DELIVERED": DELIVERED,
    "FAILED": FAILED,
    "RETURNED": RETURNED,
    "PENDING": PENDING,
    "IN_TRANSIT": IN_TRANSIT,
    "CANCELLED": CANCELLED,
}


def has_status(*statuses: str) -> Column:
    """Return whether the `status` column exactly matches one of `statuses`; null if it is null."""
    return col("status").isin(*statuses)
