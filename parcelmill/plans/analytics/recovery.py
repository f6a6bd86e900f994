"""Recovery metrics for failed shipments, computed from the shipment feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from parcelmill.operators.duplicates import ascending, keep_first_per_key
from parcelmill.operators.joins import ensure_size_stats, skewed_join
from parcelmill.plans.cleaning.layers import clean_records
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.statuses import DELIVERED, FAILED, RETURNED, has_status

_SECONDS_PER_HOUR = 3600.0


def get_failure_recovery_stats(
    records: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count failed shipments later delivered or returned, grouped by the first failure's carrier.

    The outcome is the first delivery or return sent after that failure. Only the earliest events
    are used, so duplicate records do not affect the result.
    """
    key_cols = ["shipment_id"]
    event_order = ascending("sent_at", "record_id")
    sort_key = struct("sent_at", "record_id")
    events = clean_records(records, rules).select(
        *key_cols, "sent_at", "record_id", "status", "carrier"
    )
    first_failures = keep_first_per_key(
        events.filter(has_status(FAILED)), key_cols, event_order
    )
    failures = ensure_size_stats(
        first_failures.select(*key_cols, "carrier", sort_key.alias("failure")),
        "failures",
    )

    terminal_events = events.filter(has_status(DELIVERED, RETURNED)).drop("carrier")
    post_failure_events = skewed_join(
        terminal_events, failures, key_cols, "inner"
    ).filter(sort_key > col("failure"))
    # Unlike `timestamp_diff`, subtraction does not convert to the session time zone.
    elapsed_seconds = (col("sent_at") - col("failure.sent_at")).cast("decimal(20, 6)")
    outcomes = keep_first_per_key(post_failure_events, key_cols, event_order).select(
        "carrier", "status", (elapsed_seconds / _SECONDS_PER_HOUR).alias("hours")
    )

    combined = outcomes.unionByName(
        failures.select("carrier", lit(FAILED).alias("status")),
        allowMissingColumns=True,
    )
    failed, delivered, returned = (
        count_if(has_status(s)) for s in (FAILED, DELIVERED, RETURNED)
    )
    return combined.groupBy("carrier").agg(
        failed.alias("failed_shipments"),
        delivered.alias("later_delivered"),
        returned.alias("later_returned"),
        (failed - delivered - returned).alias("unresolved"),
        avg(when(has_status(DELIVERED), col("hours"))).alias("mean_hours_to_delivery"),
    )
