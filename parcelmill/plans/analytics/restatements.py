"""Point-in-time snapshots of monthly carrier metrics as of each month end."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    expr,
    greatest,
    last_day,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from parcelmill.functions.conditions import all_not_null
from parcelmill.functions.dates import month_start
from parcelmill.operators.calendar import DateRange
from parcelmill.operators.duplicates import keep_first_per_key
from parcelmill.plans.analytics.measures import measures
from parcelmill.plans.cleaning.layers import clean_records
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.plans.warehouse.star import REPORTING_YEAR

_GROUP_KEYS = ["month_start", "carrier"]
_COUNT_COLUMNS = ["total_shipments", "open_shipments", "failed_shipments"]


def get_month_end_snapshots(
    records: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Return counts and deltas per dispatch month, carrier and `known_on` (the day after month end).

    A shipment's state is its latest valid record by `sent_at` received before the snapshot. State
    deltas are aggregated and then summed over time, so the feed is shuffled once, not once per month.
    """
    deltas = _get_state_deltas(records, calendar, rules).filter(
        all_not_null(*_GROUP_KEYS)
    )
    deltas = deltas.groupBy(*_GROUP_KEYS, "known_on").agg(
        *measures(*_COUNT_COLUMNS, weight=col("sign"))
    )

    snapshot_dates = sequence(
        "known_on", _day_after_month(calendar.last), expr("INTERVAL 1 MONTH")
    )
    exploded = deltas.select(
        *_GROUP_KEYS,
        *_COUNT_COLUMNS,
        posexplode(snapshot_dates).alias("age", "known_on"),
    )

    def sum_new_deltas(col_name: str) -> Column:
        return F.sum(when(col("age") == 0, col(col_name)).otherwise(0))

    snapshots = exploded.groupBy("known_on", *_GROUP_KEYS).agg(
        *[F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS],
        sum_new_deltas("total_shipments").alias("total_change"),
        sum_new_deltas("failed_shipments").alias("failed_change"),
    )
    return snapshots.filter((col("total_shipments") > 0) | (col("total_change") < 0))


def _get_state_deltas(
    records: DataFrame, calendar: DateRange, rules: CleaningRules
) -> DataFrame:
    """Emit each state with `sign` 1 on its first snapshot date and -1 when it is superseded."""
    received_date = greatest(col("received_at").cast("date"), lit(calendar.start))
    dispatch_month = month_start("shipment_date").alias("month_start")
    states = clean_records(records, rules).select(
        "shipment_id",
        _day_after_month(received_date).alias("known_on"),
        struct("sent_at", "record_id", dispatch_month, "carrier", "status").alias(
            "state"
        ),
    )
    states_in_range = states.filter(col("known_on") <= _day_after_month(calendar.last))
    # Deduplicate to at most one row per shipment and month, regardless of its record count.
    monthly_states = keep_first_per_key(
        states_in_range, ["shipment_id", "known_on"], [desc("state")]
    )

    shipment_window = Window.partitionBy("shipment_id").orderBy("known_on")
    previous_state = F.max("state").over(
        shipment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    state_changes = monthly_states.withColumn("standing", previous_state).filter(
        "standing IS NULL OR state > standing"
    )
    deltas = state_changes.selectExpr(
        "known_on", "stack(2, 1, state, -1, standing) AS (sign, state)"
    )
    return deltas.select("known_on", "sign", "state.*")


def _day_after_month(day: Column | date) -> Column:
    return date_add(last_day(lit(day)), 1)
