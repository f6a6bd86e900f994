"""Carrier time series computed from Silver.

Rows are pre-aggregated by carrier and day before applying window functions, so each window
partition has one row per day regardless of the carrier's shipment volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    lit,
    posexplode,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from parcelmill import statuses
from parcelmill.functions.conditions import is_in, all_not_null
from parcelmill.functions.dates import month_start
from parcelmill.operators.calendar import DateRange, fill_periods
from parcelmill.operators.duplicates import ascending, keep_first_per_key
from parcelmill.plans.analytics.measures import measures
from parcelmill.plans.warehouse.star import REPORTING_YEAR
from parcelmill.statuses import has_status

# Inclusive upper bound in days for each age band except the last.
_AGE_BANDS = {"0-9": 9, "10-29": 29, "30-89": 89}
_OLDEST_BAND = "90+"


def get_daily_counts(silver: DataFrame) -> DataFrame:
    """Count shipments and failures per carrier and dispatch date (`full_date`)."""
    shipments = silver.filter(all_not_null("carrier", "shipment_date"))
    grouped = shipments.groupBy("carrier", col("shipment_date").alias("full_date"))
    return grouped.agg(*measures("total_shipments", "failed_shipments"))


def get_rolling_failure_rates(
    silver: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    window_sizes: tuple[int, ...] = (7, 28),
) -> DataFrame:
    """Compute failure rates over trailing windows per carrier for every day in the calendar."""
    daily_counts = get_daily_counts(silver.filter(calendar.contains("shipment_date")))
    series = fill_periods(daily_counts, ["carrier"], "full_date", calendar.days())
    return series.withColumns(
        {
            f"share_{size}d": _failure_rate_over(_carrier_day_window(1 - size, 0))
            for size in window_sizes
        }
    )


def detect_outages(
    silver: DataFrame,
    lookback_days: int = 28,
    min_baseline_shipments: int = 10,
    min_failures: int = 2,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Find runs of consecutive days on which a carrier's failures far exceed its trailing baseline.

    Each day's score is the binomial z-score of its failure count.
    """
    lookback_window = _carrier_day_window(-lookback_days, -1)
    daily_counts = get_daily_counts(silver).withColumns(
        {
            "seen": F.sum("total_shipments").over(lookback_window),
            "usual": _failure_rate_over(lookback_window),
        }
    )
    expected = col("total_shipments") * col("usual")
    z_score = try_divide(
        col("failed_shipments") - expected, sqrt(expected * (1 - col("usual")))
    )
    spikes = daily_counts.withColumns(
        {"expected": expected, "score": F.round(z_score, 6)}
    ).filter(
        (col("seen") >= min_baseline_shipments)
        & (col("failed_shipments") >= min_failures)
        & (col("score") > min_z_score)
    )
    row_number = F.row_number().over(Window.partitionBy("carrier").orderBy("full_date"))
    runs = spikes.withColumn("run", date_sub("full_date", row_number)).groupBy(
        "carrier", "run"
    )
    return runs.agg(
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
        F.sum("total_shipments").alias("total_shipments"),
        F.sum("failed_shipments").alias("failed_shipments"),
        F.sum("expected").alias("expected_failures"),
        F.max("score").alias("peak_score"),
    ).drop("run")


def get_in_flight_counts(
    silver: DataFrame, calendar: DateRange = REPORTING_YEAR
) -> DataFrame:
    """Count started, ended and in-flight shipments per carrier and day.

    Uses a running sum of start and end events, not a row per shipment-day. Open shipments never end.
    """
    is_closed = has_status(*statuses.OUTCOMES) & (
        col("delivery_date") >= col("shipment_date")
    )
    is_open = has_status(*statuses.OPEN)
    shipments = silver.filter(
        all_not_null("carrier", "shipment_date") & (is_open | is_closed)
    )
    event_dates = array("shipment_date", when(is_closed, col("delivery_date")))
    events = shipments.select(
        "carrier", posexplode(event_dates).alias("event", "day")
    ).dropna()

    is_start = col("event") == 0
    is_in_range = calendar.contains("day")
    # Clamp earlier events to the calendar start, where they only affect the opening balance.
    effective_date = when(col("day") < calendar.start, calendar.start).otherwise(
        col("day")
    )
    daily_counts = events.groupBy("carrier", effective_date.alias("full_date")).agg(
        count_if(is_start & is_in_range).alias("started"),
        count_if(~is_start & is_in_range).alias("ended"),
        F.sum(when(is_start, 1).otherwise(-1)).alias("change"),
    )
    series = fill_periods(daily_counts, ["carrier"], "full_date", calendar.days())
    running_total = F.sum("change").over(
        _carrier_day_window(Window.unboundedPreceding, 0)
    )
    return series.withColumn("in_flight", running_total).drop("change")


def get_transit_time_quantiles(silver: DataFrame) -> DataFrame:
    """Compute exact quantiles of the days from dispatch to delivery per carrier and month.

    Quantiles are derived from a histogram of whole days to avoid collecting each group's rows.
    """
    days, count = col("days"), col("count")
    delivered = silver.filter(
        has_status(statuses.DELIVERED) & col("carrier").isNotNull()
    ).select(
        "carrier",
        month_start("shipment_date").alias("month_start"),
        datediff("delivery_date", "shipment_date").alias("days"),
    )
    window = Window.partitionBy("carrier", "month_start")
    histogram = (
        delivered.filter(days >= 0).groupBy("carrier", "month_start", "days").count()
    )
    cumulative = histogram.withColumns(
        {
            "within": F.sum(count).over(window.orderBy(days)),
            "all": F.sum(count).over(window),
        }
    )

    def get_percentile(percent: int) -> Column:
        return F.min(when(col("within") * 100 >= col("all") * percent, days))

    return cumulative.groupBy("carrier", "month_start").agg(
        F.sum(count).alias("delivered_shipments"),
        (F.sum(count * days) / F.sum(count)).alias("mean_days"),
        get_percentile(50).alias("median_days"),
        get_percentile(90).alias("p90_days"),
        get_percentile(99).alias("p99_days"),
        F.max(days).alias("max_days"),
    )


def get_open_shipment_aging(
    silver: DataFrame, as_of: date = REPORTING_YEAR.end
) -> DataFrame:
    """Aggregate shipments whose rows are all open by carrier and age band on the `as_of` date."""
    is_open = is_in(col("status"), statuses.OPEN)
    shipments = silver.filter(all_not_null("shipment_id")).withColumn(
        "is_open", is_open
    )
    # Rows that are not open sort first, so an open first row means that all rows are open.
    sort_order = ascending("is_open", "shipment_date", "carrier", "shipping_cost")
    age = datediff(lit(as_of), "shipment_date")
    open_shipments = keep_first_per_key(shipments, ["shipment_id"], sort_order).filter(
        col("is_open") & (age >= 0)
    )
    bands = [when(age <= max_age, band) for band, max_age in _AGE_BANDS.items()]
    age_band = coalesce(*bands, lit(_OLDEST_BAND)).alias("age_band")
    return open_shipments.groupBy("carrier", age_band).agg(
        F.count("*").alias("open_shipments"),
        F.sum("shipping_cost").alias("open_cost"),
        F.min("shipment_date").alias("oldest_shipment_date"),
    )


def _carrier_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-carrier range window from `start` to `end` days relative to the current row."""
    return (
        Window.partitionBy("carrier")
        .orderBy(unix_date("full_date"))
        .rangeBetween(start, end)
    )


def _failure_rate_over(window: WindowSpec) -> Column:
    return try_divide(
        F.sum("failed_shipments").over(window), F.sum("total_shipments").over(window)
    )
