"""Forecast each carrier's daily failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    datediff,
    least,
    lit,
    sqrt,
    try_divide,
    weekday,
    when,
)

from parcelmill.operators.calendar import DateRange, fill_periods
from parcelmill.plans.analytics.timelines import get_daily_counts

_HALF_LIFE_DAYS = 28
_OUTAGE_DEVIATIONS = 3


def forecast_failures(
    silver: DataFrame, history: DateRange, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily failures over the horizon for each carrier in `history`.

    The forecast is the carrier's level times a weekday seasonality factor. The factors are pooled
    across carriers, as few have enough failures to estimate their own. The level is an
    exponentially weighted mean, with outage days capped so that one bad week does not inflate it.
    """
    date_range = DateRange(history.start, history.end + timedelta(days=horizon_days))
    failures = col("failed_shipments")
    in_history = history.contains("full_date")
    daily_counts_df = get_daily_counts(
        silver.filter(date_range.contains("shipment_date"))
    )
    series_df = fill_periods(
        daily_counts_df, ["carrier"], "full_date", date_range.days()
    )
    carrier_window = Window.partitionBy("carrier")
    has_history = bool_or(in_history & (col("total_shipments") > 0)).over(
        carrier_window
    )
    series_df = series_df.withColumns(
        {"weekday": weekday("full_date"), "is_known": has_history}
    )
    series_df = series_df.filter("is_known")

    # One row per weekday. The factors need no normalisation, as their scale cancels in the level.
    seasonality_df = (
        series_df.filter(in_history)
        .groupBy("weekday")
        .agg(avg(failures).alias("rhythm"))
    )
    age_days = datediff(lit(history.end), "full_date")
    weight = when(in_history, F.pow(0.5, age_days / _HALF_LIFE_DAYS))

    def compute_fitted_values(counts: Column) -> Column:
        exposure = F.sum(weight * col("rhythm")).over(carrier_window)
        level = try_divide(F.sum(weight * counts).over(carrier_window), exposure)
        return coalesce(
            level * col("rhythm"), avg(when(in_history, counts)).over(carrier_window)
        )

    initial_fit_df = series_df.join(
        broadcast(seasonality_df), "weekday", "left"
    ).withColumn("rough", compute_fitted_values(failures))
    outlier_cap = col("rough") + _OUTAGE_DEVIATIONS * sqrt("rough") + 1
    forecast_df = initial_fit_df.withColumn(
        "forecast_failures", compute_fitted_values(least(failures, outlier_cap))
    )
    return forecast_df.filter(~in_history).select(
        "carrier",
        col("full_date").alias("forecast_date"),
        failures.alias("actual_failures"),
        "forecast_failures",
    )
