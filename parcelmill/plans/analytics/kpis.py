"""Business KPIs that are consistent with the published reports.

Date-based metrics are limited to the calendar range; all other metrics include every shipment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    grouping,
    lag,
    lit,
    map_from_arrays,
    month,
    sort_array,
    trunc,
    try_divide,
    when,
    year,
)

from parcelmill.functions.conditions import all_not_null
from parcelmill.operators.calendar import add_calendar_columns, fill_periods
from parcelmill.operators.joins import ensure_size_stats, skewed_join
from parcelmill.operators.metrics import add_rate
from parcelmill.plans.analytics.facts import Facts
from parcelmill.plans.analytics.measures import measures
from parcelmill.sources.workspace import checkpoint
from parcelmill.statuses import FAILED, has_status

GRAINS = ("day", "week", "month", "quarter")

_FLAT_SLOPE_TOLERANCE = 1e-12


def overall(facts: Facts) -> DataFrame:
    """Return a single row with shipment counts, failure rate (percent) and failure cost."""
    count_cols = ["total_shipments", "failed_shipments", "delivered_shipments"]
    totals = _with_failure_rate(
        facts.cells().agg(*_weighted_measures(*count_cols, "failed_shipping_cost"))
    )
    cost = col("failed_shipping_cost").alias("failure_cost")
    return totals.select(*count_cols, "failure_rate", cost)


def by_reason(facts: Facts) -> DataFrame:
    """Return the count, cost and percentage of all failures per reason, including null."""
    grouped = (
        facts.cells("status_reason").filter(has_status(FAILED)).groupBy("status_reason")
    )
    per_reason = checkpoint(
        grouped.agg(*_weighted_measures("failed_shipments", "failed_shipping_cost")),
        "reasons",
    )
    with_total = per_reason.withColumn(
        "all", per_reason.agg(F.sum("failed_shipments")).scalar()
    )
    return add_rate(with_total, "failed_shipments", "all", "share_of_failures").drop(
        "all"
    )


def ranked_carriers(facts: Facts) -> DataFrame:
    """Assign each carrier a dense rank by rounded failure rate, descending."""
    carriers = checkpoint(
        _aggregate_failure_rates(facts.cells(), "carrier"), "carrier-rates"
    )
    # The array is bounded for any carrier count: a two-decimal percentage has 10,001 possible values.
    distinct_rates = carriers.agg(
        sort_array(collect_set("failure_rate"), asc=False)
    ).scalar()
    rank = array_position(distinct_rates, col("failure_rate")).cast("int")
    return carriers.withColumn("failure_rank", rank)


def over_time(facts: Facts, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Aggregate failures by dispatch period at each grain. Weeks start on Monday."""
    day = col("shipment_date")
    period_starts = [day if grain == "day" else trunc(day, grain) for grain in grains]
    periods = explode(map_from_arrays(lit(list(grains)), array(*period_starts)))
    daily_cells = facts.cells("shipment_date").filter(day.isNotNull())
    return _aggregate_failure_rates(
        daily_cells.select("*", periods.alias("grain", "period_start")),
        "grain",
        "period_start",
    )


def by_weekday(facts: Facts) -> DataFrame:
    """Aggregate failures by weekday, separately for the dispatch date and the outcome date."""
    cells = facts.cells("shipment_date", "delivery_date")
    date_cols = [col(f"{role}_date").alias(role) for role in ("shipment", "delivery")]
    unpivoted = cells.unpivot(
        ["status", "shipments"], date_cols, "date_role", "day"
    ).filter(all_not_null("day"))
    with_calendar = add_calendar_columns(unpivoted, "day")
    return _aggregate_failure_rates(
        with_calendar, "date_role", "day_of_week", "day_name", "is_weekend"
    )


def reason_trends(facts: Facts) -> DataFrame:
    """Return the month-over-month change in failures per reason for every month in the calendar."""
    failures = _filter_failures_with_reason(_monthly_cells(facts))
    monthly = failures.groupBy("status_reason", "month_start").agg(
        *_weighted_measures("failed_shipments")
    )
    series = fill_periods(
        monthly, ["status_reason"], "month_start", facts.calendar.months()
    )
    reason_window = Window.partitionBy("status_reason").orderBy("month_start")
    change = col("failed_shipments") - col("previous_failed")
    return series.withColumn(
        "previous_failed", lag("failed_shipments").over(reason_window)
    ).select(
        "*",
        change.alias("failed_change"),
        try_divide(change, "previous_failed").alias("growth"),
    )


def reason_slopes(
    facts: Facts, min_failures: int = 5, min_months: int = 3
) -> DataFrame:
    """Compute the least-squares slope of the monthly failure rate per carrier and reason.

    The slope is a weighted sum of the monthly rates, and the weights depend only on the carrier's
    active months. Months with no failures for a reason contribute zero, so need no gap filling.
    """
    cells = checkpoint(_monthly_cells(facts), "monthly-cells")
    volumes = cells.groupBy("carrier", "month_start").agg(
        *_weighted_measures("total_shipments")
    )
    carrier_window = Window.partitionBy("carrier")
    month_index = year("month_start") * 12 + month("month_start")
    # Scale the offsets from the mean month by the month count so they remain integers.
    offsets = volumes.withColumn(
        "active_months", count("*").over(carrier_window)
    ).withColumn(
        "offset",
        month_index * col("active_months") - F.sum(month_index).over(carrier_window),
    )
    offset_variance = F.sum(F.pow("offset", 2)).over(carrier_window) / col(
        "active_months"
    )
    weight = try_divide("offset", offset_variance * col("total_shipments"))
    weights = ensure_size_stats(offsets.withColumn("weight", weight), "month-weights")

    failures = _filter_failures_with_reason(cells)
    weighted = skewed_join(failures, weights, ["carrier", "month_start"], "inner")
    slope = F.sum(col("shipments") * col("weight"))
    slopes = weighted.groupBy("carrier", "status_reason").agg(
        *_weighted_measures("failed_shipments"),
        F.max("active_months").cast("int").alias("active_months"),
        when(F.abs(slope) > _FLAT_SLOPE_TOLERANCE, slope)
        .otherwise(0.0)
        .alias("monthly_slope"),
    )
    meets_thresholds = (col("failed_shipments") >= min_failures) & (
        col("active_months") >= min_months
    )
    return slopes.filter(meets_thresholds).withColumn(
        "is_rising", col("monthly_slope") > 0
    )


def dashboard_cube(facts: Facts) -> DataFrame:
    """Build a cube over month, carrier and reason; `grouped_by` lists each row's grouping set."""
    dimensions = ["month", "carrier", "status_reason"]
    cells = _monthly_cells(facts).withColumn("month", month("month_start"))
    grouped_by = concat_ws(",", *[when(grouping(dim) == 0, dim) for dim in dimensions])
    measure_cols = [
        "total_shipments",
        "failed_shipments",
        "delivered_shipments",
        "failed_shipping_cost",
    ]
    cube = cells.cube(*dimensions).agg(
        when(grouped_by == "", "total").otherwise(grouped_by).alias("grouped_by"),
        *_weighted_measures(*measure_cols),
    )
    return cube.select("grouped_by", *dimensions, *measure_cols)


def _monthly_cells(facts: Facts) -> DataFrame:
    return facts.cells("month_start", "status_reason").filter(
        all_not_null("month_start")
    )


def _filter_failures_with_reason(cells: DataFrame) -> DataFrame:
    return cells.filter(has_status(FAILED) & col("status_reason").isNotNull())


def _weighted_measures(*names: str) -> list[Column]:
    return measures(*names, weight=col("shipments"))


def _with_failure_rate(counts: DataFrame) -> DataFrame:
    return add_rate(counts, "failed_shipments", "total_shipments", "failure_rate")


def _aggregate_failure_rates(cells: DataFrame, *group_cols: str) -> DataFrame:
    return _with_failure_rate(
        cells.groupBy(*group_cols).agg(
            *_weighted_measures("total_shipments", "failed_shipments")
        )
    )
