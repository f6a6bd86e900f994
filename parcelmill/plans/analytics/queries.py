"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from parcelmill.plans.analytics import kpis, lanes, recovery, restatements, timelines
from parcelmill.plans.analytics.facts import Facts, SilverFacts
from parcelmill.sources import tables
from parcelmill.sources.catalog import Target


def _load_facts(spark: SparkSession, data_dir: str) -> Facts:
    return SilverFacts(tables.warehouse_shipments(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row: shipments, failures, deliveries, failure rate and failure cost."""
    return kpis.overall(_load_facts(spark, data_dir))


def failures_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, cost and share of failures per reason."""
    return kpis.by_reason(_load_facts(spark, data_dir))


def carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all carriers by descending failure rate."""
    return kpis.ranked_carriers(_load_facts(spark, data_dir))


def failures_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and rate per day, week, month and quarter."""
    return kpis.over_time(_load_facts(spark, data_dir))


def weekday_failure_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates by dispatch weekday and by outcome weekday."""
    return kpis.by_weekday(_load_facts(spark, data_dir))


def reason_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in failures per reason."""
    return kpis.reason_trends(_load_facts(spark, data_dir))


def rising_reasons_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend of each failure reason per carrier, normalised by carrier volume."""
    return kpis.reason_slopes(_load_facts(spark, data_dir))


def failure_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all subtotals by month, carrier and reason, so a dashboard only has to filter."""
    cube = kpis.dashboard_cube(_load_facts(spark, data_dir))
    return Target.scratch(spark).gold.materialize("failure_dashboard_cube", cube)


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, failures, failure cost and the most reliable carrier per lane."""
    return lanes.performance(tables.warehouse_shipments(spark, data_dir))


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly volume, failures and cost within and between countries."""
    return lanes.country_flows(tables.warehouse_shipments(spark, data_dir))


def failure_cost_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lanes by failure cost and flag the top lanes that account for 80% of the total."""
    return lanes.cost_pareto(tables.warehouse_shipments(spark, data_dir))


def costliest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive failures per carrier and month."""
    return lanes.costliest_failures(tables.warehouse_shipments(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier, location and month segments with at least 1.5x the overall failure rate."""
    return lanes.hotspots(tables.warehouse_shipments(spark, data_dir))


def transit_time_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, p90 and p99 transit time in days per carrier and month."""
    return timelines.get_transit_time_quantiles(
        tables.warehouse_shipments(spark, data_dir)
    )


def rolling_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and rolling 7- and 28-day failure rates per carrier."""
    return timelines.get_rolling_failure_rates(
        tables.warehouse_shipments(spark, data_dir)
    )


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect carrier outages: consecutive days with failures far above the trailing 28-day baseline."""
    return timelines.detect_outages(tables.warehouse_shipments(spark, data_dir))


def daily_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's in-flight shipments at the end of each day."""
    return timelines.get_in_flight_counts(tables.warehouse_shipments(spark, data_dir))


def open_shipment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments still open after the reporting year by carrier and age band."""
    return timelines.get_open_shipment_aging(
        tables.warehouse_shipments(spark, data_dir)
    )


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and returns after a failure per carrier, with the mean time to delivery."""
    return recovery.get_failure_recovery_stats(tables.shipment_feed(spark, data_dir))


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of carrier metrics, with restatements from late-arriving records."""
    return restatements.get_month_end_snapshots(tables.shipment_feed(spark, data_dir))
