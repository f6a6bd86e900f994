"""Statistical modelling jobs over the tables in a data directory.

Models are saved to a new directory in the shared scratch space.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmill.operators.calendar import DateRange
from parcelmill.plans.models.costs import estimate_cost_quantiles
from parcelmill.plans.models.factors import fit_failure_factors
from parcelmill.plans.models.forecast import forecast_failures
from parcelmill.plans.models.predictors import (
    FailureRiskPredictor,
    TransitTimePredictor,
)
from parcelmill.plans.warehouse.star import REPORTING_YEAR
from parcelmill.sources import tables
from parcelmill.sources.workspace import new_scratch_dir

# The predictors are evaluated on the year's last quarter, the forecast on its last four weeks.
HOLDOUT_START = date(2026, 10, 1)
FORECAST_HISTORY = DateRange(REPORTING_YEAR.start, date(2026, 12, 4))

_SHIPMENT_COLUMNS = ["carrier", "origin", "destination", "status"]


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the cost per carrier and status."""
    return estimate_cost_quantiles(tables.warehouse_shipments(spark, data_dir))


def adjusted_failure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier and destination failure factors, each adjusted for the other."""
    return fit_failure_factors(tables.warehouse_shipments(spark, data_dir))


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probability for the last quarter's shipments, training on earlier ones."""
    model = FailureRiskPredictor(new_scratch_dir(spark, "failure-risk"))
    scored_df = model.backtest(
        tables.warehouse_shipments(spark, data_dir), HOLDOUT_START
    )
    return scored_df.select(
        "shipment_id", "shipment_date", *_SHIPMENT_COLUMNS, model.output
    )


def transit_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days in transit for the last quarter's shipments, training on earlier ones."""
    model = TransitTimePredictor(new_scratch_dir(spark, "transit-time"))
    scored_df = model.backtest(
        tables.warehouse_shipments(spark, data_dir), HOLDOUT_START
    )
    return scored_df.select(
        "shipment_id",
        "shipment_date",
        "delivery_date",
        *_SHIPMENT_COLUMNS,
        model.output
    )


def failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual failures per carrier for the year's last four weeks."""
    return forecast_failures(
        tables.warehouse_shipments(spark, data_dir), FORECAST_HISTORY
    )
