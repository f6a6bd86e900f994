"""SQL definitions of the two published reports.

The reports use Spark SQL because catalog views require it; the same queries also run on
DataFrames. Both pre-aggregate the fact table by its foreign keys to keep the dimension joins small.
"""

from string import Formatter

from pyspark.sql import DataFrame

from parcelmill.functions.numbers import percent_sql
from parcelmill.plans.warehouse.star import FACT, Models
from parcelmill.statuses import DELIVERED, FAILED


def _labelled_aggregates_sql(*keys: str) -> str:
    group_by = ", ".join([*keys, "carrier_key", "status_key"])
    return f"""(
        SELECT {group_by}, count(*) AS shipments, sum(shipping_cost) AS cost
        FROM {{fact_shipments}} GROUP BY {group_by}
    )
    JOIN (SELECT * FROM {{dim_carrier}} WHERE carrier IS NOT NULL) USING (carrier_key)
    JOIN (SELECT * FROM {{dim_status}} WHERE status IS NOT NULL) USING (status_key)"""


def _status_count_sql(status: str) -> str:
    return f"sum(if(status = '{status}', shipments, 0))"


def _status_cost_sql(status: str) -> str:
    return f"CAST(sum(cost) FILTER (WHERE status = '{status}') AS DECIMAL(17, 2))"


REPORTS = {
    "carrier_failure_summary": f"""
        SELECT carrier,
            sum(shipments) AS total_shipments_by_carrier,
            {_status_count_sql(FAILED)} AS failed_shipments,
            {_status_cost_sql(FAILED)} AS failed_shipping_cost_by_carrier,
            {percent_sql(_status_count_sql(FAILED), "sum(shipments)")} AS failure_rate_by_carrier
        FROM {_labelled_aggregates_sql()}
        GROUP BY carrier""",
    "shipment_performance": f"""
        SELECT month, month_name, carrier,
            sum(shipments) AS total_shipments,
            {_status_count_sql(FAILED)} AS failed_shipments,
            {_status_count_sql(DELIVERED)} AS delivered_shipments,
            {_status_cost_sql(FAILED)} AS failed_shipping_cost,
            {_status_cost_sql(DELIVERED)} AS successful_shipping_cost
        FROM {_labelled_aggregates_sql("shipment_date_key")}
        JOIN {{dim_date}} ON date_key = shipment_date_key
        GROUP BY month, month_name, carrier""",
}


def get_report_dependencies(report: str) -> list[str]:
    """Return the names of the models referenced in a report's SQL."""
    return [model for _, model, _, _ in Formatter().parse(REPORTS[report]) if model]


def run_report(report: str, models: Models) -> DataFrame:
    """Run a report on dimension and fact DataFrames, which need not be materialized."""
    inputs = {model: models[model] for model in get_report_dependencies(report)}
    return models[FACT].sparkSession.sql(REPORTS[report], **inputs)
