"""Build the star schema and its reports in a target's catalog."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from parcelmill.operators.calendar import DateRange
from parcelmill.parallel import run_concurrently
from parcelmill.plans.warehouse import star
from parcelmill.plans.warehouse.reports import REPORTS, get_report_dependencies
from parcelmill.sources.catalog import Target

TABLES = (*star.DIMENSIONS, star.FACT)
MODELS = (*TABLES, *REPORTS)


def build_gold(
    silver: DataFrame,
    target: Target,
    models: Sequence[str] = MODELS,
    calendar: DateRange = star.REPORTING_YEAR,
) -> None:
    """Fully rebuild the selected Gold models, leaving the others unchanged.

    The fact table looks up its keys in the materialized dimensions, and the reports are views over
    the materialized tables, so a model's dependencies must also be selected or already exist.
    """
    if unknown_models := set(models) - set(MODELS):
        raise ValueError(
            f"Unknown models {sorted(unknown_models)}; choose from {', '.join(MODELS)}."
        )
    gold = target.gold
    dims = star.build_dimensions(silver, calendar, models)
    run_concurrently(
        target.spark, [partial(gold.materialize, *entry) for entry in dims.items()]
    )
    if star.FACT in models:
        fact = star.fact_shipments(silver, read_models(target, star.DIMENSIONS))
        gold.materialize(star.FACT, fact, get_partition_specs()[star.FACT])
    publish_reports(target, [name for name in REPORTS if name in models])


def get_partition_specs() -> dict[str, dict[str, Column]]:
    """Return the partition expressions for each partitioned table.

    The fact table is partitioned by shipment month (e.g. 202603). Rows without a date key share
    a single partition.
    """
    return {star.FACT: {"shipment_month": expr("shipment_date_key div 100")}}


def publish_reports(target: Target, reports: Iterable[str]) -> None:
    """Create or replace the reports as views over the target's Gold tables."""
    for report in reports:
        inputs = read_models(target, get_report_dependencies(report))
        table_names = {model: target.gold.full_name(model) for model in inputs}
        target.gold.publish_view(report, REPORTS[report].format(**table_names))


def read_models(target: Target, names: Iterable[str] = TABLES) -> star.Models:
    """Read the target's dimension and fact tables, keyed by name."""
    return {name: target.gold.table(name) for name in names}


def describe_models(target: Target, models: Sequence[str] = MODELS) -> DataFrame:
    """Read each model from the catalog and return its type, row count and column count."""

    def describe_model(model: str) -> DataFrame:
        df = target.gold.table(model)
        is_view = (
            target.spark.catalog.getTable(target.gold.full_name(model)).tableType
            == "VIEW"
        )
        return df.agg(
            lit(model).alias("model"),
            lit("view" if is_view else "table").alias("kind"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return reduce(DataFrame.union, map(describe_model, models))
