"""Data catalog for a run, with the metadata and location of each layer and model."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from parcelmill.operators.calendar import DateRange
from parcelmill.operators.checks import ERROR, PASS, WARN
from parcelmill.plans.cleaning import export, layers
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.plans.warehouse import gold, refresh, star
from parcelmill.plans.warehouse.expectations import SOURCE
from parcelmill.plans.warehouse.reports import REPORTS
from parcelmill.sources.catalog import Target

CATALOG = "stage_catalog"

_VERDICT_COUNT_COLUMNS = {
    "checks_passed": PASS,
    "checks_warned": WARN,
    "checks_failed": ERROR,
}


def build_run_catalog(
    csv_dir: str,
    target: Target,
    owner: str,
    rules: CleaningRules = STANDARD_RULES,
    calendar: DateRange = star.REPORTING_YEAR,
) -> DataFrame:
    """Write and return one catalog row per dataset of the target's completed run over `csv_dir`.

    Staging is never materialised, so it is registered as a temporary view in this session.
    """
    spark = target.spark
    outputs = refresh.get_completed_run_outputs(csv_dir, target, rules, calendar)
    bronze = export.select_bronze_rows(spark.read.parquet(outputs.parsed))
    staging_view = f"{target.prefix}_staging"
    layers.build_staging(bronze, rules).createOrReplaceTempView(staging_view)
    gold.publish_reports(target, REPORTS)

    def build_entry(
        dataset: str, dataset_format: str, df: DataFrame, location: str
    ) -> DataFrame:
        return df.agg(
            lit(dataset).alias("dataset"),
            lit("gold" if dataset in gold.MODELS else dataset).alias("layer"),
            lit(dataset_format).alias("format"),
            count("*").alias("row_count"),
            lit(",".join(df.columns)).alias("column_names"),
            lit(location).alias("location"),
        )

    entries = [
        build_entry("bronze", "csv", bronze, csv_dir),
        build_entry("staging", "view", spark.table(staging_view), staging_view),
        build_entry(
            "quarantine",
            "parquet",
            spark.read.parquet(outputs.quarantine),
            outputs.quarantine,
        ),
        build_entry(
            "silver", "parquet", spark.read.parquet(outputs.silver), outputs.silver
        ),
    ]
    for model in gold.MODELS:
        dataset_format = "table" if model in gold.TABLES else "view"
        entries.append(
            build_entry(
                model,
                dataset_format,
                target.gold.table(model),
                target.gold.full_name(model),
            )
        )

    entries_df = reduce(DataFrame.union, entries)
    catalog_df = entries_df.join(_count_verdicts(target), "dataset", "left").fillna(0)
    metadata_columns = catalog_df.drop("location").columns
    catalog_df = catalog_df.select(
        *metadata_columns, lit(owner).alias("owner"), "location"
    )
    return target.audit.materialize(CATALOG, catalog_df.repartition(1))


def _count_verdicts(target: Target) -> DataFrame:
    verdicts_df = target.audit.table(refresh.VERDICTS_TABLE).replace(
        SOURCE, "silver", "table_name"
    )
    count_aggs = [
        count_if(col("verdict") == verdict).cast("int").alias(name)
        for name, verdict in _VERDICT_COUNT_COLUMNS.items()
    ]
    return verdicts_df.groupBy(col("table_name").alias("dataset")).agg(*count_aggs)
