"""Record-level streaming jobs for validation, fact loading and data quality monitoring."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from parcelmill import schemas
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning import layers
from parcelmill.plans.cleaning.rules import (
    STANDARD_RULES,
    CleaningRules,
    apply_rules,
    is_usable,
)
from parcelmill.plans.warehouse import star
from parcelmill.streaming.job import DeduplicatingJob
from parcelmill.streaming.tables import BatchLog, TotalsTable

CLEANED_SCHEMA = schemas.build_schema(schemas.ENVELOPE, schemas.SILVER)
REJECTED_SCHEMA = schemas.build_schema(
    schemas.FEED, repaired_id=schemas.STRING, verdict=schemas.STRING
)

_DAILY_QUALITY_SCHEMA = schemas.build_schema(
    sent_day=schemas.DATE,
    records=schemas.LONG,
    invalid_id_records=schemas.LONG,
    missing_date_records=schemas.LONG,
    bad_records=schemas.LONG,
    late_records=schemas.LONG,
)


def get_rejected_records(records_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw invalid records, with the first matching rejection reason in `verdict`."""
    rejection_reason = (
        when(col("invalid_id"), "invalid_id")
        .when(col("missing_date"), "missing_date")
        .otherwise("unknown_status")
    )
    invalid_df = apply_rules(records_df, rules).filter(~is_usable())
    return invalid_df.withColumn("verdict", rejection_reason).select(
        *REJECTED_SCHEMA.names
    )


class Validation(DeduplicatingJob):
    """Appends cleaned valid records to `silver` and raw invalid records to `quarantine`."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, job_dir, rules)
        self.silver = BatchLog(spark, f"{job_dir}/silver", CLEANED_SCHEMA)
        self.quarantine = BatchLog(spark, f"{job_dir}/quarantine", REJECTED_SCHEMA)

    def apply_new(self, records_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self.silver.write(
                    batch_id, layers.clean_records(records_df, self.rules)
                ),
                lambda: self.quarantine.write(
                    batch_id, get_rejected_records(records_df, self.rules)
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return the validation result for every record in Silver and quarantine."""
        valid_df = self.silver.read().select(
            "record_id",
            "shipment_id",
            lit("trusted").alias("verdict"),
            "status",
            "delivery_date",
            "shipping_cost",
        )
        rejected_df = self.quarantine.read().select(
            "record_id", col("repaired_id").alias("shipment_id"), "verdict"
        )
        return valid_df.unionByName(rejected_df, allowMissingColumns=True)


class FactRows(DeduplicatingJob):
    """Appends valid records to a fact table, looking up keys in the given stored dimensions."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        dims: star.Models,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, job_dir, rules)
        self.dims = dims
        fact_schema = schemas.build_schema(
            schemas.build_schema(record_id=schemas.LONG), schemas.FACT
        )
        self.fact = BatchLog(spark, f"{job_dir}/fact", fact_schema)

    def apply_new(self, records_df: DataFrame, batch_id: int) -> None:
        cleaned_df = layers.clean_records(records_df, self.rules)
        self.fact.write(
            batch_id, star.fact_shipments(cleaned_df, self.dims, "record_id")
        )

    def result(self) -> DataFrame:
        return self.fact.read()


class QualityMonitor(DeduplicatingJob):
    """Counts defects and late arrivals by send date; a late record updates the day it was sent."""

    late_after = timedelta(hours=24)
    alert_above_percent = 10

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, job_dir, rules)
        self.days = TotalsTable(
            spark, f"{job_dir}/days", _DAILY_QUALITY_SCHEMA, ["sent_day"]
        )

    def apply_new(self, records_df: DataFrame, batch_id: int) -> None:
        late_cutoff = col("sent_at") + self.late_after
        grouped_by_day = apply_rules(records_df, self.rules).groupBy(
            col("sent_at").cast("date").alias("sent_day")
        )
        counts_df = grouped_by_day.agg(
            count("*").alias("records"),
            count_if("invalid_id").alias("invalid_id_records"),
            count_if("missing_date").alias("missing_date_records"),
            count_if(layers.is_defective()).alias("bad_records"),
            count_if(col("received_at") > late_cutoff).alias("late_records"),
        )
        self.days.add(batch_id, counts_df)

    def result(self) -> DataFrame:
        is_alert = col("bad_records") * 100 > col("records") * self.alert_above_percent
        return self.days.read().withColumn("is_alert", is_alert)
