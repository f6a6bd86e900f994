"""Maintain the latest state of each shipment and incremental reports over that state.

The latest state is the most recently sent valid record, so late, duplicate and replayed records
are handled without tracking processed record ids. Reports are updated with the delta between the
rows a batch writes and the rows they replace.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, desc, lit, raise_error, when
from pyspark.sql.types import StructType

from parcelmill import schemas
from parcelmill.functions.conditions import all_not_null
from parcelmill.functions.dates import month_start
from parcelmill.functions.numbers import strict_cast
from parcelmill.operators.duplicates import keep_first_per_key
from parcelmill.operators.joins import skewed_join
from parcelmill.operators.metrics import conditional_counts
from parcelmill.parallel import run_concurrently
from parcelmill.plans.analytics.measures import (
    COST_MEASURES,
    matches_measure,
    failure_share,
    measures,
)
from parcelmill.plans.cleaning.layers import to_silver_schema
from parcelmill.plans.cleaning.rules import (
    STANDARD_RULES,
    CleaningRules,
    apply_rules,
    is_usable,
)
from parcelmill.sources.workspace import checkpoint
from parcelmill.streaming.job import InboxJob
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.tables import BatchLog, KeyedTable, TotalsTable
from parcelmill.streaming.validation import REJECTED_SCHEMA, get_rejected_records

_STATE_SCHEMA = schemas.build_schema(
    schemas.SILVER,
    record_id=schemas.LONG,
    sent_at=schemas.TIMESTAMP_NTZ,
    oversized_cost=schemas.DOUBLE,
)


class LatestStatus(InboxJob):
    """Upserts valid records into `shipments` and appends invalid ones to `rejected`.

    A record replaces all rows with its shipment id, even where its values are null. Other rows are
    unchanged. A cost overflow never fails a batch, since a correction may arrive in the next one;
    instead, `result` fails until that cost is superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, job_dir, rules)
        self.shipments = KeyedTable(
            spark, f"{job_dir}/shipments", _STATE_SCHEMA, ["shipment_id"]
        )
        self.rejected = BatchLog(
            spark, f"{job_dir}/rejected", REJECTED_SCHEMA, sorted_by=["record_id"]
        )

    def initialize(self, silver_df: DataFrame) -> DataFrame:
        """Seed the state with a copy of a Silver table and return the stored copy."""
        null_columns = dict.fromkeys(
            ["record_id", "sent_at", "oversized_cost"], lit(None)
        )
        return self.shipments.initialize(silver_df.withColumns(null_columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        steps = [
            partial(step, batch_df, batch_id) for step in (self._merge, self._reject)
        ]
        run_concurrently(self.spark, steps)

    def after_merge(
        self, written_df: DataFrame, previous_df: DataFrame, batch_id: int
    ) -> None:
        """Hook called with the upserted rows and the previous rows for all ids in the batch."""

    def result(self) -> DataFrame:
        """Return the Silver columns and each row's source `record_id` (null if never updated)."""
        cost = coalesce(
            "shipping_cost", strict_cast(col("oversized_cost"), schemas.COST)
        )
        state_df = self.shipments.read().withColumn("shipping_cost", cost)
        return state_df.drop("sent_at", "oversized_cost")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the records that are newer than their shipment's stored state."""
        valid_df = apply_rules(batch_df, self.rules).filter(is_usable())
        batch_keys = KeySet(
            valid_df.select(col("repaired_id").alias("shipment_id")), "shipment_id"
        )
        previous_df = checkpoint(
            self.shipments.read(before=batch_id, only=batch_keys), "stored-states"
        )
        versions_df = previous_df.filter(all_not_null("record_id")).select(
            col("shipment_id").alias("repaired_id"), "sent_at", "record_id"
        )
        candidates_df = valid_df.withColumn("is_new", lit(True)).unionByName(
            versions_df.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        newest_first = [desc("sent_at"), desc("record_id"), asc("is_new")]
        latest_df = keep_first_per_key(
            candidates_df, ["repaired_id"], newest_first
        ).filter("is_new")

        cost = col("shipping_cost").try_cast(schemas.COST)
        oversized_cost = when(cost.isNull(), col("shipping_cost"))
        latest_df = latest_df.withColumns(
            {"shipping_cost": cost, "oversized_cost": oversized_cost}
        )
        state_df = to_silver_schema(
            latest_df, self.rules, "record_id", "sent_at", "oversized_cost"
        )
        self.after_merge(
            self.shipments.write(batch_id, state_df), previous_df, batch_id
        )

    def _reject(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append invalid records, deduplicated by `record_id` within and across batches."""
        rejected_df = get_rejected_records(batch_df, self.rules)
        existing_df = self.rejected.read(
            before=batch_id, only=KeySet(rejected_df, "record_id")
        )
        deduplicated_df = rejected_df.dropDuplicates(["record_id"])
        self.rejected.write(
            batch_id, deduplicated_df.join(existing_df, "record_id", "left_anti")
        )


class _IncrementalReportJob(LatestStatus):
    """Also maintains aggregate measures per shipment group, writing only the affected groups."""

    groups: StructType
    figures: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, job_dir, rules)
        self._costs = [name for name in self.figures if name in COST_MEASURES]
        column_types = {
            **{name: schemas.LONG for name in self.figures},
            **{name: schemas.COST_TOTAL for name in self._costs},
            **{f"{name}_rows": schemas.LONG for name in (*self._costs, "oversized")},
        }
        report_schema = schemas.build_schema(self.groups, **column_types)
        self.report = TotalsTable(
            spark, f"{job_dir}/report", report_schema, self.groups.names
        )

    def initialize(self, silver_df: DataFrame) -> DataFrame:
        initial_df = super().initialize(silver_df)
        self.report.initialize(self._totals(_with_sign(initial_df, 1)))
        return initial_df

    def after_merge(
        self, written_df: DataFrame, previous_df: DataFrame, batch_id: int
    ) -> None:
        replaced_df = skewed_join(
            previous_df, written_df.select("shipment_id"), ["shipment_id"], "left_semi"
        )
        self.report.add(
            batch_id,
            self._totals(_with_sign(written_df, 1).union(_with_sign(replaced_df, -1))),
        )

    def result(self) -> DataFrame:
        overflow_error = raise_error(
            lit(f"A current cost does not fit {schemas.COST.simpleString()}")
        )
        overflow_guard = when(col("oversized_rows") > 0, overflow_error)
        # A cost total is null, not 0, once its last row with a non-null cost has been retracted.
        cost_columns = {
            n: overflow_guard.when(col(f"{n}_rows") > 0, col(n)) for n in self._costs
        }
        non_empty_df = self.report.read().filter(col("total_shipments") > 0)
        return non_empty_df.withColumns(cost_columns).select(
            *self.groups.names, *self.figures
        )

    def _totals(self, df: DataFrame) -> DataFrame:
        has_cost = col("shipping_cost").isNotNull()
        sign = col("sign")
        count_conditions = {
            f"{name}_rows": matches_measure(name) & has_cost for name in self._costs
        }
        count_conditions["oversized_rows"] = all_not_null("oversized_cost")
        with_month_df = df.withColumn("month_start", month_start("shipment_date"))
        grouped = with_month_df.filter(
            all_not_null("status", *self.groups.names)
        ).groupBy(*self.groups.names)
        return grouped.agg(
            *measures(*self.figures, weight=sign),
            *conditional_counts(count_conditions, sign),
        )


class MonthlyPerformance(_IncrementalReportJob):
    """Aggregates shipment outcomes and costs by dispatch month and carrier."""

    groups = schemas.build_schema(month_start=schemas.DATE, carrier=schemas.STRING)
    figures = (
        "total_shipments",
        "failed_shipments",
        "delivered_shipments",
        "failed_shipping_cost",
        "successful_shipping_cost",
    )


class CarrierFailures(_IncrementalReportJob):
    """Aggregates open and failed shipments by carrier, counting each shipment once."""

    groups = schemas.build_schema(carrier=schemas.STRING)
    figures = (
        "total_shipments",
        "open_shipments",
        "failed_shipments",
        "failed_shipping_cost",
    )

    def result(self) -> DataFrame:
        return super().result().withColumn("failure_share", failure_share())


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumns(
        {"sign": lit(sign), "shipping_cost": col("shipping_cost") * sign}
    )
