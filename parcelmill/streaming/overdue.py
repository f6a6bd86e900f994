"""Alerts for shipments that stay open past their deadline."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from parcelmill import schemas, statuses
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning.layers import clean_records
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.sources.workspace import checkpoint
from parcelmill.statuses import has_status
from parcelmill.streaming.job import InboxJob
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.tables import BatchLog, KeyedTable

_KEY_COLUMNS = ["shipment_id"]
_STATE_SCHEMA = schemas.build_schema(
    shipment_id=schemas.STRING,
    opened_at=schemas.TIMESTAMP_NTZ,
    record_id=schemas.LONG,
    status=schemas.STRING,
    carrier=schemas.STRING,
    closed_at=schemas.TIMESTAMP_NTZ,
)
_ALERT_SCHEMA = schemas.build_schema(
    shipment_id=schemas.STRING,
    carrier=schemas.STRING,
    opened_at=schemas.TIMESTAMP_NTZ,
    due_at=schemas.TIMESTAMP_NTZ,
    closed_at=schemas.TIMESTAMP_NTZ,
)


class OverdueAlerts(InboxJob):
    """Raises an alert when a shipment whose first record is open has not closed by its deadline.

    Event time is the maximum `sent_at` across the feed, so a shipment with no new records can still
    become overdue. Late records can update or retract an alert, which is why this uses state tables
    instead of watermark timers.
    """

    allowed = timedelta(days=9)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        job_dir: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, job_dir, rules)
        self.clock = BatchLog(
            spark,
            f"{job_dir}/clock",
            schemas.build_schema(sent_at=schemas.TIMESTAMP_NTZ),
        )
        self.watched = KeyedTable(
            spark, f"{job_dir}/watched", _STATE_SCHEMA, _KEY_COLUMNS
        )
        # Secondary index of open shipments, sorted by due date.
        deadline_schema = schemas.build_schema(
            due_day=schemas.DATE,
            due_at=schemas.TIMESTAMP_NTZ,
            shipment_id=schemas.STRING,
        )
        self.deadlines = BatchLog(
            spark, f"{job_dir}/deadlines", deadline_schema, sorted_by=["due_day"]
        )
        alert_table_schema = schemas.build_schema(
            _ALERT_SCHEMA, is_withdrawn=schemas.BOOLEAN
        )
        self.alerts = KeyedTable(
            spark, f"{job_dir}/alerts", alert_table_schema, _KEY_COLUMNS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.clock.write(batch_id, batch_df.agg(F.max("sent_at").alias("sent_at")))
        previous_time = self._time(before=batch_id)
        current_time = self._time(before=batch_id + 1)
        cleaned_df = clean_records(batch_df, self.rules)
        # Parquet predicate pushdown works on dates, but not on TIMESTAMP_NTZ.
        in_date_range = col("due_day").between(
            previous_time.cast("date"), current_time.cast("date")
        )
        is_newly_due = in_date_range & col("due_at").between(
            previous_time, current_time
        )
        newly_due_df = self.deadlines.read(before=batch_id).filter(is_newly_due)
        affected_keys = KeySet(
            cleaned_df.select(_KEY_COLUMNS).union(newly_due_df.select(_KEY_COLUMNS)),
            *_KEY_COLUMNS,
        )

        state_df = checkpoint(
            _merge_state(self.watched.read(batch_id, only=affected_keys), cleaned_df),
            "watched",
        )
        changed_df = state_df.filter("is_changed")
        due_at = col("opened_at") + self.allowed
        deadlines_df = changed_df.withColumns(
            {"due_at": due_at, "due_day": due_at.cast("date")}
        )
        active_alerts_df = self._standing(
            self.alerts.read(batch_id, only=affected_keys)
        )
        writes = {
            self.watched: changed_df,
            self.deadlines: deadlines_df.filter(
                has_status(*statuses.OPEN) & (due_at >= current_time)
            ),
            self.alerts: _get_alert_changes(
                active_alerts_df, self._overdue(state_df, current_time)
            ),
        }
        run_concurrently(
            self.spark,
            [partial(table.write, batch_id, df) for table, df in writes.items()],
        )

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self._standing(self.alerts.read())

    def _time(self, before: int) -> Column:
        max_sent_at = (
            self.clock.read(before).agg(F.max("sent_at").cast("string")).first()[0]
        )
        return lit(max_sent_at).cast(schemas.TIMESTAMP_NTZ)

    def _overdue(self, state_df: DataFrame, current_time: Column) -> DataFrame:
        due_at = col("opened_at") + self.allowed
        not_closed_in_time = col("closed_at").isNull() | (col("closed_at") > due_at)
        overdue_df = state_df.filter(
            has_status(*statuses.OPEN) & not_closed_in_time & (due_at < current_time)
        )
        return overdue_df.withColumn("due_at", due_at).select(*_ALERT_SCHEMA.names)

    @staticmethod
    def _standing(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.filter(~col("is_withdrawn")).drop("is_withdrawn")


def _merge_state(state_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each shipment's earliest record and close time, with `is_changed` set if it has new records."""
    closed_at = when(~has_status(*statuses.OPEN), col("sent_at"))
    incoming_df = records_df.withColumns(
        {"opened_at": col("sent_at"), "closed_at": closed_at}
    )
    combined_df = state_df.withColumn("is_changed", lit(False)).union(
        incoming_df.select(*_STATE_SCHEMA.names, lit(True))
    )
    merged_df = combined_df.groupBy(*_KEY_COLUMNS).agg(
        F.min(struct("opened_at", "record_id", "status", "carrier")).alias("first"),
        F.min("closed_at").alias("closed_at"),
        bool_or("is_changed").alias("is_changed"),
    )
    return merged_df.select(*_KEY_COLUMNS, "first.*", "closed_at", "is_changed")


def _get_alert_changes(active_alerts_df: DataFrame, overdue_df: DataFrame) -> DataFrame:
    """Return new, updated and retracted alerts, omitting unchanged ones to avoid rewriting them."""
    alert = struct(*_ALERT_SCHEMA.names)
    old = col("old")
    new = col("new")
    joined_df = active_alerts_df.select(*_KEY_COLUMNS, alert.alias("old")).join(
        overdue_df.select(*_KEY_COLUMNS, alert.alias("new")), _KEY_COLUMNS, "full"
    )
    updates_df = joined_df.filter(~old.eqNullSafe(new)).withColumn(
        "alert", coalesce(new, old)
    )
    return updates_df.select("alert.*", new.isNull().alias("is_withdrawn"))
