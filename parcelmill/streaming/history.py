"""Shipment status history with validity periods (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from parcelmill import schemas
from parcelmill.operators.duplicates import ascending
from parcelmill.operators.joins import skewed_join
from parcelmill.operators.ordered import OrderedGroups, over_ordered_groups
from parcelmill.plans.cleaning.layers import clean_records
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.sources.workspace import checkpoint
from parcelmill.streaming.job import InboxJob
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.tables import BatchLog, KeyedTable

_KEY_COLUMNS = ["shipment_id"]
_EVENTS_SCHEMA = schemas.build_schema(
    shipment_id=schemas.STRING,
    sent_at=schemas.TIMESTAMP_NTZ,
    record_id=schemas.LONG,
    status=schemas.STRING,
)
_PERIODS_SCHEMA = schemas.build_schema(
    shipment_id=schemas.STRING,
    version=schemas.INT,
    status=schemas.STRING,
    record_id=schemas.LONG,
    valid_from=schemas.TIMESTAMP_NTZ,
    valid_to=schemas.TIMESTAMP_NTZ,
    is_current=schemas.BOOLEAN,
)


def build_status_periods(
    events_df: DataFrame, first_version: Column | int = 1
) -> DataFrame:
    """Collapse each shipment's consecutive same-status events, in `sent_at` order, into periods.

    A duplicate event falls in the same period as its original, so no deduplication is needed.
    """

    def find_status_changes(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        lagged_df = groups.with_previous(df, "status", "previous")
        changes_df = lagged_df.filter(~col("status").eqNullSafe(col("previous")))
        return groups.with_next(
            groups.with_sums(changes_df, {"runs": lit(1)}), "sent_at", "valid_to"
        )

    periods_df = over_ordered_groups(
        events_df, _KEY_COLUMNS, ascending("sent_at", "record_id"), find_status_changes
    )
    derived_cols = {
        "version": (col("running_runs") + first_version - 1).cast("int"),
        "valid_from": col("sent_at"),
        "is_current": col("valid_to").isNull(),
    }
    return periods_df.withColumns(derived_cols).select(*_PERIODS_SCHEMA.names)


class StatusHistory(InboxJob):
    """Rebuilds each shipment's history from the period containing its earliest new event.

    A late-arriving event can split a period, which cannot be recomputed from the periods alone,
    so a narrow log of all usable events is also stored. New events never reduce the number of
    periods, so versions are only upserted, never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, folder, rules)
        self.events = BatchLog(
            spark, f"{folder}/events", _EVENTS_SCHEMA, sorted_by=_KEY_COLUMNS
        )
        self.periods = KeyedTable(
            spark, f"{folder}/periods", _PERIODS_SCHEMA, [*_KEY_COLUMNS, "version"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self.events.write(batch_id, clean_records(batch_df, self.rules))
        batch_keys = KeySet(new_events_df, *_KEY_COLUMNS)
        starts_df = checkpoint(
            _find_rebuild_starts(
                new_events_df, self.periods.read(batch_id, only=batch_keys)
            ),
            "restarts",
        )
        events_df = skewed_join(
            self.events.read(batch_id + 1, only=batch_keys),
            starts_df,
            _KEY_COLUMNS,
            "inner",
        )
        events_df = checkpoint(
            events_df.filter(_event_order_key("sent_at") >= col("since")),
            "status-events",
        )
        self.periods.write(
            batch_id, build_status_periods(events_df, col("first_version"))
        )

    def result(self) -> DataFrame:
        return self.periods.read()


def _find_rebuild_starts(new_events_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Return the start (`since`) and `first_version` of each shipment's first period to rebuild."""
    earliest_df = new_events_df.groupBy(*_KEY_COLUMNS).agg(
        F.min(_event_order_key("sent_at")).alias("earliest")
    )
    period_start = _event_order_key("valid_from")
    preceding_df = skewed_join(periods_df, earliest_df, _KEY_COLUMNS, "inner").filter(
        period_start <= col("earliest")
    )
    last_preceding_df = preceding_df.groupBy(*_KEY_COLUMNS).agg(
        F.max(period_start).alias("start"), F.max("version").alias("version")
    )
    return earliest_df.join(last_preceding_df, _KEY_COLUMNS, "left").select(
        *_KEY_COLUMNS,
        coalesce("start", "earliest").alias("since"),
        coalesce("version", lit(1)).alias("first_version"),
    )


def _event_order_key(timestamp_col: str) -> Column:
    """Return the sort key for a shipment's events: timestamp, then `record_id`."""
    return struct(col(timestamp_col).alias("time"), "record_id")
