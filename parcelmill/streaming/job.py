"""Base classes for streaming jobs that read from an inbox directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelmill import schemas
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.sources import files
from parcelmill.sources.workspace import short_lived_stashes, checkpoint
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.tables import BatchLog


class InboxJob(ABC):
    """Processes each new file in `inbox` once, storing its checkpoint and tables in `folder`.

    Both directories must be on shared storage. A new instance with the same directories resumes
    from the last checkpoint. By default the inbox contains feed records as Parquet.
    """

    # Compact periodically, since reads open one directory per batch since the last snapshot.
    compact_every = 50

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self.rules = rules

    def source(self) -> DataFrame:
        return (
            files.file_stream_reader(self.spark)
            .schema(schemas.FEED)
            .parquet(self.inbox)
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the job's main table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Poll the inbox at an interval such as `1 minute`; if unset, process the backlog and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stashes(self.spark):
                self.apply(batch_df, batch_id)
                if (batch_id + 1) % self.compact_every == 0:
                    self.compact()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.source().writeStream.foreachBatch(process_batch).trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self) -> None:
        """Process all available files and wait for completion."""
        self.start().awaitTermination()

    def compact(self) -> None:
        """Compact each table's batches into a snapshot. A running job does this automatically."""
        for table in vars(self).values():
            if isinstance(table, BatchLog):
                table.compact()


class DeduplicatingJob(InboxJob):
    """Deduplicates redelivered records by `record_id`, for jobs that append or count.

    Late records must always be accepted and duplicates always dropped, so no watermark can expire
    an ID. Seen IDs are stored in a table to avoid unbounded streaming state. IDs increase over
    time, so Parquet statistics let each batch skip most of that table.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, folder, rules)
        id_schema = schemas.build_schema(record_id=schemas.LONG)
        self.seen = BatchLog(
            spark, f"{folder}/seen", id_schema, sorted_by=id_schema.names
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.seen.read(before=batch_id, only=KeySet(batch_df, "record_id"))
        unseen_df = batch_df.dropDuplicates(["record_id"]).join(
            seen_df, "record_id", "left_anti"
        )
        records_df = checkpoint(unseen_df, "new-records")
        run_concurrently(
            self.spark,
            [
                lambda: self.apply_new(records_df, batch_id),
                lambda: self.seen.write(batch_id, records_df),
            ],
        )

    @abstractmethod
    def apply_new(self, records_df: DataFrame, batch_id: int) -> None:
        """Like `apply`, but receives only deduplicated records not seen in earlier batches."""
