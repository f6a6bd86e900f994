"""Incrementally update Silver and quarantine as CSV files arrive, processing each file once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, lit, struct, when

from parcelmill import schemas
from parcelmill.functions.numbers import strict_cast
from parcelmill.operators.duplicates import keep_first_per_key, flag_first_per_key
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning import export, layers
from parcelmill.plans.cleaning.rules import (
    STANDARD_RULES,
    CleaningRules,
    apply_rules,
    is_usable,
    dedup_order,
)
from parcelmill.sources import csv
from parcelmill.sources.parquet import read_parquet
from parcelmill.sources.workspace import checkpoint
from parcelmill.streaming.job import InboxJob
from parcelmill.streaming.keys import KeySet
from parcelmill.streaming.tables import BatchLog, KeyedTable

_KEY_COLUMNS = ["shipment_id"]


class IncrementalCleaning(InboxJob):
    """Produces the same layers as a full batch run, regardless of file arrival order.

    New rows can affect only two existing rows per ID: the first in deduplication order, which is
    exempt from the duplicate rule, and the first usable row, which is in Silver. Both are stored
    with their raw values and deduplicated against each batch. Quarantined rows are never
    reinstated, so quarantine is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        rules: CleaningRules = STANDARD_RULES,
    ):
        super().__init__(spark, inbox, folder, rules)
        silver_schema = schemas.build_schema(schemas.SILVER, raw=schemas.BRONZE)
        first_rows_schema = schemas.build_schema(
            shipment_id=schemas.STRING, raw=schemas.BRONZE
        )
        self.silver = KeyedTable(spark, f"{folder}/silver", silver_schema, _KEY_COLUMNS)
        self.first_rows = KeyedTable(
            spark, f"{folder}/first_rows", first_rows_schema, _KEY_COLUMNS
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", schemas.QUARANTINE)

    def source(self) -> DataFrame:
        return csv.read_lines(self.spark, self.inbox, streaming=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        csv.check_no_hidden_files(self.spark, self.inbox)
        bronze_df = export.ingest(
            batch_df, export.Outputs(f"{self.folder}/ingested/{batch_id}")
        )
        batch_keys = KeySet(
            apply_rules(bronze_df, self.rules).selectExpr("repaired_id AS shipment_id"),
            *_KEY_COLUMNS,
        )
        silver_candidates_df = self._contenders(
            bronze_df, self.silver.read(before=batch_id, only=batch_keys)
        )
        first_row_candidates_df = self._contenders(
            bronze_df, self.first_rows.read(before=batch_id, only=batch_keys)
        )
        upserted_df, _ = run_concurrently(
            self.spark,
            [
                lambda: self._merge_silver(silver_candidates_df, batch_id),
                lambda: self._merge_quarantine(first_row_candidates_df, batch_id),
            ],
        )
        self.after_merge(upserted_df, batch_id)

    def after_merge(self, upserted_df: DataFrame, batch_id: int) -> None:
        """Hook called with the batch's upserted Silver rows after both layers are written."""

    def result(self) -> DataFrame:
        """Return the Silver table. A cost overflow fails here unless its row was superseded."""
        cost = strict_cast(col("raw.shipping_cost"), schemas.COST)
        return self.silver.read().withColumn("shipping_cost", cost).drop("raw")

    def malformed_lines(self) -> DataFrame:
        all_batch_paths = export.Outputs(f"{self.folder}/ingested/*")
        return read_parquet(
            self.spark, all_batch_paths.malformed, schemas.MALFORMED_LINES
        )

    def _contenders(self, bronze_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Union new and existing rows for the same IDs, flagged by `is_new`, and apply the rules."""
        existing_raw_df = existing_df.select("raw.*", lit(False))
        return apply_rules(
            bronze_df.withColumn("is_new", lit(True)).union(existing_raw_df), self.rules
        )

    def _merge_silver(self, candidates_df: DataFrame, batch_id: int) -> DataFrame:
        usable_df = candidates_df.filter(is_usable())
        deduped_df = keep_first_per_key(
            usable_df, ["repaired_id"], [*dedup_order(), asc("is_new")]
        )
        upserts_df = deduped_df.filter("is_new").withColumn(
            "raw", struct(*schemas.BRONZE.names)
        )
        upserts_df = upserts_df.withColumn(
            "shipping_cost", col("shipping_cost").try_cast(schemas.COST)
        )
        return self.silver.write(
            batch_id, layers.to_silver_schema(upserts_df, self.rules, "raw")
        )

    def _merge_quarantine(self, candidates_df: DataFrame, batch_id: int) -> None:
        is_new = col("is_new")
        is_first = col("is_first")
        order_by = [*dedup_order(), is_new.asc()]
        flagged_df = flag_first_per_key(
            candidates_df, ["repaired_id"], order_by, {"is_first": lit(True)}
        )
        flagged_df = checkpoint(flagged_df, "contenders")

        # Quarantine invalid rows on arrival, and valid rows as soon as they become duplicates.
        rejected_df = flagged_df.filter(
            when(layers.is_defective(), is_new).otherwise(~is_first)
        )
        first_rows_df = flagged_df.filter(
            is_new & is_first & ~col("invalid_id")
        ).select(
            col("repaired_id").alias("shipment_id"),
            struct(*schemas.BRONZE.names).alias("raw"),
        )
        self.quarantine.write(batch_id, layers.to_quarantine_schema(rejected_df))
        self.first_rows.write(batch_id, first_rows_df)
