"""Load the cleaning job's Parquet outputs into a target's catalog tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from parcelmill import schemas
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning.export import Outputs
from parcelmill.sources.catalog import Namespace, Target

TABLE = "shipments"


def load_layers(
    staged_paths: Outputs, target: Target, version: str = "current"
) -> DataFrame:
    """Load Silver and quarantine into their namespaces and return load statistics per table.

    Reloading the same files is idempotent; see `Namespace.load_table`.
    """

    def load_layer(
        layer: str, namespace: Namespace, path: str, schema: StructType
    ) -> DataFrame:
        file_row_count = namespace.load_table(TABLE, path, schema, version)
        return namespace.table(TABLE).agg(
            lit(layer).alias("table_name"),
            lit(file_row_count).cast("long").alias("file_rows"),
            count("*").alias("loaded_rows"),
            count_distinct("shipment_id").alias("distinct_ids"),
            F.min("shipment_date").alias("first_shipment_date"),
            F.max("shipment_date").alias("last_shipment_date"),
        )

    silver_stats, quarantine_stats = run_concurrently(
        target.spark,
        [
            lambda: load_layer(
                "silver", target.silver, staged_paths.silver, schemas.SILVER
            ),
            lambda: load_layer(
                "quarantine",
                target.quarantine,
                staged_paths.quarantine,
                schemas.QUARANTINE,
            ),
        ],
    )
    return silver_stats.union(quarantine_stats)


def read_silver(target: Target) -> DataFrame:
    return target.silver.table(TABLE)
