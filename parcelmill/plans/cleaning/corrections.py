"""Retroactive Silver corrections from rule changes or rows resent by the source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from parcelmill import schemas
from parcelmill.operators.joins import skewed_join
from parcelmill.plans.cleaning import layers
from parcelmill.plans.cleaning.export import Outputs
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.sources.parquet import (
    is_complete,
    read_parquet,
    materialize_parquet,
    write_parquet,
)
from parcelmill.sources.workspace import checkpoint

RELEASED_SCHEMA = schemas.build_schema(schemas.SILVER, quarantined_rows=schemas.LONG)


def diff_silver(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the shipments `added`, `changed` or `removed` between two versions of Silver."""

    def pack_as_struct(silver: DataFrame, name: str) -> DataFrame:
        return silver.select("shipment_id", struct(*schemas.SILVER.names).alias(name))

    before, after = col("old"), col("new")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    joined = pack_as_struct(old, "old").join(
        pack_as_struct(new, "new"), "shipment_id", "full"
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        "shipment_id",
        change_kind.alias("change_kind"),
        before.status.alias("old_status"),
        after.status.alias("new_status"),
        before.delivery_date.alias("old_delivery_date"),
        after.delivery_date.alias("new_delivery_date"),
    )


def replay(
    resent: DataFrame,
    outputs: Outputs,
    name: str,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Append valid resent shipments to Silver if they are in quarantine and not already in Silver.

    Quarantine and existing Silver rows are never modified. Results are first staged under
    `replays/<name>`: `released` has the Silver rows, which are also returned, and `held` has all other
    resent rows in raw form. Reruns with the same name only insert rows an interrupted run missed.
    """
    spark = resent.sparkSession
    replay_dir = f"{outputs.folder}/replays/{name}"
    silver = read_parquet(spark, outputs.silver, schemas.SILVER)
    if not is_complete(spark, f"{replay_dir}/held"):
        quarantine = read_parquet(spark, outputs.quarantine, schemas.QUARANTINE)
        _stage_replay(resent, silver, quarantine, replay_dir, rules)

    released = read_parquet(spark, f"{replay_dir}/released", RELEASED_SCHEMA)
    new_rows = released.join(
        _filter_by_ids(silver, released), "shipment_id", "left_anti"
    )
    write_parquet(new_rows.select(*schemas.SILVER.names), outputs.silver, mode="append")
    return released


def _stage_replay(
    resent: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    replay_dir: str,
    rules: CleaningRules,
) -> None:
    routed = checkpoint(layers.route_rows(resent, rules), "resent")
    valid = layers.to_silver_schema(routed.filter("in_silver"), rules)
    quarantine_counts = _filter_by_ids(quarantine, valid).groupBy("shipment_id").count()
    new_rows = valid.join(_filter_by_ids(silver, valid), "shipment_id", "left_anti")
    released = new_rows.join(
        quarantine_counts.withColumnRenamed("count", "quarantined_rows"), "shipment_id"
    )

    released_keys = materialize_parquet(released, f"{replay_dir}/released").select(
        col("shipment_id").alias("repaired_id"), lit(True).alias("in_silver")
    )
    held = skewed_join(routed, released_keys, ["repaired_id", "in_silver"], "left_anti")
    materialize_parquet(held.select(*schemas.BRONZE.names), f"{replay_dir}/held")


def _filter_by_ids(layer: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join a large layer's IDs to `lookup`, without shuffling the layer if `lookup` is small."""
    join_keys = ["shipment_id"]
    return skewed_join(
        layer.select(join_keys), lookup.select(join_keys), join_keys, "left_semi"
    )
