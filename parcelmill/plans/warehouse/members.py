"""Incrementally load new dimension members from incoming records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from parcelmill.functions.keys import surrogate_key
from parcelmill.operators.dimensions import union_members
from parcelmill.operators.joins import ensure_size_stats
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning.layers import clean_records
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.plans.warehouse import star
from parcelmill.plans.warehouse.star import LOCATION, MODEL_OF_COLUMN
from parcelmill.sources.catalog import Namespace, Target

LEDGER_TABLE = "added_members"

_MEMBER_KEYS = ["model", "member"]


def add_members(
    records: DataFrame,
    silver: DataFrame,
    target: Target,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Insert new members from valid records into the dimensions built from `silver`.

    New members are written to a ledger table first, then inserted into the dimensions if missing,
    which makes repeated or resumed runs idempotent. Existing rows are never updated.
    Returns the ledger.
    """
    gold = target.gold
    # The location dimension does not store the original place names, so read them from Silver.
    places = ensure_size_stats(
        union_members(silver, list(star.PLACE_ROLES), "place"), "places"
    )
    existing_members = places.select(_member_struct(LOCATION, "place"))
    for attribute in star.ATTRIBUTES:
        model = MODEL_OF_COLUMN[attribute]
        existing_members = existing_members.union(
            gold.table(model).select(_member_struct(model, attribute))
        )

    new_members = _get_incoming_members(records, rules).join(
        existing_members.select("entry.*"), _MEMBER_KEYS, "left_anti"
    )
    if gold.has(LEDGER_TABLE):
        previous_ledger = gold.table(LEDGER_TABLE)
        new_members = previous_ledger.unionByName(
            new_members.join(previous_ledger, _MEMBER_KEYS, "left_anti")
        )
    ledger = gold.materialize(LEDGER_TABLE, new_members)

    def select_members(model: str, column: str) -> DataFrame:
        return ledger.filter(col("model") == model).select(col("member").alias(column))

    expected_rows = {
        model: star.build_attribute_dimension(select_members(model, column), column)
        for column, model in MODEL_OF_COLUMN.items()
        if model != LOCATION
    }
    all_places = places.union(select_members(LOCATION, "place")).distinct()
    expected_rows[LOCATION] = star.with_location_columns(all_places).drop("place")
    run_concurrently(
        target.spark,
        [partial(_insert_missing, gold, *entry) for entry in expected_rows.items()],
    )
    return ledger


def _member_struct(model: str, column: str) -> Column:
    return struct(lit(model).alias("model"), col(column).alias("member")).alias("entry")


def _get_incoming_members(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return each member in the valid records with its surrogate key and earliest `received_at`."""
    member_structs = array(
        *[_member_struct(model, column) for column, model in MODEL_OF_COLUMN.items()]
    )
    members = (
        clean_records(records, rules)
        .select(inline(member_structs), "received_at")
        .dropna()
    )
    first_seen = members.groupBy("model", "member").agg(
        F.min("received_at").alias("first")
    )
    member_key = when(col("model") == LOCATION, col("location_key")).otherwise(
        surrogate_key(col("member"))
    )
    return star.with_location_columns(
        first_seen.withColumn("place", col("member"))
    ).select(
        "model",
        "member",
        member_key.alias("member_key"),
        col("first").alias("first_received_at"),
    )


def _insert_missing(gold: Namespace, model: str, wanted: DataFrame) -> None:
    # Use exceptAll to preserve duplicates: two spellings of a place can produce identical rows,
    # and the dimension keeps one row per spelling.
    wanted.exceptAll(gold.table(model)).write.insertInto(gold.full_name(model))
