"""Reconcile dropped, duplicated and missing rows between the source data and the reports."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    trim,
    try_divide,
    when,
)

from parcelmill.functions.conditions import all_not_null
from parcelmill.operators.calendar import DateRange
from parcelmill.plans.cleaning import layers
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.plans.warehouse import star
from parcelmill.plans.warehouse.places import with_fact_row_count
from parcelmill.sources.workspace import checkpoint


def reconcile_layer_counts(
    bronze: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Reconcile row counts across Bronze and its downstream layers without materializing them.

    A single pass routes the rows and counts them per lane (origin and destination). The fact table
    has one row per Silver row and matching pair of locations.
    """
    routed = layers.route_rows(bronze, rules)
    lane_columns = [
        when(col("in_silver"), trim(role)).alias(role) for role in star.PLACE_ROLES
    ]
    count_exprs = [
        count_if(f"in_{layer}").alias(layer)
        for layer in ("staging", "silver", "quarantine")
    ]
    lane_counts = checkpoint(
        routed.groupBy(*lane_columns).agg(F.count("*").alias("bronze"), *count_exprs),
        "lane-counts",
    )
    lane_counts = with_fact_row_count(lane_counts).withColumn(
        "gold", col("silver") * col("fact_rows")
    )
    return reconcile(
        lane_counts, ["bronze", "staging", "silver", "gold"], ["quarantine"]
    )


def reconcile(
    counts: DataFrame, main_layers: Sequence[str], side_outputs: Sequence[str]
) -> DataFrame:
    """Return each layer's row count, rows lost, and share of the first layer's rows.

    Losses are computed between consecutive `main_layers` and are null for `side_outputs`.
    `counts` has one column per layer, which sums to that layer's row count.
    """
    row_counts = {
        layer: coalesce(F.sum(layer), lit(0)) for layer in (*main_layers, *side_outputs)
    }
    rows_lost = {
        layer: row_counts[upstream] - row_counts[layer]
        for upstream, layer in pairwise(main_layers)
    }
    layer_structs = [
        struct(
            lit(layer).alias("layer"),
            count.alias("row_count"),
            rows_lost.get(layer, lit(None)).cast("long").alias("rows_lost"),
            try_divide(count, row_counts[main_layers[0]]).alias(
                f"share_of_{main_layers[0]}"
            ),
        )
        for layer, count in row_counts.items()
    ]
    return counts.agg(array(*layer_structs).alias("layers")).select(inline("layers"))


def get_carrier_overcounts(silver: DataFrame) -> DataFrame:
    """Compare reported and distinct shipments per carrier, breaking down the excess by cause.

    `repeated_rows` counts duplicate IDs and `multiplied_rows` counts join fan-out from ambiguous
    places. Each row with a null ID counts as a distinct shipment.
    """
    reported_rows = with_fact_row_count(silver).filter(
        all_not_null("carrier", "status")
    )
    counts_by_id = reported_rows.groupBy("carrier", "shipment_id").agg(
        F.count("*").alias("rows"), F.sum("fact_rows").alias("fact_rows")
    )
    distinct_count = F.sum(when(col("shipment_id").isNull(), col("rows")).otherwise(1))
    return counts_by_id.groupBy("carrier").agg(
        distinct_count.alias("distinct_shipments"),
        (F.sum("rows") - distinct_count).alias("repeated_rows"),
        (F.sum("fact_rows") - F.sum("rows")).alias("multiplied_rows"),
        F.sum("fact_rows").alias("reported_shipments"),
        (F.sum("fact_rows") / distinct_count - 1).alias("overcount"),
    )


def get_daily_activity(
    silver: DataFrame, calendar: DateRange = star.REPORTING_YEAR
) -> DataFrame:
    """Return the date dimension with daily `dispatched` and `closed` row counts.

    A day with no dispatches usually means that an export was not loaded.
    """
    events = silver.select(
        posexplode(array(*star.DATE_ROLES)).alias("role", "full_date")
    )
    events_by_date = events.filter(calendar.contains("full_date")).groupBy("full_date")
    daily_counts = events_by_date.agg(
        count_if(col("role") == 0).alias("dispatched"),
        count_if(col("role") == 1).alias("closed"),
    )
    dim_date = star.dim_date(silver.sparkSession, calendar)
    daily_activity = dim_date.join(daily_counts, "full_date", "left").fillna(0)
    return daily_activity.select(*dim_date.columns, "dispatched", "closed")
