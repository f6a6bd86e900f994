"""Clean and deduplicate a manually loaded Silver table so that each shipment is counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, trim, when

from parcelmill import schemas, statuses
from parcelmill.functions.conditions import all_not_null
from parcelmill.functions.text import extract_city, resolve_country
from parcelmill.operators.calendar import DateRange
from parcelmill.operators.checks import ERROR, NotNull
from parcelmill.operators.duplicates import ascending, flag_first_per_key
from parcelmill.parallel import run_concurrently
from parcelmill.plans.warehouse import gold, star
from parcelmill.plans.warehouse.expectations import SOURCE_CHECKS
from parcelmill.plans.warehouse.loading import TABLE
from parcelmill.plans.warehouse.refresh import check_target
from parcelmill.sources.catalog import LoadError, Target
from parcelmill.sources.workspace import checkpoint
from parcelmill.statuses import has_status

KEPT = "kept"


def repair(
    silver: DataFrame, target: Target, calendar: DateRange = star.REPORTING_YEAR
) -> DataFrame:
    """Split rows into the target's Silver and quarantine tables, then build and validate Gold.

    Returns all written rows, each with its `disposition`. The source table is not modified, and a
    rerun overwrites the previous output.
    """
    classified = checkpoint(assign_dispositions(silver, calendar), "dispositions")
    is_valid = col("disposition") == KEPT
    valid_rows, quarantined_rows = run_concurrently(
        target.spark,
        [
            lambda: target.silver.materialize(
                TABLE, classified.filter(is_valid).drop("disposition")
            ),
            lambda: target.quarantine.materialize(TABLE, classified.filter(~is_valid)),
        ],
    )
    written_rows = valid_rows.select(lit(KEPT).alias("disposition"), "*").union(
        quarantined_rows
    )
    if (actual_count := written_rows.count()) != (expected_count := silver.count()):
        raise LoadError(
            f"The repaired tables hold {actual_count} rows, but the original has {expected_count}."
        )
    gold.build_gold(valid_rows, target, calendar=calendar)
    check_target(valid_rows, target)
    return written_rows


def assign_dispositions(
    silver: DataFrame, calendar: DateRange = star.REPORTING_YEAR
) -> DataFrame:
    """Prepend a `disposition` column with the first applicable quarantine reason, or `kept`.

    Place names in kept rows are normalized to `City, Country`, which matches exactly one location.
    """
    required_columns = [
        c.column
        for c in SOURCE_CHECKS
        if isinstance(c, NotNull) and c.severity == ERROR
    ]
    reject_reason = (
        when(~all_not_null(*required_columns), "missing_value")
        .when(~(all_not_null("status") & has_status(*statuses.ALL)), "unknown_status")
        .when(~calendar.contains("shipment_date"), "outside_calendar")
    )
    sort_order = ascending("shipment_date", *schemas.SILVER.names)
    flagged = flag_first_per_key(
        silver, ["shipment_id"], sort_order, {"is_first": reject_reason.isNull()}
    )
    is_first = col("is_first")
    place_exprs = {
        role: when(is_first, _canonical_place_name(role)).otherwise(col(role))
        for role in star.PLACE_ROLES
    }
    disposition = when(is_first, KEPT).otherwise(reject_reason.otherwise("duplicate"))
    return flagged.withColumns(place_exprs).select(
        disposition.alias("disposition"), *silver.columns
    )


def _canonical_place_name(column: str) -> Column:
    return concat(
        trim(extract_city(col(column))), lit(", "), trim(resolve_country(col(column)))
    )
