"""Build the star schema: five dimensions and the shipment fact table."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from parcelmill import schemas
from parcelmill.operators import dimensions
from parcelmill.operators.calendar import DateRange, add_calendar_columns, date_spine
from parcelmill.operators.joins import fits_broadcast
from parcelmill.parallel import run_concurrently
from parcelmill.sources.workspace import checkpoint

REPORTING_YEAR = DateRange(date(2026, 1, 1), date(2027, 1, 1))

DIMENSIONS = (
    "dim_carrier",
    "dim_status",
    "dim_status_reason",
    "dim_location",
    "dim_date",
)
FACT = "fact_shipments"
LOCATION = "dim_location"

# Attributes that each have their own `dim_<name>` dimension.
ATTRIBUTES = ("carrier", "status", "status_reason")
PLACE_ROLES = {"origin": "origin_key", "destination": "destination_key"}
DATE_ROLES = {
    "shipment_date": "shipment_date_key",
    "delivery_date": "delivery_date_key",
}

MODEL_OF_COLUMN = {
    **{attribute: f"dim_{attribute}" for attribute in ATTRIBUTES},
    **dict.fromkeys(PLACE_ROLES, LOCATION),
}

Models = Mapping[str, DataFrame]


def build_attribute_dimension(silver: DataFrame, attribute: str) -> DataFrame:
    """Return a column's distinct values (exact match, including null) with surrogate keys."""
    members = dimensions.distinct_members(silver, [attribute])
    return dimensions.add_surrogate_key(members, [attribute], f"{attribute}_key")


def with_location_columns(places: DataFrame) -> DataFrame:
    """Add `location_key`, `city` and `country`, derived from the `place` column.

    The key uses the country as written in the source, so `Singapore` and `Singapore, Singapore`
    get different keys.
    """
    parsed_places = dimensions.split_location(places, "place")
    locations = dimensions.add_surrogate_key(
        parsed_places, ["city", "stated_country"], "location_key"
    )
    return locations.drop("stated_country")


def dim_location(silver: DataFrame) -> DataFrame:
    """Build the location dimension with one row per distinct origin or destination string.

    Variants such as `A,B` and `A, B` produce separate rows with the same key; the uniqueness check
    on the key is intended to report them.
    """
    places = dimensions.union_members(silver, list(PLACE_ROLES), "place")
    return with_location_columns(places).drop("place")


def location_aliases() -> list[Column]:
    """Return the two alternative join keys for location lookups: `City, Country` and `City`."""
    return [concat("city", lit(", "), "country"), col("city")]


def dim_date(spark: SparkSession, calendar: DateRange = REPORTING_YEAR) -> DataFrame:
    """Build one row per day in `calendar`. Out-of-range dates get a null key in the fact table."""
    return add_calendar_columns(date_spine(spark, calendar, "full_date"), "full_date")


def build_dimensions(
    silver: DataFrame,
    calendar: DateRange = REPORTING_YEAR,
    models: Sequence[str] = DIMENSIONS,
) -> Models:
    """Build the selected dimensions, keyed by name, from a single scan of the Silver table."""
    models_to_scan = set(models) & set(MODEL_OF_COLUMN.values())
    members = extract_dimension_members(silver, models_to_scan or DIMENSIONS).distinct()
    dims = build_dimensions_from_members(
        checkpoint(members, "members") if len(models_to_scan) > 1 else members, calendar
    )
    return {name: dim for name, dim in dims.items() if name in models}


def extract_dimension_members(
    silver: DataFrame, models: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot the dimension columns into (`model`, `member`) rows in one scan, including nulls."""
    member_structs = [
        struct(lit(model).alias("model"), col(column).alias("member"))
        for column, model in MODEL_OF_COLUMN.items()
        if model in models
    ]
    return silver.select(inline(array(*member_structs)))


def build_dimensions_from_members(
    members: DataFrame, calendar: DateRange = REPORTING_YEAR
) -> Models:
    """Build all dimensions, keyed by name, from deduplicated `extract_dimension_members` output."""

    def select_members(model: str, column: str) -> DataFrame:
        return members.filter(col("model") == model).select(col("member").alias(column))

    def build_dimension(name: str) -> DataFrame:
        return dimensions.add_surrogate_key(
            select_members(f"dim_{name}", name), [name], f"{name}_key"
        )

    return {
        **{f"dim_{attribute}": build_dimension(attribute) for attribute in ATTRIBUTES},
        LOCATION: with_location_columns(select_members(LOCATION, "place")).drop(
            "place"
        ),
        "dim_date": dim_date(members.sparkSession, calendar),
    }


def fact_shipments(silver: DataFrame, dims: Models, *extra_columns: str) -> DataFrame:
    """Build the fact table by looking up dimension keys for attributes, places and dates.

    No shipments are dropped: null or unmatched values get a null key. A place that matches several
    locations fans out to one row per match. Status reason and date keys are omitted if their
    dimension is not in `dims`. `extra_columns` are passed through as the leading columns.
    """
    size_checks = {
        name: partial(fits_broadcast, dims[name]) for name in DIMENSIONS if name in dims
    }
    can_broadcast = dict(
        zip(size_checks, run_concurrently(silver.sparkSession, size_checks.values()))
    )

    fact = silver
    for attribute in ("status_reason", "status", "carrier"):
        if (name := f"dim_{attribute}") in dims:
            # Status reasons are skewed: standard phrases cover most rows, while free-text remarks
            # make the cardinality grow with the data.
            has_long_tail = attribute == "status_reason"
            fact = dimensions.lookup_key(
                fact,
                dims[name],
                attribute,
                f"{attribute}_key",
                has_long_tail,
                can_broadcast[name],
            )
    fact = dimensions.lookup_any_alias(
        fact,
        dims[LOCATION],
        location_aliases(),
        "location_key",
        PLACE_ROLES,
        can_broadcast[LOCATION],
    )
    if "dim_date" in dims:
        fact = dimensions.lookup_roles(
            fact,
            dims["dim_date"],
            "full_date",
            "date_key",
            DATE_ROLES,
            can_broadcast["dim_date"],
        )
    return fact.select(
        *extra_columns, *[name for name in schemas.FACT.names if name in fact.columns]
    )


def build_star_schema(
    silver: DataFrame, calendar: DateRange = REPORTING_YEAR, without: Sequence[str] = ()
) -> Models:
    """Return the dimensions and an unmaterialized fact table, keyed by name, for ad hoc reports.

    Pass the status reason or date dimension in `without` to omit it and skip its lookups.
    """
    dims = build_dimensions(
        silver, calendar, [name for name in DIMENSIONS if name not in without]
    )
    return {**dims, FACT: fact_shipments(silver, dims)}
