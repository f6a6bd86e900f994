"""Audit place names for unmatched or ambiguous location lookups and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    replace,
    struct,
)

from parcelmill.functions.conditions import all_not_null
from parcelmill.operators.dimensions import list_aliases, lookup_roles
from parcelmill.operators.joins import ensure_size_stats, skewed_join
from parcelmill.operators.linkage import connected_components, find_single_edit_edges
from parcelmill.plans.warehouse import star
from parcelmill.sources.workspace import checkpoint


def count_place_usage(silver: DataFrame) -> DataFrame:
    """Count `origin_rows` and `destination_rows` for each non-null `place`."""
    occurrences = silver.unpivot([], list(star.PLACE_ROLES), "role", "place").filter(
        all_not_null("place")
    )
    return occurrences.groupBy("place").agg(
        *[
            count_if(col("role") == role).alias(f"{role}_rows")
            for role in star.PLACE_ROLES
        ]
    )


def count_location_matches(locations: DataFrame) -> DataFrame:
    """Return `match_count` and `distinct_keys` for each location alias, output as `place`."""
    aliases = list_aliases(locations, star.location_aliases(), "location_key")
    return aliases.groupBy(col("alias").alias("place")).agg(
        count("*").alias("match_count"),
        count_distinct("location_key").alias("distinct_keys"),
    )


def with_fact_row_count(silver: DataFrame) -> DataFrame:
    """Add `fact_rows`, the number of fact rows each Silver row fans out to (usually 1)."""
    match_counts = count_location_matches(star.dim_location(silver)).select(
        "place", "match_count"
    )
    ambiguous_places = ensure_size_stats(
        match_counts.filter(col("match_count") > 1), "ambiguous-places"
    )
    match_columns = {role: f"_{role}_matches" for role in star.PLACE_ROLES}
    joined = lookup_roles(
        silver, ambiguous_places, "place", "match_count", match_columns
    )
    origin_matches, destination_matches = (
        coalesce(name, lit(1)) for name in match_columns.values()
    )
    return joined.select(
        *silver.columns, (origin_matches * destination_matches).alias("fact_rows")
    )


def find_mismatched_places(silver: DataFrame) -> DataFrame:
    """Find places that match no location (null foreign key) or several (join fan-out)."""
    places = ensure_size_stats(count_place_usage(silver), "places")
    match_counts = count_location_matches(star.with_location_columns(places))
    joined = places.join(match_counts, "place", "left").fillna(0)
    return joined.filter(col("match_count") != 1).select(
        "place", "match_count", "distinct_keys", "origin_rows", "destination_rows"
    )


def cluster_place_spellings(silver: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster similar place names and map each to its cluster's most frequent spelling.

    Two names match if they are equal after lowercasing and removing spaces, or if the normalized
    names are one edit apart and both have at least `min_length` characters. Clustering is
    transitive.
    """
    places = count_place_usage(silver).select(
        "place",
        (col("origin_rows") + col("destination_rows")).alias("uses"),
        replace(lower("place"), lit(" ")).alias("node"),
    )
    places = checkpoint(places, "places")
    edges = find_single_edit_edges(places.filter(length("node") >= min_length), "node")
    components = ensure_size_stats(connected_components(edges), "components")
    cluster_members = skewed_join(places, components, ["node"], "left").select(
        "place", "uses", coalesce("component", "node").alias("cluster")
    )
    cluster_members = checkpoint(cluster_members, "place-clusters")
    clusters = cluster_members.groupBy("cluster").agg(
        F.min(struct(-col("uses"), "place")).place.alias("canonical_place"),
        count("*").alias("cluster_size"),
        F.sum("uses").alias("cluster_uses"),
    )
    return skewed_join(cluster_members, clusters, ["cluster"], "inner").drop("cluster")
