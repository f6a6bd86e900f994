"""Build dimension tables and look up their surrogate keys and attributes for fact tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, broadcast, col, explode

from parcelmill.functions.keys import surrogate_key
from parcelmill.functions.text import (
    extract_city,
    resolve_country,
    extract_stated_country,
)
from parcelmill.operators.joins import skewed_join


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, including nulls."""
    return df.select(*columns).distinct()


def union_members(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Return the distinct values across all `columns` in a single scan."""
    return df.select(explode(array(*columns)).alias(output_col)).distinct()


def add_surrogate_key(df: DataFrame, columns: Sequence[str], key_col: str) -> DataFrame:
    """Prepend a surrogate key derived only from `columns`, so it is stable across rebuilds."""
    return df.select(surrogate_key(*map(col, columns)).alias(key_col), "*")


def split_location(df: DataFrame, column: str) -> DataFrame:
    """Add `city`, `stated_country` (possibly empty) and `country` (falls back to the city)."""
    location = col(column)
    return df.withColumns(
        {
            "city": extract_city(location),
            "stated_country": extract_stated_country(location),
            "country": resolve_country(location),
        }
    )


def lookup_key(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str,
    key: str,
    long_tail: bool = False,
    is_small: bool = False,
) -> DataFrame:
    """Add the dimension's surrogate `key`, which is null for null or unmatched join keys.

    Supports dimensions of any size; see `skewed_join` for the join strategy and `long_tail`. Set
    `is_small` if the dimension has already passed `fits_broadcast`.
    """
    if is_small:
        return fact_df.join(broadcast(dim_df.select(on, key)), on, "left")
    return skewed_join(fact_df, dim_df.select(on, key), [on], "left", long_tail)


def lookup_roles(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str,
    key: str,
    roles: Mapping[str, str],
    is_small: bool = False,
) -> DataFrame:
    """Look up keys in a role-playing dimension; `roles` maps fact columns to foreign key names."""
    for column, role_key in roles.items():
        role_dim_df = dim_df.select(col(on).alias(column), col(key).alias(role_key))
        fact_df = lookup_key(fact_df, role_dim_df, column, role_key, is_small=is_small)
    return fact_df


def list_aliases(dim_df: DataFrame, aliases: Sequence[Column], key: str) -> DataFrame:
    """Return one (`alias`, `key`) row per distinct alias of each dimension member."""
    return dim_df.select(explode(array_distinct(array(*aliases))).alias("alias"), key)


def lookup_any_alias(
    fact_df: DataFrame,
    dim_df: DataFrame,
    aliases: Sequence[Column],
    key: str,
    roles: Mapping[str, str],
    is_small: bool = False,
) -> DataFrame:
    """Look up keys as in `lookup_roles`, matching on any of a member's aliases.

    Exploding the aliases replaces a nested loop join on `a OR b` with a hash join. A value that
    matches several members produces one row per match.
    """
    return lookup_roles(
        fact_df, list_aliases(dim_df, aliases, key), "alias", key, roles, is_small
    )


def star_join(
    fact_df: DataFrame, dims: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join each dimension in `dims` on its key; an inner join drops rows with a null key."""
    for key, dim_df in dims.items():
        fact_df = skewed_join(fact_df, dim_df, [key], how)
    return fact_df
