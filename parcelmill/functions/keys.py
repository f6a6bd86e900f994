"""Surrogate keys and pseudo-random numbers based only on row values, not order or partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    shiftrightunsigned,
    xxhash64,
)

# Placeholder hashed for null values. Do not change it: existing warehouse keys depend on it.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*values: Column) -> Column:
    """Return the MD5 hex digest of the values, cast to strings and joined with hyphens."""
    parts = [coalesce(value.cast("string"), lit(NULL_KEY_TOKEN)) for value in values]
    return md5(concat_ws("-", *parts))


def deterministic_uniform(seed: int, *values: Column) -> Column:
    """Return a pseudo-random number in the open interval (0, 1), stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *values), 12) + 0.5) / float(2**52)
