"""Filter a large table to the keys of one batch, using predicate pushdown to prune the scan."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
)

from parcelmill.operators.joins import key_list_join
from parcelmill.sources.workspace import checkpoint

_MAX_RANGES = 64
_MAX_PREFIX_LENGTH = 12


class KeySet:
    """The distinct non-null values of a column, and a small set of ranges that cover them.

    The ranges are pushed down to the Parquet scan. If the table is sorted by the column, row
    groups and pages outside the ranges are skipped.
    """

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self._rows = rows

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        pruned_df = rows.filter(_in_ranges(col(self.column), self._ranges))
        return key_list_join(pruned_df, self._values, "left_semi").select(rows.columns)

    @cached_property
    def _values(self) -> DataFrame:
        return checkpoint(
            self._rows.select(self.column).dropna().distinct(), "batch-keys"
        )

    @cached_property
    def _ranges(self) -> list[tuple]:
        return _covering_ranges(self._values, self.column)


def _covering_ranges(keys_df: DataFrame, column: str) -> list[tuple]:
    """Return (min, max) per key prefix, using the longest prefix estimated to fit `_MAX_RANGES`."""
    prefixes = [
        col(column).cast("string").substr(1, n) for n in range(_MAX_PREFIX_LENGTH + 1)
    ]
    prefixes_df = keys_df.select(posexplode(array(*prefixes)).alias("length", "prefix"))
    counts_df = prefixes_df.groupBy("length").agg(
        hll_sketch_estimate(hll_sketch_agg("prefix"))
    )
    prefix_length = max(
        (length for length, n in counts_df.collect() if n <= _MAX_RANGES), default=0
    )
    ranges_df = keys_df.groupBy(prefixes[prefix_length]).agg(
        F.min(column), F.max(column)
    )
    return sorted((low, high) for _, low, high in ranges_df.collect())


def _in_ranges(key: Column, ranges: Sequence[tuple]) -> Column:
    """Build a binary-search predicate over sorted ranges that can be pushed down to Parquet."""
    if not ranges:
        return lit(False)
    in_bounds = key.between(ranges[0][0], max(high for _, high in ranges))
    if len(ranges) == 1:
        return in_bounds
    mid = len(ranges) // 2
    return in_bounds & (_in_ranges(key, ranges[:mid]) | _in_ranges(key, ranges[mid:]))
