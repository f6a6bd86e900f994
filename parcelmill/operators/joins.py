"""Joins that select a strategy based on the right side's size and the left side's key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from parcelmill import settings
from parcelmill.operators.skew import build_hot_key_predicate, salt, salt_count
from parcelmill.sources.parquet import PART_FILE
from parcelmill.sources.workspace import checkpoint

# Size estimates come from compressed files, so they can rule out a broadcast but cannot prove it
# is safe: repetitive text can be a thousand times larger in memory.
_MAX_EXPANSION_FACTOR = 8
_TINY_SIZE_DIVISOR = 16

# Broadcasting a key list is worthwhile if it avoids shuffling a table this many times larger.
_MIN_BROADCAST_RATIO = 100

_MAX_CACHED_SIZES = 1000
_size_cache: dict[tuple[int, int], int] = {}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, both on disk and in memory."""
    limit = settings.BROADCAST_BYTES.get(df.sparkSession)
    return (
        _estimate_bytes(df) <= limit
        and _measure_bytes(df) <= limit * _MAX_EXPANSION_FACTOR
    )


def ensure_size_stats(df: DataFrame, label: str) -> DataFrame:
    """Return the same rows with reliable size statistics for join planning.

    The optimizer estimates an aggregate to be about as large as its input. Unless that estimate is
    already tiny, the DataFrame is checkpointed to obtain its actual size.
    """
    limit = settings.BROADCAST_BYTES.get(df.sparkSession)
    return (
        df
        if _estimate_bytes(df) * _TINY_SIZE_DIVISOR <= limit
        else checkpoint(df, label)
    )


def skewed_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    long_tail: bool = False,
) -> DataFrame:
    """Equi-join `left_df`, whose join keys may be heavily skewed, to `right_df`.

    A small `right_df` is broadcast. Otherwise both sides are shuffled, with the hot keys salted.

    Use `long_tail` for keys such as free text, where a few values cover most rows and `right_df`
    is large only because of the rare ones. Hot-key rows are then joined to their few matches
    without a shuffle. This reads `left_df` twice, so use it on a scan, not in a chain of joins.
    """
    _validate_join_type(how)
    on = list(on)
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), on, how)
    if not long_tail:
        return salted_join(left_df, right_df, on, how)
    is_hot = build_hot_key_predicate(left_df, on)
    if is_hot is None:
        return left_df.join(right_df, on, how)
    hot_joined_df = skewed_join(
        left_df.filter(is_hot),
        checkpoint(right_df.filter(is_hot), "hot-matches"),
        on,
        how,
    )
    return hot_joined_df.unionByName(left_df.filter(~is_hot).join(right_df, on, how))


def key_list_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Equi-join a materialized `df` on all columns of `keys`, which may have as many rows.

    Every action collects the broadcast side again, so `keys` is broadcast only if it is tiny or
    small relative to `df`. Otherwise both sides are shuffled, with the hot keys salted.
    """
    _validate_join_type(how)
    limit = settings.BROADCAST_BYTES.get(keys.sparkSession)
    max_bytes = min(
        max(limit // _TINY_SIZE_DIVISOR, _estimate_bytes(df) // _MIN_BROADCAST_RATIO),
        limit,
    )
    if _estimate_bytes(keys) <= max_bytes and _measure_bytes(keys) <= max_bytes:
        return df.join(broadcast(keys), keys.columns, how)
    # Without the hint, Spark would still broadcast a large key list that compresses well.
    return salted_join(df, keys.hint("merge"), keys.columns, how)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join, salting the hot keys of `left_df` by input partition and the `salt_by` columns.

    Adaptive query execution (AQE) detects skew by compressed size, so it can miss skew caused by
    large numbers of identical rows.
    """
    _validate_join_type(how)
    is_hot = build_hot_key_predicate(left_df, on)
    if is_hot is None:
        return left_df.join(right_df, list(on), how)
    max_salt = when(is_hot, salt_count(left_df) - 1).otherwise(0)
    salted_df = left_df.withColumn(
        "_salt", when(is_hot, salt(left_df, *salt_by)).otherwise(0)
    )
    replicated_df = right_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be split by the keys of its left side.")


def _estimate_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_bytes(df: DataFrame) -> int:
    """Measure the size of the rows as strings, caching the result for Spark-written files."""
    paths = df.inputFiles()
    # Spark never reuses a part file name, so identical paths imply identical contents.
    is_immutable = bool(paths) and all(map(PART_FILE.search, paths))
    cache_key = (df.semanticHash(), hash(frozenset(paths)))
    if (size := _size_cache.get(cache_key)) is None:
        size = df.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
        if len(_size_cache) >= _MAX_CACHED_SIZES:
            _size_cache.clear()
        if is_immutable:
            _size_cache[cache_key] = size
    return size
