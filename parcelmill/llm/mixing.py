"""Mix sources to target weights by Poisson resampling.

A source's repetition rate is its target size divided by its actual size. Each of its documents is
replicated a Poisson-distributed number of times, with that rate as the mean. Sampling is
hash-based, so the output is deterministic across task retries and partitionings, and no source is
ever collected or ranked.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from parcelmill.llm.columns import (
    literal_table,
    null_to_empty,
    pack,
    hash_to_unit_interval,
    unpack,
)
from parcelmill.llm.scratch import store
from parcelmill.operators.joins import skewed_join
from parcelmill.operators.skew import repartition_by_groups

# Up to this mean, the probability of a zero count does not underflow.
_LARGEST_MEAN_FROM_ZERO = 500
_COPIES_PER_BUNDLE = 1000
_SHUFFLE_KEY_COLUMNS = ("copy", "shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    with_keys: bool = True,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share, and shuffle the rows globally.

    The shares hold in expectation; see `compute_repetition_rates` for the parameters. The result
    is sorted by a hash. `with_keys` adds that hash as `shuffle_key`, and a zero-based `copy` index.

    Null is treated as a separate source. Null and empty texts count as zero bytes but are
    replicated at their source's rate. Rows with the same id and text get the same count. Empty
    input gives an empty result, and existing columns with the two output names are overwritten.
    """
    rates = compute_repetition_rates(docs, weights, exponent=exponent, epochs=epochs)
    rates = rates.select(_stratum(), "rate")
    uniform_draw = hash_to_unit_interval(xxhash64(lit(seed), "doc_id", "text"))
    with_rates = skewed_join(
        pack(docs, _stratum(), uniform_draw.alias("draw")), rates, ["stratum"], "inner"
    )
    with_counts = with_rates.withColumn(
        "count", poisson_quantile(col("draw"), col("rate"))
    )
    max_rate = rates.agg(F.max("rate")).first()[0] or 0
    copies = _replicate(with_counts, seed, in_bundles=max_rate > _COPIES_PER_BUNDLE)
    key_columns = {name: col(name) for name in _SHUFFLE_KEY_COLUMNS if with_keys}
    return unpack(copies.sort("shuffle_key", "row_doc_id"), key_columns)


def with_shuffle_keys(mixture: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute `copy` and `shuffle_key` for a mixture that was stored without them.

    The only other columns returned are `doc_id` and `text`, and the rows are not sorted.
    """
    with_counts = pack(mixture).groupBy("row_doc_id", "row_text").count()
    return unpack(
        _replicate(with_counts, seed),
        {name: col(name) for name in _SHUFFLE_KEY_COLUMNS},
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the UTF-8 `bytes`, target `share` of the mixture and repetition `rate` per `source`.

    `weights` are relative, and omitted sources are dropped. By default, a source's weight is
    `bytes ** exponent`, so shares become more uniform as `exponent` falls from 1 to 0. The mixture
    is `epochs` times as large as the input. A source with no text gets a share of zero.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative.")
    size = col("bytes")
    sizes = docs.groupBy(_stratum()).agg(
        F.sum(octet_length(null_to_empty("text"))).alias("bytes")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(size, lit(exponent)))
    else:
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_df = literal_table(
            docs.sparkSession, rows, "source string, weight double"
        )
        sizes = sizes.join(weights_df.select(_stratum(), "weight"), "stratum", "left")
    sizes = store(
        sizes.withColumn("weight", when(size > 0, col("weight"))), "source-sizes"
    )

    total_bytes, total_weight = sizes.agg(F.sum(size), F.sum("weight")).first()
    share = coalesce(try_divide("weight", lit(total_weight)), lit(0.0))
    rate = when(share > 0, share * epochs * (total_bytes or 0) / size).otherwise(0.0)
    return sizes.select(
        "stratum.source", size, share.alias("share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds `probability`.

    The sum covers nine standard deviations on either side of the mean. The remaining tail mass is
    negligible at double precision.
    """
    half_width = 9 * sqrt(mean) + 12
    low = when(mean > _LARGEST_MEAN_FROM_ZERO, floor(mean - half_width)).otherwise(0)
    log_factorial = low * log(low) - low + log(2 * math.pi * low) / 2 + 1 / (12 * low)
    initial_mass = exp(
        when(low > 0, low * log(mean) - log_factorial).otherwise(0) - mean
    )

    def make_state(count: Column, mass: Column, total: Column) -> Column:
        return struct(count.alias("count"), mass.alias("mass"), total.alias("total"))

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        next_state = make_state(count, mass, acc["total"] + mass)
        return when(acc["total"] > probability, acc).otherwise(next_state)

    counts = sequence(low + 1, ceil(mean + half_width))
    return aggregate(
        counts, make_state(low, initial_mass, initial_mass), accumulate_mass
    )["count"]


def _stratum() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return struct(col("source").cast("string").alias("source")).alias("stratum")


def _replicate(df: DataFrame, seed: int, in_bundles: bool = False) -> DataFrame:
    """Replicate each packed row `count` times; `in_bundles` spreads a row's copies across tasks."""
    count = col("count")
    bundle_start = col("first")
    bundle_starts = when(
        count > 0, sequence(lit(0), count - 1, lit(_COPIES_PER_BUNDLE))
    )
    bundles = df.withColumn("first", explode(bundle_starts))
    if in_bundles:
        bundles = repartition_by_groups(bundles, "row_doc_id", "first")
    bundle_end = least(count, bundle_start + _COPIES_PER_BUNDLE) - 1
    copies = bundles.withColumn("copy", explode(sequence(bundle_start, bundle_end)))
    shuffle_key = xxhash64(lit(seed), "copy", "row_doc_id", "row_text")
    return copies.withColumn("shuffle_key", shuffle_key)
