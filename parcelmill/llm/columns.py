"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite join key. Rows with the same key have the same id and text, so they get the same result.
DOCUMENT_KEY = ["id_key", "text_key"]

_PACKED_PREFIX = "row_"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of the pattern in order, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_ngrams(tokens: Column | str, width: int) -> Column:
    """Return the n-gram at each word as a struct with fields `0`, `1`, ..., null-padded at the end.

    Exploding n-grams copies a few words per row; exploding positions could copy the whole array.
    """
    return arrays_zip(
        *[F.slice(tokens, offset + 1, size(tokens)) for offset in range(width)]
    )


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return the integers in [0, `count`), or an empty array if `count` is zero or negative."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression inside a higher-order function's lambda for every
    array element, which takes quadratic time on long texts.
    """
    return transform(array(value), lambda x: func(x))[0]


def hash_to_unit_interval(digest: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving sort order."""
    return (shiftright(digest, 11) + 2**52) / float(2**53)


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns. Unlike `doc_id` alone, they form a safe join key."""
    id_key = coalesce(col("doc_id").cast("long"), lit(0))
    return [id_key.alias("id_key"), xxhash64("text").alias("text_key")]


def pack(df: DataFrame, *temp_columns: Column | str) -> DataFrame:
    """Prefix the input columns with `row_` to avoid name collisions, then add `temp_columns`."""
    return df.select(
        *[_quoted_col(name).alias(_PACKED_PREFIX + name) for name in df.columns],
        *temp_columns,
    )


def packed_columns(df: DataFrame) -> list[Column]:
    """Return the original input columns under their prefixed names."""
    return [_quoted_col(name) for name in df.columns if name.startswith(_PACKED_PREFIX)]


def unpack(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the original columns and append `new_columns`, replacing any with the same name."""
    names = [
        name.removeprefix(_PACKED_PREFIX)
        for name in df.columns
        if name.startswith(_PACKED_PREFIX)
    ]
    return df.select(
        *[
            _quoted_col(_PACKED_PREFIX + name).alias(name)
            for name in names
            if name.lower() not in new_columns
        ],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all packed input columns, regardless of data type."""
    parts = [
        part
        for column in packed_columns(df)
        for part in (column.isNull(), column.cast("string"))
    ]
    return xxhash64(*parts)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a small parameter table in the query plan to avoid starting Python workers."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
