"""Row-level cleaning transformations. None of them triggers a shuffle.

Transformations that overwrite a column accept `into` to write to another and keep the raw value.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, trim, when
from pyspark.sql.types import DataType

from parcelmill.functions.conditions import is_in, is_missing, all_not_null
from parcelmill.functions.dates import AmbiguousDateOrder, parse_date
from parcelmill.functions.ids import is_valid_id, repaired_id
from parcelmill.functions.numbers import strict_cast
from parcelmill.functions.text import standardize_label

VALID, INVALID_FORMAT = "VALID", "INVALID_FORMAT"


def clean_text(
    df: DataFrame,
    columns: Sequence[str],
    upper: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Trim `columns`, uppercase the columns in `upper`, then apply `rename`."""
    trimmed_df = df.withColumns({column: trim(column) for column in columns})
    uppercased_df = trimmed_df.withColumns(
        {column: F.upper(column) for column in upper}
    )
    return uppercased_df.withColumnsRenamed(dict(rename or {}))


def standardize_labels(
    df: DataFrame, column: str, labels: Mapping[str, str], into: str | None = None
) -> DataFrame:
    """Map codes to labels case-insensitively, leaving unmapped values unchanged."""
    return df.withColumn(into or column, standardize_label(col(column), labels))


def repair_ids(
    df: DataFrame, column: str, prefix: str, into: str | None = None
) -> DataFrame:
    """Trim and uppercase IDs, and add the missing prefix to digit-only IDs."""
    return df.withColumn(into or column, repaired_id(col(column), prefix))


def flag_id_format(
    df: DataFrame, column: str, prefix: str, lengths: Sequence[int], into: str
) -> DataFrame:
    """Flag each ID as `VALID` or `INVALID_FORMAT`."""
    is_valid = is_valid_id(col(column), prefix, lengths)
    return df.withColumn(into, when(is_valid, VALID).otherwise(INVALID_FORMAT))


def flag_missing_required(
    df: DataFrame,
    column: str,
    is_required: Column,
    placeholders: Sequence[str],
    into: str,
) -> DataFrame:
    """Flag rows where `is_required` is true and the column is null or a placeholder."""
    return df.withColumn(into, is_required & is_missing(col(column), placeholders))


def flag_eligible(
    df: DataFrame,
    label_col: str,
    exempt: Sequence[str],
    required: Sequence[str],
    is_present: Column,
    into: str,
) -> DataFrame:
    """Flag rows that have an `exempt` label, or have a `required` label and satisfy `is_present`.

    Rows with any other label, including null, are not eligible.
    """
    is_exempt = is_in(col(label_col), exempt)
    is_required = is_in(col(label_col), required)
    return df.withColumn(into, (is_present & is_required) | is_exempt)


def filter_violations(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Return rows that violate any rule, once each. A rule evaluates to true when violated."""
    return df.filter(reduce(operator.or_, rules))


def list_violations(df: DataFrame, rules: Mapping[str, Column], into: str) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name as the first column."""
    rule_names = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    invalid_df = filter_violations(df, rules.values())
    return invalid_df.select(explode(rule_names).alias(into), "*").filter(
        all_not_null(into)
    )


def normalize_dates(
    df: DataFrame,
    column: str,
    ambiguous_order: AmbiguousDateOrder = AmbiguousDateOrder.MONTH_FIRST,
    into: str | None = None,
) -> DataFrame:
    """Parse mixed-format strings into dates; unparseable values become null."""
    return df.withColumn(into or column, parse_date(col(column), ambiguous_order))


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types; an invalid cast fails the job."""
    return df.withColumns(
        {name: strict_cast(col(name), dtype) for name, dtype in types.items()}
    )


def add_audit_columns(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Add audit columns as copies of their source columns."""
    return df.withColumns({name: col(source) for name, source in sources.items()})
