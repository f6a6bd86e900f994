"""Declarative data quality checks that report violations without modifying the data."""

import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    posexplode,
    when,
)

from parcelmill.operators.joins import skewed_join

PASS, WARN, ERROR = "pass", "warn", "error"

Tables = Mapping[str, DataFrame]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its `row_count`."""
    return _value_counts(df, column).filter(col("row_count") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return each non-null value that is not in `values`, with its `row_count`."""
    return _value_counts(df.filter(~col(column).isin(*values)), column)


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in `parent_column`."""
    non_null = child.filter(col(column).isNotNull())
    parent_keys = parent.select(col(parent_column).alias(column)).distinct()
    orphans = skewed_join(non_null, parent_keys, [column], "left_anti", long_tail=True)
    return orphans.select(*child.columns)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    non_null = df.filter(col(column).isNotNull())
    return non_null.groupBy(column).agg(count("*").alias("row_count"))


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a named table."""

    name: ClassVar[str]
    table: str
    column: str
    _: KW_ONLY
    severity: str = ERROR

    def __post_init__(self):
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"Severity is {WARN!r} or {ERROR!r}, not {self.severity!r}."
            )

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    def evidence(self, tables: Tables) -> list[tuple[str, Column, bool]]:
        """Return a `(table, value, is_parent)` tuple for each string expression to aggregate."""
        return [(self.table, col(self.column).cast("string"), False)]

    @staticmethod
    @abstractmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        """Return the failure count for one distinct non-null value from `evidence`."""


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value."""

    name = "not_null"

    def violations(self, tables: Tables) -> DataFrame:
        return check_not_null(tables[self.table], self.column)

    def evidence(self, tables: Tables) -> list[tuple[str, Column, bool]]:
        return [(self.table, when(col(self.column).isNull(), ""), False)]

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return row_count


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated non-null value."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return check_unique(tables[self.table], self.column)

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return (row_count > 1).cast("long")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct non-null value that is not in `values`."""

    name = "accepted_values"
    values: tuple[str, ...]

    def violations(self, tables: Tables) -> DataFrame:
        return check_accepted_values(tables[self.table], self.column, self.values)

    def evidence(self, tables: Tables) -> list[tuple[str, Column, bool]]:
        value = col(self.column)
        return [
            (self.table, when(~value.isin(*self.values), value.cast("string")), False)
        ]

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose non-null foreign key has no match in `parent.field`."""

    name = "relationships"
    parent: str
    field: str

    def violations(self, tables: Tables) -> DataFrame:
        return check_relationships(
            tables[self.table], self.column, tables[self.parent], self.field
        )

    def evidence(self, tables: Tables) -> list[tuple[str, Column, bool]]:
        keys = (
            tables[self.table]
            .select(self.column)
            .union(tables[self.parent].select(self.field))
        )
        common_type = keys.schema[0].dataType
        return [
            (self.table, col(self.column).cast(common_type).cast("string"), False),
            (self.parent, col(self.field).cast(common_type).cast("string"), True),
        ]

    @staticmethod
    def failures(row_count: Column, has_parent: Column) -> Column:
        return when(has_parent, 0).otherwise(row_count)


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row per check with its `failures` count and `verdict`.

    The verdict is `pass` if there are no failures, otherwise the check's severity. Each table is
    scanned once and exploded into a row per check and value. A single aggregation then evaluates
    all checks: it counts each value and groups foreign keys with their parents, avoiding a join.
    """
    inputs_by_table = defaultdict(list)
    for check_index, check in enumerate(checks):
        for table, value, is_parent in check.evidence(tables):
            inputs_by_table[table].append((value, check_index, is_parent))
    scans = [
        _explode_check_values(tables[table], *zip(*inputs))
        for table, inputs in inputs_by_table.items()
    ]
    check_values = reduce(DataFrame.union, scans).filter(col("value").isNotNull())
    value_counts = check_values.groupBy("number", "value").agg(
        count_if(~col("is_parent")).alias("rows"),
        bool_or("is_parent").alias("has_parent"),
    )

    failure_count = lit(None)
    for check_type in dict.fromkeys(map(type, checks)):
        indices = ", ".join(
            str(i) for i, check in enumerate(checks) if type(check) is check_type
        )
        failures = check_type.failures(col("rows"), col("has_parent"))
        failure_count = when(expr(f"number IN ({indices})"), failures).otherwise(
            failure_count
        )
    totals = [
        f"coalesce(sum(weight) FILTER (WHERE number = {i}), 0)"
        for i in range(len(checks))
    ]
    failed = value_counts.withColumn("weight", failure_count).filter("weight > 0")
    report = failed.selectExpr(
        f"posexplode(array({', '.join(totals)})) AS (number, failures)"
    )

    with_metadata = report.withColumn("check", _check_metadata(checks)[col("number")])
    verdict = when(col("failures") == 0, PASS).otherwise(col("check.severity"))
    return with_metadata.select("check.*", "failures", verdict.alias("verdict"))


def has_errors(report: DataFrame) -> bool:
    """Return whether any check failed with `error` severity. Warnings are ignored."""
    return not report.filter(col("verdict") == ERROR).isEmpty()


def _explode_check_values(
    df: DataFrame,
    values: Sequence[Column],
    check_indices: Sequence[int],
    parent_flags: Sequence[bool],
) -> DataFrame:
    """Explode each row into one row per value, tagged with its check `number` and `is_parent`."""
    exploded = df.select(posexplode(array(*values)).alias("place", "value"))
    return exploded.selectExpr(
        "value",
        f"array({', '.join(map(str, check_indices))})[place] AS number",
        f"array({', '.join(map(str, parent_flags))})[place] AS is_parent",
    )


def _check_metadata(checks: Sequence[Check]) -> Column:
    fields = ("table_name", "column_name", "check_name", "severity")
    rows = [dict(zip(fields, (c.table, c.column, c.name, c.severity))) for c in checks]
    schema_ddl = ", ".join(f"{field} string" for field in fields)
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema_ddl}>>")
