"""Read and write CSV files with headers, preserving text values exactly.

There are two readers. `read_csv` is for trusted files and supports multiline values.
`read_lines` with `parse_lines` is for external exports: each line is parsed independently, so
an unbalanced quote invalidates only that line rather than the lines after it, and large files
can still be split across tasks.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    input_file_name,
    lit,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, StringType, StructType

from parcelmill.functions.dates import parse_iso_date
from parcelmill.sources import files

RECORD = "record"
MALFORMED = "malformed"
SKIPPED = "skipped"

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_DIALECT = {
    "header": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Metadata and temporary files created by writers and upload tools.
_NON_DATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_spark_metadata|\.spark-staging-[^/]*|\.DS_Store)(/|$)"
    r"|\.(crc|tmp|part|inprogress|_COPYING_)$"
)

# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_FILE = 2_000_000

# Quoted and unquoted field patterns for each type. Possessive quantifiers keep matching linear
# and avoid stack overflows on long fields.
_DATE_PATTERN = "(?:[0-9]{4}-[0-9]{2}-[0-9]{2})?"
_DECIMAL_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
_FIELD_PATTERNS = {
    StringType(): ('(?:[^"]++|"")*+', '[^",]*+'),
    DateType(): (_DATE_PATTERN, _DATE_PATTERN),
    DoubleType(): (_DECIMAL_PATTERN, _DECIMAL_PATTERN),
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV files with headers; `mode="append"` leaves existing files unchanged."""
    df.write.mode(mode).options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Empty fields become null, and a malformed record fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read files under `path` recursively, returning `source_file` and `line_text` per line.

    Raises if Spark would skip any data files; see `check_no_hidden_files`.
    """
    check_no_hidden_files(spark, path)
    reader = files.file_stream_reader(spark) if streaming else spark.read
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        input_file_name().alias("source_file"),
        rtrim("value", lit("\r")).alias("line_text"),
    )


def check_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if a data file or directory under `path` has a name starting with `_` or `.`.

    Spark silently skips these paths. Markers, checksums and in-progress uploads should be
    skipped, so they are allowed.
    """
    if hidden_paths := [
        p
        for p in files.list_hidden_paths(spark, path)
        if not _NON_DATA_FILE_PATTERN.search(p)
    ]:
        raise ValueError(
            f"Spark skips hidden files in {path}; rename {', '.join(hidden_paths[:5])}"
        )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line_text` into the schema's columns and classify each line in `line_kind`.

    Empty lines and headers are marked as skipped. A line is malformed if it has invalid quoting,
    the wrong number of fields, or an unparseable date or number. The parsed columns are only
    meaningful for `RECORD` lines. Supported types are string, date and double.
    """
    line = col("line_text")
    fields = col("_fields")
    raw_cols = {
        name: nullif(get(fields, i), lit("")) for i, name in enumerate(schema.names)
    }
    typed_cols = {
        field.name: _cast_field(raw_cols[field.name], field.dataType)
        for field in schema
    }
    is_malformed = size(fields) != len(schema)
    for name in (field.name for field in schema if field.dataType == DateType()):
        is_malformed |= raw_cols[name].isNotNull() & typed_cols[name].isNull()
    line_kind = (
        when(line.isin("", ",".join(schema.names)), SKIPPED)
        .when(is_malformed, MALFORMED)
        .otherwise(RECORD)
    )
    # Exploding a one-element array stops later filters from inlining and re-evaluating the regex.
    split_df = lines_df.withColumn(
        "_fields", explode_outer(array(_split_fields(line, schema)))
    )
    return split_df.withColumns({"line_kind": line_kind, **typed_cols}).drop("_fields")


def _split_fields(line: Column, schema: StructType) -> Column:
    """Split a well-formed line into unquoted fields; other lines yield a one-element array.

    `from_csv` is unsuitable because it tolerates invalid quoting instead of reporting it.
    """
    patterns = []
    for field in schema:
        if field.dataType not in _FIELD_PATTERNS:
            raise TypeError(f"Cannot read {field.simpleString()} from CSV lines.")
        patterns.append('(?:"({})"|({}))'.format(*_FIELD_PATTERNS[field.dataType]))
    # Use newline as the delimiter because it is the only character that cannot occur in a line.
    replacement = "\n".join(f"${2 * i + 1}${2 * i + 2}" for i in range(len(schema)))
    delimited = regexp_replace(line, rf"\A{','.join(patterns)}\z", replacement)
    return split(replace(delimited, lit('""'), lit('"')), "\n")


def _cast_field(text: Column, data_type: DataType) -> Column:
    return parse_iso_date(text) if data_type == DateType() else text.try_cast(data_type)
