"""Cleaning job for a directory of CSV files. The source files are never modified."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from parcelmill import schemas
from parcelmill.operators.duplicates import ascending
from parcelmill.parallel import run_concurrently
from parcelmill.plans.cleaning import layers
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.sources import csv, files
from parcelmill.sources.parquet import materialize_parquet
from parcelmill.sources.workspace import checkpoint


@dataclass(frozen=True)
class Outputs:
    """Parquet output paths of the cleaning job, under a common base directory."""

    folder: str

    @property
    def parsed(self) -> str:
        return f"{self.folder}/parsed"

    @property
    def malformed(self) -> str:
        return f"{self.folder}/malformed"

    @property
    def silver(self) -> str:
        return f"{self.folder}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"


def ingest(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Parse CSV lines once, materialize the result, and return the records as Bronze rows.

    Field values are not cleaned. Malformed lines are written unchanged to a side output, along
    with their source file name.
    """
    parsed = _write_parsed(lines, outputs)
    _write_malformed(parsed, outputs)
    return select_bronze_rows(parsed)


def _write_parsed(lines: DataFrame, outputs: Outputs) -> DataFrame:
    line_kind = col("line_kind")
    parsed = csv.parse_lines(lines, schemas.BRONZE).filter(line_kind != csv.SKIPPED)
    audit_cols = schemas.MALFORMED_LINES.names
    malformed_only_cols = {
        name: when(line_kind == csv.MALFORMED, col(name)) for name in audit_cols
    }
    return materialize_parquet(parsed.withColumns(malformed_only_cols), outputs.parsed)


def _write_malformed(parsed: DataFrame, outputs: Outputs) -> None:
    malformed = parsed.filter(col("line_kind") == csv.MALFORMED)
    materialize_parquet(
        malformed.select(*schemas.MALFORMED_LINES.names), outputs.malformed
    )


def select_bronze_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records in the Bronze schema."""
    return parsed.filter(col("line_kind") == csv.RECORD).select(*schemas.BRONZE.names)


def write_layers(
    bronze: DataFrame, outputs: Outputs, rules: CleaningRules = STANDARD_RULES
) -> tuple[DataFrame, DataFrame]:
    """Write and return Silver and quarantine, overwriting any existing or partial output."""
    silver, quarantine = run_concurrently(
        bronze.sparkSession,
        [
            lambda: materialize_parquet(
                layers.silver_from_bronze(bronze, rules), outputs.silver
            ),
            lambda: materialize_parquet(
                layers.quarantine(bronze, rules), outputs.quarantine
            ),
        ],
    )
    return silver, quarantine


def clean_export(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Clean all CSV files under `csv_dir` as one batch; return the stored Silver and quarantine."""
    outputs = Outputs(output_dir)
    output_paths = (
        outputs.parsed,
        outputs.malformed,
        outputs.silver,
        outputs.quarantine,
    )
    if any(files.overlap(spark, csv_dir, path) for path in output_paths):
        raise ValueError(
            f"The outputs in {output_dir} would mix with the files in {csv_dir}."
        )
    parsed = _write_parsed(csv.read_lines(spark, csv_dir), outputs)
    stored_layers, _ = run_concurrently(
        spark,
        [
            lambda: write_layers(select_bronze_rows(parsed), outputs, rules),
            lambda: _write_malformed(parsed, outputs),
        ],
    )
    return stored_layers


def union_layers(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Union Silver and quarantine, with a `layer` column identifying each row's source."""

    def to_common_schema(df: DataFrame, layer: str, reason_col: str) -> DataFrame:
        return df.select(
            lit(layer).alias("layer"),
            "shipment_id",
            "shipment_date",
            col("delivery_date").cast("string"),
            "status",
            col(reason_col).alias("reason"),
            "origin",
            "destination",
            "carrier",
            col("shipping_cost").cast("double"),
        )

    return to_common_schema(quarantine, "quarantine", "failure_reason").union(
        to_common_schema(silver, "silver", "status_reason")
    )


def trace_lines(lines: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Label each archived line in `fate` as skipped, malformed, silver, quarantine, both or neither.

    Deduplication breaks ties between identical lines by file name, then line number.
    """
    lineage_cols = ["line_id", "file_name", "line_no"]
    line_kind = col("line_kind")
    parsed = checkpoint(
        csv.parse_lines(lines, schemas.BRONZE).drop("line_text"), "parsed-lines"
    )
    routed = layers.route_rows(
        parsed.filter(line_kind == csv.RECORD),
        rules,
        *ascending("file_name", "line_no", "line_id"),
    )
    record_lines = routed.select(
        *lineage_cols,
        col("repaired_id").alias("shipment_id"),
        layers.disposition().alias("fate"),
    )
    non_record_lines = parsed.filter(line_kind != csv.RECORD).select(
        *lineage_cols, line_kind.alias("fate")
    )
    return record_lines.unionByName(non_record_lines, allowMissingColumns=True)
