"""Run a full refresh from a directory of CSV files to a validated star schema and its reports."""

import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from parcelmill.operators.calendar import DateRange
from parcelmill.operators.checks import run_checks
from parcelmill.plans.cleaning import export
from parcelmill.plans.cleaning.rules import STANDARD_RULES, CleaningRules
from parcelmill.plans.warehouse import gold, loading
from parcelmill.plans.warehouse.expectations import ALL_CHECKS, SOURCE
from parcelmill.plans.warehouse.loading import read_silver
from parcelmill.plans.warehouse.reports import REPORTS
from parcelmill.plans.warehouse.star import REPORTING_YEAR
from parcelmill.sources import files
from parcelmill.sources.catalog import Target

VERDICTS_TABLE = "check_verdicts"

logger = logging.getLogger(__name__)


def refresh(
    csv_dir: str,
    target: Target,
    rules: CleaningRules = STANDARD_RULES,
    calendar: DateRange = REPORTING_YEAR,
) -> DataFrame:
    """Run the clean, load, build and check stages and return the check results.

    Each completed stage writes a marker file, so a rerun with the same inputs resumes at the first
    incomplete stage. Any change to the files, rules or calendar starts a new run. Failed checks do
    not abort the run.
    """
    spark = target.spark
    run_name = _resolve_run_name(target, _fingerprint(target, csv_dir, rules, calendar))
    outputs = export.Outputs(f"{target.path}/runs/{run_name}")

    stages = {
        "clean": lambda: export.clean_export(spark, csv_dir, outputs.folder, rules),
        "load": lambda: loading.load_layers(outputs, target, version=run_name),
        "build": lambda: gold.build_gold(
            read_silver(target), target, gold.TABLES, calendar
        ),
        "check": lambda: check_target(read_silver(target), target),
    }
    for stage, run_stage in stages.items():
        marker_path = f"{outputs.folder}/finished/{stage}"
        if files.exists(spark, marker_path):
            logger.info("Run %s: %s is already finished", run_name, stage)
            continue
        logger.info("Run %s: starting %s", run_name, stage)
        run_stage()
        files.touch(spark, marker_path)
    gold.publish_reports(target, REPORTS)
    return target.audit.table(VERDICTS_TABLE)


def get_completed_run_outputs(
    csv_dir: str, target: Target, rules: CleaningRules, calendar: DateRange
) -> export.Outputs:
    """Return the cleaning output paths of the target's latest run.

    Raises `LookupError` unless that run is complete and used the same inputs.
    """
    run_name = _resolve_run_name(target, _fingerprint(target, csv_dir, rules, calendar))
    outputs = export.Outputs(f"{target.path}/runs/{run_name}")
    if not files.exists(target.spark, f"{outputs.folder}/finished/check"):
        raise LookupError(
            f"{target.prefix} has no finished run over the files in {csv_dir}."
        )
    return outputs


def check_target(silver: DataFrame, target: Target) -> DataFrame:
    """Run all checks on a Silver table and the target's star schema, and persist the results."""
    tables = {SOURCE: silver, **gold.read_models(target)}
    return target.audit.materialize(
        VERDICTS_TABLE, run_checks(tables, ALL_CHECKS).repartition(1)
    )


def _fingerprint(target: Target, csv_dir: str, *parameters) -> str:
    """Hash the input files' paths, sizes and modification times together with `parameters`."""
    file_listing = target.spark.read.load(
        csv_dir, format="binaryFile", recursiveFileLookup=True
    )
    metadata_hash = file_listing.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, parameters)).encode()).hexdigest()[:16]


def _resolve_run_name(target: Target, fingerprint: str) -> str:
    """Return the latest run's name if its fingerprint matches, otherwise a new run name."""
    run_paths = files.glob_paths(target.spark, f"{target.path}/runs", "[0-9]*-*")
    latest_run = max(map(posixpath.basename, run_paths), default="0-")
    run_number, _, latest_fingerprint = latest_run.partition("-")
    return (
        latest_run
        if latest_fingerprint == fingerprint
        else f"{int(run_number) + 1:06d}-{fingerprint}"
    )
