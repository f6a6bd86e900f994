"""Turn messy shipment exports into trusted tables and delivery-performance reports."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelmill import schemas
from parcelmill.operators.calendar import DateRange
from parcelmill.operators.checks import PASS, has_errors
from parcelmill.plans.analytics import kpis
from parcelmill.plans.analytics.facts import StarFacts
from parcelmill.plans.cleaning import corrections, export
from parcelmill.plans.cleaning.rules import REVISED_RULES, STANDARD_RULES
from parcelmill.plans.warehouse import gold, loading, star
from parcelmill.plans.warehouse.datasets import build_run_catalog
from parcelmill.plans.warehouse.members import add_members
from parcelmill.plans.warehouse.refresh import check_target, refresh
from parcelmill.plans.warehouse.releases import promote
from parcelmill.plans.warehouse.repair import repair
from parcelmill.plans.warehouse.reports import REPORTS, run_report
from parcelmill.queries import QUERIES
from parcelmill.session import build_session
from parcelmill.sources.catalog import TARGETS, Target
from parcelmill.sources.parquet import read_parquet, write_parquet
from parcelmill.streaming.exports import IncrementalCleaning
from parcelmill.streaming.history import StatusHistory
from parcelmill.streaming.latest import (
    CarrierFailures,
    LatestStatus,
    MonthlyPerformance,
)
from parcelmill.streaming.overdue import OverdueAlerts
from parcelmill.streaming.validation import FactRows, QualityMonitor, Validation
from parcelmill.streaming.warehouse import IncrementalWarehouseJob

RULES = {"standard": STANDARD_RULES, "revised": REVISED_RULES}

KPI_REPORTS = {
    "overall_kpis": kpis.overall,
    "failures_by_reason": kpis.by_reason,
    "carrier_ranking": kpis.ranked_carriers,
    "failures_over_time": kpis.over_time,
    "weekday_failure_pattern": kpis.by_weekday,
    "reason_trends": kpis.reason_trends,
    "rising_reasons_by_carrier": kpis.reason_slopes,
    "failure_dashboard_cube": kpis.dashboard_cube,
}

INCREMENTAL_JOBS = {
    "clean": IncrementalCleaning,
    "validate": Validation,
    "latest-status": LatestStatus,
    "status-history": StatusHistory,
    "monthly-performance": MonthlyPerformance,
    "carrier-failures": CarrierFailures,
    "quality": QualityMonitor,
    "overdue": OverdueAlerts,
}


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a directory of CSV files and write the Silver and quarantine outputs as Parquet."""
    rules = RULES[args.rules]
    silver_df, quarantine_df = export.clean_export(
        spark, args.csv_dir, args.cleaned_dir, rules
    )
    print(f"{silver_df.count()} rows in Silver, {quarantine_df.count()} in quarantine")


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess quarantined shipments into Silver from a Parquet directory of resent rows."""
    resent_df = read_parquet(spark, args.resent_dir, schemas.BRONZE)
    output_paths = export.Outputs(args.cleaned_dir)
    print(
        f"{corrections.replay(resent_df, output_paths, args.name, RULES[args.rules]).count()} released"
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new cleaned Parquet files into a target's tables."""
    _show(
        loading.load_layers(
            export.Outputs(args.cleaned_dir), _get_target(spark, args), args.version
        )
    )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema and its reports, or selected models, from a Silver table."""
    target = _get_target(spark, args)
    models = args.select or gold.MODELS
    gold.build_gold(_read_silver(target, args), target, models, _get_date_range(args))
    _show(gold.describe_models(target, models))


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run all data quality checks on a target; exit with 1 if an error-severity check fails."""
    target = _get_target(spark, args)
    return _get_exit_code(check_target(_read_silver(target, args), target))


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Clean, load, build and check, resuming any unfinished run; exit codes match `check`."""
    return _get_exit_code(
        refresh(
            args.csv_dir,
            _get_target(spark, args),
            RULES[args.rules],
            _get_date_range(args),
        )
    )


def update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally update the star schema and reports from new CSVs; exit codes match `check`."""
    target = _get_target(spark, args)
    job = IncrementalWarehouseJob(
        args.csv_dir, target, RULES[args.rules], _get_date_range(args)
    )
    job.catch_up()
    if args.every:
        job.start(args.every).awaitTermination()
    _show(target.gold.table("carrier_failure_summary"))
    return _get_exit_code(job.verify())


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the format, size, columns, check results and location of each dataset in a run."""
    target = _get_target(spark, args)
    _show(
        build_run_catalog(
            args.csv_dir, target, args.owner, RULES[args.rules], _get_date_range(args)
        )
    )


def mend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine invalid and duplicate Silver rows, then build a target from the remaining rows."""
    silver_df = read_parquet(spark, args.silver_dir, schemas.SILVER)
    _show(
        repair(silver_df, _get_target(spark, args), _get_date_range(args))
        .groupBy("disposition")
        .count()
    )


def release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Promote the dev build to prod; exit with 1 instead if it fails a check that passed in prod."""
    dev_target = Target(spark, args.warehouse, "dev")
    comparison_df = promote(dev_target, dev_target.sibling("prod"))
    _show(comparison_df)
    return int(not comparison_df.first().is_promoted)


def extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add carriers, statuses, reasons and locations from feed records to a target's dimensions."""
    target = _get_target(spark, args)
    feed_df = read_parquet(spark, args.feed_dir, schemas.FEED)
    _show(add_members(feed_df, _read_silver(target, args), target))


def key(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new feed records as fact rows, looking up keys in a target's dimensions."""
    dims = gold.read_models(_get_target(spark, args), star.DIMENSIONS)
    job = FactRows(spark, args.inbox, args.job_dir, dims, RULES[args.rules])
    job.start(args.every).awaitTermination()
    _show(job.result())


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a report from a target's stored star schema."""
    models = gold.read_models(_get_target(spark, args))
    if args.report in REPORTS:
        _write_or_show(run_report(args.report, models), args)
    else:
        _write_or_show(
            KPI_REPORTS[args.report](StarFacts(models, _get_date_range(args))), args
        )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new files in an inbox: CSV for `clean`, Parquet feed records for other jobs."""
    job = INCREMENTAL_JOBS[args.job](spark, args.inbox, args.job_dir, RULES[args.rules])
    if args.start_from:
        if not isinstance(job, LatestStatus):
            raise SystemExit(f"The {args.job} job cannot start from a Silver table.")
        job.initialize(read_parquet(spark, args.start_from, schemas.SILVER))
    job.start(args.every).awaitTermination()
    if args.compact:
        job.compact()
    _show(job.result())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory; use `list` to see the available queries."""
    _write_or_show(QUERIES[args.query](spark, args.data_dir), args)


_ARGUMENTS = {
    "csv_dir": dict(help="folder of the export's CSV files"),
    "cleaned_dir": dict(help="folder of the cleaning job's outputs"),
    "resent_dir": dict(help="Parquet folder of raw rows that were sent again"),
    "name": dict(help="names this replay; the same name resumes it"),
    "warehouse": dict(help="folder that holds the tables of all targets"),
    "report": dict(choices=[*REPORTS, *KPI_REPORTS]),
    "job": dict(choices=INCREMENTAL_JOBS),
    "inbox": dict(help="folder in which files arrive"),
    "job_dir": dict(help="folder for the job's progress and tables"),
    "query": dict(choices=QUERIES, metavar="query"),
    "data_dir": dict(help="folder with the input tables as <name>.parquet"),
    "silver_dir": dict(help="Parquet folder of a Silver table"),
    "feed_dir": dict(help="Parquet folder of feed records"),
    "owner": dict(help="who answers for the datasets"),
    "--rules": dict(choices=RULES, default="standard", help="default: %(default)s"),
    "--target": dict(choices=TARGETS, default="dev", help="default: %(default)s"),
    "--version": dict(
        default="current", help="a new name replaces the tables instead of adding"
    ),
    "--source": dict(
        help="Parquet Silver table to use instead of the target's loaded one"
    ),
    "--select": dict(
        choices=gold.MODELS, action="append", help="build only this; may repeat"
    ),
    "--calendar": dict(
        nargs=2,
        type=date.fromisoformat,
        default=[star.REPORTING_YEAR.start, star.REPORTING_YEAR.end],
        metavar=("START", "END"),
        help="first day of the calendar and the day after its last; default: the year 2026",
    ),
    "--start-from": dict(
        help="Parquet Silver table that a job of latest states starts from"
    ),
    "--every": dict(help="keep polling at an interval such as '1 minute'"),
    "--compact": dict(
        action="store_true", help="afterwards, fold the batches into snapshots"
    ),
    "--output": dict(
        help="write the rows to this new Parquet folder instead of showing some"
    ),
}

_COMMANDS = {
    clean: ["csv_dir", "cleaned_dir", "--rules"],
    replay: ["resent_dir", "cleaned_dir", "name", "--rules"],
    load: ["cleaned_dir", "warehouse", "--target", "--version"],
    build: ["warehouse", "--target", "--source", "--select", "--calendar"],
    check: ["warehouse", "--target", "--source"],
    run: ["csv_dir", "warehouse", "--target", "--rules", "--calendar"],
    update: ["csv_dir", "warehouse", "--target", "--rules", "--calendar", "--every"],
    catalog: ["csv_dir", "warehouse", "owner", "--target", "--rules", "--calendar"],
    mend: ["silver_dir", "warehouse", "--target", "--calendar"],
    release: ["warehouse"],
    extend: ["feed_dir", "warehouse", "--target", "--source"],
    key: ["inbox", "job_dir", "warehouse", "--target", "--rules", "--every"],
    report: ["report", "warehouse", "--target", "--calendar", "--output"],
    follow: [
        "job",
        "inbox",
        "job_dir",
        "--rules",
        "--start-from",
        "--every",
        "--compact",
    ],
    query: ["query", "data_dir", "--output"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = argparse.ArgumentParser(prog="parcelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arguments in _COMMANDS.items():
        summary = action.__doc__
        subparser = subparsers.add_parser(
            action.__name__, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        action=None
    )

    args = parser.parse_args(argv)
    if args.action is None:
        for name, query_func in QUERIES.items():
            print(f"{name:28} {query_func.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("parcelmill").setLevel(logging.INFO)
    return args.action(build_session(), args) or 0


def _get_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    return Target(spark, args.warehouse, args.target)


def _read_silver(target: Target, args: argparse.Namespace) -> DataFrame:
    if args.source:
        return read_parquet(target.spark, args.source, schemas.SILVER)
    return loading.read_silver(target)


def _get_date_range(args: argparse.Namespace) -> DateRange:
    return DateRange(*args.calendar)


def _get_exit_code(check_results_df: DataFrame) -> int:
    _show(check_results_df.groupBy("verdict").count())
    _show(check_results_df.filter(col("verdict") != PASS))
    return int(has_errors(check_results_df))


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_parquet(rows, args.output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=40)
