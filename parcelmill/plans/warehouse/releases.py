"""Promote a Gold build from one target to another unless a data quality check regresses."""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from parcelmill.operators.checks import ERROR, PASS, run_checks
from parcelmill.parallel import run_concurrently
from parcelmill.plans.warehouse import gold
from parcelmill.plans.warehouse.expectations import GOLD_CHECKS
from parcelmill.plans.warehouse.reports import REPORTS
from parcelmill.sources.catalog import Target
from parcelmill.sources.parquet import materialize_parquet
from parcelmill.sources.workspace import checkpoint

_CHECK_KEYS = ["table_name", "column_name", "check_name", "severity"]


def promote(candidate: Target, live: Target) -> DataFrame:
    """Replace the live release with the candidate unless a check regresses from pass to error.

    Returns one row per model with its row counts in both releases, rows added and removed, number
    of regressed checks, the promotion decision, and its final row count in the live target. The
    comparison and both sets of check results are first written under the candidate's `promotions`
    directory. All tables are replaced together, so retrying an interrupted promotion does not
    leave a mix of releases.
    """
    for target in (candidate, live):
        target.gold.attach(gold.TABLES)
        gold.publish_reports(target, REPORTS)
    promotion_dir = (
        f"{candidate.path}/promotions/{_release_id(live)}-to-{_release_id(candidate)}"
    )

    check_results, model_diffs = run_concurrently(
        live.spark,
        [
            lambda: materialize_parquet(
                _compare_verdicts(live, candidate), f"{promotion_dir}/verdicts"
            ),
            lambda: checkpoint(_compare_models(live, candidate), "release-differences"),
        ],
    )
    is_regression = (col("old_verdict") == PASS) & (col("new_verdict") == ERROR)
    regression_counts = (
        check_results.filter(is_regression)
        .groupBy(col("table_name").alias("model"))
        .count()
    )
    should_promote = regression_counts.isEmpty()
    comparison = model_diffs.join(regression_counts, "model", "left").select(
        *model_diffs.columns,
        coalesce("count", lit(0)).cast("int").alias("broken_checks"),
        lit(should_promote).alias("is_promoted"),
    )
    comparison = materialize_parquet(comparison, f"{promotion_dir}/comparison")

    if should_promote:
        live.gold.materialize_together(
            gold.read_models(candidate), gold.get_partition_specs()
        )
        gold.publish_reports(live, REPORTS)
    live_row_counts = gold.describe_models(live).select(
        "model", col("row_count").alias("prod_rows")
    )
    return comparison.join(live_row_counts, "model")


def compare_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two tables and return one row of old, new, added and removed row counts.

    The tables are compared as multisets of whole rows, using null-safe equality.
    """
    is_new = col("_is_new")
    combined = old_df.withColumn("_is_new", lit(False)).union(
        new_df.withColumn("_is_new", lit(True))
    )
    counts = combined.groupBy(old_df.columns).agg(
        count_if(~is_new).alias("_old"), count_if(is_new).alias("_new")
    )
    metrics = {
        "old_rows": "_old",
        "new_rows": "_new",
        "rows_added": "greatest(_new - _old, 0)",
        "rows_removed": "greatest(_old - _new, 0)",
    }
    return counts.selectExpr(
        *[f"coalesce(sum({sql}), 0) AS {name}" for name, sql in metrics.items()]
    )


def _compare_models(old: Target, new: Target) -> DataFrame:
    def compare_model(model: str) -> DataFrame:
        diff = compare_rows(old.gold.table(model), new.gold.table(model))
        return diff.select(lit(model).alias("model"), "*")

    return reduce(DataFrame.union, map(compare_model, gold.MODELS))


def _compare_verdicts(old: Target, new: Target) -> DataFrame:
    def run_gold_checks(target: Target, prefix: str) -> DataFrame:
        results = run_checks(gold.read_models(target), GOLD_CHECKS)
        return results.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("failures", "verdict")}
        )

    return run_gold_checks(old, "old").join(run_gold_checks(new, "new"), _CHECK_KEYS)


def _release_id(target: Target) -> str:
    """Hash the release's data file paths, which are unique to each build."""
    models = gold.read_models(target).values()
    paths = sorted(path for df in models for path in df.inputFiles())
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:12]
