"""Validate approximate and ML results against exact counts, model equations or holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, when

from parcelmill import schemas, specs
from parcelmill.plans.cleaning import layers
from parcelmill.plans.models import predictors
from parcelmill.plans.models.factors import fit_failure_factors
from parcelmill.plans.models.forecast import forecast_failures
from parcelmill.plans.models.predictors import (
    FailureRiskPredictor,
    TransitTimePredictor,
)
from parcelmill.plans.models.queries import FORECAST_HISTORY, HOLDOUT_START
from parcelmill.queries import QUERIES
from parcelmill.sources import tables
from tests.comparison import assert_same_rows, connect_duckdb, physical_plan
from tests.rows import make_df, silver_row

# stage_catalog is exact; it has no SQL statement only because its locations vary between runs.
APPROXIMATE_QUERIES = [
    name
    for name in QUERIES
    if not specs.has_statement(name) and name != "stage_catalog"
]


def run_exact_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_handle_empty_tables(spark, empty_dir, name):
    expected = [("all", None, 0, 0, 0)] if name == "approx_distinct_shipments" else []
    assert_same_rows(QUERIES[name](spark, empty_dir), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        f"""SELECT grain, period_start, count(*), count(DISTINCT repaired_id),
            count(DISTINCT trim(origin, ' ') || chr(1) || trim(destination, ' '))
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain, unnest(
                [shipment_date, date_trunc('month', shipment_date)::DATE, NULL]) AS period_start
            FROM ({specs.render_statement("ranked_bronze")}) WHERE shipment_date IS NOT NULL)
        GROUP BY ALL""",
    )
    rows = QUERIES["approx_distinct_shipments"](spark, data_dir).collect()
    estimates = {row[:3]: row[3:] for row in rows}
    assert len(rows) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_approx_frequent_values_are_complete_and_within_tolerance(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT name, value, count(*) / (SELECT count(*) FROM bronze_shipments)
        FROM bronze_shipments
        UNPIVOT (value FOR name IN (shipment_id, delivery_date, failure_reason, destination))
        GROUP BY name, value""",
    )
    shares = {(name, value): share for name, value, share in exact_rows}
    rows = QUERIES["approx_frequent_values"](spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        value for value, share in shares.items() if share >= 0.01
    }
    for row in rows:
        assert shares[row[:2]] >= 0.005
        assert row.estimated_rows / row.total_rows == pytest.approx(
            shares[row[:2]], abs=0.002
        )


def test_approx_cost_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    costs_by_group = run_exact_query(
        data_dir,
        """SELECT carrier, status, list_sort(list(shipping_cost)) FROM warehouse_shipments
        WHERE shipping_cost IS NOT NULL GROUP BY ALL""",
    )
    rows = {
        row[:2]: row
        for row in QUERIES["approx_cost_quantiles"](spark, data_dir).collect()
    }
    assert len(rows) == len(costs_by_group)
    for carrier, status, costs in costs_by_group:
        row, count = rows[carrier, status], len(costs)
        assert (row.priced_shipments, row.min_cost, row.max_cost) == (
            count,
            costs[0],
            costs[-1],
        )
        for quantile, estimate in (
            (0.5, row.p50_cost),
            (0.9, row.p90_cost),
            (0.99, row.p99_cost),
        ):
            assert estimate in costs
            assert bisect_left(costs, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(costs, estimate) >= (quantile - 0.002) * count - 1


def test_review_sample_covers_every_quarantine_stratum(spark, odd_dir):
    quarantine = layers.quarantine(tables.bronze_shipments(spark, odd_dir)).collect()
    sample = QUERIES["quarantine_review_sample"](spark, odd_dir).collect()
    sample_numbers_by_stratum = defaultdict(list)
    for row in sample:
        sample_numbers_by_stratum[row.rule_name, row.carrier, row.stratum_rows].append(
            row.sample_no
        )
    assert sum(size for *_, size in sample_numbers_by_stratum) == len(quarantine)
    for (*_, size), sample_numbers in sample_numbers_by_stratum.items():
        assert sorted(sample_numbers) == list(range(1, min(size, 20) + 1))
    sampled_counts = Counter(
        tuple(row[name] for name in schemas.QUARANTINE.names) for row in sample
    )
    assert sampled_counts <= Counter(map(tuple, quarantine))


def test_failure_factors_satisfy_fixed_point_equations(spark, odd_dir):
    attempts = run_exact_query(
        odd_dir,
        """SELECT carrier, destination, status = 'Failed' FROM warehouse_shipments
        WHERE status IN ('Failed', 'Delivered') AND carrier || destination IS NOT NULL""",
    )
    rows = {
        row[:2]: row
        for row in QUERIES["adjusted_failure_factors"](spark, odd_dir).collect()
    }
    base_rate = sum(failed for *_, failed in attempts) / len(attempts)
    failures, expected = Counter(), Counter()
    for carrier, destination, failed in attempts:
        levels = [("carrier", carrier), ("destination", destination)]
        for level, other_level in (levels, levels[::-1]):
            failures[level] += failed
            expected[level] += base_rate * rows[other_level].factor
    assert rows.keys() == expected.keys()
    for level, row in rows.items():
        assert row.failed_shipments == failures[level]
        assert row.factor == pytest.approx(
            (failures[level] + 10) / (expected[level] + 10), 1e-8
        )


def test_failure_factors_equal_one_without_failures(spark):
    factors = fit_failure_factors(
        make_df(spark, [silver_row(), silver_row(carrier="Birch")], schemas.SILVER)
    )
    assert [row.factor for row in factors.collect()] == [1.0] * 3


def test_failure_factors_do_not_require_broadcast(spark, cluster_like):
    rows = [silver_row(), silver_row(carrier="Birch", status="Failed")]
    shuffled_df = fit_failure_factors(make_df(cluster_like, rows, schemas.SILVER))
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert_same_rows(
        shuffled_df, fit_failure_factors(make_df(spark, rows, schemas.SILVER))
    )


def test_failure_risk_auc_beats_carrier_failure_rate_baseline(
    spark, sample_dir, tmp_path
):
    model = FailureRiskPredictor(str(tmp_path))
    scored = model.backtest(
        tables.warehouse_shipments(spark, sample_dir), HOLDOUT_START
    ).collect()
    failed = [row.failure_probability for row in scored if row.status == "Failed"]
    delivered = sorted(
        row.failure_probability for row in scored if row.status == "Delivered"
    )
    auc = (
        sum(bisect_left(delivered, risk) for risk in failed)
        / len(failed)
        / len(delivered)
    )
    metrics = {
        row.scorer: row.value
        for row in spark.read.parquet(model.quality_path).collect()
    }

    assert all(0 <= row.failure_probability <= 1 for row in scored)
    assert metrics["model"] == pytest.approx(auc, abs=0.001)
    assert auc > metrics["baseline"] + 0.02 > 0.6
    assert sum(failed + delivered) == pytest.approx(len(failed), rel=0.1)


def test_transit_time_mae_beats_median_baseline(spark, sample_dir, tmp_path):
    model = TransitTimePredictor(str(tmp_path))
    scored_df = model.backtest(
        tables.warehouse_shipments(spark, sample_dir), HOLDOUT_START
    )
    transit_days = datediff("delivery_date", "shipment_date")
    labelled_df = scored_df.filter(
        (col("status") == "Delivered") & transit_days.between(0, 60)
    )
    mae = labelled_df.agg(avg(F.abs(transit_days - col("predicted_days")))).first()[0]
    metrics = {
        row.scorer: row.value
        for row in spark.read.parquet(model.quality_path).collect()
    }
    assert metrics["model"] == pytest.approx(mae)
    assert mae < 0.7 * metrics["baseline"]


@pytest.mark.parametrize(
    ("predictor", "limit"), [(FailureRiskPredictor, 1), (TransitTimePredictor, 60)]
)
@pytest.mark.parametrize("past", [["Pending"], ["Delivered"], ["Failed"]])
def test_predictors_handle_single_status_training_data_and_null_inputs(
    spark, tmp_path, predictor, limit, past
):
    holdout_rows = [
        dict.fromkeys(schemas.SILVER.names) | {"shipment_date": date(2062, 1, 1)},
        silver_row(shipment_date=HOLDOUT_START, carrier="Unseen", origin=""),
    ]
    silver = make_df(
        spark,
        [silver_row(status=status) for status in past] + holdout_rows,
        schemas.SILVER,
    )
    model = predictor(str(tmp_path))
    predictions = [
        row[model.output] for row in model.backtest(silver, HOLDOUT_START).collect()
    ]
    assert len(predictions) == 2 and all(0 <= value <= limit for value in predictions)


@pytest.mark.parametrize("predictor", [FailureRiskPredictor, TransitTimePredictor])
def test_predictions_ignore_holdout_outcomes_and_row_order(
    spark, odd_dir, tmp_path, predictor
):
    silver = tables.warehouse_shipments(spark, odd_dir)
    model = predictor(str(tmp_path))
    is_training_row = col("shipment_date") < HOLDOUT_START
    outcome_columns = ["status", "status_reason", "delivery_date", "updated_at"]
    masked_df = silver.withColumns(
        {name: when(is_training_row, col(name)) for name in outcome_columns}
    )

    def get_predictions(df) -> list[float]:
        return sorted(
            row[model.output] for row in model.backtest(df, HOLDOUT_START).collect()
        )

    assert get_predictions(masked_df.repartition(3, "origin")) == pytest.approx(
        get_predictions(silver), 1e-6
    )


@pytest.mark.parametrize("predictor", [FailureRiskPredictor, TransitTimePredictor])
def test_training_converges_or_raises(spark, odd_dir, tmp_path, monkeypatch, predictor):
    silver = tables.warehouse_shipments(spark, odd_dir)
    assert (
        3 < predictor(str(tmp_path)).train(silver) < predictors._FIT_PARAMS["maxIter"]
    )
    monkeypatch.setitem(predictors._FIT_PARAMS, "maxIter", 3)
    with pytest.raises(ArithmeticError, match="did not converge"):
        predictor(str(tmp_path)).train(silver)


def test_forecast_beats_recent_mean_without_data_leakage(spark, large_sample_dir):
    recent_means = dict(
        run_exact_query(
            large_sample_dir,
            """SELECT carrier, count(*) / 56 FROM warehouse_shipments WHERE status = 'Failed'
            AND shipment_date BETWEEN '2026-10-09' AND '2026-12-03' GROUP BY carrier""",
        )
    )
    rows = QUERIES["failure_forecast"](spark, large_sample_dir).collect()
    horizon = [FORECAST_HISTORY.end + timedelta(days=offset) for offset in range(28)]
    assert set(Counter(row.carrier for row in rows).values()) == {28}
    assert sorted({row.forecast_date for row in rows}) == horizon
    error = sum(abs(row.actual_failures - row.forecast_failures) for row in rows)
    assert error < 0.95 * sum(
        abs(row.actual_failures - recent_means.get(row.carrier, 0)) for row in rows
    )

    silver = tables.warehouse_shipments(spark, large_sample_dir)
    history_df = silver.filter(FORECAST_HISTORY.contains("shipment_date"))
    history_only_forecast = forecast_failures(history_df, FORECAST_HISTORY).drop(
        "actual_failures"
    )
    assert_same_rows(
        history_only_forecast, [(*row[:2], row.forecast_failures) for row in rows]
    )


def test_forecast_is_zero_without_failures_and_excludes_new_carriers(spark):
    new_carrier_row = silver_row(
        carrier="Birch", shipment_date=FORECAST_HISTORY.end, status="Failed"
    )
    silver = make_df(spark, [silver_row(), new_carrier_row], schemas.SILVER)
    forecast = forecast_failures(silver, FORECAST_HISTORY).select(
        "carrier", "forecast_failures"
    )
    assert_same_rows(forecast, [("Alder", 0.0)] * 28)
