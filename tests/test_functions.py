"""Test column expressions against hand-picked cases and plain Python. All inputs are synthetic."""

import hashlib
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, floor, lit

from parcelmill import schemas
from parcelmill.functions import dates, ids, text
from parcelmill.functions.keys import (
    NULL_KEY_TOKEN,
    surrogate_key,
    deterministic_uniform,
)
from parcelmill.functions.numbers import percent_sql, strict_cast


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return dict(input_df.select("value", function(col("value"))).collect())


def test_repair_id_normalizes_ids_and_is_idempotent(spark):
    expected = {
        " s0000001 ": "S0000001",
        "0000002": "S0000002",
        "+12": "S+12",
        "12\t": "S12\t",
        "2147483647": "S2147483647",
        "2147483648": "2147483648",
        "1.0": "1.0",
        "1e3": "1E3",
        "７": "７",
        "12\x01": "12\x01",
        "  ": "",
        None: None,
    }
    assert (
        evaluate_column_function(spark, lambda raw: ids.repaired_id(raw, "S"), expected)
        == expected
    )
    second_pass = evaluate_column_function(
        spark, lambda raw: ids.repaired_id(raw, "S"), expected.values()
    )
    assert all(before == after for before, after in second_pass.items())


def test_id_validity(spark):
    valid = ["S0000001", "S10000001", "S-000001", "S0000001\t", "S0000001\n"]
    invalid = [
        None,
        "",
        "S000001",
        "S100000001",
        "X0000001",
        "S00000.1",
        "S000000７",
        "S 00 001",
    ]
    results = evaluate_column_function(
        spark, lambda value: ids.is_valid_id(value, "S", (8, 9)), valid + invalid
    )
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_id_prefix_is_not_treated_as_regex(spark):
    results = evaluate_column_function(
        spark, lambda value: ids.is_valid_id(value, "A.", (4,)), ["A.12", "AB12"]
    )
    assert results == {"A.12": True, "AB12": False}


@pytest.mark.parametrize("ambiguous", dates.AmbiguousDateOrder)
def test_parse_date_matches_strptime_for_all_day_month_pairs(spark, ambiguous):
    def parse_with_strptime(value: str) -> date | None:
        formats = ["%m-%d-%Y", "%d-%m-%Y"]
        if ambiguous is dates.AmbiguousDateOrder.DAY_FIRST or (
            ambiguous is dates.AmbiguousDateOrder.DAY_FIRST_UNLESS_SLASHED
            and "/" not in value
        ):
            formats.reverse()
        for date_format in formats:
            try:
                return datetime.strptime(value.replace("/", "-"), date_format).date()
            except ValueError:
                continue
        return None

    date_strings = [
        f"{a:02}{sep}{b:02}{sep}2026"
        for a in range(33)
        for b in range(33)
        for sep in "-/"
    ]
    parsed = evaluate_column_function(
        spark, lambda value: dates.parse_date(value, ambiguous), date_strings
    )
    assert parsed == {value: parse_with_strptime(value) for value in date_strings}


def test_parse_date_requires_valid_date_in_exact_supported_format(spark):
    invalid = [
        None,
        "",
        " 2026-03-04",
        "2026-03-04\n",
        "2026-3-4",
        "0000-01-01",
        "2026-02-29",
        "2026",
    ]
    parsed = evaluate_column_function(spark, dates.parse_date, [*invalid, "2028/02/29"])
    assert parsed == dict.fromkeys(invalid) | {"2028/02/29": date(2028, 2, 29)}


def test_extracts_city_and_country_from_location(spark):
    def parse_location(location):
        return array(
            text.extract_city(location),
            text.extract_stated_country(location),
            text.resolve_country(location),
        )

    expected = {
        "A, B": ["A", "B", "B"],
        " A ,B , C": [" A ", "B", "B"],
        "A": ["A", "", "A"],
        "A, , C": ["A", "", "A"],
        "": ["", "", ""],
        None: [None, None, None],
    }
    assert evaluate_column_function(spark, parse_location, expected) == expected


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    keys = evaluate_column_function(
        spark, lambda value: surrogate_key(value, lit(7)), ["é", "", None]
    )
    hash_inputs = {"é": "é-7", "": "-7", None: f"{NULL_KEY_TOKEN}-7"}
    assert keys == {
        value: hashlib.md5(raw.encode()).hexdigest()
        for value, raw in hash_inputs.items()
    }


def test_percent_sql_rounds_twice_in_decimal(spark):
    pairs = [
        (part, total)
        for total in (1, 3, 160, 801, 20001)
        for part in range(min(total, 300))
    ]
    counts_df = spark.createDataFrame(
        [*pairs, (0, 0), (10**15, 10**15)], "part long, whole long"
    )
    rows = counts_df.selectExpr("*", percent_sql("part", "whole")).collect()
    rates = {(part, total): rate for part, total, rate in rows}
    for part, total in pairs:
        quotient = (Decimal(part) / total).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        assert rates[part, total] == (quotient * 100).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    assert (rates[23, 160], rates[1, 20001]) == (Decimal("14.38"), Decimal("0.01"))
    assert (rates[0, 0], rates[10**15, 10**15]) == (None, 100)


def test_strict_cast_rounds_decimal_representation_half_away_from_zero(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        0.004: Decimal(0),
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda v: strict_cast(v, schemas.COST), expected, "double"
        )
        == expected
    )


@pytest.mark.parametrize("cost", [99999.995, float("nan"), float("inf")])
def test_strict_cast_rejects_unrepresentable_cost_without_ansi_mode(spark, cost):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", False)
    with pytest.raises(Exception, match="does not fit decimal"):
        evaluate_column_function(
            non_ansi_spark,
            lambda value: strict_cast(value, schemas.COST),
            [cost],
            "double",
        )


def test_deterministic_uniform_is_evenly_distributed(spark):
    bucket_counts = (
        spark.range(50_000)
        .groupBy(floor(deterministic_uniform(1, col("id")) * 10))
        .count()
    )
    assert dict(bucket_counts.collect()) == pytest.approx(
        dict.fromkeys(range(10), 5000), rel=0.06
    )
