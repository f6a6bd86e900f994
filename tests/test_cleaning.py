"""Tests for routing Bronze rows to Silver and quarantine. The invalid rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import reverse

from parcelmill import schemas
from parcelmill.plans.cleaning import corrections, export, layers
from parcelmill.plans.cleaning.rules import REVISED_RULES, CleaningRules
from parcelmill.sources import tables
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import to_csv_text, make_df, march, bronze_row

EDGE_CASE_ROWS = [
    ("silver", bronze_row("S0000001")),
    ("silver", bronze_row("0000002", delivery_date="03/17/2026", status="failed")),
    ("silver", bronze_row("s0000003", delivery_date="17-03-2026")),
    ("silver", bronze_row(" S0000004 ", delivery_date="04-03-2026")),
    ("silver", bronze_row("S0000005", delivery_date=None, status="In_Transit")),
    ("quarantine", bronze_row("S0000006", delivery_date="UNKNOWN", status="FAILED")),
    ("quarantine", bronze_row("S0000007", delivery_date="NULL")),
    ("quarantine", bronze_row("S0000008", delivery_date=None, status="RETURNED")),
    ("quarantine", bronze_row(" S000009")),
    ("silver", bronze_row("S0000010")),
    ("quarantine", bronze_row("S0000010", shipment_date=march(2), status="FAILED")),
    ("quarantine", bronze_row("S0000012", delivery_date="UNKNOWN")),
    (
        "both",
        bronze_row("S0000012", shipment_date=march(2), delivery_date="2026-03-06"),
    ),
    ("neither", bronze_row("S0000014", status="LOST")),
    ("neither", bronze_row("S0000015", status=" FAILED ")),
    ("silver", bronze_row("S0000016", delivery_date="March 5")),
    ("quarantine", bronze_row(None, delivery_date=None, status="PENDING")),
    ("silver", bronze_row("S10000018", delivery_date=None, status="cancelled")),
]


@pytest.fixture(scope="module")
def bronze(spark):
    """Return the edge-case rows, each with its expected disposition in `failure_reason`."""
    return make_df(
        spark,
        [row | {"failure_reason": disposition} for disposition, row in EDGE_CASE_ROWS],
        schemas.BRONZE,
    )


def test_edge_case_rows_get_expected_disposition(bronze):
    routed = (
        layers.route_rows(bronze)
        .select("failure_reason", layers.disposition())
        .collect()
    )
    assert all(expected == actual for expected, actual in routed)
    assert (
        layers.build_staging(bronze).count(),
        layers.quarantine(bronze).count(),
    ) == (11, 8)


def test_silver_normalizes_ids_and_statuses_and_parses_dates(bronze):
    silver = layers.silver_from_bronze(bronze)
    assert silver.schema.simpleString() == schemas.SILVER.simpleString()
    assert {
        row.shipment_id: (row.status, row.updated_at) for row in silver.collect()
    } == {
        "S0000001": ("Delivered", march(5)),
        "S0000002": ("Failed", march(17)),
        "S0000003": ("Delivered", march(17)),
        "S0000004": ("Delivered", date(2026, 4, 3)),
        "S0000005": ("In Transit", None),
        "S0000010": ("Delivered", march(5)),
        "S0000012": ("Delivered", march(6)),
        "S0000016": ("Delivered", None),
        "S10000018": ("Cancelled", None),
    }


def test_rule_change_diff_lists_added_changed_and_removed_rows(bronze):
    baseline = layers.silver_from_bronze(bronze)

    def get_changes(rules: CleaningRules) -> dict:
        diff_df = corrections.diff_silver(
            baseline, layers.silver_from_bronze(bronze, rules)
        )
        return dict(diff_df.select("shipment_id", "change_kind").collect())

    expected = {"S0000004": "changed", "S0000008": "added", "S0000015": "added"}
    assert get_changes(REVISED_RULES) == expected
    assert get_changes(CleaningRules(id_lengths=(8,))) == {"S10000018": "removed"}


def test_cost_overflow_raises_only_for_retained_rows(spark):
    dropped = [
        bronze_row(shipment_date=march(2)),
        bronze_row("junk"),
        bronze_row("S0000002", status="LOST"),
    ]
    rows = [bronze_row(), *(row | {"shipping_cost": 1e6} for row in dropped)]
    assert (
        len(layers.silver_from_bronze(make_df(spark, rows, schemas.BRONZE)).collect())
        == 1
    )
    with pytest.raises(Exception, match="does not fit"):
        layers.silver_from_bronze(make_df(spark, rows[1:], schemas.BRONZE)).collect()


@pytest.mark.parametrize("layer", [layers.silver_from_bronze, layers.quarantine])
def test_layer_uses_one_shuffle_and_is_independent_of_row_order(spark, odd_dir, layer):
    bronze = tables.bronze_shipments(spark, odd_dir)
    assert physical_plan(layer(bronze)).count("Exchange") == 1
    assert_same_rows(
        layer(bronze.repartition(7, reverse("carrier"), "origin")), layer(bronze)
    )


def test_rerun_overwrites_previous_and_partial_outputs(spark, tmp_path):
    source = tmp_path / "export.csv"
    output = tmp_path / "cleaned"
    source.write_text(to_csv_text([row for _, row in EDGE_CASE_ROWS]) + "broken line\n")
    export.clean_export(spark, str(source), str(output))
    (output / "silver" / "part-left-by-a-stop.parquet").write_text("half a file")

    source.write_text(to_csv_text([bronze_row(), bronze_row()]))
    silver, quarantine = export.clean_export(spark, str(source), str(output))

    assert (silver.count(), quarantine.count()) == (1, 1)
    malformed_path = export.Outputs(str(output)).malformed
    assert spark.read.schema(schemas.MALFORMED_LINES).parquet(malformed_path).isEmpty()


@pytest.mark.parametrize(
    ("source", "output"), [("export", "export/out"), ("out/silver", "out")]
)
def test_rejects_overlapping_source_and_output_paths(spark, tmp_path, source, output):
    with pytest.raises(ValueError, match="would mix"):
        export.clean_export(spark, str(tmp_path / source), str(tmp_path / output))


def test_replay_is_idempotent_after_interruption(spark, bronze, tmp_path, monkeypatch):
    outputs = export.Outputs(str(tmp_path))
    initial_rows = export.write_layers(bronze, outputs)[0].collect()
    ineligible_rows = [
        bronze_row("S0000007", delivery_date=""),
        bronze_row("S0000010"),
        bronze_row("S0000099"),
    ]
    resent = make_df(
        spark,
        [bronze_row("0000006"), bronze_row("0000006"), *ineligible_rows],
        schemas.BRONZE,
    )

    def interrupt_write(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "write_parquet", interrupt_write)
        corrections.replay(resent, outputs, "first")
    corrections.replay(resent, outputs, "first")
    (released,) = corrections.replay(resent, outputs, "first").collect()

    assert (released.shipment_id, released.quarantined_rows) == ("S0000006", 1)
    assert corrections.replay(resent, outputs, "second").isEmpty()
    assert_same_rows(spark.read.parquet(outputs.silver), [*initial_rows, released[:-1]])
    assert spark.read.parquet(outputs.quarantine).count() == 8
    assert spark.read.parquet(f"{tmp_path}/replays/first/held").count() == 4
