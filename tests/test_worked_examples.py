"""Test named queries on a small synthetic dataset against manually calculated results.

`Port` matches two locations, `Port` and `Port, X`, so shipment S3 has two rows in the fact table.
"""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from parcelmill import schemas
from parcelmill.queries import QUERIES
from tests.comparison import assert_same_rows
from tests.odd_tables import TABLE_SCHEMAS, write_tables
from tests.rows import HEADER, to_csv_text, march, bronze_row, record, silver_row

JANUARY, APRIL, MAY, CHRISTMAS = (
    date(2026, *day) for day in [(1, 1), (4, 1), (5, 1), (12, 25)]
)


def to_money_decimal(amount: float) -> Decimal:
    return Decimal(f"{amount:.2f}")


def make_shipment(
    number: int,
    shipped_on: date,
    closed_on: date | None,
    status: str,
    cost: int,
    **overrides,
):
    dates = {"shipment_date": shipped_on, "created_at": shipped_on}
    dates |= {"delivery_date": closed_on, "updated_at": closed_on}
    defaults = {
        "origin": "Port, X",
        "destination": "Town, Y",
        "shipping_cost": to_money_decimal(cost),
    }
    return silver_row(f"S{number}", status=status, **dates | defaults | overrides)


WAREHOUSE_ROWS = [
    make_shipment(1, march(1), march(3), "Failed", 10, status_reason="Lost"),
    make_shipment(2, march(2), march(4), "Delivered", 20),
    make_shipment(2, march(2), march(4), "Delivered", 20),
    make_shipment(3, APRIL, APRIL, "Failed", 30, status_reason="Lost", origin="Port"),
    make_shipment(
        4,
        march(2),
        march(1),
        "Failed",
        40,
        status_reason=None,
        destination="A, X, Dock",
    ),
    make_shipment(5, CHRISTMAS, None, "Pending", 0, carrier="Birch"),
]
BRONZE_ROWS = [
    bronze_row("S0000001", delivery_date=None),
    bronze_row("S0000001", shipment_date=march(2), origin="Northport"),
    bronze_row("0000002"),
    bronze_row("junk"),
    bronze_row("S0000003", status="LOST"),
]
KNOWN_LANE = {"origin": "Port", "destination": "Town, Y"}
FEED_RECORDS = [
    record(1, 0, **KNOWN_LANE, carrier=" Alder "),
    record(1, 0, **KNOWN_LANE, carrier=" Alder "),
    record(
        2, 1, "S0000002", carrier="Cedar", shipment_date=date(2027, 1, 1), origin=None
    ),
    record(3, 1, "junk", **KNOWN_LANE),
]
CSV_LINES = [*to_csv_text(BRONZE_ROWS).splitlines(), "", "broken", HEADER]


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    rows = {
        "warehouse_shipments": WAREHOUSE_ROWS,
        "bronze_shipments": BRONZE_ROWS,
        "shipment_feed": FEED_RECORDS,
    }
    tables = {
        name: [
            tuple(row[column] for column in TABLE_SCHEMAS[name].names)
            for row in rows[name]
        ]
        for name in rows
    }
    tables["export_lines"] = [
        (n, "a.csv", n, line) for n, line in enumerate(CSV_LINES, 1)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)
    return lambda name: QUERIES[name](spark, data_dir)


def test_failures_by_reason(query):
    expected = [
        ("Lost", 3, to_money_decimal(70), to_money_decimal(75)),
        (None, 1, to_money_decimal(40), to_money_decimal(25)),
    ]
    assert_same_rows(query("failures_by_reason"), expected)


def test_failures_over_time(query):
    assert_same_rows(
        query("failures_over_time").filter("grain IN ('week', 'quarter')"),
        [
            ("week", date(2026, 2, 23), 1, 1, to_money_decimal(100)),
            ("week", march(2), 3, 1, to_money_decimal(33.33)),
            ("week", march(30), 2, 2, to_money_decimal(100)),
            ("week", date(2026, 12, 21), 1, 0, to_money_decimal(0)),
            ("quarter", JANUARY, 4, 2, to_money_decimal(50)),
            ("quarter", APRIL, 2, 2, to_money_decimal(100)),
            ("quarter", date(2026, 10, 1), 1, 0, to_money_decimal(0)),
        ],
    )


def test_reason_trends(query):
    assert [row[2:] for row in sorted(query("reason_trends").collect())] == [
        (0, None, None, None),
        (0, 0, 0, None),
        (1, 0, 1, None),
        (2, 1, 1, 1.0),
        (0, 2, -2, -1.0),
        *[(0, 0, 0, None)] * 7,
    ]


def test_reconcile_layers(query):
    expected = [("bronze", 5, None, 1.0), ("staging", 3, 2, 0.6), ("silver", 2, 1, 0.4)]
    expected += [("gold", 3, -1, 0.6), ("quarantine", 3, None, 0.6)]
    assert_same_rows(query("reconcile_layers"), expected)


def test_lane_performance(query):
    assert_same_rows(
        query("lane_performance"),
        [
            ("Port, X", "Town, Y", 4, 1, 0.25, to_money_decimal(10), None, None),
            ("Port", "Town, Y", 1, 1, 1.0, to_money_decimal(30), None, None),
            ("Port, X", "A, X, Dock", 1, 1, 1.0, to_money_decimal(40), None, None),
        ],
    )


def test_country_flows(query):
    assert_same_rows(
        query("country_flows"),
        [
            (
                JANUARY,
                "X",
                "Y",
                False,
                3,
                1,
                to_money_decimal(50),
                to_money_decimal(10),
            ),
            (JANUARY, "X", "X", True, 1, 1, to_money_decimal(40), to_money_decimal(40)),
            (
                APRIL,
                "Port",
                "Y",
                False,
                1,
                1,
                to_money_decimal(30),
                to_money_decimal(30),
            ),
            (date(2026, 10, 1), "X", "Y", False, 1, 0, to_money_decimal(0), None),
        ],
    )


def test_costliest_failures(query):
    ranked_df = query("costliest_failures").select(
        "month_start", "cost_rank", "shipment_id"
    )
    assert_same_rows(
        ranked_df, [(march(1), 1, "S4"), (march(1), 2, "S1"), (APRIL, 1, "S3")]
    )


def test_rolling_failure_rate(query):
    daily_metrics = {
        row[:2]: row[2:] for row in query("rolling_failure_rate").collect()
    }
    assert len(daily_metrics) == 2 * 365
    assert [
        daily_metrics["Alder", march(day)] for day in (1, 2, 7, 8, 9, 28, 29, 30)
    ] == [
        (1, 1, 1.0, 1.0),
        (3, 1, 0.5, 0.5),
        (0, 0, 0.5, 0.5),
        (0, 0, 1 / 3, 0.5),
        (0, 0, None, 0.5),
        (0, 0, None, 0.5),
        (0, 0, None, 1 / 3),
        (0, 0, None, None),
    ]


def test_daily_in_flight(query):
    assert_same_rows(
        query("daily_in_flight").filter("started + ended + in_flight > 0"),
        [
            ("Alder", march(1), 1, 0, 1),
            ("Alder", march(2), 2, 0, 3),
            ("Alder", march(3), 0, 1, 2),
            ("Alder", march(4), 0, 2, 0),
            ("Alder", APRIL, 1, 1, 0),
            *[
                ("Birch", date(2026, 12, day), int(day == 25), 0, 1)
                for day in range(25, 32)
            ],
        ],
    )


def test_open_shipment_aging(query):
    assert_same_rows(
        query("open_shipment_aging"),
        [("Birch", "0-9", 1, to_money_decimal(0), CHRISTMAS)],
    )


def test_implausible_shipments(query):
    violations_df = query("implausible_shipments").select("shipment_id", "rule_name")
    expected = [("S4", "delivered_before_shipped"), ("S4", "failed_without_reason")]
    assert_same_rows(violations_df, [*expected, ("S5", "cost_not_positive")])


def test_catalog_profile(query):
    column_stats = {row[:2]: row[2:] for row in query("catalog_profile").collect()}
    assert len(column_stats) == 20
    assert column_stats["warehouse_shipments", "status_reason"] == (
        6,
        1,
        2,
        0,
        11,
        None,
        None,
    )
    assert column_stats["warehouse_shipments", "delivery_date"] == (
        6,
        1,
        4,
        None,
        None,
        march(1),
        APRIL,
    )
    assert column_stats["bronze_shipments", "shipping_cost"] == (
        5,
        0,
        1,
        None,
        None,
        None,
        None,
    )


def test_orphan_references(query):
    expected = {
        "carrier": "Cedar",
        "destination": "Freeport",
        "shipment_date": "2027-01-01",
    }
    assert_same_rows(
        query("orphan_references"), [(2, *entry) for entry in expected.items()]
    )


def test_place_match_audit(query):
    assert_same_rows(
        query("place_match_audit"), [("Port", 2, 2, 1, 0), ("A, X, Dock", 0, 0, 0, 1)]
    )


def test_unique_violations(query):
    expected = [
        ("warehouse_shipments", "S2", 2),
        *[("fact_shipments", f"S{n}", 2) for n in (2, 3)],
    ]
    assert_same_rows(query("unique_violations").drop("column_name"), expected)


def test_export_line_lineage(query):
    assert [row[3:] for row in sorted(query("export_line_lineage").collect())] == [
        (None, "skipped"),
        ("S0000001", "quarantine"),
        ("S0000001", "both"),
        ("S0000002", "silver"),
        ("JUNK", "quarantine"),
        ("S0000003", "neither"),
        (None, "skipped"),
        (None, "malformed"),
        (None, "skipped"),
    ]


def test_stream_fact_rows(query):
    def hash_key(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    key_columns = ["record_id", "shipment_date_key", "carrier_key", "origin_key"]
    expected = [
        (1, 20260301, hash_key("Alder"), hash_key(origin))
        for origin in ("Port-", "Port-X")
    ]
    assert_same_rows(
        query("stream_fact_rows").select(key_columns),
        [*expected, (2, None, None, None)],
    )


def test_report_overcounts(query):
    expected = [("Alder", 4, 1, 1, 6, 0.5), ("Birch", 1, 0, 0, 1, 0.0)]
    assert_same_rows(query("report_overcounts"), expected)


def test_shipment_calendar(query):
    rows_by_date = {
        row.full_date: tuple(row) for row in query("shipment_calendar").collect()
    }
    assert len(rows_by_date) == 365
    assert rows_by_date[march(1)] == (
        20260301,
        march(1),
        2026,
        1,
        3,
        "Mar",
        9,
        1,
        0,
        "Sun",
        True,
        1,
        1,
    )
    assert rows_by_date[march(2)] == (
        20260302,
        march(2),
        2026,
        1,
        3,
        "Mar",
        10,
        2,
        1,
        "Mon",
        False,
        3,
        0,
    )
    assert rows_by_date[MAY][-2:] == (0, 0)


def test_repair_warehouse(query):
    assert_same_rows(
        query("repair_warehouse").select(
            "shipment_id", "disposition", "origin", "destination"
        ),
        [
            *[
                (shipment_id, "kept", "Port, X", "Town, Y")
                for shipment_id in ("S1", "S2", "S5")
            ],
            ("S2", "duplicate", "Port, X", "Town, Y"),
            ("S3", "kept", "Port, Port", "Town, Y"),
            ("S4", "kept", "Port, X", "A, X"),
        ],
    )


def test_stage_catalog(spark, query):
    entries = {row.dataset: row for row in query("stage_catalog").collect()}
    assert {name: (*row[1:4], *row[5:8]) for name, row in entries.items()} == {
        "bronze": ("bronze", "csv", 5, 0, 0, 0),
        "staging": ("staging", "view", 3, 0, 0, 0),
        "quarantine": ("quarantine", "parquet", 3, 0, 0, 0),
        "silver": ("silver", "parquet", 2, 11, 0, 0),
        "dim_carrier": ("gold", "table", 1, 3, 0, 0),
        "dim_status": ("gold", "table", 1, 3, 0, 0),
        "dim_status_reason": ("gold", "table", 1, 3, 0, 0),
        "dim_location": ("gold", "table", 3, 4, 0, 0),
        "dim_date": ("gold", "table", 365, 0, 0, 0),
        "fact_shipments": ("gold", "table", 3, 15, 0, 1),
        "carrier_failure_summary": ("gold", "view", 1, 0, 0, 0),
        "shipment_performance": ("gold", "view", 1, 0, 0, 0),
    }
    assert entries["fact_shipments"].column_names == ",".join(schemas.FACT.names)
    for row in entries.values():
        if row.format != "csv":
            read_dataset = (
                spark.read.parquet if row.format == "parquet" else spark.table
            )
            assert ",".join(read_dataset(row.location).columns) == row.column_names
