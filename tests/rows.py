"""Factories for valid synthetic rows. Each test overrides only the fields it exercises."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelmill import schemas

HEADER = ",".join(schemas.BRONZE.names)


def march(day: int) -> date:
    return date(2026, 3, day)


def bronze_row(shipment_id="S0000001", **overrides) -> dict:
    defaults = {
        "shipment_id": shipment_id,
        "shipment_date": march(1),
        "delivery_date": "2026-03-05",
        "status": "DELIVERED",
        "failure_reason": "Handed over",
        "carrier": "Alder",
        "shipping_cost": 10.0,
        "origin": "Northport, Aland",
        "destination": "Freeport",
    }
    return defaults | overrides


def record(number: int, day: float, shipment_id="S0000001", **overrides) -> dict:
    """Build a feed record sent `day` days after 1 March 2026."""
    sent_at = datetime(2026, 3, 1) + timedelta(days=day)
    return {
        "record_id": number,
        "sent_at": sent_at,
        "received_at": sent_at,
    } | bronze_row(shipment_id, **overrides)


def silver_row(shipment_id="S0000001", **overrides) -> dict:
    defaults = bronze_row(shipment_id) | {
        "delivery_date": march(5),
        "status": "Delivered",
        "status_reason": "Handed over",
        "shipping_cost": Decimal("10.00"),
        "created_at": march(1),
        "updated_at": march(5),
    }
    return defaults | overrides


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    values = [tuple(row[name] for name in schema.names) for row in rows]
    return spark.createDataFrame(spark.sparkContext.parallelize(values, 2), schema)


def to_csv_text(rows: list[dict]) -> str:
    def format_field(value) -> str:
        return "" if value is None else f'"{value}"'

    return (
        "\n".join(
            [HEADER, *(",".join(map(format_field, row.values())) for row in rows)]
        )
        + "\n"
    )
