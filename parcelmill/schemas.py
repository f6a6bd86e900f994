"""Explicit schemas for the tables that the jobs read and write.

Readers use these instead of schema inference, which avoids an extra pass over the files and
preserves leading zeros in IDs.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
COST = DecimalType(7, 2)
COST_TOTAL = DecimalType(17, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Return a schema with the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRONZE = build_schema(
    shipment_id=STRING,
    shipment_date=DATE,
    delivery_date=STRING,
    status=STRING,
    failure_reason=STRING,
    carrier=STRING,
    shipping_cost=DOUBLE,
    origin=STRING,
    destination=STRING,
)

QUARANTINE = build_schema(
    shipment_id=STRING,
    shipment_date=DATE,
    delivery_date=STRING,
    status=STRING,
    failure_reason=STRING,
    origin=STRING,
    destination=STRING,
    carrier=STRING,
    shipping_cost=DOUBLE,
)

STAGING = build_schema(
    shipment_id=STRING,
    shipment_date=DATE,
    delivery_date=STRING,
    origin=STRING,
    destination=STRING,
    status=STRING,
    status_reason=STRING,
    carrier=STRING,
    shipping_cost=DOUBLE,
)

SILVER = build_schema(
    shipment_id=STRING,
    shipment_date=DATE,
    delivery_date=DATE,
    status=STRING,
    status_reason=STRING,
    origin=STRING,
    destination=STRING,
    carrier=STRING,
    shipping_cost=COST,
    created_at=DATE,
    updated_at=DATE,
)

FACT = build_schema(
    shipment_id=STRING,
    shipment_date=DATE,
    delivery_date=DATE,
    shipment_date_key=INT,
    delivery_date_key=INT,
    status_key=STRING,
    status_reason_key=STRING,
    origin_key=STRING,
    destination_key=STRING,
    carrier_key=STRING,
    shipping_cost=COST,
    created_at=DATE,
    updated_at=DATE,
)

ENVELOPE = build_schema(
    record_id=LONG, sent_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ
)

FEED = build_schema(ENVELOPE, BRONZE)

EXPORT_LINES = build_schema(
    line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING
)

MALFORMED_LINES = build_schema(source_file=STRING, line_text=STRING)
