"""Generate small input tables that cover edge cases.

All values are synthetic, including the deliberately corrupted IDs, dates and CSV lines. The data
is skewed: one hot ID and one group of exact duplicates each account for a large share of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from parcelmill import schemas

TABLE_SCHEMAS = {
    "bronze_shipments": schemas.BRONZE,
    "resent_shipments": schemas.BRONZE,
    "export_lines": schemas.EXPORT_LINES,
    "warehouse_shipments": schemas.SILVER,
    "shipment_feed": schemas.FEED,
}

EDGE_CASE_IDS = [
    *(
        None,
        "",
        "  ",
        "n/a",
        "S",
        "S-000001",
        "+1234567",
        "S1234567\t",
        "\t1234567",
        "S 000002",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e345678",
        "12345.67",
        "S000000\uff17",
    ),
    *("S0000001\n", "\u00a0S0000001", "S000001\x01", "s00000003", "S000000004"),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "NULL",
        "UNKNOWN",
        "unknown",
        " NULL",
        "soon",
        "2026-02-30",
        "31-02-2026",
    ),
    *(
        "13-13-2026",
        "00-05-2026",
        "0000-00-00",
        "2026/03/04",
        "2026-03-04\n",
        " 2026-03-04",
    ),
    *("03/04-2026", "04-04-2026", "12-01-2026", "01/12/2026", "3/4/2026", "29-02-2028"),
    *("\uff12026-03-04", "1500-01-01", "9999-12-31"),
]
RAW_STATUSES = [
    "DELIVERED",
    "delivered",
    "FAILED",
    "Failed",
    "PENDING",
    "in_transit",
    "RETURNED",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "LOST",
    " FAILED ",
    "In Transit",
    "IN TRANSIT",
    "Cancelled",
    "failed\t",
]
STATUSES = (
    ["Delivered"] * 4
    + ["Failed"] * 2
    + ["Pending", "In Transit", "Returned", "Cancelled"]
)
REASONS = ["Handed over", "Nobody home", "Van broke down"]
EDGE_CASE_REASONS = [
    None,
    "",
    " padded ",
    'a "quoted", \\ one',
    "\U0001f4e6 \uff5e",
    'long, "x" ' * 900,
]
CARRIERS = ["Alder", "Alder", "Birch, Ltd", "Cedar"]
EDGE_CASE_CARRIERS = [
    None,
    "",
    " Alder ",
    "ALDER",
    "\U0001f69a",
    "\uff5e",
    "Café",
    "Cafe\u0301",
]
PLACES = ["Northport, Aland", "Southgate, Aland", "Eastwick, Borduria", "Freeport"]
EDGE_CASE_PLACES = [
    *(
        None,
        "",
        ",",
        " , ",
        "Northport",
        "Northport,Aland",
        "NORTHPORT, ALAND",
        "Nortport, Aland",
    ),
    *(
        "Northport, Borduria",
        "Eastwick, Borduria, Dock 4",
        " Freeport",
        "Freeport,",
        "Freepor",
    ),
    *("Freeport, Freeport", "Freep\U0001f30art", "Freeports", "Treeports", "Treesorts"),
    *("A-B", "A,B"),
]
EDGE_CASE_COSTS = [None, 0.0, -0.0, -12.345, 10.125, 1.005, 2.675, 0.0004, 99999.994]
EDGE_CASE_LINES = [
    *("", " ", ",,,,,,,", ",,,,,,,,", ",,,,,,,,,", '"","","","","","","","",""', '"'),
    ",".join(schemas.BRONZE.names),
    '#S0000900,"2026-03-01",,PENDING,back\\slash\\,Alder,"-1.50", x ,"y\\"',
    'S0000901,2026-03-01,,PENDING,stray"quote,Alder,1,x,y',
    'S0000902,2026-03-01,,PENDING,"closed"early,Alder,1,x,y',
    'S0000903,2026-03-01,,PENDING, "late",Alder,1,x,y',
    'S0000904,2026-03-01,,PENDING,r,Alder,1,x,"never closed',
    'S0000905,2026-03-01,,PENDING,"""","""a""",1,""" ""","a"",""b"',
    *(
        f"S0000906,{day},,PENDING,r,Alder,1,x,y"
        for day in ("2026-02-30", "2026-3-1", " ", "2026")
    ),
    *(
        f"S0000907,,,PENDING,r,Alder,{cost},x,y"
        for cost in ("1e3", "+1", ".5", "5.", "NaN", "007")
    ),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _RowGenerator(seed)
    return {
        "bronze_shipments": generator.with_copies(
            [generator.raw_row() for _ in range(900)]
        ),
        "resent_shipments": generator.with_copies(
            [generator.raw_row() for _ in range(300)]
        ),
        "export_lines": generator.export(
            generator.with_copies([generator.raw_row() for _ in range(500)])
        ),
        "warehouse_shipments": generator.with_copies(
            [generator.silver_row() for _ in range(1500)]
        ),
        "shipment_feed": generator.with_copies(
            [generator.record(number) for number in range(900)]
        ),
    }


class _RowGenerator(random.Random):
    def mostly(self, default, edge_cases: list):
        return self.choice(edge_cases) if self.random() < 0.2 else default

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows

    def shipment_id(self) -> str:
        return "S0000000" if self.random() < 0.3 else f"S{self.randrange(400):07d}"

    def day(self) -> date:
        return date(2025, 12, 20) + timedelta(
            days=self.randrange(self.choice([60, 390]))
        )

    def details(self) -> tuple:
        return (
            self.mostly(self.choice(REASONS), EDGE_CASE_REASONS),
            self.mostly(self.choice(CARRIERS), EDGE_CASE_CARRIERS),
            self.mostly(self.choice(PLACES), EDGE_CASE_PLACES),
            self.mostly(self.choice(PLACES), EDGE_CASE_PLACES),
        )

    def raw_row(self) -> tuple:
        valid_id = self.shipment_id()
        shipment_date = self.day()
        delivery_date = shipment_date + timedelta(days=self.randrange(10))
        date_format = self.choice(["%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y"])
        reason, carrier, origin, destination = self.details()
        return (
            self.mostly(
                self.mostly(valid_id, [valid_id[1:], f" {valid_id.lower()} "]),
                EDGE_CASE_IDS,
            ),
            self.mostly(
                shipment_date,
                [None, date(2026, 3, 1), date(2026, 3, 1), date(1970, 1, 1)],
            ),
            self.mostly(
                self.mostly(delivery_date.strftime(date_format), [None]),
                EDGE_CASE_DATES,
            ),
            self.mostly(self.choice(RAW_STATUSES), EDGE_CASE_STATUSES),
            reason,
            carrier,
            self.mostly(self.randrange(100, 9000) / 100, EDGE_CASE_COSTS),
            origin,
            destination,
        )

    def silver_row(self) -> tuple:
        base_date = self.day()
        shipment_date = self.mostly(
            base_date, [None, date(2026, 2, 2), date(2027, 1, 1), date(2062, 1, 1)]
        )
        delivery_date = self.mostly(
            base_date + timedelta(days=self.randrange(-1, 12)), [None]
        )
        status = (
            "Failed" if shipment_date == date(2026, 2, 2) else self.choice(STATUSES)
        )
        cost = (
            Decimal(self.mostly(self.randrange(1, 9) * 500, [0, -100, 9999999])) / 100
        )
        reason, carrier, origin, destination = self.details()
        return (
            self.mostly(
                self.choice([self.shipment_id(), f"S{self.randrange(10**8):08d}"]),
                [None],
            ),
            shipment_date,
            delivery_date,
            self.mostly(status, EDGE_CASE_STATUSES),
            reason,
            origin,
            destination,
            carrier,
            self.mostly(cost, [None]),
            self.mostly(shipment_date, [None, base_date]),
            self.mostly(delivery_date, [None, base_date]),
        )

    def record(self, number: int) -> tuple:
        # Whole-day offsets produce many ties, and 02:30 falls in some time zones' March DST gap.
        sent_at = datetime(2026, 3, 1, 2, 30) + timedelta(days=self.randrange(40))
        delay = self.mostly(
            timedelta(hours=1), [timedelta(hours=h) for h in (-1, 24, 25, 700)]
        )
        return (number, sent_at, sent_at + delay, *self.raw_row())

    def export(self, rows: list[tuple]) -> list[tuple]:
        lines = [*map(_to_csv_line, rows), *EDGE_CASE_LINES]
        self.shuffle(lines)
        file_names = ["a.csv", "b b.csv", "_c/%.csv", "é.csv", ""]
        return [
            (n, self.choice(file_names), len(lines) - n, text)
            for n, text in enumerate(lines)
        ]


def _to_csv_line(row: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(row)
    return buffer.getvalue().replace("\n", "")
