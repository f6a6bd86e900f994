"""Tests for CSV reading and writing. The malformed lines and edge-case strings are synthetic."""

import random
from datetime import date

import pytest

from parcelmill import schemas
from parcelmill.plans.cleaning import export
from parcelmill.sources import csv
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import HEADER

MALFORMED_LINES = [
    " ",
    "a,,,,,,,",
    "a,,,,,,,,,",
    'a,,,,,,,,"open',
    'a"b,,,,,,,,',
    '"a"b,,,,,,,,',
    "a,2026-02-30,,,,,,,",
    "a,2026-3-1,,,,,,,",
    "a,,,,,,1e3,,",
    "a,,,,,, 1,,",
]
EXPECTED_RECORDS_BY_LINE = {
    '\uffff,,,,,,,,"\x00"""': ("\uffff", *[None] * 7, '\x00"'),
    ",,,,,,,,": (None,) * 9,
    '"","","","","","","","",""': (None,) * 9,
    ' 007 ,"2026-03-01",NULL,#,"a,""b""",\\,-01.50,"\\",é\rx': (
        *(" 007 ", date(2026, 3, 1), "NULL", "#", 'a,"b"', "\\", -1.5, "\\", "é\rx"),
    ),
    '#a,,,,"'
    + 'x""' * 100_000
    + '",,,,': ("#a", None, None, None, 'x"' * 100_000, *[None] * 4),
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_lines_are_classified_as_record_malformed_or_skipped(spark, tmp_path, line_end):
    source = tmp_path / "export" / "part one.csv"
    source.parent.mkdir()
    content = line_end.join(
        [HEADER, *MALFORMED_LINES, "", HEADER, *EXPECTED_RECORDS_BY_LINE]
    ).encode()
    source.write_bytes(content)
    outputs = export.Outputs(str(tmp_path / "out"))

    bronze = export.ingest(csv.read_lines(spark, str(source.parent)), outputs)

    assert_same_rows(bronze, EXPECTED_RECORDS_BY_LINE.values())
    malformed_rows = spark.read.parquet(outputs.malformed).collect()
    assert sorted(row.line_text for row in malformed_rows) == sorted(MALFORMED_LINES)
    assert all(row.source_file.endswith("one.csv") for row in malformed_rows)
    assert source.read_bytes() == content


def test_filters_do_not_duplicate_line_parsing(spark):
    lines = spark.range(1).selectExpr("string(id) AS line_text")
    parsed = csv.parse_lines(lines, schemas.BRONZE).filter(
        "line_kind = 'record' AND status = 'x'"
    )
    assert physical_plan(parsed).count("regexp_replace") == 1


def test_rejects_unsupported_column_types(spark):
    with pytest.raises(TypeError, match="flag:boolean"):
        csv.parse_lines(
            spark.sql("SELECT '' AS line_text"),
            schemas.build_schema(flag=schemas.BOOLEAN),
        )


def test_arbitrary_text_round_trips_through_write_and_append(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        *" \t\n\r\",\\#'a\x00 \ufeff",
        "\r\n",
        '""',
        "NULL",
        "\U0001f4e6",
        HEADER,
    ]

    def make_strings(count: int) -> list[str | None]:
        return [
            "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for _ in range(count)
        ]

    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    costs = [None, -0.0, 1e-9, 1 / 3, 1e300, float("inf"), float("nan")]
    rows = [
        (
            *make_strings(1),
            rng.choice(dates),
            *make_strings(4),
            rng.choice(costs),
            *make_strings(2),
        )
        for _ in range(3000)
    ]
    output_dir = tmp_path / "bronze"

    csv.write_csv(spark.createDataFrame(rows[:2000], schemas.BRONZE), str(output_dir))
    original_files = {path: path.read_bytes() for path in output_dir.glob("*.csv")}
    csv.write_csv(
        spark.createDataFrame(rows[2000:], schemas.BRONZE),
        str(output_dir),
        mode="append",
    )

    assert_same_rows(csv.read_csv(spark, str(output_dir), schemas.BRONZE), rows)
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert all(
        content.startswith(HEADER.encode()) for content in original_files.values()
    )


@pytest.mark.parametrize("name", ["_b.csv", ".b.csv", "week 2/_b.csv", "_week/b.csv"])
def test_rejects_and_reports_hidden_paths_spark_would_skip(spark, tmp_path, name):
    for allowed_name in ("a.csv", "_SUCCESS", ".c.csv.tmp"):
        (tmp_path / allowed_name).write_text(HEADER)
    assert csv.read_lines(spark, str(tmp_path)).count() == 1

    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text(HEADER)
    for streaming in (False, True):
        with pytest.raises(ValueError, match=f"rename {name.removesuffix('/b.csv')}"):
            csv.read_lines(spark, str(tmp_path), streaming)


def test_rejects_direct_path_to_hidden_file(spark, tmp_path):
    (tmp_path / "_b.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="rename _b.csv"):
        csv.read_lines(spark, str(tmp_path / "_b.csv"))
