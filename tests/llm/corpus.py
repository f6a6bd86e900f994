"""Small test corpora and shared assertions. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.comparison import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
_SYLLABLES = "ba de ki lo mu na or pe qui ra so tu ver wen xi yo zu é ñ".split()


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate random text with eight words per sentence and forty words per line."""
    words = random_words(seed, count)
    sentences = [
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


def junk(seed: int, count: int = 120) -> str:
    words = random_words(seed, count)
    variants = ["### ".join(words), " | ".join(words), "!! ".join(words).upper()]
    return [*variants, " ".join(words[:2] * (count // 2))][seed % 4]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words and return the joined text."""
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.choice([0, 1, 1])] = [f"x{seed}y{i}"] * rng.choice(
            [0, 1, 1]
        )
    return " ".join(edited)


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "web"),
    (None, prose(1), "web"),
    (None, None, None),
    (4, prose(2), "books"),
    (4, prose(2), "books"),
    (4, prose(3), "books"),
    (5, prose(2), None),
    (6, prose(4, 40_000), "books"),
    (-7, "Ünï cödé \U0001f4e6 İ ΣΑΣ é \x00\x1c ~ <|endoftext|> it's", "web"),
    (2**62, "one", "web"),
    (0, prose(1) + "\n" + prose(5, 8), "news"),
]

# Column names that collide with the operators' internal or output columns, or that need quoting.
COLLIDING_COLUMNS = [
    *(
        "row",
        "count",
        "rank",
        "rate",
        "draw",
        "size",
        "digest",
        "position",
        "words",
        "features",
    ),
    *(
        "copy",
        "Shard",
        "score",
        "n_words",
        "license",
        "component_id",
        "kept_bytes",
        "text_key",
    ),
    *("row_text", "a.b", "with `tick`"),
]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame, padding missing trailing values with nulls."""
    num_columns = schema.count(",") + 1
    padded_rows = [(*row, *[None] * num_columns)[:num_columns] for row in rows]
    return spark.createDataFrame(spark.sparkContext.parallelize(padded_rows, 3), schema)


def make_edge_case_df(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    """Create a DataFrame of edge cases with colliding column names and a non-orderable column."""
    extra_columns = [lit(name).alias(name) for name in COLLIDING_COLUMNS]
    labels = create_map(lit("key"), lit(1)).alias("labels")
    return make_df(spark, [*EDGE_CASE_ROWS, *extra_rows]).select(
        "*", *extra_columns, labels
    )


def assert_preserves_extra_columns(
    result_df: DataFrame, added_columns: list[str]
) -> list:
    """Assert extra columns are unchanged unless replaced by an added column; return the rows."""
    preserved = [
        name for name in COLLIDING_COLUMNS if name.lower() not in added_columns
    ]
    assert result_df.columns == [
        "doc_id",
        "text",
        "source",
        *preserved,
        "labels",
        *added_columns,
    ]
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in preserved)
    assert len(result_df.select("doc_id", *added_columns[:1]).collect()) == len(rows)
    return rows


def assert_preserves_edge_case_rows(
    result_df: DataFrame, added_columns: list[str]
) -> list:
    rows = assert_preserves_extra_columns(result_df, added_columns)
    assert_same_rows([row[:3] for row in rows], EDGE_CASE_ROWS)
    return rows


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.sort_by(columns[0]).to_pydict().values()))
