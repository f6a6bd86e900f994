"""Data skew tests: a text making up a third of the corpus is split across tasks with no row loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from parcelmill.llm.jaccard_join import jaccard_components
from parcelmill.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import make_df, prose


@pytest.mark.parametrize(
    ("operator", "column", "of_copies"),
    [
        (jaccard_components, "component_id", 0),
        (remove_repeated_spans, "kept_bytes", b""),
    ],
)
def test_skewed_duplicates_are_spread_across_partitions(
    cluster_like, operator, column, of_copies
):
    cluster_like.conf.set("spark.sql.shuffle.partitions", 16)
    rows = [(n, prose(n if n % 3 else 0, 60)) for n in range(900)]

    result_df = operator(make_df(cluster_like, rows)).withColumn(
        "task", spark_partition_id()
    )
    duplicates = [row for row in result_df.collect() if row[column] == of_copies]
    assert sorted(row.doc_id for row in duplicates) == list(range(0, 900, 3))
    assert max(Counter(row.task for row in duplicates).values()) < 0.5 * len(duplicates)
