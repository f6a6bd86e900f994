"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, including extra columns of any name. Every stage processes long texts without truncation,
accepts null and duplicate ids, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelmill.llm import tables
from parcelmill.llm.decontamination import drop_contaminated
from parcelmill.llm.encoding import load_word_bpe
from parcelmill.llm.jaccard_join import drop_near_duplicates
from parcelmill.llm.mixing import mix_sources, with_shuffle_keys
from parcelmill.llm.queries import token_checksums, train_quality_ranker
from parcelmill.llm.scratch import store
from parcelmill.llm.token_files import write_token_files
from parcelmill.sources.workspace import new_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality ranker scores below its threshold.

    Null text is scored as empty. Identical texts, including duplicate rows, get the same result,
    and scores equal to the threshold are kept. Nothing is dropped unless both label classes exist.
    """
    return train_quality_ranker(docs, sf_dir).keep(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate group.

    Null ids sort last, a content hash breaks ties, and duplicate rows are kept once. Texts that
    are null, empty or contain no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle. Copies keep their id.

    A null source is treated as a separate source. Null and empty texts use their source's sampling
    rate, and duplicate rows each get the same number of copies.
    """
    return mix_sources(docs, with_keys=False)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids in shuffled order and return checksums read from the output.

    Null or empty text is written as just the end-of-text token. Duplicate rows are all written.
    """
    output_dir = new_scratch_dir(spark, "training-tokens")
    write_token_files(
        with_shuffle_keys(docs),
        output_dir,
        load_word_bpe(),
        order=["shuffle_key", "doc_id"],
    )
    return token_checksums(spark, output_dir)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_overlap),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
