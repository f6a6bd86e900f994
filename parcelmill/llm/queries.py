"""Queries that run each corpus operator on a data directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from parcelmill.llm import quality_rules, tables
from parcelmill.llm.batches import text_bytes
from parcelmill.llm.decontamination import find_contamination
from parcelmill.llm.encoding import load_word_bpe
from parcelmill.llm.jaccard_join import jaccard_components
from parcelmill.llm.licenses import scan_licenses, train_license_model
from parcelmill.llm.mixing import mix_sources
from parcelmill.llm.quality_ranker import QualityRanker, train_on_labels
from parcelmill.llm.quotations import format_chats, link_quotations
from parcelmill.llm.repeated_spans import remove_repeated_spans
from parcelmill.llm.sharding import assign_shards
from parcelmill.llm.token_files import read_token_files, write_token_files
from parcelmill.sources.workspace import new_scratch_dir

N_SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(tables.read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and the paragraphs that declare them."""
    docs = tables.read_documents(spark, data_dir)
    scanned = scan_licenses(docs, train_license_model(docs))
    return scanned.select("doc_id", "license", "licenses", "findings")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and result under the standard policy."""
    docs = tables.read_documents(spark, data_dir)
    ledger = quality_rules.store_ledger(docs, new_scratch_dir(spark, "quality-ledger"))
    evaluated = quality_rules.apply_policy(ledger, quality_rules.STANDARD_POLICY)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE_POLICY.keeps()).alias("base_failed")
    return evaluated.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "policy",
        "failure_bits",
        "failed_rules"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy and rule, what the rule removes and what would be kept without it."""
    return quality_rules.compute_ablations(
        quality_rules.build_ledger(tables.read_documents(spark, data_dir))
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, each matching the source mixture."""
    text = text_bytes("text")
    return assign_shards(tables.read_documents(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (length(text).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard >= 0.75 on five-word shingles."""
    components = jaccard_components(tables.read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def token_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return per-document checksums."""
    token_dir = new_scratch_dir(spark, "tokens")
    write_token_files(
        tables.read_documents(spark, data_dir), token_dir, load_word_bpe()
    )
    return token_checksums(spark, token_dir)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and return per-document removal statistics."""
    cleaned = remove_repeated_spans(
        tables.read_documents(spark, data_dir), min_length=200
    )
    n_bytes = length(text_bytes("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = tables.read_documents(spark, data_dir)
    scored = train_quality_ranker(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    docs = tables.read_documents(spark, data_dir)
    benchmark = tables.read_benchmark(spark, data_dir)
    contamination = find_contamination(docs, benchmark)
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat transcript in reply order, with quotes removed."""
    return format_chats(link_quotations(tables.read_conversations(spark, data_dir)))


def train_quality_ranker(docs: DataFrame, data_dir: str) -> QualityRanker:
    """Train a ranker on the labels in `data_dir`, holding out one third for evaluation."""
    return train_on_labels(
        docs, tables.labels(docs.sparkSession, data_dir).filter(~_is_held_out())
    )


def token_checksums(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return the offset, token count and CRC-32 of token ids for each document in `token_dir`."""
    tokenized = read_token_files(spark, token_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
