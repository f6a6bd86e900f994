"""Store token ids as independent zstandard frames for random access by document.

A token directory contains:

- `frames/`: seekable zstandard files, one per task. Each document is one frame of little-endian
  token ids, and a trailing seek table records each frame's sizes and checksum.
- `index/`: a Parquet table mapping each document to its file and frame.
- `files/`: a Parquet table with each file's token id width and global token offset.

Every task attempt writes a uniquely named file, and only the attempt that Spark commits appears in
the index. Orphaned files from lost executors are therefore never read.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from parcelmill.llm.batches import Batches, rebatch_by_size, map_batches, text_bytes
from parcelmill.llm.encoding import Vocabulary, encoder_for
from parcelmill.llm.seekable import FrameReader, FrameWriter
from parcelmill.operators.joins import skewed_join
from parcelmill.operators.skew import shuffle_partitions
from parcelmill.sources import files
from parcelmill.sources.parquet import write_parquet

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "frame": pa.int32(),
        "n_tokens": pa.int64(),
        "width": pa.int32(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_BATCH_BYTES = 1 << 22
_ROW_OVERHEAD_BYTES = 256


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    vocabulary: Vocabulary,
    order: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenize each text, append the EOS token, and write to a new directory, sorted by `order`.

    `token_dir` must be accessible to both Spark and `pyarrow.fs` from the executors.

    Null or empty texts are stored as just the EOS token, and long texts are not truncated. Nulls
    sort first, ties are broken by text hash, and duplicate rows are preserved. Empty input gives a
    directory with no documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    sort_keys = {f"key_{i}": col(name) for i, name in enumerate(order)}
    sort_cols = [key.alias(name) for name, key in sort_keys.items()]
    texts = docs.select(
        col("doc_id").cast("long"), text_bytes("text").alias("text"), *sort_cols
    )
    ordered = texts.sort(*sort_keys, xxhash64("text")).select("doc_id", "text")
    write_partition = partial(
        _write_file, frames=_frames_uri(spark, token_dir), vocabulary=vocabulary
    )
    write_parquet(
        map_batches(ordered, write_partition, _INDEX_SCHEMA), f"{token_dir}/index"
    )

    # The unpartitioned window only sees one row per task, and file names sort in task order.
    index = spark.read.parquet(f"{token_dir}/index")
    file_stats = index.groupBy("file", "width").agg(F.sum("n_tokens").alias("n_tokens"))
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    write_parquet(
        file_stats.withColumn("file_start", token_offset), f"{token_dir}/files"
    )


def read_token_files(
    spark: SparkSession, token_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read the stored documents, optionally filtered to those whose `doc_id` is in `doc_ids`.

    Each row has `doc_id`, `start` (its global token offset), `n_tokens` and `ids`, packed as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    index = spark.read.parquet(f"{token_dir}/index").select("doc_id", "file", "frame")
    if doc_ids is not None:
        index = skewed_join(
            index, doc_ids.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
    file_stats = spark.read.parquet(f"{token_dir}/files").drop("n_tokens")
    # Index rows are small but expensive to process, so AQE must not coalesce these partitions.
    requests = (
        skewed_join(index, file_stats, ["file"], "inner")
        .repartitionByRange(shuffle_partitions(index), "file", "frame")
        .sortWithinPartitions("file", "frame")
    )
    read_partition = partial(_read_files, frames=_frames_uri(spark, token_dir))
    return map_batches(requests, read_partition, _DOCUMENT_SCHEMA)


def _frames_uri(spark: SparkSession, token_dir: str) -> str:
    uri = quote(files.qualify_path(spark, f"{token_dir}/frames"), safe="/:@")
    return uri.replace("s3a://", "s3://", 1)


def _write_file(batches: Batches, frames: str, vocabulary: Vocabulary) -> Batches:
    batch_iter = rebatch_by_size(batches)
    if (first_batch := next(batch_iter, None)) is None:
        return
    encoder = encoder_for(vocabulary)
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    file_system, path = FileSystem.from_uri(frames)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        f"{path}/{file_name}", None, _BATCH_BYTES
    ) as sink:
        writer = FrameWriter(sink)
        for batch in chain([first_batch], batch_iter):
            encoded = encoder.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "file": [file_name] * len(batch),
                "frame": [writer.add(ids) for ids in encoded],
                "n_tokens": [len(ids) // encoder.width for ids in encoded],
                "width": [encoder.width] * len(batch),
            }
            yield pa.record_batch(columns, schema=_INDEX_SCHEMA)
        writer.finish()


def _read_files(batches: Batches, frames: str) -> Batches:
    requests = (row for batch in batches for row in batch.to_pylist())
    rows, buffered_bytes = [], 0
    for document in _read_documents(requests, frames):
        rows.append(document)
        buffered_bytes += len(document["ids"]) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)


def _read_documents(requests: Iterator[dict], frames: str) -> Iterator[dict]:
    file_system, path = FileSystem.from_uri(frames)
    for file_name, file_requests in groupby(requests, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as source:
            reader = FrameReader(source)
            for request in file_requests:
                frame_index, width = request["frame"], request["width"]
                ids = np.frombuffer(reader.read(frame_index), f"<u{width}")
                yield {
                    "doc_id": request["doc_id"],
                    "start": request["file_start"]
                    + reader.content_start(frame_index) // width,
                    "n_tokens": len(ids),
                    "ids": ids.astype("<u4").tobytes(),
                }
