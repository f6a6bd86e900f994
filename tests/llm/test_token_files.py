"""Tests for token file round trips, the Zstandard seekable format and corruption detection."""

import io
import os
import random
import struct
from dataclasses import replace

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from parcelmill.llm import encoding, queries
from parcelmill.llm.encoding import Encoder, Vocabulary, load_word_bpe
from parcelmill.llm.seekable import CorruptFile, FrameReader, FrameWriter
from parcelmill.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_df,
    prose,
    read_table_rows,
)

CONTENTS = [b"first" * 100, b"", bytes(range(256))]


def make_seekable_file() -> bytes:
    sink = io.BytesIO()
    writer = FrameWriter(sink)
    assert [writer.add(content) for content in CONTENTS] == [0, 1, 2]
    writer.finish()
    return sink.getvalue()


def test_seekable_file_supports_random_access_and_standard_decoder():
    file_bytes = make_seekable_file()
    reader = FrameReader(io.BytesIO(file_bytes))
    assert [reader.read(frame_index) for frame_index in (2, 1, 0)] == CONTENTS[::-1]
    assert reader.content_start(2) == 500
    assert struct.unpack("<IBI", file_bytes[-9:]) == (3, 0x80, 0x8F92EAB1)
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(CONTENTS)


def test_corruption_is_detected_and_isolated_to_affected_frame():
    # Simulate corruption by overwriting one byte of the last frame.
    file_bytes = make_seekable_file()
    reader = FrameReader(io.BytesIO(file_bytes.replace(b"ABC", b"AXC")))
    assert reader.read(0) == CONTENTS[0]
    with pytest.raises(CorruptFile, match="checksum"):
        reader.read(2)
    for truncated in (file_bytes[:-1], file_bytes[-12:], b""):
        with pytest.raises(CorruptFile):
            FrameReader(io.BytesIO(truncated))


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\x0c\r\x1c\x85 ́ ΣİAbc1'.", "'s", "<|endoftext|>"]
    word_encoder = Encoder(load_word_bpe())
    text_encoder = Encoder(replace(load_word_bpe(), by_word=False))
    for extra in ([], [], ["~"], [], []):
        texts = [
            "".join(rng.choices(fragments + extra, k=n)).encode() for n in range(90)
        ]
        batch = pa.array([b"skipped", *texts, b"cut \xe2\x82 off"]).slice(1)
        assert word_encoder.encode(batch) == text_encoder.encode(batch)


def test_edge_case_rows_round_trip_in_id_order(cluster_like, tmp_path):
    output_dir = str(tmp_path / "a b%20c")
    vocabulary = load_word_bpe()
    write_token_files(make_edge_case_df(cluster_like), output_dir, vocabulary)
    actual = read_token_files(cluster_like, output_dir).sort("start").collect()

    expected = brute_force.token_stream(
        [row[:2] for row in EDGE_CASE_ROWS], vocabulary.path, 1
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual], [row[::3] for row in expected]
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        -7,
        0,
        1,
        2,
        3,
        4,
        4,
        4,
        5,
        6,
        2**62,
    ]
    end_offsets = [row.start + row.n_tokens for row in actual]
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]


def test_only_requested_frames_are_decompressed(spark, tmp_path):
    rows = [(doc_id, prose(doc_id)) for doc_id in range(6)]
    large_vocab = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 70_000
    )
    write_token_files(make_df(spark, rows), str(tmp_path), large_vocab)
    # Simulate a corrupt first frame and an orphan file left by a lost task.
    path = min((tmp_path / "frames").glob("*.zst"))
    path.write_bytes(b"oops" + path.read_bytes()[4:])
    path.with_name("00000000-lost.zst").write_bytes(b"half a file")

    requested_df = make_df(spark, [(2,), (5,), (5,), (99,)], "doc_id long")
    expected = brute_force.token_stream(rows, large_vocab.path, large_vocab.end_id)
    assert_same_rows(
        read_token_files(spark, str(tmp_path), requested_df), expected[2::3]
    )
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_df(spark, []), str(tmp_path), load_word_bpe())
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(make_df(spark, [(1, "a")]), str(tmp_path), load_word_bpe())


def test_token_frames_query_matches_direct_encoding(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force.with_checksums(
        brute_force.token_stream(rows, load_word_bpe().path, 1)
    )
    assert_same_rows(queries.token_frames(spark, sample_dir), expected)
