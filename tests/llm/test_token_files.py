"""Tests for token files: binary format, lossless round trips, shuffled reads and corruption detection."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cohortlens.llm import words
from cohortlens.llm.corpus import resolve_tokenizer_path
from cohortlens.llm.crc32c import crc32c
from cohortlens.llm.queries import WORD_TOKENIZER, token_record_digests
from cohortlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)


def bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc(message: bytes) -> bytes:
    crc = bitwise_crc32c(message)
    return struct.pack("<I", (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF)


def encoded(texts, tokenizer_name=WORD_TOKENIZER, end_id=2) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_crc32c_matches_reference_across_message_lengths():
    messages = [random.Random(n).randbytes(n) for n in [*range(200), 4096, 70_001]]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
    assert crc32c([b"123456789", bytes(32)]).tolist() == [0xE3069283, 0x8A9136AA]


def test_word_cache_resets_when_full(monkeypatch):
    cache_misses = []

    def encode(uncached_words: list[str]) -> pa.ListArray:
        cache_misses.extend(uncached_words)
        return pa.array(
            [list(word.encode()) for word in uncached_words], pa.list_(pa.int32())
        )

    cache = words.WordCache(encode)
    assert cache.encode(pa.array([["a", "bb", "a"], [], ["bb"]])).to_pylist() == [
        [97, 98, 98, 97],
        [],
        [98, 98],
    ]
    assert cache.encode(pa.array([["c", "bb"]])).to_pylist() == [[99, 98, 98]]
    monkeypatch.setattr(words, "MAX_CACHED_BYTES", 10)
    assert cache.encode(pa.array([["c"]])).to_pylist() == [[99]] and cache_misses == [
        "a",
        "bb",
        "c",
        "c",
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip(spark, out, name, end_id):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 330_000), "twice", "twice"]
    doc_ids = [None, -(2**63), *range(len(texts) - 4), 2**62, 2**62]
    write_token_files(
        with_clashing_columns(documents(spark, texts, doc_ids)),
        out,
        resolve_tokenizer_path(name),
        end_id,
    )
    actual = read_token_files(spark, out).toArrow().to_pydict()
    expected = encoded(texts, name, end_id)
    assert actual == {
        "doc_id": doc_ids,
        "start": list(accumulate(map(len, expected[:-1]), initial=0)),
        "ids": expected,
    }


def test_tfrecord_format_shuffled_reads_and_corruption_detection(spark, out):
    texts = [generate_text(seed, 5 + seed) for seed in range(40)]
    write_token_files(
        documents(spark, texts), out, resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    files = sorted(Path(out).glob("*.tfrecord"))
    payloads = [
        struct.pack(f"<q?B{len(ids)}H", doc_id, True, 2, *ids)
        for doc_id, ids in enumerate(encoded(texts))
    ]
    parts = [
        part
        for payload in payloads
        for part in (struct.pack("<Q", len(payload)), payload)
    ]
    assert len(files) > 1
    assert b"".join(map(Path.read_bytes, files)) == b"".join(
        part + masked_crc(part) for part in parts
    )

    shuffled_rows, same_seed_rows, other_seed_rows = (
        read_token_files(spark, out, seed).collect() for seed in (1, 1, 2)
    )
    assert (
        shuffled_rows == same_seed_rows != other_seed_rows
        and shuffled_rows != sorted(shuffled_rows)
    )
    assert [row.ids for row in sorted(shuffled_rows)] == encoded(texts)

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, texts), out, resolve_tokenizer_path(WORD_TOKENIZER), 2
        )
    # Flip one bit to deliberately corrupt the file.
    corrupted = bytearray(files[0].read_bytes())
    corrupted[25] ^= 1
    files[0].write_bytes(corrupted)
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, out).collect()


def test_handles_empty_input(spark, out):
    write_token_files(
        documents(spark, []), out, resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_files(spark, out).collect() == []


def test_token_record_digests_on_sample_data(spark, small_dir):
    expected = encoded(read_sorted_table(small_dir, "documents")["text"].to_pylist())
    offsets = accumulate(map(len, expected), initial=0)
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(token_record_digests(spark, small_dir))
    ] == [
        (offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for offset, ids in zip(offsets, expected)
    ]
