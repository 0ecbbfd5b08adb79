"""Tests for parity between the rebuilt SentencePiece models and the SentencePiece library."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cohortlens.llm.corpus import resolve_tokenizer_path
from cohortlens.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from cohortlens.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from cohortlens.llm.queries import PIECE_MODEL, piece_encodings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    has_own_columns,
    generate_text,
    read_sorted_table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def original(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path) -> PieceCodec:
    return PieceCodec(Path(model_path).read_bytes(), threads=2)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(number * 8) + encode_varint(value)


def build_toy_model(
    algorithm: int,
    byte_fallback: bool,
    normalizer_spec: bytes,
    extra_pieces: tuple[str, ...] = (),
) -> bytes:
    """Build a serialized SentencePiece model with a small vocabulary and random scores."""
    rng = random.Random(7)
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "<",
        "s",
        ">",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "ca",
        "▁c",
        "cab",
        *extra_pieces,
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[m]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(1, 9), NORMAL) for text in texts]
    serialized_pieces = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return (
        serialized_pieces
        + field(2, field(3, algorithm) + field(35, int(byte_fallback)))
        + field(3, normalizer_spec)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text() | st.text(" ▁\nab1."))
def test_encode_and_decode_match_sentencepiece(codec, original, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [original.encode(text)]
    assert codec.decode(ids).to_pylist() == [original.decode(original.encode(text))]


def test_tie_breaking_on_repeated_spaces_matches_sentencepiece(codec, original):
    texts = [
        prefix + " " * n + suffix
        for n in range(70)
        for prefix in ("", "x")
        for suffix in ("", "the", "7", "\n")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == original.encode(texts)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "extra", [(), ("c▁", "c▁a")], ids=["within words", "across words"]
)
@pytest.mark.parametrize("normaliser", ["collapsing", "bare", "nfkc"])
def test_model_variants_match_sentencepiece(
    algorithm, byte_fallback, extra, normaliser
):
    specs = {
        "collapsing": b"",
        "bare": field(3, 0) + field(4, 0),
        "nfkc": SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        + b"".join(field(number, 1) for number in (3, 4, 5)),
    }
    model = build_toy_model(algorithm, byte_fallback, specs[normaliser], extra)
    rng = random.Random(1)
    alphabet = [*"aaabbbccc   é\tａ", "<s>", "[m]"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(400)]
    toy_codec = PieceCodec(model, threads=2)
    reference = SentencePieceProcessor(model_proto=model)
    ids = toy_codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert toy_codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def build_model_without_space(algorithm: int) -> bytes:
    return build_toy_model(algorithm, False, b"").replace(
        field(1, "▁".encode()), field(1, "€".encode())
    )


def test_unknown_tokens_span_words_when_space_is_out_of_vocabulary():
    model = build_model_without_space(UNIGRAM)
    texts = ["é é é", "a é b", "ab c"]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceCodec(model, threads=2).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_bpe_merges_with_out_of_vocabulary_characters():
    with pytest.raises(ValueError, match="aren't pieces themselves"):
        PieceModel.parse(build_model_without_space(BPE))


def test_parity_check_detects_mismatched_ids(codec, original):
    ids = pa.array(
        [original.encode("one two"), original.encode("one too")], pa.list_(pa.int32())
    )
    assert codec.has_parity(pa.array(["one two"] * 2), ids).to_pylist() == [True, False]


@pytest.mark.parametrize(
    "contents", [b"", b"\xff" * 20, b"plain text", build_toy_model(4, False, b"")]
)
def test_rejects_invalid_model_files(contents):
    with pytest.raises(ValueError):
        PieceModel.parse(contents)


def test_encodes_and_decodes_edge_case_rows(spark, model_path, original):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "twice", "twice"]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None, *range(len(texts) - 3), 99, 99])
    )
    encoded_df = encode_pieces(
        docs_df.selectExpr("*", "'stale' AS ids", "text AS given"),
        model_path,
        verify=True,
    )
    rows = collect_sorted_by_id(decode_pieces(encoded_df, model_path))
    assert [row["ids"] for row in rows] == original.encode(
        [text or "" for text in texts]
    )
    for row in rows:
        assert (
            row["matches_sentencepiece"]
            and row["n_tokens"] == len(row["ids"])
            and has_own_columns(row)
        )
        assert (
            row["round_trips"]
            == (row["text"] == (row["given"] or ""))
            == ("▁" not in (row["given"] or ""))
        )


def test_decode_skips_null_control_and_out_of_range_ids(spark, model_path, original):
    hello_ids = original.encode("hello")
    rows = [
        (0, None),
        (1, []),
        (2, [1, None, *hello_ids, -5, 10**6, 2]),
        (3, [*hello_ids, 3 + 0xE2]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), model_path
    )
    assert [row["text"] for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "",
        "hello",
        "hello�",
    ]


def test_handles_empty_input(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_piece_encodings_on_sample_data(spark, small_dir, original):
    rows = collect_sorted_by_id(piece_encodings(spark, small_dir))
    assert [row["ids"] for row in rows] == original.encode(
        read_sorted_table(small_dir, "documents")["text"].to_pylist()
    )
    assert all(row["matches_sentencepiece"] and row["round_trips"] for row in rows)
