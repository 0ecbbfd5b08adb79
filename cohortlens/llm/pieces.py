"""SentencePiece encoding and decoding using the tokenizers library, with a parity check against SentencePiece."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.corpus import CLEAN_TEXT, unpack_row
from cohortlens.llm.piece_model import CONTROL, METASPACE, PieceModel
from cohortlens.llm.words import WordCache, sliced_udf

WORDS_PER_RUN = 32


def encode_pieces(
    docs: DataFrame, model_path: str, verify: bool = False, threads: int = 2
) -> DataFrame:
    """Tokenize each full ``text`` and add its piece ``ids`` and their count, ``n_tokens``, without a shuffle.

    With ``verify``, also add ``matches_sentencepiece`` (the SentencePiece library produces the same ids) and
    ``round_trips`` (decoding the ids restores the text). The latter is false when the model's normaliser
    changes the text. Each Python worker keeps the ``threads`` setting from its first call.

    All rows are preserved, including duplicates. Null or empty text yields no ids. Existing columns with the same
    names as the output columns are overwritten.
    """
    model = _read_model(model_path)
    check_columns = ("matches_sentencepiece", "round_trips") if verify else ()

    def create_encoder():
        codec = PieceCodec(model, threads)

        def encode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            check_results = (
                [codec.has_parity(texts, ids), pc.equal(codec.decode(ids), texts)]
                if verify
                else []
            )
            return pa.StructArray.from_arrays(
                [ids, *check_results], ["ids", *check_columns]
            )

        return encode

    encoded = sliced_udf(
        create_encoder,
        ", ".join(["ids array<int>", *(f"{name} boolean" for name in check_columns)]),
    )(F.expr(CLEAN_TEXT))
    return unpack_row(
        docs.select(F.struct("*").alias("row"), encoded.alias("encoded")),
        ids="encoded.ids",
        n_tokens="bigint(size(encoded.ids))",
        **{name: f"encoded.{name}" for name in check_columns},
    )


def decode_pieces(sequences: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, overwriting any existing one.

    Null or empty ``ids`` decode to an empty string. Control, null and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes decode to the replacement character.
    """
    model = _read_model(model_path)
    decode_udf = sliced_udf(lambda: PieceCodec(model, threads).decode, "string")
    return sequences.withColumn(
        "text", decode_udf(F.expr("coalesce(array_compact(ids), array())"))
    )


def _read_model(path: str) -> bytes:
    """Read and validate the model file. Its bytes are shipped with the tasks, so only the driver needs the file."""
    serialized = Path(path).read_bytes()
    PieceModel.parse(serialized)
    return serialized


class PieceCodec:
    """Per-task encoder and decoder built from a serialized SentencePiece model."""

    def __init__(self, serialized: bytes, threads: int) -> None:
        # By default, every task would start one thread per machine core.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = PieceModel.parse(serialized)
        self._serialized = serialized
        self._normalise = model.normaliser().normalize_str
        self._tokenizer = model.tokenizer()
        self._by_word = model.keeps_words_apart
        self._n_pieces = len(model.pieces)
        self._control_ids = model.ids_of(CONTROL)
        self._space_first = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._space_last = np.array(
            [piece.text.endswith(METASPACE) for piece in model.pieces]
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalise and encode full texts, splitting before each run of spaces if no piece spans word boundaries."""
        normalised = [
            self._normalise(text).replace(METASPACE, " ").encode()
            for text in texts.to_pylist()
        ]
        buffer = b"".join(normalised)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
        word_offsets = self._cuts(is_space, is_space, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(buffer)
        )
        return self._cache.encode(
            pa.ListArray.from_arrays(
                word_offsets.searchsorted(text_offsets).astype(np.int32), words
            )
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().to_numpy()
        ends = np.cumsum(sequences.value_lengths().to_numpy())
        skipped_indices = np.flatnonzero(
            (ids < 0) | (ids >= self._n_pieces) | np.isin(ids, self._control_ids)
        )
        filtered_sequences = np.split(
            np.delete(ids, skipped_indices),
            (ends - skipped_indices.searchsorted(ends))[:-1],
        )
        texts = self._tokenizer.decode_batch(
            [seq.tolist() for seq in filtered_sequences], skip_special_tokens=False
        )
        return pa.array(texts, pa.string())

    def has_parity(self, texts: pa.Array, sequences: pa.ListArray) -> pa.Array:
        expected = map(self._original.encode, texts.to_pylist())
        return pa.array(
            [
                ids.values.to_numpy().tolist() == expected_ids
                for ids, expected_ids in zip(sequences, expected)
            ]
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def _cuts(
        self,
        starts_with_space: np.ndarray,
        ends_with_space: np.ndarray,
        text_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return word boundary offsets into the bytes or pieces of concatenated texts delimited by ``text_offsets``."""
        is_boundary = np.zeros(len(starts_with_space) + 1, bool)
        is_boundary[1:-1] = (
            starts_with_space[1:] & ~ends_with_space[:-1] & self._by_word
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in concatenated runs, at a third of the cost of encoding them individually.

        Words are concatenated only where the boundary can be recovered after encoding.
        """

        def continues_run(i: int) -> bool:
            return (
                self._by_word
                and i % WORDS_PER_RUN > 0
                and words[i][0] == " "
                and words[i - 1][-1] != " "
            )

        run_starts = [i for i in range(len(words)) if not continues_run(i)]
        runs = [
            "".join(words[start:end])
            for start, end in pairwise([*run_starts, len(words)])
        ]
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        encoded = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.int32())
        )
        ids = encoded.values.to_numpy()
        word_offsets = self._cuts(
            self._space_first[ids], self._space_last[ids], encoded.offsets.to_numpy()
        )
        return pa.ListArray.from_arrays(word_offsets.astype(np.int32), encoded.values)
