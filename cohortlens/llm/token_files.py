"""Tokenized training files with one checksummed record per document and an offset index for shuffled reads.

Payload layout: ``doc_id`` (signed, 8 bytes), a non-null flag for it (1 byte), the token id width (1 byte: 2 if the
vocabulary fits, else 4) and the unsigned token ids, all little-endian. The index is the Parquet table ``index``.
"""

from __future__ import annotations

import os
import struct
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.functions.sql import named
from cohortlens.llm.corpus import CLEAN_TEXT, estimate_num_partitions
from cohortlens.llm.records import read_records, write_records
from cohortlens.llm.words import WordCache, to_list_array
from cohortlens.operators.ordering import with_running_totals

SHARD_TEXT_BYTES = 64 * 2**20

_HEADER_FORMAT = "<q?B"
# If encoding this text whole and word by word gives the same ids, the tokenizer ignores whitespace and
# encodes words independently.
_PROBE_TEXT = " It's  a\ttest,\r\nof 12 34\x0b\x0cwords - \N{COMBINING ACUTE ACCENT}e New York's . . \n"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Encode each full ``text`` without special tokens, append ``eos_token_id``, and write records in ``doc_id`` order.

    Every row produces a record, including duplicates; null or empty text yields only ``eos_token_id``. Null ids sort
    first and ties are broken by a hash of the text. Other columns are ignored. The index is written last and
    marks the output as complete; for an empty table it is the only output.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    # Sort before encoding, because range partitioning evaluates its input an extra time to sample the bounds.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(named(doc_id="bigint(doc_id)", text=CLEAN_TEXT))
        .repartitionByRange(estimate_num_partitions(docs, shard_text_bytes), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    record_index = write_records(
        sorted_docs,
        folder,
        lambda: _Serializer(tokenizer_json, eos_token_id),
        "doc_id bigint, n_tokens bigint",
    )
    index = with_running_totals(record_index, [], ["shard", "offset"], ["n_tokens"])
    columns = [
        "doc_id",
        "n_tokens_running - n_tokens AS start",
        "n_tokens",
        "shard",
        "offset",
        "length",
    ]
    index.selectExpr(*columns).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``ids`` and ``start``, the total number of tokens in all preceding records.

    Rows are returned in file order, or in a reproducible random order if ``shuffle_seed`` is set. Only the index is
    shuffled; each task then fetches its records by offset and verifies their checksums. ``ids`` is an integer
    array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    if shuffle_seed is None:
        sorted_index = index.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "offset"
        )
    else:
        sort_keys = [
            F.xxhash64(F.lit(shuffle_seed), "shard", "offset"),
            "shard",
            "offset",
        ]
        sorted_index = index.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    output_schema = (
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return read_records(
        sorted_index, folder, partial(_deserialize, packed=packed), output_schema
    )


def _deserialize(records: pa.RecordBatch, packed: bool) -> pa.RecordBatch:
    doc_ids, sequences = [], []
    for payload in records["payload"].to_pylist():
        doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(
                payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
            ).astype("<i4")
        )
    ids = (
        pa.array([seq.tobytes() for seq in sequences])
        if packed
        else to_list_array(sequences)
    )
    return pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64()), "start": records["start"], "ids": ids}
    )


class _Serializer:
    """Per-task serializer that tokenizes documents into record payloads."""

    def __init__(self, tokenizer_json: str, eos_token_id: int) -> None:
        os.environ.setdefault("RAYON_NUM_THREADS", str(TaskContext.get().cpus()))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, eos_token_id) < 2**16
            else "<u4"
        )
        self._end = np.array(eos_token_id, self._type).tobytes()
        can_cache_words = (
            self._encode([_PROBE_TEXT]).flatten()
            == self._encode(_PROBE_TEXT.split()).flatten()
        )
        self._cache = WordCache(self._encode_words) if can_cache_words else None

    def __call__(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        texts, payloads = docs["text"], []
        ids = (
            self._cache.encode(pc.ascii_split_whitespace(texts))
            if self._cache
            else self._encode(texts.to_pylist())
        )
        for doc_id, token_ids in zip(docs["doc_id"].to_pylist(), ids):
            header = struct.pack(
                _HEADER_FORMAT, doc_id or 0, doc_id is not None, self._type.itemsize
            )
            payloads.append(
                header
                + token_ids.values.to_numpy().astype(self._type).tobytes()
                + self._end
            )
        n_tokens = ids.value_lengths().to_numpy().astype(np.int64) + 1
        return pa.record_batch(
            {"doc_id": docs["doc_id"], "n_tokens": n_tokens, "payload": payloads}
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode the words as a single string, which halves the cost, and map tokens back to words by start offset."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        space_offsets = np.cumsum([-1, *map(len, words)]) + np.arange(len(words) + 1)
        word_offsets = token_starts.searchsorted(space_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(word_offsets, np.array(encoding.ids, np.int32))
