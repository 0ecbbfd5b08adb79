"""Stupid-backoff language-model scoring (Brants et al., 2007), implemented as a join of documents with n-gram counts.

Documents are hash-partitioned into blocks. The count table is partitioned by each n-gram's 64-bit hash:

1. Each block explodes its texts into n-grams of all orders and pre-aggregates their counts before the shuffle,
   so it emits each distinct n-gram once regardless of frequency.
2. Each partition sums the partial counts and joins the totals to the n-grams requested by each block.
3. Each block joins the totals to its words, applies backoff, and sums the log scores per document.

There are about twice as many n-grams to shuffle as words, so each (block, partition) pair is encoded as one row
of compressed arrays. Scale ``block_bytes`` with the square root of the corpus size to keep these rows from shrinking.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortlens.functions.sql import named
from cohortlens.llm.corpus import CLEAN_TEXT, estimate_num_partitions
from cohortlens.llm.words import HashedWords, combine_hashes, distinct, sliced_udf

# A task needs about 30x its block's text size in memory.
BLOCK_BYTES = 6 * 2**20
TEXT_BYTES_PER_NGRAM = 3

_NGRAM_COUNTS_SCHEMA = "partition int, block int, ngrams binary, counts binary"
_TOTALS_SCHEMA = "partition int, block int, totals binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_backoffs bigint, log_score double"


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build a count table with ``ngram`` (a hash) and ``count`` for every n-gram of up to ``order`` words.

    The empty n-gram holds the total word count. Tables from several corpora can be merged with a union. An empty
    corpus returns an empty table.
    """
    n_blocks = estimate_num_partitions(docs, block_bytes)
    partial_counts = _shuffle_ngrams(
        _group_into_blocks(docs, n_blocks), order, n_blocks
    )

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        ngrams, counts, _ = _sum_counts(rows)
        return pa.table({"ngram": ngrams.view(np.int64), "count": counts})

    return partial_counts.applyInArrow(aggregate_counts, "ngram bigint, count bigint")


def score_documents(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each full ``text``, tokenized on ASCII whitespace, against a table from ``count_ngrams``.

    If ``counts`` is omitted, each row is scored against all *other* rows (leave-one-out), so its own n-grams can't
    inflate its score. A word scores count(n-gram) / count(context) for the longest known n-gram ending at that word,
    multiplied by ``backoff`` for each longer, unknown n-gram. Out-of-vocabulary words get a count of 1.

    Returns one row per input row, including duplicates, with ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``,
    ``log_score`` (sum of natural logs) and ``perplexity``. Null or blank text scores 0 with null perplexity. Other
    input columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be 1 or more, and the backoff above 0 and at most 1"
        )
    n_blocks = estimate_num_partitions(docs, block_bytes)
    blocks = _group_into_blocks(docs, n_blocks)
    leave_one_out = counts is None
    if counts is None:
        totals = _shuffle_ngrams(blocks, order, n_blocks).applyInArrow(
            _lookup_corpus_totals, _TOTALS_SCHEMA
        )
    else:
        n_partitions = max(
            n_blocks, math.ceil(counts.count() * TEXT_BYTES_PER_NGRAM / block_bytes)
        )
        partition_expr = f"int(shiftrightunsigned(shiftrightunsigned(ngram, 32) * {n_partitions}, 32))"
        table = _repartition_and_group(
            counts.select("ngram", "count", *named(partition=partition_expr)),
            "partition",
            n_partitions,
        )
        totals = (
            _shuffle_ngrams(blocks, order, n_partitions)
            .cogroup(table)
            .applyInArrow(_lookup_table_totals, _TOTALS_SCHEMA)
        )
    scores = blocks.cogroup(
        _repartition_and_group(totals, "block", n_blocks)
    ).applyInArrow(
        lambda block, block_totals: _score_block(
            block, block_totals, order, backoff, leave_one_out
        ),
        _SCORES_SCHEMA,
    )
    return scores.withColumn(
        "perplexity", F.expr("exp(-try_divide(log_score, n_words))")
    )


def _repartition_and_group(
    df: DataFrame, partition_col: str, n_partitions: int
) -> GroupedData:
    return df.repartitionById(n_partitions, partition_col).groupBy(partition_col)


def _group_into_blocks(docs: DataFrame, n_blocks: int) -> GroupedData:
    """Group documents by content hash, so block assignment is deterministic across both reads and task retries."""

    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            map(compressor.compress, texts.cast(pa.large_binary()).to_pylist()),
            pa.binary(),
        )

    columns = named(
        block=f"int(pmod(xxhash64(doc_id, text), {n_blocks}))", doc_id="bigint(doc_id)"
    )
    compressed_text = sliced_udf(lambda: compress, "binary")(F.expr(CLEAN_TEXT))
    return _repartition_and_group(
        docs.select(*columns, compressed_text.alias("text")), "block", n_blocks
    )


def _words(block: pa.Table) -> HashedWords:
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    return HashedWords.of(pa.array(texts, pa.large_binary()).view(pa.large_string()))


def _shuffle_ngrams(blocks: GroupedData, order: int, n_partitions: int) -> GroupedData:
    def count_block_ngrams(block: pa.Table) -> pa.Table:
        words = _words(block)
        ngrams, counts = np.unique(
            np.concatenate([words.ngrams(n)[0] for n in range(order + 1)]),
            return_counts=True,
        )
        partitions, starts = np.unique(
            ((ngrams >> 32) * np.uint64(n_partitions)) >> 32, return_index=True
        )
        deltas = map(
            partial(np.diff, prepend=np.uint64(0)), np.split(ngrams, starts)[1:]
        )
        return pa.table(
            {
                "partition": partitions.astype(np.int32),
                "block": pa.repeat(block["block"][0], len(partitions)),
                "ngrams": pa.array(map(_compress_uint64, deltas), pa.binary()),
                "counts": pa.array(
                    map(_compress_uint64, np.split(counts, starts)[1:]), pa.binary()
                ),
            }
        )

    return _repartition_and_group(
        blocks.applyInArrow(count_block_ngrams, _NGRAM_COUNTS_SCHEMA),
        "partition",
        n_partitions,
    )


def _decode_requested_ngrams(sent: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(deltas) for deltas in _decompress_uint64(sent["ngrams"])]


def _sum_counts(sent: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return one partition's distinct n-grams, their total counts, and the n-grams requested by each block."""
    requests = _decode_requested_ngrams(sent)
    return (
        *_sum_by_key(
            np.concatenate(requests), np.concatenate(_decompress_uint64(sent["counts"]))
        ),
        requests,
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, values.astype(np.float64)).astype(np.int64)


def _lookup_corpus_totals(sent: pa.Table) -> pa.Table:
    return _join_totals(sent, *_sum_counts(sent))


def _lookup_table_totals(sent: pa.Table, table: pa.Table) -> pa.Table:
    ngram_counts = _sum_by_key(
        table["ngram"].to_numpy().view(np.uint64), table["count"].to_numpy()
    )
    return _join_totals(sent, *ngram_counts, _decode_requested_ngrams(sent))


def _join_totals(
    sent: pa.Table, ngrams: np.ndarray, counts: np.ndarray, requests: list[np.ndarray]
) -> pa.Table:
    """Return totals in request order to avoid shuffling the n-grams back. Unknown n-grams get a count of 0."""
    ngrams, counts = np.append(ngrams, ~np.uint64(0)), np.append(counts, 0)
    indices = map(ngrams.searchsorted, requests)
    totals = (
        _compress_uint64(counts[idx] * (ngrams[idx] == requested))
        for idx, requested in zip(indices, requests)
    )
    return sent.select(["partition", "block"]).append_column(
        "totals", pa.array(totals, pa.binary())
    )


def _score_block(
    block: pa.Table,
    block_totals: pa.Table,
    order: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    words = _words(block)
    doc_indices = words.owners()
    ngrams_by_order = [words.ngrams(n) for n in range(order + 1)]
    unique_ngrams = distinct(np.concatenate([ngrams for ngrams, _ in ngrams_by_order]))
    totals = np.concatenate(
        [
            unique_ngrams[:0],
            *_decompress_uint64(block_totals.sort_by("partition")["totals"]),
        ]
    ).astype(np.float64)

    def lookup_counts_by_last_word(ngrams: np.ndarray, ends: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(doc_indices))
        sort_indices = np.argsort(ngrams)
        counts[ends[sort_indices]] = totals[
            unique_ngrams.searchsorted(ngrams[sort_indices])
        ]
        if leave_one_out:
            doc_ngram_keys = combine_hashes(ngrams, doc_indices[ends].astype(np.uint64))
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[ends] -= in_doc_counts[inverse]
        return counts

    counts = [lookup_counts_by_last_word(*ngrams) for ngrams in ngrams_by_order]
    relative_freq = np.maximum(counts[1], 1) / np.maximum(counts[0], 1)
    matched_order = np.ones(len(doc_indices))
    for n in range(2, order + 1):
        context_counts = np.roll(counts[n - 1], 1)
        is_known = (counts[n] > 0) & (context_counts > 0)
        relative_freq[is_known], matched_order[is_known] = (
            counts[n][is_known] / context_counts[is_known],
            n,
        )
    n_backoffs = np.minimum(words.places() + 1, order) - matched_order
    sum_by_doc = partial(np.bincount, doc_indices, minlength=block.num_rows)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts.astype(np.int64),
            "n_unknown": sum_by_doc(counts[1] == 0).astype(np.int64),
            "n_backoffs": sum_by_doc(n_backoffs).astype(np.int64),
            "log_score": sum_by_doc(
                np.log(relative_freq) + n_backoffs * math.log(backoff)
            ).astype(np.float64),
        }
    )


def _compress_uint64(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so the high bytes of small values take almost no space."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(8 * len(numbers))
    chunks = []
    for plane in numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _decompress_uint64(packed: pa.ChunkedArray) -> list[np.ndarray]:
    decompressed = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    return [
        np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
        for planes in decompressed
    ]
