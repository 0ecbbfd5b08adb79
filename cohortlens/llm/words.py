"""Text processing utilities for Spark tasks: size-bounded slices, word and n-gram hashing, and a token id cache."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from typing import Iterator, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

BATCH_BYTES = 4_000_000
SLICE_BYTES = 2 * 2**20
MAX_CACHED_BYTES = 48 * 2**20
WORDS_PER_CALL = 500

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slices(rows: Rows, max_bytes: int = SLICE_BYTES) -> Iterator[Rows]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or is a single row, to bound task memory."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from slices(rows[: len(rows) // 2], max_bytes)
        yield from slices(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def iter_slices(batches: Iterator[Rows]) -> Iterator[Rows]:
    """Yield a task's input in slices, releasing unused memory after each because workers are reused across tasks."""
    for batch_slice in chain.from_iterable(map(slices, batches)):
        yield batch_slice
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes unless the session already configures a limit.

    By default a batch has 10,000 rows. With one document per row, both the JVM and Python then hold several off-heap
    copies of tens of megabytes each. Plans run lazily after the operator returns, so the setting can't be restored.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def sliced_udf(
    start: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Build a single-column Arrow UDF. ``start`` runs once per non-empty task and returns the per-slice function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch_slice in iter_slices(batches):
            transform = transform or start()
            yield transform(batch_slice)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on argument order."""
    return mix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


class HashedWords(NamedTuple):
    """A batch of texts as a flat array of 64-bit word hashes. Text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Split texts on ASCII whitespace and hash the words. Texts must not be null."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        vocabulary = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        codes = dict_encoded.indices.to_numpy()
        offsets = words.offsets.to_numpy()
        is_word = codes != dict_encoded.dictionary.index("").as_py()
        return cls(
            hashes[codes[is_word]],
            offsets - np.flatnonzero(~is_word).searchsorted(offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.hashes)) - self.offsets[:-1].repeat(self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and last-word index of every n-gram. N-grams never cross text boundaries."""
        ends = np.flatnonzero(self.places() >= n - 1)
        hashes = np.full(len(ends), n, np.uint64)
        for lag in range(n):
            hashes = combine_hashes(hashes, self.hashes[ends - lag])
        return hashes, ends


class WordCache:
    """A per-word cache of token ids that calls the tokenizer only on cache misses.

    Results are exact as long as no token spans two words. ``encode`` maps a batch of words to one id list per word.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        if self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        dict_encoded = texts.flatten().cast(pa.large_string()).dictionary_encode()
        matches = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[offset : offset + WORDS_PER_CALL]
            for offset in range(0, len(new_words), WORDS_PER_CALL)
        )
        new_ids = [
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(texts.offsets), ids.values)
