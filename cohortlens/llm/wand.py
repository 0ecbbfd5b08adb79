"""Fixed-threshold search over one inverted index shard using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import HashedWords, distinct

BLOCK_POSTINGS = 16
POSTINGS_PER_STEP = 1_000_000


class PostingsCursor:
    """A cursor over one term's postings list, which is sorted by item and ends with an infinity sentinel."""

    __slots__ = ("items", "impacts", "block_maxima", "maximum", "at", "item")

    def __init__(
        self,
        items: list,
        impacts: list[float],
        block_maxima: list[float],
        max_impact: float,
    ) -> None:
        self.items = items
        self.impacts = impacts
        self.block_maxima = block_maxima
        self.maximum = max_impact
        self.at, self.item = 0, items[0]

    def skip_to(self, item: float) -> None:
        self.at = bisect_left(self.items, item, self.at)
        self.item = self.items[self.at]

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the maximum impact and exclusive upper item bound of the block that would contain ``item``."""
        position = bisect_left(self.items, item, self.at)
        if position == len(self.impacts):
            return 0.0, math.inf
        block = position // BLOCK_POSTINGS
        return (
            self.block_maxima[block],
            self.items[min((block + 1) * BLOCK_POSTINGS, len(self.impacts)) - 1] + 1,
        )


def block_max_wand(
    cursors: list[PostingsCursor], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield ``(item, score)`` for each item whose impacts across the cursors sum to at least ``threshold``."""
    while True:
        cursors.sort(key=attrgetter("item"))
        # No item before the pivot can reach the threshold, even with the maximum impact of every term it may contain.
        pivot_idx = bisect_left(
            list(accumulate(map(attrgetter("maximum"), cursors))), threshold
        )
        if pivot_idx == len(cursors) or (pivot := cursors[pivot_idx].item) == math.inf:
            return
        candidates = cursors[: bisect_left(cursors, pivot + 1, key=attrgetter("item"))]
        block_maxima, block_ends = zip(
            *(cursor.block_of(pivot) for cursor in candidates)
        )
        if sum(block_maxima) < threshold:
            target = min(
                *block_ends,
                (
                    cursors[len(candidates)].item
                    if len(candidates) < len(cursors)
                    else math.inf
                ),
            )
        else:
            for cursor in candidates:
                cursor.skip_to(pivot)
            score = sum(
                cursor.impacts[cursor.at]
                for cursor in candidates
                if cursor.item == pivot
            )
            target = pivot + 1
            if score >= threshold:
                yield pivot, score
        for cursor in candidates:
            cursor.skip_to(target)


class IndexSearcher:
    """A task-local searcher over postings sorted by term and item, for items of at most ``stride`` words.

    A term is an n-gram of ``term_words`` words. It is assigned to the passages that contain its last word.
    """

    def __init__(
        self, postings: pa.Table, stride: int, threshold: float, term_words: int = 1
    ) -> None:
        self._stride = stride
        self._threshold = threshold
        self._term_words = term_words
        self._terms, starts = np.unique(postings["term"].to_numpy(), return_index=True)
        self._bounds = np.append(starts, postings.num_rows)
        self._item, self._impact, self._block_max, self._common_total, is_common = (
            postings[name].to_numpy()
            for name in ("item_no", "impact", "block_max", "common_total", "is_common")
        )
        self._telling = np.flatnonzero(~is_common)
        self._telling_bounds = self._telling.searchsorted(self._bounds)
        self._lists: dict[int, tuple] = {}

    def search(
        self, words: HashedWords
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Query the index with each passage of the texts, yielding the text index, item, score and passage word hashes.

        Passages are two strides long and start at every stride, so any quoted item is fully contained in one of them.
        """
        hashes = words.hashes.view(np.int64)
        text_indices = words.owners()
        n_terms = len(self._terms)
        ngrams, ngram_ends = (
            words.ngrams(self._term_words)
            if self._term_words > 1
            else (hashes, np.arange(len(hashes)))
        )
        term_ids = np.minimum(
            self._terms.searchsorted(ngrams.view(np.int64)), n_terms - 1
        )
        is_indexed = self._terms[term_ids] == ngrams.view(np.int64)
        term_ids = term_ids[is_indexed]
        positions = ngram_ends[is_indexed]
        text_starts = words.offsets[text_indices[positions]]
        text_ends = words.offsets[text_indices[positions] + 1]
        # A passage's id is the index of its first word. Each word is in its stride's passage and the previous one.
        stride_starts = positions - (positions - text_starts) % self._stride
        keys = stride_starts * n_terms + term_ids
        keys = [
            keys[
                (stride_starts == text_starts)
                | (stride_starts + self._stride < text_ends)
            ],
            keys[stride_starts > text_starts] - self._stride * n_terms,
        ]
        passage_ids, term_ids = np.divmod(distinct(np.concatenate(keys)), n_terms)

        for start in self._promising(passage_ids, term_ids):
            query = term_ids[
                slice(*passage_ids.searchsorted([start, start + 1]))
            ].tolist()
            passage_hashes = hashes[
                start : min(
                    start + 2 * self._stride, words.offsets[text_indices[start] + 1]
                )
            ]
            for item, score in block_max_wand(
                [self._cursor(term_id) for term_id in query], self._threshold
            ):
                yield text_indices[start], item, score, passage_hashes

    def _promising(
        self, passage_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[int]:
        """Yield passages whose score upper bound reaches the threshold, pruning the rest without opening cursors.

        The bound assumes that all of an item's common terms match, so only the short postings of rare terms are read.
        """
        n_postings = np.diff(self._telling_bounds)[term_ids]
        n_items = int(self._item.max()) + 1
        batch_bounds = np.flatnonzero(
            np.diff(np.cumsum(n_postings) // POSTINGS_PER_STEP)
        )
        for batch in np.split(
            np.arange(len(term_ids)),
            passage_ids.searchsorted(passage_ids[batch_bounds]),
        ):
            counts = n_postings[batch]
            posting_indices = self._telling[
                (
                    self._telling_bounds[term_ids[batch]] - np.cumsum(counts) + counts
                ).repeat(counts)
                + np.arange(counts.sum())
            ]
            pairs, first_indices, inverse = np.unique(
                passage_ids[batch].repeat(counts) * n_items
                + self._item[posting_indices],
                True,
                True,
            )
            upper_bounds = (
                np.bincount(inverse, self._impact[posting_indices])
                + self._common_total[posting_indices[first_indices]]
            )
            yield from distinct(
                pairs[upper_bounds >= self._threshold * (1 - 1e-9)] // n_items
            ).tolist()

    def _cursor(self, term_id: int) -> PostingsCursor:
        if term_id not in self._lists:
            term_slice = slice(*self._bounds[term_id : term_id + 2])
            block_maxima = self._block_max[term_slice][::BLOCK_POSTINGS].tolist()
            self._lists[term_id] = (
                [*self._item[term_slice].tolist(), math.inf],
                self._impact[term_slice].tolist(),
                block_maxima,
                max(block_maxima),
            )
        return PostingsCursor(*self._lists[term_id])
