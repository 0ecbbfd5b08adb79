"""Shingle sets and LSH bucket keys, using one-permutation hashing with optimal densification (Shrivastava, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortlens.llm.words import HashedWords, combine_hashes, distinct, mix64


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``n_words`` words, after ASCII lowercasing.

    A text with fewer words becomes a single shingle, and a text with no words yields an empty set.
    """
    words = HashedWords.of(pc.ascii_lower(texts))
    shingles, ends = words.ngrams(n_words)
    shingle_sets = [
        distinct(shingles[start:end])
        for start, end in pairwise(ends.searchsorted(words.offsets))
    ]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < n_words)):
        word_hashes = words.hashes[words.offsets[row] : words.offsets[row + 1]]
        shingle_sets[row] = np.array(
            [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
        )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values for each set.

    Two signatures agree in a bin with probability equal to the Jaccard similarity of their sets. The shingle hash
    serves as the single permutation: its range is split into bins, and each bin keeps its minimum. An empty bin
    probes other bins in its own pseudorandom order, which is the same for all sets, and copies the first non-empty
    one. An empty set yields all zeros.
    """
    bin_starts = np.arange(n_bins, dtype=np.uint64) * np.uint64((2**64 - 1) // n_bins)
    minima = np.zeros((len(shingle_sets), n_bins), np.uint64)
    is_filled = np.zeros((len(shingle_sets), n_bins), bool)
    for row, hashes in enumerate(shingle_sets):
        bin_offsets = hashes.searchsorted(bin_starts)
        is_filled[row] = filled = bin_offsets < np.append(bin_offsets[1:], len(hashes))
        minima[row, filled] = hashes[bin_offsets[filled]]

    rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    probe_seeds = np.arange(1, n_bins + 1, dtype=np.uint64)
    while len(rows):
        source_bins = (mix64(probe_seeds) % np.uint64(n_bins)).astype(np.intp)[bins]
        found = is_filled[rows, source_bins]
        minima[rows[found], bins[found]] = minima[rows[found], source_bins[found]]
        rows = rows[~found]
        bins = bins[~found]
        probe_seeds = probe_seeds + np.uint64(n_bins)
    return minima


def compute_bucket_keys(
    shingle_sets: list[np.ndarray], n_bands: int, band_bins: int
) -> np.ndarray:
    """Compute one LSH bucket key per set and band by hashing the band index with the band's MinHash values."""
    bands = compute_signatures(shingle_sets, n_bands * band_bins).reshape(
        len(shingle_sets), band_bins, n_bands
    )
    keys = np.arange(n_bands, dtype=np.uint64)
    for bin_index in range(band_bins):
        keys = combine_hashes(keys, bands[:, bin_index])
    return keys.view(np.int64)
