"""Tests that histograms match brute-force sums and use the expected number of passes over the data."""

import numpy as np
import pytest

from cohortlens.ml.binned import BinnedRows, Nodes
from cohortlens.ml.forests import _build_sparse_histogram
from cohortlens.ml.growing import Level, TreeParams, Sample
from cohortlens.ml.trees import Trees

N_BINS = 8
SALT = np.uint64(0x9E3779B97F4A7C15)
# Routes a row to node 1 if its first feature is at most 3, otherwise to node 2.
STUMP = Trees(
    np.zeros(1, int),
    np.zeros(3, int),
    np.array([3, 255, 255], np.uint8),
    np.array([1, 1, 2]),
    np.zeros(3),
)


def random_rows(n_rows: int) -> BinnedRows:
    rng = np.random.default_rng(0)
    codes = rng.integers(N_BINS, size=(6, n_rows), dtype=np.uint8)
    y = rng.integers(2, size=n_rows, dtype=np.uint8)
    return BinnedRows(codes, y, rng.integers(2**64, size=n_rows, dtype=np.uint64))


def histogram_by_brute_force(
    binned: BinnedRows, candidate_features: np.ndarray, stats: np.ndarray
) -> np.ndarray:
    """Sum the per-row statistics by ``STUMP`` leaf, candidate feature and bin."""
    sums = np.zeros((len(stats), 2, candidate_features.shape[1], N_BINS))
    for codes, row_stats in zip(binned.codes.T, stats.T):
        leaf = int(codes[0] > 3)
        for i, feature in enumerate(candidate_features[leaf % len(candidate_features)]):
            sums[:, leaf, i, codes[feature]] += row_stats
    return sums


@pytest.fixture
def counted(monkeypatch) -> list[int]:
    """Record the input size of each ``np.bincount`` call."""
    sizes, original_bincount = [], np.bincount

    def spy_bincount(indices, *args, **kwargs):
        sizes.append(len(indices))
        return original_bincount(indices, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", spy_bincount)
    return sizes


@pytest.mark.parametrize("tried", [[[1, 2, 5]], [[1, 2, 5], [4, 0, 3]]])
@pytest.mark.parametrize(("n_rows", "n_passes"), [(0, 3), (100, 3), (2000, 2)])
def test_forest_histogram_computes_class_and_row_counts_in_one_pass(
    counted, tried, n_rows, n_passes
):
    params = TreeParams(1, 6, 3, N_BINS, class_weights=(0.7, 1.9))
    binned = random_rows(n_rows)
    tried = np.array(tried)
    n_draws = params.times_drawn(SALT * binned.draw)
    expected = histogram_by_brute_force(
        binned,
        tried,
        np.array([n_draws * (1 - binned.y), n_draws * binned.y, n_draws > 0]),
    )
    bitmap, *counts = _build_sparse_histogram(
        params, binned, Nodes(STUMP, SALT, np.array([1, 2]), tried)
    )
    assert np.array_equal(bitmap, np.packbits(expected[2] > 0)) and np.array_equal(
        counts, expected[:, expected[2] > 0]
    )
    assert len(counted) == n_passes


def test_large_node_histogram_aggregates_two_features_per_pass(counted):
    params = TreeParams(1, 6, 5, N_BINS, learning_rate=0.1, class_weights=(0.7, 1.9))
    binned = random_rows(2000)
    nodes = Nodes(STUMP, SALT, np.array([1, 2]), np.array([[3, 0, 1, 5, 4]]))
    rows, node_indices, _ = binned.reaching(params, nodes)
    stats = params.terms(binned.y, np.linspace(-2, 2, 2000))
    expected = histogram_by_brute_force(
        binned, nodes.tried, np.array([*stats, np.ones(2000)])
    )
    assert np.array_equal(
        binned.count(params, nodes, rows, node_indices, stats), expected
    )
    assert len(counted) == 3 * 3


def test_subtree_histogram_computes_class_and_row_counts_in_one_pass(counted):
    params = TreeParams(1, 6, 3, N_BINS, class_weights=(0.7, 1.9))
    binned = random_rows(2000)
    level = Level(
        STUMP,
        1,
        np.array([1, 2]),
        np.array([[1, 2, 5], [4, 0, 3]]),
        np.array([SALT]),
        (),
    )
    n_draws = params.times_drawn(SALT * binned.draw)
    score = np.zeros(2000)
    expected = histogram_by_brute_force(
        binned,
        level.tried,
        np.array([*params.terms(binned.y, score) * n_draws, n_draws > 0]),
    )
    (histograms,) = Sample(
        params, binned.codes.T, binned.y, binned.draw, score
    ).histograms(level)
    assert np.array_equal(histograms.swapaxes(0, 1), expected)
    assert counted == [3 * np.count_nonzero(n_draws)]
