"""Tests for single-model task sizing, and helpers to check logistic weights against a reference optimiser."""

import math

import numpy as np
import pandas as pd
import pytest
from cohortlens.ml import mllib
from cohortlens.sources.store import Table
from cohortlens.sources.tables import read_table


def log_loss(x, y, sample_weight, weights) -> float:
    return sample_weight @ (np.logaddexp(0, x @ weights) - y * (x @ weights))


def minimise(x, y, sample_weight, l1: bool, n_steps: int = 4_000) -> np.ndarray:
    """Fit weights by accelerated proximal gradient descent (slow but simple). The last column is the intercept."""
    step_size = 1 / (np.linalg.norm(x * np.sqrt(sample_weight)[:, None], 2) ** 2 / 4)
    shrinkage = step_size * (np.arange(x.shape[1]) < x.shape[1] - 1)
    weights = lookahead = np.zeros(x.shape[1])
    for iteration in range(n_steps):
        updated = (
            lookahead
            - step_size * (sample_weight * (1 / (1 + np.exp(-(x @ lookahead))) - y)) @ x
        )
        updated = (
            np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
            if l1
            else updated / (1 + shrinkage)
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights


def balanced(y: np.ndarray) -> np.ndarray:
    return np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))


def assert_minimal(
    terms: pd.DataFrame,
    students: pd.DataFrame,
    sample_weight: np.ndarray,
    l1: bool = False,
) -> None:
    values = students.assign(intercept=1)[terms.feature].to_numpy(float)
    y = students.placement_status.to_numpy(float)
    is_scaled = ~terms.feature.str.contains("=|intercept").to_numpy()
    assert terms.centre.to_numpy() == pytest.approx(
        np.where(is_scaled, values.mean(axis=0), 0)
    )
    assert terms.spread.to_numpy() == pytest.approx(
        np.where(is_scaled & (np.ptp(values, 0) > 0), values.std(0), 1)
    )

    x = (values - terms.centre.to_numpy()) / terms.spread.to_numpy()
    actual_loss, reference_loss = (
        log_loss(x, y, sample_weight, w)
        + (np.abs(w[:-1]).sum() if l1 else w[:-1] @ w[:-1] / 2)
        for w in (terms.weight.to_numpy(), minimise(x, y, sample_weight, l1))
    )
    assert actual_loss <= reference_loss * (1 + 1e-5)


@pytest.mark.parametrize(
    "n_rows", [800_000, 8_000_000, 10_000_000, 48_000_000, 60_000_000]
)
def test_task_count_bounds_rows_per_task_and_is_multiple_of_cores(n_rows):
    n_tasks = mllib.count_tasks(n_rows, cores=12)
    assert n_rows / n_tasks <= 250_000 and n_tasks % 12 == 0
