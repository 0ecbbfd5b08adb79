"""Exact Shapley values of a model's features against a single baseline row (Lundberg et al., 2020)."""

from __future__ import annotations

from math import factorial

import numpy as np

from cohortlens.experiments import FOREST
from cohortlens.ml.models import LinearModel, Model
from cohortlens.ml.trees import Trees

_OWN, _TYPICAL = 1, -1


def shapley_values(model: Model, x: np.ndarray, baseline: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to the difference between each row's score and the baseline score."""
    if isinstance(model, LinearModel):
        return (x - baseline) * (model.weight / model.spread)
    return _tree_shapley_values(model.trees, x.T, baseline).T / (
        len(model.trees.roots) if model.name == FOREST else 1
    )


def _tree_shapley_values(
    trees: Trees, columns: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Compute interventional TreeSHAP values against the baseline row.

    Where a row and the baseline diverge, both branches are traversed, tracking which one supplies the feature value.
    If a leaf requires ``a`` features from the row and ``b`` from the baseline, its value is credited to the last of the
    ``a`` to join the coalition, provided none of the ``b`` has, and subtracted from the first of the ``b`` to follow.
    """
    sizes = range(len(columns) + 1)
    shapley_weights = np.array(
        [
            [factorial(a) * factorial(b) / factorial(a + b + 1) for b in sizes]
            for a in sizes
        ]
    )
    shap_values = np.zeros(columns.shape)
    sources = np.zeros(columns.shape, np.int8)

    def visit(
        node: int, rows: np.ndarray, n_from_row: np.ndarray, n_from_baseline: np.ndarray
    ) -> np.ndarray:
        """Return the gain per required row feature and loss per required baseline feature, summed over the subtree."""
        if trees.left[node] == node:
            weights = [
                shapley_weights[n_from_row - 1, n_from_baseline],
                shapley_weights[n_from_row, n_from_baseline - 1],
            ]
            return trees.value[node] * np.array(weights)
        feature = trees.feature[node]
        totals = np.zeros((2, len(rows)))
        baseline_side = int(baseline[feature] > trees.threshold[node])
        diverges = (columns[feature, rows] > trees.threshold[node]) != baseline_side
        prior_source = sources[feature, rows]
        branches = {
            _TYPICAL: ~diverges | (prior_source != _OWN),
            _OWN: diverges & (prior_source != _TYPICAL),
        }
        for source, mask in branches.items():
            if mask.any():
                from_row = source == _OWN
                is_new = (diverges & (prior_source == 0))[mask]
                newly_assigned = rows[mask][is_new]
                child = trees.left[node] + (baseline_side ^ from_row)
                sources[feature, newly_assigned] = source
                counts = n_from_row[mask] + is_new * from_row, n_from_baseline[
                    mask
                ] + is_new * (not from_row)
                child_totals = visit(child, rows[mask], *counts)
                sources[feature, newly_assigned] = 0
                shap_values[feature, newly_assigned] += (
                    source * child_totals[int(not from_row), is_new]
                )
                totals[:, mask] += child_totals
        return totals

    zero_counts = np.zeros(columns.shape[1], int)
    for root in trees.roots:
        visit(root, np.arange(columns.shape[1]), zero_counts, zero_counts)
    return shap_values
