"""Newton's method for penalised logistic regression.

The data is only read by ``compute_loss_terms``, whose result is additive across blocks and scales with the model size.
The intercept is the last weight and is never penalised.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_DAMPING = 1e-9


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-z, 700)))


def build_design_matrix(
    x: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Standardise the features and append a column of ones for the intercept."""
    return np.column_stack([(x - centre) / scale, np.ones(len(x))])


def compute_loss_terms(
    design: np.ndarray,
    y: np.ndarray,
    sample_weight: np.ndarray | float,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted log loss, its gradient and its Hessian as one flat array."""
    z = design @ weights
    p = sigmoid(z)
    loss = np.sum(sample_weight * (np.logaddexp(0, z) - y * z))
    weighted_design = design * np.sqrt(sample_weight * p * (1 - p))[:, None]
    return np.concatenate(
        [
            [loss],
            (sample_weight * (p - y)) @ design,
            (weighted_design.T @ weighted_design).ravel(),
        ]
    )


class NewtonSolver(NamedTuple):
    """Immutable solver state. ``weights`` is the next point to evaluate, or the solution once ``done`` is set."""

    weights: np.ndarray
    l1: bool
    tolerance: float
    steps_left: int
    best_weights: np.ndarray | None = None
    best_objective: float = np.inf
    done: bool = False

    def advance(self, loss_terms: np.ndarray) -> NewtonSolver:
        """Take one Newton step, or halve the previous step if it increased the objective.

        ``loss_terms`` is the result of ``compute_loss_terms`` at ``weights``, summed over all rows.
        """
        n_weights = len(self.weights)
        is_last_step = self.steps_left <= 1
        objective = loss_terms[0] + self._penalty(self.weights)
        if objective > self.best_objective * (1 + 1e-12):
            backtracked = (
                self.best_weights
                if is_last_step
                else (self.weights + self.best_weights) / 2
            )
            return self._replace(
                weights=backtracked, steps_left=self.steps_left - 1, done=is_last_step
            )

        gradient = loss_terms[1 : n_weights + 1]
        hessian = loss_terms[n_weights + 1 :].reshape(n_weights, n_weights)
        hessian = hessian + _DAMPING * (1 + hessian[-1, -1]) * np.eye(n_weights)
        penalised = np.arange(n_weights) < n_weights - 1
        if self.l1:
            new_weights = _feature_sign_search(
                hessian, hessian @ self.weights - gradient, self.weights, penalised
            )
        else:
            new_weights = self.weights - np.linalg.solve(
                hessian + np.diag(penalised), gradient + penalised * self.weights
            )
        decrement = (
            gradient @ (self.weights - new_weights)
            + self._penalty(self.weights)
            - self._penalty(new_weights)
        )
        done = is_last_step or bool(decrement <= self.tolerance * objective)
        return NewtonSolver(
            new_weights,
            self.l1,
            self.tolerance,
            self.steps_left - 1,
            self.weights,
            objective,
            done,
        )

    def finish_on(
        self, design: np.ndarray, y: np.ndarray, sample_weight: np.ndarray | float
    ) -> np.ndarray:
        """Run the solver to completion on in-memory data and return the fitted weights."""
        solver = self
        while not solver.done:
            solver = solver.advance(
                compute_loss_terms(design, y, sample_weight, solver.weights)
            )
        return solver.weights

    def _penalty(self, weights: np.ndarray) -> float:
        return (
            np.abs(weights[:-1]).sum() if self.l1 else weights[:-1] @ weights[:-1] / 2
        )


def _feature_sign_search(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    initial_weights: np.ndarray,
    penalised: np.ndarray,
) -> np.ndarray:
    """Minimise ``w'Hw/2 - linear_term'w + |w|`` using feature-sign search (Lee et al., 2007)."""
    weights = initial_weights
    signs = np.sign(initial_weights) * penalised
    for _ in range(20 * len(initial_weights)):
        active = (signs != 0) | ~penalised
        candidate = np.zeros(len(initial_weights))
        candidate[active] = np.linalg.solve(
            hessian[active][:, active], (linear_term - signs)[active]
        )
        zero_crossings = np.flatnonzero(signs * candidate < 0)
        if len(zero_crossings):
            step_sizes = weights[zero_crossings] / (weights - candidate)[zero_crossings]
            weights = weights + step_sizes.min() * (candidate - weights)
            first_crossing = zero_crossings[step_sizes.argmin()]
            weights[first_crossing] = signs[first_crossing] = 0
            continue
        weights = candidate
        neg_gradient = np.where(active, 0, linear_term - hessian @ candidate)
        steepest = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[steepest]) <= 1 + 1e-7:
            break
        signs[steepest] = np.sign(neg_gradient[steepest])
    return weights
