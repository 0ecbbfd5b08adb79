"""Logistic regression batched over settings and folds: one scan per Newton step, with loss terms summed by Spark."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np

from cohortlens.ml.models import LinearModel, compute_score_terms
from cohortlens.ml.newton import NewtonSolver, compute_loss_terms, build_design_matrix
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.training_set import RowBlock, TrainingSet, TrainingView

# With a single class the loss has no minimum; such a fit predicts that class at these log odds.
SATURATED_LOG_ODDS = 30.0


class _Problem(NamedTuple):
    view: TrainingView
    centre: np.ndarray
    spread: np.ndarray
    class_costs: np.ndarray
    descent: NewtonSolver


def fit_logistic(data: TrainingSet, fits: Sequence[FitSpec]) -> list[LinearModel]:
    """Fit one model per spec, minimising C times the weighted log loss over its rows plus an L1 or L2 penalty.

    Numeric features are standardised using each fit's training rows; indicators stay 0 or 1. A fit converges when the
    expected decrease from a step is below ``tol`` times its objective, which takes about seven scans.
    """
    problems = [_build_problem(data, fit) for fit in fits]
    while active := {
        idx: problem for idx, problem in enumerate(problems) if not problem.descent.done
    }:
        for idx, terms in data.sums(partial(_compute_block_loss_terms, active)).items():
            problems[idx] = problems[idx]._replace(
                descent=problems[idx].descent.advance(terms)
            )
    return [_build_model(data, fit, problem) for fit, problem in zip(fits, problems)]


def validate_logistic(data: TrainingSet, fits: Sequence[FitSpec]) -> list[np.ndarray]:
    """Fit each spec and return the result of ``compute_score_terms`` on its held-out fold."""
    models = fit_logistic(data, fits)
    views = [
        data.view(model.features, fit.left_out) for fit, model in zip(fits, models)
    ]

    def score_block(block: RowBlock) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(
            compute_score_terms(model, *block.part(view, left_out=True))
            for model, view in zip(models, views)
        )

    sums = data.sums(score_block) if fits else {}
    return [sums.get(idx, np.zeros(2)) for idx in range(len(fits))]


def _build_problem(data: TrainingSet, fit: FitSpec) -> _Problem:
    view = data.view(fit.features, fit.left_out)
    moments = data.moments(view)
    is_numeric = np.array(["=" not in feature for feature in fit.features])
    weights = np.zeros(len(fit.features) + 1)
    if not moments.target_varies:
        weights[-1] = SATURATED_LOG_ODDS if moments.mean[-1] else -SATURATED_LOG_ODDS
    return _Problem(
        view,
        centre=np.where(is_numeric, moments.mean[:-1], 0.0),
        spread=np.where(is_numeric, moments.spread[:-1], 1.0),
        class_costs=fit["C"] * np.array(moments.class_weights(fit.balanced)),
        descent=NewtonSolver(
            weights,
            fit["penalty"] == "l1",
            fit["tol"],
            fit["max_iter"],
            done=not moments.target_varies,
        ),
    )


def _compute_block_loss_terms(
    problems: Mapping[int, _Problem], block: RowBlock
) -> Iterator[tuple[int, np.ndarray]]:
    design_cache = {}
    for idx, problem in problems.items():
        if problem.view not in design_cache:
            x, y = block.part(problem.view)
            design_cache[problem.view] = (
                build_design_matrix(x, problem.centre, problem.spread),
                y,
            )
        design, y = design_cache[problem.view]
        yield idx, compute_loss_terms(
            design, y, problem.class_costs[y.astype(int)], problem.descent.weights
        )


def _build_model(data: TrainingSet, fit: FitSpec, problem: _Problem) -> LinearModel:
    max_values = data.moments(problem.view).high
    weights = problem.descent.weights
    is_observed = [
        "=" not in feature or max_value > 0
        for feature, max_value in zip(fit.features, max_values)
    ]
    terms = (
        column[is_observed] for column in (problem.centre, problem.spread, weights[:-1])
    )
    features = tuple(compress(fit.features, is_observed))
    return LinearModel(
        data.task, fit.model_name, fit.feature_set, features, float(weights[-1]), *terms
    )
