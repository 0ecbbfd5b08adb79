"""Fit and cross-validate any mix of models on a shared training set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from cohortlens.experiments import CLASSIFICATION, LOGISTIC, N_FOLDS
from cohortlens.ml.ensembles import fit_ensembles, validate_ensembles
from cohortlens.ml.logistic import fit_logistic, validate_logistic
from cohortlens.ml.model_store import AnyModel
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.training_set import TrainingSet
from cohortlens.session import run_in_parallel


def fit_models(training_set: TrainingSet, specs: Sequence[FitSpec]) -> list[AnyModel]:
    """Train one model per spec, sharing data scans between them."""
    linear_models, tree_models = run_in_parallel(
        training_set.spark,
        lambda: iter(
            fit_logistic(
                training_set, [spec for spec in specs if spec.model_name == LOGISTIC]
            )
        ),
        lambda: iter(
            fit_ensembles(
                training_set, [spec for spec in specs if spec.model_name != LOGISTIC]
            )
        ),
    )
    return [
        next(linear_models if spec.model_name == LOGISTIC else tree_models)
        for spec in specs
    ]


def cross_validate(
    training_set: TrainingSet, candidates: Sequence[FitSpec]
) -> list[list[float]]:
    """Return each candidate's score on each held-out fold: class-1 F1, or negative RMSE in the target's units.

    Candidates that differ only in ``n_estimators``, or in a forest's ``max_depth`` and ``min_samples_split``, are
    derived by truncating or pruning one shared model. Their scores match those of separately trained models.
    """
    specs = [
        replace(candidate, left_out=fold)
        for candidate in candidates
        for fold in range(N_FOLDS)
    ]
    linear_indices = [i for i, spec in enumerate(specs) if spec.model_name == LOGISTIC]
    families: dict[tuple, dict[int, FitSpec]] = {}
    for i, spec in enumerate(specs):
        if spec.model_name != LOGISTIC:
            families.setdefault((spec.family, spec.left_out), {})[i] = spec

    linear_terms, ensemble_terms = run_in_parallel(
        training_set.spark,
        lambda: validate_logistic(training_set, [specs[i] for i in linear_indices]),
        lambda: validate_ensembles(
            training_set, [list(members.values()) for members in families.values()]
        ),
    )
    metric_terms = dict(zip(linear_indices, linear_terms))
    for members, family_terms in zip(families.values(), ensemble_terms):
        metric_terms.update(zip(members, family_terms))
    ratios = [
        float(numer / denom) if denom else 0.0
        for numer, denom in map(metric_terms.get, range(len(specs)))
    ]
    scores = (
        ratios
        if training_set.task == CLASSIFICATION.task
        else [-math.sqrt(ratio) for ratio in ratios]
    )
    return [scores[start : start + N_FOLDS] for start in range(0, len(specs), N_FOLDS)]
