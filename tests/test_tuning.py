"""Tests for hyperparameter search spaces, the trial sampler, and grid and trial searches."""

import json

import numpy as np
import pandas as pd
import pytest

from cohortlens.experiments import FOREST, LOGISTIC
from cohortlens.ml.settings import FitSpec
from cohortlens.schema import ORIGINAL_FEATURES
from cohortlens.sources.store import Table


def assert_best_is_marked(candidates: pd.DataFrame, metric: str) -> None:
    """Check the mean fold scores and `is_best` flag. Rows are sorted by candidate number, so ties go to the first."""
    assert candidates[f"mean_{metric}"].tolist() == pytest.approx(
        [np.sum(s) / 5 for s in candidates[f"fold_{metric}"]]
    )
    assert candidates.index[candidates.is_best].tolist() == [
        candidates[f"mean_{metric}"].idxmax()
    ]


@pytest.mark.parametrize(
    ("model_name", "settings"),
    [
        ("svm", {}),
        (FOREST, {"C": 1}),
        (LOGISTIC, {"C": 0}),
        (LOGISTIC, {"penalty": "l3"}),
    ],
)
def test_invalid_fit_spec_raises(model_name, settings):
    with pytest.raises(ValueError):
        FitSpec(model_name, ORIGINAL_FEATURES, settings)
