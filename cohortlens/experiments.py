"""Classification and regression experiment definitions: targets, planned runs and ranking metrics."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from cohortlens.schema import ENGINEERED_FEATURES, ORIGINAL_FEATURES, SELECTED_FEATURES

SEED = 42
N_FOLDS = 5
TEST_FRACTION = Fraction(1, 5)

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
GBT_LEVEL = "gbt_level"
GBT_LEAF = "gbt_leaf"

BASELINE = "Baseline"
GRID_SEARCH = "GridSearch"
TRIALS = "Trials"
GRID_THEN_TRIALS = "GridSearch+Trials"


class PlannedRun(NamedTuple):
    feature_set: str
    tuning_method: str
    model_name: str

    @property
    def name(self) -> str:
        return f"{self.model_name}_{self.feature_set}_{self.tuning_method}"


@dataclass(frozen=True)
class Experiment:
    """Configuration of an ML task: ``target`` is the column to predict and ``label`` names the training label.

    Higher is always better for cross-validation scores, but not necessarily for test scores.
    """

    task: str
    target: str
    label: str
    model_names: tuple[str, ...]
    feature_sets: tuple[str, ...]
    tuning_methods: tuple[str, ...]
    test_metrics: tuple[str, ...]
    cv_metrics: tuple[str, ...]
    summary_metrics: tuple[str, ...]
    test_score: str
    cv_score: str
    higher_is_better: bool

    @property
    def name(self) -> str:
        return f"{self.task}_experiment"

    @property
    def best_model_key(self) -> str:
        return f"best_{self.task}"

    @property
    def planned_runs(self) -> list[PlannedRun]:
        return [
            PlannedRun(*run)
            for run in product(self.feature_sets, self.tuning_methods, self.model_names)
        ]

    def require_models(self, *model_names: str) -> None:
        """Fail fast with ValueError if any model name is not defined for this task."""
        unknown = [name for name in model_names if name not in self.model_names]
        if unknown:
            raise ValueError(
                f"No {self.task} model is named {unknown}; choose from {list(self.model_names)}"
            )


CLASSIFICATION = Experiment(
    task="classification",
    target="placement_status",
    label="placement_status",
    model_names=(LOGISTIC, FOREST, GBT_LEAF),
    feature_sets=(ORIGINAL_FEATURES, ENGINEERED_FEATURES),
    tuning_methods=(GRID_THEN_TRIALS,),
    test_metrics=(
        "accuracy",
        "balanced_accuracy",
        "precision_class_1",
        "recall_class_1",
        "f1_class_1",
        "roc_auc",
        "pr_auc",
    ),
    cv_metrics=("grid_best_f1", "trial_best_f1"),
    summary_metrics=("f1_class_1", "accuracy", "roc_auc"),
    test_score="f1_class_1",
    cv_score="trial_best_f1",
    higher_is_better=True,
)
REGRESSION = Experiment(
    task="regression",
    target="salary_package_lpa",
    label="log_salary",
    model_names=(FOREST, GBT_LEVEL, GBT_LEAF),
    feature_sets=(ORIGINAL_FEATURES, SELECTED_FEATURES),
    tuning_methods=(BASELINE, GRID_SEARCH, TRIALS),
    test_metrics=("mae", "mse", "rmse", "r2"),
    cv_metrics=("best_cv_score_neg_rmse",),
    summary_metrics=("rmse", "mae", "r2"),
    test_score="rmse",
    cv_score="best_cv_score_neg_rmse",
    higher_is_better=False,
)
EXPERIMENTS = (CLASSIFICATION, REGRESSION)
