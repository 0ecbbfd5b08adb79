"""Training specifications: model name, feature set, hyperparameter overrides and held-out fold."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from cohortlens.experiments import (
    CLASSIFICATION,
    FOREST,
    GBT_LEAF,
    GBT_LEVEL,
    LOGISTIC,
    SEED,
)
from cohortlens.schema import FEATURE_SETS, INDICATORS

Settings = Mapping[str, Any]

# All supported hyperparameters of each model, with their default values.
_TREE_DEFAULTS = {
    "n_estimators": 100,
    "max_bins": 32,
    "class_weight": None,
    "random_state": SEED,
}
_BOOSTING_DEFAULTS = {
    **_TREE_DEFAULTS,
    "subsample": 1.0,
    "colsample_bytree": 1.0,
    "reg_alpha": 0.0,
    "reg_lambda": 0.0,
}
DEFAULTS: dict[str, Settings] = {
    LOGISTIC: {
        "C": 1.0,
        "penalty": "l2",
        "class_weight": None,
        "max_iter": 1000,
        "tol": 1e-4,
    },
    FOREST: {
        **_TREE_DEFAULTS,
        "max_depth": None,
        "min_samples_split": 2,
        "min_samples_leaf": 1,
        # sqrt(n_features) for classification, all features for regression.
        "max_features": "auto",
    },
    GBT_LEVEL: {
        **_BOOSTING_DEFAULTS,
        "learning_rate": 0.3,
        "max_depth": 6,
        "reg_lambda": 1.0,
    },
    GBT_LEAF: {
        **_BOOSTING_DEFAULTS,
        "learning_rate": 0.1,
        "max_depth": -1,
        "num_leaves": 31,
        "min_child_samples": 20,
    },
}
UNLIMITED_DEPTHS = (None, -1)
# Beyond this depth, the row count determines the size of a forest's trees.
MAX_SHALLOW_DEPTH = 12
_CHOICES = {
    "penalty": ("l1", "l2"),
    "class_weight": (None, "balanced"),
    "max_features": ("auto", "sqrt", "log2", None),
    "max_bins": range(2, 257),
}
_POSITIVE_SETTINGS = (
    "C",
    "n_estimators",
    "learning_rate",
    "subsample",
    "colsample_bytree",
    "num_leaves",
)


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model to train. Names and settings are validated on creation, before any Spark job runs."""

    model_name: str
    feature_set: str
    settings: Settings = field(default_factory=dict)
    left_out: int | None = None

    def __post_init__(self) -> None:
        if self.model_name not in DEFAULTS:
            raise ValueError(
                f"No model is named {self.model_name!r}; choose from {list(DEFAULTS)}"
            )
        if self.feature_set not in FEATURE_SETS:
            raise ValueError(
                f"No feature set is named {self.feature_set!r}; choose from {list(FEATURE_SETS)}"
            )
        for name, value in self.settings.items():
            if name not in DEFAULTS[self.model_name]:
                raise ValueError(f"{self.model_name} has no setting {name!r}")
            if (name in _CHOICES and value not in _CHOICES[name]) or (
                name in _POSITIVE_SETTINGS and not value > 0
            ):
                raise ValueError(f"{name} can't be {value!r}")

    def __getitem__(self, name: str) -> Any:
        return self.settings.get(name, DEFAULTS[self.model_name][name])

    @property
    def features(self) -> tuple[str, ...]:
        return (*FEATURE_SETS[self.feature_set], *INDICATORS)

    @property
    def balanced(self) -> bool:
        return self["class_weight"] == "balanced"

    @property
    def family(self) -> str:
        """Grouping key shared by specs that differ only in their held-out fold or model size limits."""
        settings = {
            **DEFAULTS[self.model_name],
            **self.settings,
            **dict.fromkeys(get_covering_settings([self])),
        }
        return json.dumps([self.model_name, self.feature_set, settings], sort_keys=True)

    @property
    def max_depth(self) -> float:
        return math.inf if self["max_depth"] in UNLIMITED_DEPTHS else self["max_depth"]

    @property
    def is_deep_forest(self) -> bool:
        return self.model_name == FOREST and self.max_depth > MAX_SHALLOW_DEPTH

    @property
    def min_rows_per_leaf(self) -> int:
        name = {FOREST: "min_samples_leaf", GBT_LEAF: "min_child_samples"}.get(
            self.model_name
        )
        return max(1, self[name]) if name else 1

    def features_per_split(self, task: str) -> str:
        """Return the feature subset strategy for a forest's splits: 'sqrt', 'log2' or 'all'."""
        aliases = {
            None: "all",
            "auto": "sqrt" if task == CLASSIFICATION.task else "all",
        }
        return aliases.get(self["max_features"], self["max_features"])


def get_covering_settings(family: Sequence[FitSpec]) -> Settings:
    """Return the size limits of the smallest model from which every model in the family can be derived.

    A forest can be both pruned and truncated to fewer trees. Boosted trees can't be pruned, because each tree is
    trained on the output of the preceding ones.
    """
    limits = {"n_estimators": max(spec["n_estimators"] for spec in family)}
    if family[0].model_name == FOREST:
        limits["max_depth"] = max(family, key=lambda spec: spec.max_depth)["max_depth"]
        limits["min_samples_split"] = min(spec["min_samples_split"] for spec in family)
    return limits
