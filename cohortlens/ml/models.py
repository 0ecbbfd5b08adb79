"""Fitted models. Each includes its preprocessing and feature list, and can score a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.experiments import FOREST
from cohortlens.functions.features import TRAINING_FORMULAS, feature_value
from cohortlens.functions.labels import DECISION_THRESHOLD
from cohortlens.functions.sql import literal
from cohortlens.ml.newton import sigmoid
from cohortlens.ml.trees import Trees, check_broadcast_size


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A logistic regression model over standardised features."""

    task: str
    name: str
    feature_set: str
    features: tuple[str, ...]
    intercept: float
    centre: np.ndarray
    spread: np.ndarray
    weight: np.ndarray

    @property
    def used_features(self) -> set[str]:
        return set(self.features)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return the log odds of placement."""
        return self.intercept + (x - self.centre) @ (self.weight / self.spread)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.score(x))

    def output(self, formulas: Mapping[str, str] = TRAINING_FORMULAS) -> Column:
        """Return the placement probability as a native Spark expression over the 15 input columns."""
        terms = [
            f"{literal(weight / scale)} * ({feature_value(feature, formulas)} - {literal(centre)})"
            for feature, centre, scale, weight in zip(
                self.features, self.centre, self.spread, self.weight
            )
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
        )


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble. Tree outputs are averaged for a random forest and summed for boosted trees."""

    task: str
    name: str
    feature_set: str
    features: tuple[str, ...]
    intercept: float
    trees: Trees

    @property
    def used_features(self) -> set[str]:
        return {
            self.features[idx]
            for idx in np.unique(self.trees.feature[np.isfinite(self.trees.threshold)])
        }

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return the raw ensemble prediction, which is the log odds for a boosted classifier."""
        total = self.trees.total(x)
        return (
            total / len(self.trees.roots)
            if self.name == FOREST
            else self.intercept + total
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        return (
            sigmoid(self.score(x))
            if self.task == "classification" and self.name != FOREST
            else self.score(x)
        )

    def output(self, formulas: Mapping[str, str] = TRAINING_FORMULAS) -> Column:
        """Return the placement probability, or ln(1 + salary), as an expression over the 15 input columns.

        Spark computes the features. The trees are evaluated in an Arrow UDF, because thousands of nested
        CASE branches make a generated method too large for the JVM to compile.
        """
        check_broadcast_size(len(self.trees.left))

        @F.arrow_udf("double")
        def walk_trees(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self.predict(
                    np.array(
                        [column.to_numpy(zero_copy_only=False) for column in columns]
                    ).T
                )
            )

        return walk_trees(
            *(F.expr(feature_value(feature, formulas)) for feature in self.features)
        )

    def first_trees(self, n_trees: int) -> TreeModel:
        """Return the model truncated to its first ``n_trees`` trees, as if training had stopped there."""
        return replace(
            self, trees=self.trees._replace(roots=self.trees.roots[:n_trees])
        )


Model = LinearModel | TreeModel


def compute_score_terms(model: Model, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the numerator and denominator of F1 or of the mean squared error. Both are additive across rows."""
    return compute_output_score_terms(model.task, model.predict(x), y)


def compute_output_score_terms(
    task: str, predictions: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the same terms as ``compute_score_terms`` from precomputed predictions."""
    if task == "classification":
        predicted_positive = predictions > DECISION_THRESHOLD
        return np.array(
            [2 * y[predicted_positive].sum(), y.sum() + predicted_positive.sum()]
        )
    return np.array([np.square(predictions - y).sum(), len(y)])
