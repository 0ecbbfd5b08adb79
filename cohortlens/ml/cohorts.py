"""Per-task student cohorts: target definition, train/test split, model training and test metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from cohortlens.experiments import (
    CLASSIFICATION,
    LOGISTIC,
    REGRESSION,
    TEST_FRACTION,
    Experiment,
)
from cohortlens.functions.features import LOG_SALARY
from cohortlens.functions.labels import predicted_status
from cohortlens.functions.sql import named
from cohortlens.functions.validity import (
    HAS_SALARY,
    HAS_STATUS,
    INPUT_ERRORS,
    ALL_INPUTS_ALLOWED,
)
from cohortlens.ml import mllib
from cohortlens.ml.model_store import AnyModel
from cohortlens.ml.scoring import score_by_model
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.training import fit_models
from cohortlens.ml.training_set import ALL_FOLDS, TrainingSet
from cohortlens.operators.evaluation import evaluate_classifiers, evaluate_regressors
from cohortlens.operators.splits import split_and_fold
from cohortlens.schema import INPUT_NAMES
from cohortlens.session import repartition_small_scan

_HAS_OUTCOME = {CLASSIFICATION.task: HAS_STATUS, REGRESSION.task: HAS_SALARY}
_TARGETS = {CLASSIFICATION.task: CLASSIFICATION.target, REGRESSION.task: LOG_SALARY}
_CLASSES = {CLASSIFICATION.task: CLASSIFICATION.target, REGRESSION.task: "0"}


def filter_eligible_students(students: DataFrame, experiment: Experiment) -> DataFrame:
    """Return students with valid inputs and a known outcome, adding ``target``: the status, or ln(1 + salary)."""
    eligible = students.filter(
        f"{ALL_INPUTS_ALLOWED} AND {_HAS_OUTCOME[experiment.task]}"
    )
    return eligible.selectExpr(
        "student_id",
        *INPUT_NAMES,
        experiment.target,
        f"{_TARGETS[experiment.task]} AS target",
    )


def exclusion_reason_expr(experiment: Experiment) -> str:
    """Return a SQL expression for a student's first exclusion reason. Requires the ``INPUT_ERRORS`` columns."""
    return (
        "CASE WHEN missing_inputs != '' THEN 'missing: ' || missing_inputs "
        "WHEN rejected_inputs != '' THEN 'not allowed: ' || rejected_inputs "
        f"WHEN ({_HAS_OUTCOME[experiment.task]}) IS NOT TRUE THEN 'no usable {experiment.target}' END"
    )


def get_excluded_students(records: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the records excluded from the task, with a ``reason`` column in place of ``read_error``."""
    excluded = records.filter(
        f"(read_error IS NULL AND {ALL_INPUTS_ALLOWED} AND {_HAS_OUTCOME[experiment.task]}) IS NOT TRUE"
    )
    reason = (
        f"coalesce('unreadable: ' || read_error, {exclusion_reason_expr(experiment)})"
    )
    with_reason = excluded.select("*", *named(**INPUT_ERRORS)).select(
        "*", *named(reason=reason)
    )
    return with_reason.drop("read_error", *INPUT_ERRORS)


@dataclass(frozen=True)
class Cohort:
    """A task's eligible students, each with a ``split_name`` and, unless held out, a ``fold_no``.

    ``class_sizes`` holds the training row count of each non-empty class. Regression treats all rows as one class.
    """

    experiment: Experiment
    rows: DataFrame
    class_sizes: Mapping[int, int]
    n_test: int

    @classmethod
    def split(
        cls,
        students: DataFrame,
        experiment: Experiment,
        test_fraction: Fraction = TEST_FRACTION,
    ) -> Cohort:
        """Create one train/test split shared by all models, stratified by class for the placement task."""
        eligible = filter_eligible_students(students, experiment)
        return cls(
            experiment,
            *split_and_fold(
                eligible, "student_id", _CLASSES[experiment.task], test_fraction
            ),
        )

    @classmethod
    def whole(cls, students: DataFrame, experiment: Experiment) -> Cohort:
        """Use all eligible students as training rows, for a final fit with no holdout set."""
        eligible = filter_eligible_students(students, experiment)
        class_sizes = dict(
            eligible.groupBy(named(stratum=f"int({_CLASSES[experiment.task]})"))
            .count()
            .take(2)
        )
        return cls(
            experiment,
            eligible.select("*", *named(split_name="'train'", fold_no="0")),
            class_sizes,
            0,
        )

    @property
    def n_train(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def has_every_class(self) -> bool:
        return len(self.class_sizes) == (2 if self.experiment is CLASSIFICATION else 1)

    @property
    def identity(self) -> tuple[str, ...]:
        """The column expressions that describe a student in published tables: id, target and split name."""
        return "student_id", f"target AS {self.experiment.label}", "split_name"

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.filter("split_name = 'train'")

    def training_set(
        self, feature_sets: Sequence[str], folds: Sequence[int] = ALL_FOLDS
    ) -> TrainingSet:
        """Return the training rows as cached vectors. Test rows are excluded to prevent data leakage."""
        return TrainingSet(
            self.training_rows, self.n_train, self.experiment.task, feature_sets, folds
        )

    def train(self, spec: FitSpec) -> AnyModel:
        """Fit one model on all training rows, using MLlib where possible.

        Three cases fall back to ``fit_models``. MLlib rejects data with a missing class, where the model is a constant.
        Its L1 solver needs thousands of scans when features are linearly dependent, as the derived ones are. It also
        holds a forest in one process and needs one scan per few thousand nodes, while a deep forest has millions.
        """
        self.experiment.require_models(spec.model_name)
        if (
            self.has_every_class
            and spec.model_name != LOGISTIC
            and not spec.is_deep_forest
        ):
            return mllib.fit_trees(
                self.training_rows, self.class_sizes, spec, self.experiment.task
            )
        if (
            self.has_every_class
            and spec.model_name == LOGISTIC
            and spec["penalty"] == "l2"
        ):
            return mllib.fit_logistic_regression(
                self.training_rows, self.class_sizes, spec
            )
        with self.training_set(
            [spec.feature_set], [fold for fold in ALL_FOLDS if fold == spec.left_out]
        ) as training_data:
            return fit_models(training_data, [spec])[0]

    def test_metrics(self, models: Mapping[str, AnyModel]) -> DataFrame:
        """Return one row of metrics per ``model_key``, computed in a single pass over the test rows."""
        test_rows = repartition_small_scan(self.rows.filter("split_name = 'test'"))
        return self.metrics_of(
            score_by_model(test_rows, models, [self.experiment.target])
        )

    def metrics_of(self, predictions: DataFrame) -> DataFrame:
        """Compute the task's metrics per ``model_key`` from rows with a ``model_output`` and the true outcome."""
        target_column = self.experiment.target
        if self.experiment is CLASSIFICATION:
            columns = named(
                y_true=target_column,
                y_pred=predicted_status("model_output"),
                y_proba="model_output",
            )
            return evaluate_classifiers(
                predictions.select("model_key", *columns), ["model_key"]
            )
        columns = named(actual_lpa=target_column, pred_log="model_output")
        return evaluate_regressors(
            predictions.select("model_key", *columns), ["model_key"]
        ).drop("n_rows")
