"""Tests for deep forests, which are trained as subtrees, then saved and scored without collecting the full model."""

from dataclasses import replace

import numpy as np
import pytest

from cohortlens.experiments import (
    CLASSIFICATION,
    FOREST,
    GBT_LEAF,
    GBT_LEVEL,
    REGRESSION,
)
from cohortlens.ml import ensembles, training_set, trees
from cohortlens.ml.cohorts import Cohort
from cohortlens.ml.model_store import LargeForest, load_model, save_models
from cohortlens.ml.scoring import ServedModels
from cohortlens.ml.settings import DEFAULTS, FitSpec
from cohortlens.ml.training import cross_validate, fit_models
from cohortlens.plans.explanations import prediction_explanations
from cohortlens.schema import ORIGINAL_FEATURES, TABLE_SCHEMAS
from cohortlens.session import create_small_df
from tests.comparing import to_tuples
from tests.tables import random_students, make_request

FIT = FitSpec(FOREST, ORIGINAL_FEATURES, {"n_estimators": 12})


@pytest.fixture(scope="module")
def students(spark):
    return create_small_df(spark, random_students(600), TABLE_SCHEMAS["students"])


@pytest.mark.parametrize("experiment", [CLASSIFICATION, REGRESSION])
def test_distributed_forest_matches_single_task_fit_after_reload(
    spark, students, out, monkeypatch, experiment
):
    cohort = Cohort.split(students, experiment)
    with monkeypatch.context() as patch, cohort.training_set(
        [ORIGINAL_FEATURES]
    ) as train_data:
        patch.setattr("cohortlens.ml.settings.MAX_SHALLOW_DEPTH", np.inf)
        (single_task_model,) = fit_models(train_data, [FIT])
    scored_df = cohort.rows.withColumn("expected", single_task_model.output())

    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", cohort.n_train // 3)
    monkeypatch.setattr(ensembles, "MAX_COLLECTED_NODES", 0)
    monkeypatch.setattr("cohortlens.ml.deep_forests.NODES_PER_TASK", 8 * cohort.n_train)
    with monkeypatch.context() as patch, cohort.training_set(
        [ORIGINAL_FEATURES]
    ) as train_data:
        patch.setattr(trees, "MAX_MODEL_NODES", len(single_task_model.trees.left) // 3)
        save_models(spark, out, {"large": fit_models(train_data, [FIT])[0]})
        forest = load_model(spark, out, "large")
        scored_df = forest.with_output(scored_df, "joined")
    expected, joined, collected = zip(
        *to_tuples(scored_df.select("expected", "joined", forest.output()))
    )
    assert forest.n_trees == 12 and len(joined) == cohort.n_train + cohort.n_test
    assert joined == pytest.approx(expected, abs=1e-12) and collected == expected


@pytest.fixture
def never_collected(monkeypatch):
    """Reduce the default tree counts and prevent deep forests from being collected to the driver."""
    for name in (FOREST, GBT_LEAF, GBT_LEVEL):
        monkeypatch.setitem(DEFAULTS[name], "n_estimators", 10 if name == FOREST else 1)
    monkeypatch.setattr(ensembles, "MAX_COLLECTED_NODES", 0)
    monkeypatch.delattr(LargeForest, "collected")


def test_large_forests_are_published_and_served(spark, students, out, monkeypatch):
    cohorts = [
        Cohort.whole(students, experiment)
        for experiment in (CLASSIFICATION, REGRESSION)
    ]
    monkeypatch.setattr(ensembles, "MAX_COLLECTED_NODES", 0)
    ServedModels(*(cohort.train(FIT) for cohort in cohorts)).publish(spark, out)
    served_models = ServedModels.load(spark, out)
    df = cohorts[0].rows
    expected = ServedModels(*(forest.collected() for forest in served_models)).score(df)
    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 10)
    actual, expected = (
        np.array(
            to_tuples(scored_df.orderBy("student_id").select("p_placed", "salary_lpa"))
        )
        for scored_df in (served_models.score(df), expected)
    )
    assert (
        actual == pytest.approx(expected) and served_models.score(df.limit(0)).isEmpty()
    )


def test_large_forest_cross_validation_is_independent_of_block_count(
    students, monkeypatch
):
    cohort = Cohort.split(students, CLASSIFICATION)
    scores = []
    candidates = [
        FIT,
        FitSpec(
            FOREST,
            ORIGINAL_FEATURES,
            {"n_estimators": 5, "max_depth": 3, "min_samples_split": 30},
        ),
    ]
    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 100)
    for block_rows in (cohort.n_train, cohort.n_train - 1):
        monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", block_rows)
        with cohort.training_set([ORIGINAL_FEATURES]) as train_data:
            scores.append(cross_validate(train_data, candidates))
    assert train_data.n_blocks == 2 and scores[0] == scores[1]


def test_prediction_explanations_support_large_forests(
    spark, students, data, out, monkeypatch
):
    monkeypatch.setattr(ensembles, "MAX_COLLECTED_NODES", 0)
    forests = [
        Cohort.whole(students, experiment).train(FIT)
        for experiment in (CLASSIFICATION, REGRESSION)
    ]
    ServedModels(*forests).publish(spark, out)
    served_models = ServedModels.load(spark, out)
    monkeypatch.setattr(ServedModels, "load", lambda *_: served_models)
    folder = data(students=random_students(50), prediction_requests=[make_request(1)])
    assert to_tuples(prediction_explanations(spark, folder))


def test_single_forest_fit_skips_fold_statistics(students, monkeypatch):
    fold_keys = []
    original_sums = training_set.TrainingSet.sums

    def spy_sums(self, terms):
        fold_keys.extend(result := original_sums(self, terms))
        return result

    cohort = Cohort.split(students, CLASSIFICATION)
    with cohort.training_set([ORIGINAL_FEATURES]) as train_data:
        (expected,) = fit_models(train_data, [FIT])
    monkeypatch.setattr(training_set.TrainingSet, "sums", spy_sums)
    assert all(map(np.array_equal, cohort.train(FIT).trees, expected.trees))
    assert fold_keys == [training_set.NO_FOLD]
