"""Tests for calibration, permutation importance and Shapley values against brute-force references."""

import random
from fractions import Fraction
from itertools import groupby, permutations

import numpy as np
import pytest

from cohortlens.ml.models import TreeModel
from cohortlens.ml.shapley import shapley_values
from cohortlens.ml.trees import Trees
from cohortlens.plans.evaluation import probability_calibration
from cohortlens.plans.explanations import input_importance, prediction_explanations
from tests.comparing import assert_same_rows, to_tuples
from tests.tables import (
    NAN,
    prediction,
    random_students,
    make_request,
    saved_models,
    make_student,
)


def isotonic_steps_by_min_max(pairs: list[tuple[float, int]]) -> list[tuple]:
    """Compute isotonic regression steps, where fit[i] = max over a <= i of min over b >= i of positive rate in a..b."""
    tie_groups = [
        list(rows) for _, rows in groupby(sorted(pairs), key=lambda pair: pair[0])
    ]
    cum_n, cum_pos = (
        np.cumsum(
            [0, *(sum(y or fill for _, y in rows) for rows in tie_groups)]
        ).tolist()
        for fill in (1, 0)
    )
    indices = range(len(tie_groups))
    fitted = [
        max(
            min(
                Fraction(cum_pos[b + 1] - cum_pos[a], cum_n[b + 1] - cum_n[a])
                for b in indices[i:]
            )
            for a in indices[: i + 1]
        )
        for i in indices
    ]
    steps = (
        np.vstack([rows for _, rows in step]).T
        for _, step in groupby(zip(fitted, tie_groups), key=lambda pair: pair[0])
    )
    return [
        (step_no, p.min(), p.max(), p.mean(), len(y), int(y.sum()), y.mean())
        for step_no, (p, y) in enumerate(steps, 1)
    ]


def test_calibration_matches_isotonic_fit_across_partitions(spark, data, as_if_large):
    rng = random.Random(0)
    runs = {
        1: [
            (p, int(rng.random() < p * p))
            for p in (rng.randrange(81) / 80 for _ in range(900))
        ],
        2: [(0.1, 0), (0.1, 1), (0.2, 1), (0.3, 0), (0.9, 1)],
        3: [(0.2, 1), (0.7, 1)],
        4: [(0.5, 0), (0.5, 1)],
    }
    rows = [
        prediction(run, i, y, None, p)
        for run, pairs in runs.items()
        for i, (p, y) in enumerate(pairs)
    ]
    invalid_rows = [
        prediction(2, 90, 2, 0, 0.5),
        prediction(2, 91, 1, 0, NAN),
        prediction(5, 1, 1, 1, None),
    ]
    calibration_df = probability_calibration(
        spark, data(class_predictions=rows + rows[::3] + invalid_rows)
    )
    assert_same_rows(
        to_tuples(calibration_df),
        [(run, *step) for run in runs for step in isotonic_steps_by_min_max(runs[run])],
    )


def test_permutation_importance_approximates_mean_pairwise_loss(spark, data):
    students = random_students(1500)
    result_pdf = (
        input_importance(spark, data(students=students))
        .toPandas()
        .set_index(["model_key", "input_name"])
    )
    y_proba = np.array([0.7 if row["cgpa"] > 7.5 else 0.5 for row in students])
    pair_losses = (
        y_proba - np.array([[row["placement_status"]] for row in students])
    ) ** 2
    cgpa_row = result_pdf.loc["best_classification", "cgpa"]
    other_rows = result_pdf.loc["best_classification"].drop("cgpa")
    assert (len(result_pdf), cgpa_row.n_students, cgpa_row.base_loss) == (
        30,
        1500,
        pytest.approx(np.diag(pair_losses).mean()),
    )
    assert cgpa_row.shuffled_loss == pytest.approx(
        pair_losses.mean(), abs=3 * pair_losses.std() / np.sqrt(1500)
    )
    assert cgpa_row.importance > 0.02 and other_rows.importance.abs().max() < 1e-12
    # The regressor depends on soft_skill_score only through a derived feature.
    assert abs(result_pdf.importance["best_regression", "soft_skill_score"]) > 1e-6


def test_tree_shapley_values_match_mean_over_all_permutations():
    rng = np.random.default_rng(0)
    nodes = np.arange(63)
    tree_thresholds = [
        np.where(nodes < 31, rng.integers(3, size=63), np.inf) for _ in range(3)
    ]
    left = np.where(nodes < 31, 2 * nodes + 1, nodes)
    trees = [
        Trees(
            nodes[:1], rng.integers(4, size=63), thresholds, left, rng.normal(size=63)
        )
        for thresholds in tree_thresholds
    ]
    model = TreeModel(
        "classification",
        "random_forest",
        "",
        tuple("abcd"),
        0.0,
        Trees.concatenate(trees),
    )
    x = rng.integers(4, size=(200, 4)) * 1.0
    reference = np.array([1.0, 2, 0, 3])
    expected = np.zeros((200, 4))
    for feature_order in permutations(range(4)):
        coalition_x = np.tile(reference, (200, 1))
        for feature in feature_order:
            previous_scores = model.score(coalition_x)
            coalition_x[:, feature] = x[:, feature]
            expected[:, feature] += (model.score(coalition_x) - previous_scores) / 24
    assert shapley_values(model, x, reference) == pytest.approx(expected)


def test_explanations_match_hand_computed_values(spark, data):
    classifier = {**saved_models()[3], "model_key": "best_classification"}
    regressor = saved_models()[1]
    overrides = {"cgpa": 9.5, "gender": "Female"}
    requests = [
        make_request(1, **overrides),
        make_request(1, **overrides),
        make_request(2, prediction_task="Classification", **overrides),
    ]
    requests += [make_request(3, prediction_task=None), make_request(4, cgpa=None)]
    folder = data(
        saved_models=[classifier, regressor],
        students=[make_student(1)],
        prediction_requests=requests,
    )
    base_logit = -0.4 + 1.5 * 0.5 / 2 + 0.2 * 26 / 90
    assert_same_rows(
        to_tuples(prediction_explanations(spark, folder)),
        [
            (1, "academic_skill", "best_regression", 2.45, -0.5, 2.7),
            (1, "gender=Male", "best_regression", 2.45, -0.5, 0.25),
            (2, "cgpa", "best_classification", base_logit + 1.8, base_logit, 1.5),
            (
                2,
                "gender=Female",
                "best_classification",
                base_logit + 1.8,
                base_logit,
                0.3,
            ),
            (
                2,
                "skill_experience",
                "best_classification",
                base_logit + 1.8,
                base_logit,
                0.0,
            ),
        ],
    )


@pytest.mark.parametrize(
    "query", [probability_calibration, input_importance, prediction_explanations]
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
