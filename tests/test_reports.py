"""Tests for report values against hand-computed results, approximation error bounds, and Parquet pushdown."""

import random

import numpy as np
import pandas as pd
import pytest
from cohortlens.functions.labels import label_or_code
from cohortlens.plans import evaluation, features, overview
from cohortlens.session import create_small_df
from tests import tables
from tests.comparing import to_tuples
from tests.tables import prediction, make_student


def auc_metrics_by_brute_force(
    y: np.ndarray, scores: np.ndarray
) -> tuple[float, float]:
    positives = scores[y == 1, None]
    negatives = scores[y == 0]
    roc_auc = np.mean((positives > negatives) + (positives == negatives) / 2)
    return roc_auc, np.mean(
        [y[scores >= threshold].mean() for threshold in scores[y == 1]]
    )


def test_feature_values_for_default_student(spark, data):
    data_dir = data(
        students=[make_student(1)], prediction_requests=[tables.make_request(1)]
    )
    assert to_tuples(features.engineered_features(spark, data_dir))[0] == pytest.approx(
        (1, 3, 0, 71, 142, 73, 73.4, 9, 51.83, 426, 43.1)
    )
    assert to_tuples(features.serving_features(spark, data_dir))[0] == pytest.approx(
        (1, 71, 217 / 3, 0, 3, 3)
    )


def test_classification_metrics_match_known_confusion_matrix(spark, data):
    label_pairs = [(1, 1)] * 153 + [(0, 1)] * 139 + [(0, 0)] * 688 + [(1, 0)] * 20
    data_dir = data(
        class_predictions=[
            prediction(1, i, *pair, 0.5) for i, pair in enumerate(label_pairs)
        ]
    )
    assert to_tuples(evaluation.classification_metrics(spark, data_dir))[
        0
    ] == pytest.approx(
        (
            1,
            153,
            139,
            688,
            20,
            0.841,
            0.858158,
            0.523973,
            0.884393,
            0.658065,
            0.5,
            0.173,
        ),
        abs=1e-6,
    )


def test_exact_and_approx_auc_match_brute_force(spark, data, as_if_large):
    rng = np.random.default_rng(0)
    noise = rng.random(1_500)
    y = (rng.random(1_500) < noise**3).astype(int)
    run_scores = [
        noise,
        noise.round(1),
        np.full(1_500, 0.3),
        0.5 + noise * 1e-9,
        noise**80,
        (noise > 0.8) * 1.0,
    ]
    rows = [
        prediction(run_id, i, y[i], 1, scores[i])
        for run_id, scores in enumerate(run_scores)
        for i in range(len(y))
    ]
    data_dir = data(
        class_predictions=[
            *rows,
            *random.Random(0).sample(rows, 500),
            prediction(9, 1, 1, 1, 0.2),
        ]
    )

    exact = {
        row[0]: row[-2:]
        for row in to_tuples(evaluation.classification_metrics(spark, data_dir))
    }
    estimated = {
        row[0]: row[1:]
        for row in to_tuples(evaluation.approx_ranking_metrics(spark, data_dir))
    }
    assert exact[9] == (None, 1.0) and 9 not in estimated
    for run_id, scores in enumerate(run_scores):
        roc_auc, pr_auc = auc_metrics_by_brute_force(y, scores)
        assert exact[run_id] == pytest.approx((roc_auc, pr_auc))
        assert estimated[run_id][:2] == (y.sum(), len(y) - y.sum())
        assert estimated[run_id][2:] == (
            pytest.approx(roc_auc, abs=0.005),
            pytest.approx(pr_auc, abs=0.01),
        )


def test_unmapped_predictions_fall_back_to_raw_value(spark):
    predictions_df = create_small_df(
        spark,
        [{"x": 1.7, "text": "0"}, {"x": 2.5, "text": "maybe"}],
        "x double, text string",
    )
    labels_df = predictions_df.selectExpr(label_or_code("x"), label_or_code("text"))
    assert to_tuples(labels_df) == [("Placed", "Not Placed"), ("2.5", "maybe")]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    overview.scatter_density(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<cgpa:double,technical_skill_score:double,placement_status:int>"
        in plan
    )
    assert "LessThanOrEqual(cgpa,10.0)" in plan


def test_small_runs_are_evaluated_with_a_single_shuffle(spark, small_dir, capsys):
    evaluation.classification_metrics(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
