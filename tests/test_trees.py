"""Tests that tree training matches a brute-force reference and that every model uses all its training rows."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pytest

from cohortlens.experiments import (
    CLASSIFICATION,
    FOREST,
    GBT_LEAF,
    GBT_LEVEL,
    LOGISTIC,
    REGRESSION,
)
from cohortlens.functions.features import feature_value
from cohortlens.ml import ensembles, growing, mllib, training_set, trees
from cohortlens.ml.cohorts import Cohort
from cohortlens.ml.growing import TreeParams, Sample, grow_trees
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.training import cross_validate, fit_models
from cohortlens.ml.trees import Trees
from cohortlens.schema import ORIGINAL_FEATURES, TABLE_SCHEMAS
from cohortlens.session import create_small_df
from cohortlens.sources.tables import read_table
from tests.comparing import to_tuples
from tests.tables import random_students


def grow_partitioned_trees(
    params: TreeParams, x_binned: np.ndarray, y: np.ndarray
) -> Trees:
    """Grow trees from three partitions of the rows, simulating three Spark tasks."""
    row_seeds = np.random.default_rng(1).integers(2**64, size=len(y), dtype=np.uint64)
    grower = grow_trees(params)
    partitions = [
        Sample(params, x_binned[i::3], y[i::3], row_seeds[i::3].copy(), 0 * y[i::3])
        for i in range(3)
    ]
    level = next(grower)
    try:
        while True:
            level = grower.send(
                params.best_splits(
                    sum(
                        np.concatenate([*part.histograms(level)]) for part in partitions
                    )
                )
            )
    except StopIteration as stop:
        return stop.value.trees


def noisy_rows(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    x_binned = rng.integers([32, 32, 4, 1], size=(n_rows, 4)).astype(np.uint8)
    return x_binned, np.sin(x_binned[:, 0] / 4) * x_binned[:, 2] + rng.normal(
        size=n_rows
    )


def leaves_by_brute_force(
    x_binned, gradient, hessian, params: TreeParams
) -> list[np.ndarray]:
    """Grow one tree leaf-wise using exhaustive split search and return the row indices of each leaf."""

    def score_node(rows) -> float:
        return max(abs(gradient[rows].sum()) - params.l1, 0) ** 2 / (
            hessian[rows].sum() + params.l2
        )

    leaves = [(0, np.arange(len(x_binned)))]
    while len(leaves) != params.max_leaves:
        candidate_splits = [
            (
                score_node(left) + score_node(right) - score_node(rows),
                leaf_idx,
                left,
                right,
            )
            for leaf_idx, (depth, rows) in enumerate(leaves)
            if depth < params.max_depth and len(rows) >= params.min_rows_to_split
            for column in x_binned[rows].T
            for left, right in (
                (rows[column <= bin_idx], rows[column > bin_idx])
                for bin_idx in np.unique(column)
            )
            if min(len(left), len(right)) >= params.min_rows_per_leaf
        ]
        positive_gain_splits = [split for split in candidate_splits if split[0] > 1e-7]
        if not positive_gain_splits:
            break
        _, leaf_idx, *children = max(positive_gain_splits, key=lambda split: split[0])
        depth, _ = leaves.pop(leaf_idx)
        leaves += [(depth + 1, child) for child in children]
    return [rows for _, rows in leaves]


@pytest.mark.parametrize(
    "limits",
    [
        {"max_depth": 3, "min_rows_per_leaf": 15},
        {"max_leaves": 9, "min_rows_per_leaf": 20},
        {"max_depth": 4, "max_leaves": 12, "l1": 2.0, "l2": 5.0},
        {"max_depth": 6, "min_rows_to_split": 90, "min_rows_per_leaf": 15},
        {"max_leaves": 1},
    ],
)
@pytest.mark.parametrize("class_weights", [None, (0.7, 1.9)])
def test_boosting_rounds_match_brute_force(limits, class_weights, monkeypatch):
    monkeypatch.setattr(growing, "NODES_AT_ONCE", 3)
    x_binned, y = noisy_rows(600)
    y = (y > 0.5).astype(float) if class_weights else y
    params = TreeParams(
        3, 4, 4, learning_rate=0.5, intercept=0.1, class_weights=class_weights, **limits
    )
    score = np.full(600, 0.1)
    weight = np.where(y, *class_weights[::-1]) if class_weights else np.ones(600)
    for _ in range(3):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = (
            (weight * (y - p), weight * p * (1 - p))
            if class_weights
            else (y - score, weight)
        )
        for rows in leaves_by_brute_force(x_binned, gradient, hessian, params):
            grad_sum = gradient[rows].sum()
            score[rows] += (
                0.5
                * np.sign(grad_sum)
                * max(abs(grad_sum) - params.l1, 0)
                / (hessian[rows].sum() + params.l2)
            )
    assert 0.1 + grow_partitioned_trees(params, x_binned, y).total(
        x_binned
    ) == pytest.approx(score, abs=1e-4)


def test_fully_grown_forest_memorises_each_bootstrap_sample():
    rng = np.random.default_rng(0)
    x_binned = rng.integers(32, size=(5000, 6)).astype(np.uint8)
    y = rng.permutation(5000).astype(float)
    forest = grow_partitioned_trees(TreeParams(10, 6, 6), x_binned, y)
    in_sample = np.array(
        [forest.value[leaf_ids] == y for leaf_ids in forest.leaves(x_binned)]
    )
    assert in_sample.mean(axis=1) == pytest.approx(1 - np.exp(-1), abs=0.025)
    assert np.corrcoef(in_sample) == pytest.approx(np.eye(10), abs=0.06)


def test_exceeding_model_node_limit_raises_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(trees, "MAX_MODEL_NODES", 1000)
    with pytest.raises(ValueError, match="limit max_depth"):
        grow_partitioned_trees(TreeParams(10, 4, 4), *noisy_rows(600))


@pytest.fixture(scope="module")
def students(spark):
    return create_small_df(spark, random_students(900), TABLE_SCHEMAS["students"])


def local_rows(cohort: Cohort, features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.array(
        to_tuples(
            cohort.training_rows.selectExpr(
                *map(feature_value, features), "target", "fold_no"
            )
        )
    )
    return matrix[:, :-2].copy(), matrix[:, -2], matrix[:, -1]


def fit_on_cohort(cohort: Cohort, *specs: FitSpec) -> list:
    with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
        return fit_models(train_set, specs)


def test_flipping_labels_in_any_row_subset_changes_splits(students):
    cohort = Cohort.split(students, CLASSIFICATION)
    splits = []
    specs = [
        FitSpec(name, ORIGINAL_FEATURES, {"n_estimators": 1, "max_depth": 4})
        for name in (FOREST, GBT_LEAF)
    ]
    for bucket in (-1, 0, 1, 2):
        target_expr = f"IF(student_id % 3 = {bucket}, 1 - target, target) AS target"
        flipped_cohort = replace(
            cohort, rows=cohort.rows.selectExpr("* EXCEPT (target)", target_expr)
        )
        models = [
            *map(flipped_cohort.train, specs),
            *fit_on_cohort(flipped_cohort, *specs),
        ]
        splits.append([tuple(model.trees.threshold) for model in models])
    assert [len(set(model_splits)) for model_splits in zip(*splits)] == [4] * 4


def test_distributed_histogram_aggregation_matches_single_task_trees_and_scores(
    spark, students, monkeypatch
):
    cohort = Cohort.split(students, CLASSIFICATION)
    base_params = {"n_estimators": 3, "max_depth": 3}
    boosting_params = {
        "num_leaves": 5,
        "learning_rate": 0.5,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
    }
    specs = [
        FitSpec(FOREST, ORIGINAL_FEATURES, {**base_params, "class_weight": "balanced"}),
        FitSpec(GBT_LEAF, ORIGINAL_FEATURES, {**base_params, **boosting_params}),
    ]
    x = local_rows(cohort, specs[0].features)[0]
    results = []
    monkeypatch.setattr(ensembles, "ROUNDS_PER_CHECKPOINT", 2)
    for block_rows in (1000, 200):
        monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", block_rows)
        with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
            predictions = [
                model.predict(x).tolist() for model in fit_models(train_set, specs)
            ]
            spark.catalog.clearCache()
            results.append((predictions, cross_validate(train_set, specs)))
    assert train_set.n_blocks == 4 and results[0] == results[1]


@pytest.mark.parametrize(
    ("experiment", "score", "model_name", "settings"),
    [
        (CLASSIFICATION, "roc_auc", FOREST, {"n_estimators": 40, "max_depth": 6}),
        (REGRESSION, "r2", FOREST, {"n_estimators": 40, "max_depth": 6}),
        (
            REGRESSION,
            "r2",
            GBT_LEVEL,
            {"n_estimators": 30, "max_depth": 3, "learning_rate": 0.2},
        ),
    ],
)
def test_hyperparameter_search_trees_score_on_par_with_mllib(
    spark, medium_dir, experiment, score, model_name, settings
):
    cohort = Cohort.split(read_table(spark, medium_dir, "students"), experiment)
    spec = FitSpec(model_name, ORIGINAL_FEATURES, settings)
    models = {"search": fit_on_cohort(cohort, spec)[0], "mllib": cohort.train(spec)}
    scores = dict(to_tuples(cohort.test_metrics(models).select("model_key", score)))
    assert scores["search"] > scores["mllib"] - 0.02


def test_single_boosted_model_respects_leaf_constraints(students):
    cohort = Cohort.split(students, CLASSIFICATION)
    params = {"n_estimators": 3, "num_leaves": 7, "min_child_samples": 30}
    model = cohort.train(FitSpec(GBT_LEAF, ORIGINAL_FEATURES, params))
    for leaf_ids in model.trees.leaves(local_rows(cohort, model.features)[0]):
        leaf_sizes = np.unique(leaf_ids, return_counts=True)[1]
        assert 1 < len(leaf_sizes) <= 7 and leaf_sizes.min() >= 30
    with pytest.raises(ValueError, match="can't penalise"):
        cohort.train(FitSpec(GBT_LEAF, ORIGINAL_FEATURES, {"reg_alpha": 1.0}))


def test_cv_scores_match_individually_fitted_models(students):
    cohort = Cohort.split(students, REGRESSION)
    candidates = [
        FitSpec(GBT_LEAF, ORIGINAL_FEATURES, {"n_estimators": n, "subsample": 0.8})
        for n in (8, 30)
    ]
    x, y, fold_no = local_rows(cohort, candidates[0].features)
    with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
        small_model_scores, large_model_scores = cross_validate(train_set, candidates)
        (fold_model,) = fit_models(train_set, [replace(candidates[0], left_out=2)])
    assert small_model_scores[2] == pytest.approx(
        -np.sqrt(np.mean((fold_model.predict(x) - y)[fold_no == 2] ** 2))
    )
    assert np.mean(large_model_scores) > np.mean(small_model_scores)


@pytest.mark.parametrize("max_features", ["sqrt", None])
def test_pruned_forest_scores_match_individually_fitted_forests(students, max_features):
    cohort = Cohort.split(students, REGRESSION)
    param_names = ("n_estimators", "max_depth", "min_samples_split")
    candidates = [
        FitSpec(
            FOREST,
            ORIGINAL_FEATURES,
            {**dict(zip(param_names, param_values)), "max_features": max_features},
        )
        for param_values in [(12, 2, 2), (4, None, 25), (7, 5, 9)]
    ]
    x, y, fold_no = local_rows(cohort, candidates[0].features)
    with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
        scores = [
            fold_scores[3] for fold_scores in cross_validate(train_set, candidates)
        ]
        models = fit_models(
            train_set, [replace(spec, left_out=3) for spec in candidates]
        )
    assert len({spec.family for spec in candidates}) == 1 and len(set(scores)) == 3
    assert scores == pytest.approx(
        [
            -np.sqrt(np.mean((model.predict(x) - y)[fold_no == 3] ** 2))
            for model in models
        ]
    )


def test_no_leakage_from_test_rows_or_held_out_fold(students):
    cohort = Cohort.split(students, CLASSIFICATION)
    is_held_out = "fold_no IS NULL OR fold_no = 1"
    corrupted_df = cohort.rows.selectExpr(
        "* EXCEPT (target, cgpa)",
        f"IF({is_held_out}, 1, target) AS target",
        f"IF({is_held_out}, 0D, cgpa) AS cgpa",
    )
    model_params = {
        LOGISTIC: {},
        FOREST: {"n_estimators": 5},
        GBT_LEAF: {"n_estimators": 5},
    }
    specs = [
        FitSpec(name, ORIGINAL_FEATURES, {**params, "class_weight": "balanced"}, 1)
        for name, params in model_params.items()
    ]
    x = local_rows(cohort, specs[0].features)[0]
    predictions = []
    for df in (cohort.rows, corrupted_df.repartition(3)):
        predictions.append(
            [
                model.predict(x).tolist()
                for model in fit_on_cohort(replace(cohort, rows=df), *specs)
            ]
        )
    assert predictions[0] == predictions[1]


def fit_in_single_task(train_set, *specs: FitSpec) -> list:
    """Fit each model on the full training set in a single task."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(train_set, "n_blocks", 1)
        return fit_models(train_set, specs)


def run_and_count_jobs(spark, action: Callable) -> tuple:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("experiment", [CLASSIFICATION, REGRESSION])
def test_forest_shares_scans_across_trees(spark, students, monkeypatch, experiment):
    monkeypatch.setattr("cohortlens.ml.binned.NODES_TO_SWEEP", 2)
    cohort = Cohort.split(students, experiment)
    spec = FitSpec(FOREST, ORIGINAL_FEATURES, {"max_depth": 5})
    x = local_rows(cohort, spec.features)[0]
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", cohort.n_train // 2)
    with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
        (expected,) = fit_in_single_task(train_set, spec)
        (model,), n_jobs = run_and_count_jobs(
            spark, lambda: fit_models(train_set, [spec])
        )
    assert n_jobs <= 8 and model.predict(x).tolist() == expected.predict(x).tolist()


@pytest.mark.parametrize(
    ("experiment", "settings", "collected_bytes"),
    [
        (CLASSIFICATION, {"class_weight": "balanced"}, 2**20),
        (REGRESSION, {"subsample": 0.8, "colsample_bytree": 0.8}, 0),
    ],
)
def test_boosting_runs_one_job_per_tree_level(
    spark, students, monkeypatch, experiment, settings, collected_bytes
):
    monkeypatch.setattr("cohortlens.ml.boosting.MAX_COLLECTED_BYTES", collected_bytes)
    limits = {
        "n_estimators": 4,
        "max_depth": 4,
        "num_leaves": 6,
        "min_child_samples": 5,
    }
    cohort = Cohort.split(students, experiment)
    spec = FitSpec(GBT_LEAF, ORIGINAL_FEATURES, {**limits, **settings})
    x = local_rows(cohort, spec.features)[0]
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", cohort.n_train // 2)
    with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
        (expected,) = fit_in_single_task(train_set, spec)
        (model,), n_jobs = run_and_count_jobs(
            spark, lambda: fit_models(train_set, [spec])
        )
    assert (
        n_jobs <= 4 * 4 + 2
        and model.predict(x).tolist() == expected.predict(x).tolist()
    )


def test_refitting_cross_validated_boosted_model_needs_no_extra_scan(
    spark, students, monkeypatch
):
    cohort = Cohort.split(students, REGRESSION)
    specs = [
        FitSpec(GBT_LEVEL, ORIGINAL_FEATURES, {"n_estimators": n, "max_depth": 2})
        for n in (1, 2, 3)
    ]
    x = local_rows(cohort, specs[0].features)[0]
    monkeypatch.setattr(training_set, "MAX_BLOCK_ROWS", cohort.n_train // 2)
    with cohort.training_set([ORIGINAL_FEATURES]) as train_set:
        expected = fit_in_single_task(train_set, *specs)
        cross_validate(train_set, specs[:2])
        models, n_jobs = run_and_count_jobs(
            spark, lambda: fit_models(train_set, specs[:2])
        )
        models += fit_models(train_set, specs[2:])
    assert n_jobs == 0
    assert [model.predict(x).tolist() for model in models] == [
        model.predict(x).tolist() for model in expected
    ]


@pytest.mark.parametrize("experiment", [CLASSIFICATION, REGRESSION])
def test_mllib_forest_caches_node_ids_without_changing_predictions(
    students, monkeypatch, experiment
):
    cohort = Cohort.split(students, experiment)
    build_forest = mllib._forest
    spec = FitSpec(
        FOREST,
        ORIGINAL_FEATURES,
        {"n_estimators": 5, "max_depth": 12, "class_weight": "balanced"},
    )
    assert build_forest(spec, experiment.task).getCacheNodeIds()
    model_with_cache = cohort.train(spec)
    monkeypatch.setattr(
        mllib, "_forest", lambda *args: build_forest(*args).setCacheNodeIds(False)
    )
    actual, expected = zip(
        *to_tuples(
            cohort.rows.select(
                model_with_cache.output().alias("a"), cohort.train(spec).output()
            )
        )
    )
    assert actual == expected and len(set(actual)) > 1
