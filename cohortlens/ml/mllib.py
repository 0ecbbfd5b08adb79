"""Single-model training with Spark MLlib: random forests, boosted trees and L2-regularised logistic regression.

The fitted MLlib model is converted to one of this package's models, so it is saved and served like any other.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.experiments import CLASSIFICATION, FOREST, GBT_LEAF, LOGISTIC
from cohortlens.functions.features import feature_value
from cohortlens.functions.sql import array, case, literal, named
from cohortlens.ml.model_store import read_nodes
from cohortlens.ml.models import LinearModel, TreeModel
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.trees import check_broadcast_size
from cohortlens.operators.encoding import Preprocessing
from cohortlens.session import resolve_output_folder

# Every task shuffles a histogram for every open node, so avoid small partitions.
MIN_ROWS_PER_TASK = 4_000
# In each pass a task reads about 500 cached bytes per row, or 1,600 for a forest of 100 trees.
MAX_ROWS_PER_TASK = 250_000
# With the default of 256 MB of histograms per task, a forest on all features runs a small executor out of memory.
HISTOGRAM_MB_PER_TASK = 32
MAX_DEPTH = 30
# An L2 penalty p shrinks a leaf of n rows to n / (n + p) of its value.
ROWS_PER_L2_PENALTY = 9
# MLlib takes small steps, so stop only when an iteration improves by less than this fraction of ``tol``.
TOLERANCE_FACTOR = 1e-2


def fit_logistic_regression(
    students: DataFrame, class_sizes: Mapping[int, int], fit: FitSpec
) -> LinearModel:
    """Minimise C times the weighted log loss plus half the squared weights. ``target`` must have both classes.

    MLlib's standardisation is disabled because it also scales indicators and uses the sample standard deviation.
    """
    preprocessing = Preprocessing.fit(students, fit.feature_set, scaled=True)
    fitted = LogisticRegression(
        weightCol="weight",
        regParam=1 / (fit["C"] * sum(class_sizes.values())),
        standardization=False,
        maxIter=fit["max_iter"],
        tol=fit["tol"] * TOLERANCE_FACTOR,
    ).fit(_training_rows(students, class_sizes, preprocessing.vector, fit.balanced))
    terms = (
        np.array(preprocessing.centre),
        np.array(preprocessing.spread),
        fitted.coefficients.toArray(),
    )
    return LinearModel(
        CLASSIFICATION.task,
        LOGISTIC,
        fit.feature_set,
        preprocessing.features,
        fitted.intercept,
        *terms,
    )


def fit_trees(
    students: DataFrame, class_sizes: Mapping[int, int], fit: FitSpec, task: str
) -> TreeModel:
    """Train a random forest or boosted trees, choosing every split from the full dataset.

    MLlib limits tree size only by depth (at most 30), so a leaf limit maps to the largest depth that satisfies it, and
    ``min_samples_split`` maps to half as many rows per leaf. MLlib samples features per split rather than per tree,
    and doesn't shrink the first boosted tree. It can't regularise leaf values: an L2 penalty is approximated by a
    minimum leaf size that excludes leaves it would shrink by more than 10%, and an L1 penalty raises an error.
    """
    spark = students.sparkSession
    is_classifier = task == CLASSIFICATION.task
    # Resolve the folder before fitting, since this also gives MLlib a checkpoint directory.
    folder = resolve_output_folder(spark, None)
    estimator = (
        _forest(fit, task)
        if fit.model_name == FOREST
        else _build_gbt_estimator(fit, is_classifier)
    )
    estimator.setParams(
        weightCol="weight",
        maxBins=fit["max_bins"],
        maxMemoryInMB=HISTOGRAM_MB_PER_TASK,
        seed=fit["random_state"],
    )
    vector = array(map(feature_value, fit.features))
    fitted = estimator.fit(
        _training_rows(students, class_sizes, vector, is_classifier and fit.balanced)
    )
    check_broadcast_size(fitted.totalNumNodes)

    if fit.model_name == FOREST:
        placement_rate = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0)"
        leaf_value = placement_rate if is_classifier else "prediction"
    else:
        # A boosted classifier's tree outputs sum to half the log odds.
        weights = array(
            literal(weight * (1 + is_classifier)) for weight in fitted.treeWeights
        )
        leaf_value = f"prediction * get({weights}, treeID)"
    columns = named(
        tree_no="treeID",
        node_no="id",
        feature=f"get({array(map(literal, fit.features))}, split.featureIndex)",
        threshold="get(split.leftCategoriesOrThreshold, 0)",
        left_child="leftChild",
        right_child="rightChild",
        leaf_value=leaf_value,
    )
    # Saving the model is the only way to read its nodes through the public API.
    fitted.save(folder)
    nodes_df = (
        spark.read.parquet(f"{folder}/data")
        .select("treeID", "nodeData.*")
        .select(columns)
    )
    features, trees = read_nodes(nodes_df.toArrow().to_struct_array().combine_chunks())
    return TreeModel(task, fit.model_name, fit.feature_set, features, 0.0, trees)


def count_tasks(n_rows: int, cores: int) -> int:
    """Return the task count: up to one per core, or a multiple of ``cores`` to cap task size without idling cores."""
    if n_rows > cores * MAX_ROWS_PER_TASK:
        return cores * math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK))
    return math.ceil(n_rows / max(n_rows // cores + 1, MIN_ROWS_PER_TASK))


def _forest(fit: FitSpec, task: str) -> Estimator:
    return (
        RandomForestClassifier if task == CLASSIFICATION.task else RandomForestRegressor
    )(
        numTrees=fit["n_estimators"],
        maxDepth=min(fit.max_depth, MAX_DEPTH),
        minInstancesPerNode=max(
            fit.min_rows_per_leaf, math.ceil(fit["min_samples_split"] / 2)
        ),
        featureSubsetStrategy=fit.features_per_split(task),
        # Without caching, most of each pass is spent traversing the trees from the root for every row.
        cacheNodeIds=True,
    )


def _build_gbt_estimator(fit: FitSpec, is_classifier: bool) -> Estimator:
    if fit["reg_alpha"]:
        raise ValueError(
            "MLlib can't penalise leaf values; search a grid of this one candidate instead"
        )
    depth_limit = (
        int(math.log2(fit["num_leaves"])) if fit.model_name == GBT_LEAF else MAX_DEPTH
    )
    return (GBTClassifier if is_classifier else GBTRegressor)(
        maxIter=fit["n_estimators"],
        # MLlib's gradient of the squared error is twice the residual.
        stepSize=fit["learning_rate"] / (1 if is_classifier else 2),
        maxDepth=min(fit.max_depth, depth_limit, MAX_DEPTH),
        minInstancesPerNode=max(
            fit.min_rows_per_leaf, math.ceil(ROWS_PER_L2_PENALTY * fit["reg_lambda"])
        ),
        subsamplingRate=fit["subsample"],
        featureSubsetStrategy=str(float(fit["colsample_bytree"])),
    )


def _training_rows(
    students: DataFrame, class_sizes: Mapping[int, int], vector: str, balanced: bool
) -> DataFrame:
    """Select label, weight and features, partitioned and sorted by id so that MLlib's sampling is reproducible."""
    n_rows = sum(class_sizes.values())
    cores = students.sparkSession.sparkContext.defaultParallelism
    weights = case(
        "target",
        {label: literal(n_rows / (2 * size)) for label, size in class_sizes.items()},
    )
    return (
        students.select(
            "student_id",
            *named(
                label="double(target)", weight=weights if balanced else "1D", x=vector
            ),
        )
        .repartition(count_tasks(n_rows, cores), "student_id")
        .sortWithinPartitions("student_id")
        .select("label", "weight", array_to_vector(F.col("x")).alias("features"))
    )
