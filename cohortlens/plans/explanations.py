"""Explainability reports for the served models: permutation importance and per-prediction Shapley values."""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.experiments import EXPERIMENTS, SEED, Experiment
from cohortlens.functions.features import feature_value
from cohortlens.functions.sql import array, literal, named
from cohortlens.ml.model_store import LargeForest
from cohortlens.ml.cohorts import filter_eligible_students
from cohortlens.ml.models import Model
from cohortlens.ml.scoring import ServedModels
from cohortlens.ml.shapley import shapley_values
from cohortlens.ml.training_set import to_lists, to_matrix
from cohortlens.plans.overview import typical_student
from cohortlens.schema import INPUT_NAMES
from cohortlens.session import run_in_parallel
from cohortlens.sources.tables import read_requests, read_table, table_path

STUDENTS_PER_RING = 500
NEGLIGIBLE_CONTRIBUTION = 1e-9


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's permutation importance: the increase in squared error when an input is permuted."""
    students = read_table(spark, data_dir, "students")
    models = _load_served_models(spark, data_dir)
    importances = run_in_parallel(
        spark,
        *(
            partial(shuffled_losses, students, *pair)
            for pair in zip(EXPERIMENTS, models)
        ),
    )
    return reduce(DataFrame.union, importances)


def shuffled_losses(
    students: DataFrame, experiment: Experiment, model: Model
) -> DataFrame:
    """Compute the model's mean loss before and after randomly permuting each input across students.

    Students are hashed into small buckets, and values are shifted cyclically by one row within each. This avoids a
    global sort and gives the same permutation on any cluster. Derived features are recomputed from the permuted input.
    """
    eligible_students = filter_eligible_students(students, experiment)
    n_buckets = max(1, math.ceil(eligible_students.count() / STUDENTS_PER_RING))
    window = Window.partitionBy("ring_no").orderBy(
        F.expr(f"xxhash64('seat', {SEED}, student_id)"), "student_id"
    )
    inputs = F.struct(*INPUT_NAMES)
    n_partitions = int(students.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    permuted_inputs = {
        name: f"IF(input_name = {literal(name)}, partner.{name}, {name})"
        for name in INPUT_NAMES
    }
    losses = (
        eligible_students.select(
            "*",
            *named(ring_no=f"pmod(xxhash64('ring', {SEED}, student_id), {n_buckets})"),
        )
        .repartition(n_partitions, "ring_no")
        .withColumn(
            "partner",
            F.coalesce(F.lead(inputs).over(window), F.first(inputs).over(window)),
        )
        .withColumn(
            "input_name",
            F.expr(f"explode({array(map(literal, [None, *INPUT_NAMES]))})"),
        )
        .select("input_name", "target", *named(**permuted_inputs))
        .select("input_name", ((model.output() - F.col("target")) ** 2).alias("loss"))
        .groupBy("input_name")
        .agg(*named(n_students="count(*)", shuffled_loss="avg(loss)"))
        .withColumn("model_key", F.lit(experiment.best_model_key))
    )
    # One row per input, plus an unpermuted baseline row with a null input_name.
    base_loss = F.max(F.expr("IF(input_name IS NULL, shuffled_loss, NULL)")).over(
        Window.partitionBy("n_students")
    )
    losses_with_baseline = losses.select(
        "model_key",
        "input_name",
        "n_students",
        base_loss.alias("base_loss"),
        "shuffled_loss",
    )
    return losses_with_baseline.filter("input_name IS NOT NULL").select(
        "*", *named(importance="shuffled_loss - base_loss")
    )


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each valid request's task score, using the typical student as the baseline."""
    models, baseline_df = run_in_parallel(
        spark,
        lambda: _load_served_models(spark, data_dir),
        lambda: spark.createDataFrame(
            typical_student(read_table(spark, data_dir, "students")).toArrow()
        ),
    )
    requests = (
        read_requests(spark, data_dir)
        .select("request_id", "prediction_task", *INPUT_NAMES)
        .distinct()
    )
    explanations = (
        explain(
            requests.filter(F.col("prediction_task") == experiment.task.capitalize()),
            experiment.best_model_key,
            model,
            baseline_df,
        )
        for experiment, model in zip(EXPERIMENTS, models)
    )
    return reduce(DataFrame.union, explanations)


def explain(
    requests: DataFrame, model_key: str, model: Model, baseline_df: DataFrame
) -> DataFrame:
    """Return the exact Shapley value per request and feature the model uses, against the single-row ``baseline_df``."""
    feature_vector = F.expr(
        f"CAST({array(map(feature_value, model.features))} AS array<double>)"
    )
    baseline = np.array(baseline_df.select(feature_vector).first()[0])

    @F.arrow_udf("score double, parts array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        x = to_matrix(vectors)
        contributions = to_lists(shapley_values(model, x, baseline))
        return pa.StructArray.from_arrays(
            [pa.array(model.score(x)), contributions], ["score", "parts"]
        )

    feature_names = array(
        literal(name if name in model.used_features else None)
        for name in model.features
    )
    output_cols = named(
        feature=f"string(get({feature_names}, at))",
        model_key=literal(model_key),
        request_score="score",
        typical_score=literal(float(model.score(baseline[None])[0])),
        contribution=f"IF(abs(part) < {literal(NEGLIGIBLE_CONTRIBUTION)}, 0, part)",
    )
    return (
        requests.select(
            "request_id", compute_contributions(feature_vector).alias("explained")
        )
        .selectExpr(
            "request_id", "explained.score", "posexplode(explained.parts) AS (at, part)"
        )
        .select("request_id", *output_cols)
        .filter("feature IS NOT NULL")
    )


def _load_served_models(spark: SparkSession, data_dir: str) -> ServedModels:
    models = ServedModels.load(spark, table_path(data_dir, "saved_models"))
    return ServedModels(
        *(
            model.collected() if isinstance(model, LargeForest) else model
            for model in models
        )
    )
