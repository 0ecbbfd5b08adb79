"""Jobs that promote trained models to serving and batch-score requests and students."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.experiments import (
    CLASSIFICATION,
    EXPERIMENTS,
    GBT_LEAF,
    GBT_LEVEL,
    REGRESSION,
    Experiment,
)
from cohortlens.functions.labels import (
    quartile_salary_band,
    fixed_salary_band,
    predicted_status,
    served_salary,
)
from cohortlens.functions.sql import case, literal, named
from cohortlens.functions.validity import ALL_INPUTS_ALLOWED
from cohortlens.jobs.ingest import quarantine_requests
from cohortlens.jobs.training import best_model_path
from cohortlens.ml.cohorts import Cohort
from cohortlens.ml.model_store import load_model, load_models, save_models
from cohortlens.ml.scoring import ServedModels, score_by_model
from cohortlens.ml.settings import FitSpec
from cohortlens.plans.overview import placed_salary_stats
from cohortlens.schema import (
    INPUT_NAMES,
    ORIGINAL_FEATURES,
    SELECTED_FEATURES,
    TABLE_SCHEMAS,
)
from cohortlens.session import (
    repartition_small_scan,
    run_in_parallel,
    resolve_output_folder,
    unless_set,
)
from cohortlens.sources.datasets import read_students
from cohortlens.sources.store import Table
from cohortlens.sources.tables import read_table, table_path

MAX_OPEN_FILES = 8
SERVED_CLASSIFIER = FitSpec(
    GBT_LEAF,
    ORIGINAL_FEATURES,
    {"n_estimators": 50, "learning_rate": 0.2, "max_depth": 5},
)
SERVED_REGRESSOR = FitSpec(
    GBT_LEVEL,
    SELECTED_FEATURES,
    {"n_estimators": 50, "learning_rate": 0.2, "max_depth": 3},
)


def score_requests(
    spark: SparkSession,
    requests_path: str,
    models_path: str,
    output_dir: str,
    dataset_path: str | None = None,
) -> DataFrame:
    """Write the probability, label, salary and salary band of every valid request to ``scores``.

    Invalid requests are quarantined in ``invalid_requests``. Salary bands use the quartiles of the dataset's placed
    students, or fixed thresholds without a dataset. Nothing is written if either model is missing.
    """
    models, band_expr = run_in_parallel(
        spark,
        lambda: ServedModels.load(spark, models_path),
        lambda: _salary_band_expr(spark, dataset_path),
    )
    requests = spark.read.schema(TABLE_SCHEMAS["prediction_requests"]).parquet(
        requests_path
    )
    scored = (
        models.score(requests.filter(ALL_INPUTS_ALLOWED))
        .select("request_id", *ServedModels.COLUMNS)
        .distinct()
    )
    scores, _ = run_in_parallel(
        spark,
        lambda: Table(spark, f"{output_dir}/scores").replace(
            scored.select("*", *named(salary_band=band_expr))
        ),
        lambda: quarantine_requests(requests, output_dir),
    )
    return scores.read()


def _salary_band_expr(spark: SparkSession, dataset_path: str | None) -> str:
    if dataset_path is None:
        return fixed_salary_band("salary_lpa")
    stats = placed_salary_stats(read_students(spark, dataset_path, check_ids=False))
    return quartile_salary_band("salary_lpa", stats.q1, stats.q3)


def request_scoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a data directory's requests with its two best saved models, deriving salary bands from its students."""
    requests_path, models_path, dataset_path = (
        table_path(data_dir, n)
        for n in ("prediction_requests", "saved_models", "students")
    )
    return score_requests(
        spark,
        requests_path,
        models_path,
        resolve_output_folder(spark, output_dir),
        dataset_path,
    )


def publish_best_models(
    spark: SparkSession, training_dir: str, serving_dir: str
) -> None:
    """Atomically promote the best classifier and regressor from a training directory to serving."""
    loaders = (
        partial(load_model, spark, best_model_path(training_dir, e), e.best_model_key)
        for e in EXPERIMENTS
    )
    ServedModels(*run_in_parallel(spark, *loaders)).publish(spark, serving_dir)


def train_publish_score_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: FitSpec = SERVED_CLASSIFIER,
    regressor: FitSpec = SERVED_REGRESSOR,
) -> DataFrame:
    """Retrain both models on all valid labelled students, publish them to ``serving`` and score requests with them."""
    output_dir = resolve_output_folder(spark, output_dir)
    students = read_table(spark, data_dir, "students")
    serving_dir = f"{output_dir}/serving"

    def retrain(experiment: Experiment, fit_spec: FitSpec) -> None:
        model = Cohort.whole(students, experiment).train(fit_spec)
        save_models(
            spark,
            best_model_path(output_dir, experiment),
            {experiment.best_model_key: model},
        )

    run_in_parallel(
        spark,
        lambda: retrain(CLASSIFICATION, classifier),
        lambda: retrain(REGRESSION, regressor),
    )
    publish_best_models(spark, output_dir, serving_dir)
    scores = score_requests(
        spark, table_path(data_dir, "prediction_requests"), serving_dir, output_dir
    )
    return scores.drop("salary_band")


def student_batch_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every saved model to every valid student in one scan, and write the scores partitioned by model."""
    models = load_models(spark, table_path(data_dir, "saved_models"))
    students = repartition_small_scan(
        read_table(spark, data_dir, "students")
        .filter(ALL_INPUTS_ALLOWED)
        .select("student_id", *INPUT_NAMES)
    )
    task_expr = case(
        "model_key", {key: literal(model.task) for key, model in models.items()}
    )
    is_classifier = f"{task_expr} = {literal(CLASSIFICATION.task)}"
    prediction_cols = named(
        predicted_status=f"IF({is_classifier}, {predicted_status('model_output')}, NULL)",
        predicted_lpa=f"IF({is_classifier}, NULL, {served_salary('model_output')})",
    )
    outputs = score_by_model(students, models, ["student_id"])
    scores = outputs.select("model_key", "student_id", "model_output", *prediction_cols)
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/student_scores",
        partition_by=["model_key"],
    )
    # Concurrent writers keep one file open per model, so tasks can skip sorting by the partition column.
    with unless_set(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    ):
        return table.replace(scores).read()
