"""Batch scoring of requests and students with saved models, and comparison of predicted and actual salaries.

Rows are scored before any shuffle. Requests are deduplicated after scoring, so only a few score columns
are shuffled instead of fifteen input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.experiments import CLASSIFICATION, REGRESSION, Experiment
from cohortlens.functions.features import FORM_FORMULAS
from cohortlens.functions.labels import (
    clip_at_zero,
    quartile_salary_band,
    fixed_salary_band,
    placement_label,
    predicted_status,
    served_salary,
)
from cohortlens.functions.metrics import (
    CONFUSION_METRICS,
    F1_AS_FRACTION,
    IS_VALID_LOG_PREDICTION,
    confusion_counts,
)
from cohortlens.functions.sql import array, literal, named, struct
from cohortlens.functions.validity import VALID_WITH_STATUS, ALL_INPUTS_ALLOWED
from cohortlens.ml.model_store import load_model, load_models
from cohortlens.ml.models import Model
from cohortlens.ml.scoring import ServedModels
from cohortlens.operators.ordering import top_n_per_group
from cohortlens.operators.statistics import summary_rows
from cohortlens.plans.overview import placed_salary_stats
from cohortlens.session import create_small_df
from cohortlens.sources.tables import (
    read_predictions,
    read_requests,
    read_table,
    table_path,
)


def load_served_model(
    spark: SparkSession, data_dir: str, experiment: Experiment
) -> Model:
    """Load the saved model that serves predictions for the experiment's task."""
    return load_model(
        spark, table_path(data_dir, "saved_models"), experiment.best_model_key
    )


def class_probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per valid request, one per class, with its label, probability and whether it is predicted."""
    p_placed = load_served_model(spark, data_dir, CLASSIFICATION).output()
    return (
        read_requests(spark, data_dir)
        .select("request_id", p_placed.alias("p"))
        .distinct()
        .selectExpr("*", "posexplode(array(1 - p, p)) AS (status, probability)")
        .selectExpr(
            "request_id",
            f"{placement_label('status')} AS class_label",
            "probability",
            f"status = {predicted_status('p')} AS is_predicted",
        )
    )


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored log-scale predictions to salaries, banded by fixed limits and by placed students' quartiles."""
    salary_stats = placed_salary_stats(read_table(spark, data_dir, "students"))
    band_cols = named(
        fixed_band=fixed_salary_band("salary_lpa"),
        dataset_band=quartile_salary_band(
            "salary_lpa", salary_stats.q1, salary_stats.q3
        ),
    )
    return (
        read_predictions(
            spark,
            data_dir,
            "salary_predictions",
            "pred_log",
            where=IS_VALID_LOG_PREDICTION,
        )
        .select("run_id", "student_id", *named(salary_lpa=served_salary("pred_log")))
        .select("*", *band_cols)
    )


def salary_benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three rows per valid salary request: the prediction, and the mean and median salary of placed students."""
    regressor = load_served_model(spark, data_dir, REGRESSION)
    salary_stats = placed_salary_stats(read_table(spark, data_dir, "students"))
    if salary_stats.mean is None:
        return create_small_df(
            spark, [], "request_id bigint, category string, salary_lpa double"
        )
    bars_expr = salary_bars_expr(
        served_salary("pred_log"),
        literal(salary_stats.mean),
        literal(salary_stats.median),
    )
    return (
        read_requests(spark, data_dir)
        .filter("prediction_task = 'Regression'")
        .select("request_id", regressor.output().alias("pred_log"))
        .distinct()
        .selectExpr("request_id", bars_expr)
    )


def salary_bars_expr(predicted: str, mean: str, median: str) -> str:
    """Build a SQL expression that explodes a row into three (``category``, ``salary_lpa``) rows for the bar chart."""
    bars = {
        "Predicted Salary": predicted,
        "Placed Students Mean Salary": mean,
        "Placed Students Median Salary": median,
    }
    return f"inline({array(struct(category=literal(name), salary_lpa=salary) for name, salary in bars.items())})"


def serving_skew_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid request's salary with training features, with serving features, and left on the log scale."""
    regressor = load_served_model(spark, data_dir, REGRESSION)
    salary_cols = named(
        salary_training=served_salary("as_trained"),
        salary_serving=served_salary("as_served"),
        salary_unconverted=clip_at_zero("as_served"),
    )
    return (
        read_requests(spark, data_dir)
        .withColumns(
            {
                "as_trained": regressor.output(),
                "as_served": regressor.output(FORM_FORMULAS),
            }
        )
        .select("request_id", "as_trained", "as_served")
        .distinct()
        .select("request_id", *salary_cols)
        .select(
            "*",
            *named(
                band_changed=f"{fixed_salary_band('salary_training')} != {fixed_salary_band('salary_serving')}"
            ),
        )
    )


def saved_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved classifiers by F1 on labelled students and count their disagreements with the served model."""
    models = load_models(
        spark,
        table_path(data_dir, "saved_models"),
        required=[CLASSIFICATION.best_model_key],
    )
    model_keys = [
        key for key, model in models.items() if model.task == CLASSIFICATION.task
    ]
    output_cols = [
        models[key].output().alias(f"output_{i}") for i, key in enumerate(model_keys)
    ]
    prediction_exprs = {
        key: predicted_status(f"output_{i}") for i, key in enumerate(model_keys)
    }
    counts = summary_rows(
        read_table(spark, data_dir, "students")
        .filter(VALID_WITH_STATUS)
        .select("placement_status", *output_cols),
        (
            {
                "model_key": literal(key),
                **confusion_counts("placement_status", prediction),
                "n_disagree": f"count_if({prediction} != {prediction_exprs[CLASSIFICATION.best_model_key]})",
            }
            for key, prediction in prediction_exprs.items()
        ),
    )
    metric_cols = named(
        **{name: CONFUSION_METRICS[name] for name in ("accuracy", "f1_class_1")},
        exact_f1=F1_AS_FRACTION,
    )
    metrics_df = counts.filter("tp + fp + tn + fn > 0").select(
        "model_key", "tp", "fp", "tn", "fn", *metric_cols, "n_disagree"
    )
    return top_n_per_group(
        metrics_df,
        [],
        [metrics_df["exact_f1"].desc(), "model_key"],
        len(model_keys),
        "model_rank",
    ).drop("exact_f1")


def pending_students_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast placements and expected salary if placed, per campus, for valid students without an outcome."""
    models = ServedModels.load(spark, table_path(data_dir, "saved_models"))
    pending_df = read_table(spark, data_dir, "students").filter(
        f"placement_status IS NULL AND {ALL_INPUTS_ALLOWED}"
    )
    forecast_aggs = named(
        n_pending="count(*)",
        n_predicted_placed=f"sum({predicted_status('p_placed')})",
        expected_placed="sum(p_placed)",
        expected_salary_lpa="try_divide(sum(p_placed * salary_lpa), sum(p_placed))",
    )
    return models.score(pending_df).groupBy("campus_id").agg(*forecast_aggs)
