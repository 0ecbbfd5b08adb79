"""Imputation, validation and scoring of prediction form requests, in batch or one at a time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.features import TRAINING_FORMULAS
from cohortlens.functions.labels import (
    PLACEMENT_LABELS,
    quartile_salary_band,
    fixed_salary_band,
)
from cohortlens.functions.sql import literal, named, is_in
from cohortlens.functions.validity import INPUT_ERRORS, IS_VALID, fill_missing_inputs
from cohortlens.ml.scoring import ServedModels
from cohortlens.plans.overview import SalaryStats, placed_salary_stats, typical_student
from cohortlens.plans.serving import salary_bars_expr
from cohortlens.schema import INPUT_NAMES, INPUTS, TABLE_SCHEMAS
from cohortlens.session import run_in_parallel, resolve_output_folder, create_small_df
from cohortlens.sources.datasets import (
    dataset_candidates,
    first_existing,
    read_students,
)
from cohortlens.sources.store import Table
from cohortlens.sources.tables import read_table, table_path

# Supported prediction tasks; the first is the default.
TASKS = ("Classification", "Regression")
PREDICTION_COLUMNS = (
    *("placement_label", "p_placed", "p_not_placed", "salary_lpa"),
    *("salary_band", "placed_mean_lpa", "placed_median_lpa"),
)

_HAS_TASK = is_in("prediction_task", TASKS)
_IS_VALID_REQUEST = f"{IS_VALID} AND {_HAS_TASK}"


class FormPrediction(NamedTuple):
    """Results for one form. ``comparison`` is empty except for regression requests with reference salaries."""

    summary: DataFrame
    probabilities: DataFrame
    comparison: DataFrame


@dataclass(frozen=True)
class Form:
    """Scores form requests using the served models, input defaults and optional placed-student salary statistics."""

    spark: SparkSession
    models: ServedModels
    defaults: Mapping[str, Any]
    salaries: SalaryStats | None

    @classmethod
    def load(
        cls, spark: SparkSession, models_path: str, dataset_path: str | None = None
    ) -> Form:
        """Load both models or raise ``ModelNotFoundError``. Without a dataset, use fixed defaults and salary bands."""
        models = ServedModels.load(spark, models_path)
        if dataset_path is None:
            return cls(
                spark, models, {field.name: field.fallback for field in INPUTS}, None
            )
        students = read_students(spark, dataset_path, check_ids=False)
        defaults, salary_stats = run_in_parallel(
            spark,
            typical_student(students).first,
            lambda: placed_salary_stats(students),
        )
        return cls(spark, models, defaults.asDict(), salary_stats)

    def completed(self, requests: DataFrame) -> DataFrame:
        """Fill missing fields with defaults, count the imputed inputs and drop duplicate rows."""
        task_expr = f"coalesce(prediction_task, {literal(TASKS[0])})"
        return requests.select(
            "request_id",
            *named(prediction_task=task_expr, **fill_missing_inputs(self.defaults)),
        ).distinct()

    def rejections(self, requests: DataFrame) -> DataFrame:
        """Return requests that fail validation after imputation, listing the invalid fields in ``rejected_fields``."""
        rejected_inputs = f"nullif({INPUT_ERRORS['rejected_inputs']}, '')"
        error_cols = named(
            rejected_fields=f"concat_ws(',', IF({_HAS_TASK}, NULL, 'prediction_task'), {rejected_inputs})"
        )
        return (
            self.completed(requests)
            .filter(f"NOT ({_IS_VALID_REQUEST})")
            .select("*", *error_cols)
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Score requests that are valid after imputation, adding derived features and ``PREDICTION_COLUMNS``."""
        stats = self.salaries or SalaryStats()
        band_expr = (
            quartile_salary_band("salary_lpa", stats.q1, stats.q3)
            if self.salaries
            else fixed_salary_band("salary_lpa")
        )
        regression_exprs = {
            "salary_band": band_expr,
            "placed_mean_lpa": f"double({literal(stats.mean)})",
            "placed_median_lpa": f"double({literal(stats.median)})",
        }
        masked_exprs = {
            name: f"IF(prediction_task = 'Regression', {expr}, NULL)"
            for name, expr in regression_exprs.items()
        }
        scored = self.models.score(self.completed(requests).filter(_IS_VALID_REQUEST))
        return scored.select(
            "*",
            *named(p_not_placed="1 - p_placed", **masked_exprs, **TRAINING_FORMULAS),
        )

    def answer(self, fields: Mapping[str, Any], task: str = TASKS[0]) -> FormPrediction:
        """Score a single form. Raises ValueError for unknown fields or invalid values."""
        if unknown := set(fields) - set(INPUT_NAMES):
            raise ValueError(f"The form has no fields named {sorted(unknown)}")
        request = create_small_df(
            self.spark,
            [{**fields, "prediction_task": task}],
            TABLE_SCHEMAS["prediction_requests"],
        )
        if rejected := self.rejections(request).first():
            raise ValueError(
                f"The form doesn't accept the values given for {rejected.rejected_fields}"
            )
        summary = self.spark.createDataFrame(
            self.answers(request).drop("request_id").toArrow()
        )
        unpivot_expr = f"stack(2, {literal(PLACEMENT_LABELS[0])}, p_not_placed, {literal(PLACEMENT_LABELS[1])}, p_placed)"
        bars_expr = salary_bars_expr(
            "salary_lpa", "placed_mean_lpa", "placed_median_lpa"
        )
        comparison = summary.filter("placed_mean_lpa IS NOT NULL").selectExpr(bars_expr)
        return FormPrediction(
            summary,
            summary.selectExpr(f"{unpivot_expr} AS (class_label, probability)"),
            comparison,
        )


def form_answer_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, validate and score all requests; publish ``form_answers`` and ``rejected_forms``."""
    output_dir, requests = resolve_output_folder(spark, output_dir), read_table(
        spark, data_dir, "prediction_requests"
    )
    predictor = Form.load(
        spark,
        table_path(data_dir, "saved_models"),
        first_existing(spark, dataset_candidates(data_dir)),
    )
    scored, rejected = run_in_parallel(
        spark,
        lambda: Table(spark, f"{output_dir}/form_answers")
        .replace(predictor.answers(requests))
        .read(),
        lambda: Table(spark, f"{output_dir}/rejected_forms")
        .replace(predictor.rejections(requests))
        .read(),
    )
    return scored.selectExpr(
        "request_id", "n_filled", "'answered' AS outcome", *PREDICTION_COLUMNS
    ).unionByName(
        rejected.selectExpr("request_id", "n_filled", "'rejected' AS outcome"),
        allowMissingColumns=True,
    )
