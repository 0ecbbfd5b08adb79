"""Model inputs: feature engineering, class weights, scaling, encoding and request imputation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.features import (
    FORM_FORMULAS,
    LOG_SALARY,
    TRAINING_FORMULAS,
    feature_value,
)
from cohortlens.functions.sql import literal, named
from cohortlens.functions.validity import (
    VALID_WITH_STATUS,
    NULL_NORMALIZED_INPUTS,
    VALID_WITH_SALARY,
    is_finite,
    fill_missing_inputs,
)
from cohortlens.operators.encoding import (
    Preprocessing,
    compute_scaling_stats,
    with_one_hot,
)
from cohortlens.operators.statistics import summary_rows
from cohortlens.plans.overview import typical_student
from cohortlens.schema import (
    CATEGORIES,
    ENGINEERED_FEATURES,
    FEATURE_SETS,
    INPUT_NAMES,
    NUMERIC_INPUTS,
    SELECTED_FEATURES,
)
from cohortlens.session import create_small_df
from cohortlens.sources.tables import read_requests, read_table

# Feature differences within this tolerance are treated as floating-point rounding error.
SKEW_TOLERANCE = 1e-9


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten academic, skill and experience training features for all students, including invalid ones."""
    return _derive_features(
        read_table(spark, data_dir, "students"), "student_id", TRAINING_FORMULAS
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five serving features for all requests, including invalid ones, using the form's formulas."""
    return _derive_features(
        read_table(spark, data_dir, "prediction_requests"), "request_id", FORM_FORMULAS
    ).distinct()


def _derive_features(
    df: DataFrame, key_col: str, formulas: Mapping[str, str]
) -> DataFrame:
    """Apply the feature formulas. A feature is null if any required input is null, NaN or infinite."""
    return df.select(key_col, *named(**NULL_NORMALIZED_INPUTS)).select(
        key_col, *named(**formulas)
    )


def feature_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per feature by comparing both formulas on valid requests."""
    training_cols = named(
        **{f"{name}_training": feature_value(name) for name in FORM_FORMULAS}
    )
    serving_cols = named(
        **{
            f"{name}_serving": feature_value(name, FORM_FORMULAS)
            for name in FORM_FORMULAS
        }
    )
    features_df = (
        read_requests(spark, data_dir)
        .select("request_id", *training_cols, *serving_cols)
        .distinct()
    )
    return summary_rows(features_df, map(_build_skew_aggregates, FORM_FORMULAS))


def _build_skew_aggregates(feature: str) -> dict[str, str]:
    abs_diff = f"abs({feature}_training - {feature}_serving)"
    return {
        "feature": literal(feature),
        "n_requests": "count(*)",
        "n_different": f"count_if({abs_diff} > {literal(SKEW_TOLERANCE)})",
        "mean_training": f"avg({feature}_training)",
        "mean_serving": f"avg({feature}_serving)",
        "mean_abs_diff": f"avg({abs_diff})",
        "max_abs_diff": f"max({abs_diff})",
    }


def salary_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled feature vector and ln(1 + salary) target for each valid student with a salary."""
    salaried_df = read_table(spark, data_dir, "students").filter(VALID_WITH_SALARY)
    preprocessing = Preprocessing.fit(salaried_df, SELECTED_FEATURES, scaled=False)
    if preprocessing is None:
        return create_small_df(
            spark, [], "student_id bigint, features array<double>, log_salary double"
        )
    return salaried_df.select(
        "student_id", *named(features=preprocessing.vector, log_salary=LOG_SALARY)
    )


def request_default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request inputs with student medians and modes, and count the imputed values per request."""
    defaults = typical_student(read_table(spark, data_dir, "students")).first()
    requests = read_table(spark, data_dir, "prediction_requests")
    return requests.select(
        "request_id", *named(**fill_missing_inputs(defaults.asDict()))
    ).distinct()


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight labelled students so that each class has the same total weight and all weights sum to the row count."""
    labelled_df = read_table(spark, data_dir, "students").filter(VALID_WITH_STATUS)
    class_counts = labelled_df.agg(
        *named(
            n_0="count_if(placement_status = 0)", n_1="count_if(placement_status = 1)"
        )
    )
    weights = class_counts.selectExpr(
        "*", "posexplode(array(n_0, n_1)) AS (placement_status, n_class)"
    ).selectExpr(
        "placement_status",
        "try_divide(n_0 + n_1, (sign(n_0) + sign(n_1)) * n_class) AS class_weight",
    )
    # Safe to broadcast: the weights table has exactly two rows.
    weighted_df = labelled_df.join(F.broadcast(weights), "placement_status")
    return weighted_df.select("student_id", "placement_status", "class_weight")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardisation statistics for each numeric classification feature over the labelled students."""
    return compute_scaling_stats(
        read_table(spark, data_dir, "students").filter(VALID_WITH_STATUS),
        FEATURE_SETS[ENGINEERED_FEATURES],
    )


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode both categorical inputs of each request using the categories found in the students table."""
    requests = (
        read_table(spark, data_dir, "prediction_requests")
        .select("request_id", *CATEGORIES)
        .distinct()
    )
    students = read_table(spark, data_dir, "students")
    one_hot_cols = {
        "gender_flags": "gender",
        "activity_flags": "extracurricular_activities",
    }
    return with_one_hot(requests, students, "request_id", **one_hot_cols).drop(
        *CATEGORIES
    )


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled linear classifier feature vector for each request whose numeric inputs are all finite.

    Scaling and encoding are fitted only on labelled students, so requests can't influence each other.
    """
    labelled_df = read_table(spark, data_dir, "students").filter(VALID_WITH_STATUS)
    preprocessing = Preprocessing.fit(labelled_df, ENGINEERED_FEATURES, scaled=True)
    if preprocessing is None:
        return create_small_df(spark, [], "request_id bigint, features array<double>")
    complete_requests = read_requests(
        spark, data_dir, where=" AND ".join(map(is_finite, NUMERIC_INPUTS))
    )
    inputs = complete_requests.select("request_id", *INPUT_NAMES).distinct()
    return inputs.select("request_id", *named(features=preprocessing.vector))
