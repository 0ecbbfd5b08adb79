"""The data model: prediction form fields, feature sets and input table schemas."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A student column definition, with its allowed values and the form default to use when there is no data."""

    name: str
    dtype: str
    low: int | None = None
    high: int | None = None
    choices: tuple[str, ...] = ()
    fallback: str | float | None = None


# Prediction form fields, in display order. Ranges are inclusive.
INPUTS = (
    Field("gender", "string", choices=("Female", "Male"), fallback="Male"),
    Field("ssc_percentage", "double", 0, 100, fallback=70.0),
    Field("hsc_percentage", "double", 0, 100, fallback=72.0),
    Field("degree_percentage", "double", 0, 100, fallback=75.0),
    Field("cgpa", "double", 0, 10, fallback=7.5),
    Field("entrance_exam_score", "double", 0, 100, fallback=68.0),
    Field("technical_skill_score", "double", 0, 100, fallback=72.0),
    Field("soft_skill_score", "double", 0, 100, fallback=70.0),
    Field("internship_count", "int", 0, 50, fallback=1),
    Field("live_projects", "int", 0, 50, fallback=1),
    Field("work_experience_months", "int", 0, 240, fallback=6),
    Field("certifications", "int", 0, 50, fallback=1),
    Field("attendance_percentage", "double", 0, 100, fallback=85.0),
    Field("backlogs", "int", 0, 50, fallback=0),
    Field(
        "extracurricular_activities", "string", choices=("No", "Yes"), fallback="Yes"
    ),
)
STUDENT_ID = Field("student_id", "bigint")
OUTCOMES = (
    Field("placement_status", "int", 0, 1),
    Field("salary_package_lpa", "double", 0),
)

INPUT_NAMES = tuple(field.name for field in INPUTS)
OUTCOME_NAMES = tuple(field.name for field in OUTCOMES)
NUMERIC_INPUTS = tuple(field.name for field in INPUTS if not field.choices)
CATEGORIES = {field.name: field.choices for field in INPUTS if field.choices}
INDICATORS = tuple(
    f"{name}={choice}" for name, choices in CATEGORIES.items() for choice in choices
)

# Sort key for a student's updates: the highest value is the latest, and nulls sort as oldest.
UPDATE_VERSION = ("changed_at", "update_id")

ORIGINAL_FEATURES = "original_features"
ENGINEERED_FEATURES = "with_feature_engineering"
SELECTED_FEATURES = "selected_fe_features"

# The numeric features of each set, in vector order. Every set also includes the one-hot indicators.
FEATURE_SETS = {
    ORIGINAL_FEATURES: NUMERIC_INPUTS,
    ENGINEERED_FEATURES: (
        *NUMERIC_INPUTS,
        "avg_academic",
        "weighted_score",
        "improvement_degree",
        "improvement_cgpa",
        "total_experience",
        "avg_skill",
        "academic_skill",
        "skill_experience",
        "employability_score",
    ),
    SELECTED_FEATURES: (
        *NUMERIC_INPUTS,
        "improvement_degree",
        "improvement_cgpa",
        "avg_skill",
        "academic_skill",
        "skill_experience",
    ),
}


def to_ddl(*fields: Field) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.dtype}" for field in fields)


TABLE_SCHEMAS = {
    "students": f"student_id bigint, campus_id bigint, {to_ddl(*INPUTS, *OUTCOMES)}",
    "student_updates": (
        "update_id bigint, student_id bigint, changed_at timestamp, received_at timestamp, campus_id bigint, "
        + to_ddl(*INPUTS, *OUTCOMES)
    ),
    "student_csv_lines": "file_id bigint, line_no int, file_name string, delivered_at timestamp, line_text string",
    "prediction_requests": (
        "request_id bigint, student_id bigint, campus_id bigint, prediction_task string, "
        f"submitted_at timestamp, received_at timestamp, {to_ddl(*INPUTS)}"
    ),
    "tracked_runs": (
        "run_id bigint, job_id bigint, experiment string, run_status string, started_at timestamp, "
        "ended_at timestamp, model_name string, feature_set string, tuning_method string, n_trials int, "
        "model_path string, error_text string"
    ),
    "run_metrics": "entry_id bigint, run_id bigint, metric_name string, metric_value double, logged_at timestamp",
    "search_candidates": (
        "run_id bigint, search_stage string, candidate_no int, "
        "params array<struct<param_name: string, param_value: string>>, fold_scores array<double>"
    ),
    "class_predictions": "run_id bigint, student_id bigint, y_true int, y_pred int, y_proba double",
    "salary_predictions": "run_id bigint, student_id bigint, actual_lpa double, pred_log double",
    "saved_models": (
        "model_key string, model_task string, model_name string, feature_set string, intercept double, "
        "terms array<struct<feature: string, centre: double, spread: double, weight: double>>, "
        "nodes array<struct<tree_no: int, node_no: int, feature: string, threshold: double, "
        "left_child: int, right_child: int, leaf_value: double>>"
    ),
}
