"""Tests for form scoring and for promoting models only when they outperform the served ones."""

import math

import pytest
from cohortlens.jobs.forms import Form, form_answer_job
from cohortlens.sources.store import Table
from cohortlens.sources.tables import table_path
from tests.comparing import assert_same_rows, to_tuples
from tests.tables import NAN, make_request, make_student, update

HIGH_SALARY = math.exp(2.45) - 1
PLACED = [
    make_student(n, placement_status=1, salary_package_lpa=lpa, cgpa=9.5)
    for n, lpa in enumerate([0, 3, 5, 12, NAN])
]


def test_submissions_are_imputed_validated_and_scored(spark, data, out):
    incomplete_request = make_request(1, cgpa=NAN, backlogs=None, gender="Female")
    other_requests = [
        make_request(2, prediction_task=None),
        make_request(3, prediction_task="regression", cgpa=11.0, gender=None),
    ]
    data_dir = data(
        students=PLACED,
        prediction_requests=[incomplete_request, incomplete_request, *other_requests],
    )
    for _ in range(2):
        answers_df = form_answer_job(spark, data_dir, out)
    assert_same_rows(
        to_tuples(answers_df),
        [
            (
                1,
                2,
                "answered",
                "Placed",
                0.7,
                0.3,
                HIGH_SALARY,
                "Above Typical Placed Range",
                5.0,
                4.0,
            ),
            (2, 0, "answered", "Not Placed", 0.5, 0.5, 0.0, None, None, None),
            (3, 1, "rejected", *[None] * 7),
        ],
    )
    assert (
        Table(spark, f"{out}/rejected_forms").read().first().rejected_fields
        == "prediction_task,cgpa"
    )
    stored_row = (
        Table(spark, f"{out}/form_answers").read().filter("request_id = 1").first()
    )
    assert (stored_row.cgpa, stored_row.improvement_cgpa) == (9.5, 20.0)


def test_form_predictor_returns_probabilities_and_comparison_or_defaults_without_dataset(
    spark, data
):
    models_path, students_path = (
        table_path(data(students=PLACED), name) for name in ("saved_models", "students")
    )
    answer = Form.load(spark, models_path, students_path).answer(
        {"gender": "Female"}, "Regression"
    )
    assert_same_rows(
        to_tuples(answer.probabilities), [("Not Placed", 0.3), ("Placed", 0.7)]
    )
    assert [salary for _, salary in to_tuples(answer.comparison)] == pytest.approx(
        [HIGH_SALARY, 5, 4]
    )

    fallback = Form.load(spark, models_path).answer({}, "Regression")
    assert (
        fallback.summary.first().cgpa,
        fallback.summary.first().salary_band,
        fallback.comparison.count(),
    ) == (7.5, "Low", 0)
