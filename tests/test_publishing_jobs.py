"""Tests for batch job outputs, including that failures and reruns neither lose nor duplicate data."""

import math
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from cohortlens.functions.sql import named
from cohortlens.jobs import ingest, scoring
from cohortlens.jobs.overview import dataset_overview_job, publish_overview
from cohortlens.ml import mllib
from cohortlens.ml.model_store import ModelNotFoundError
from cohortlens.sources.store import Table
from cohortlens.sources.tables import table_path
from tests.comparing import assert_same_rows, to_tuples
from tests.tables import (
    CSV_HEADER,
    TYPICAL_INPUTS,
    to_csv_line,
    random_students,
    make_request,
    saved_models,
    make_student,
    update,
)


def read_output_table(spark, output_dir: str, name: str):
    return Table(spark, f"{output_dir}/{name}").read()


def test_csv_ingest_loads_files_once_adds_features_and_quarantines_bad_lines(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The last line is deliberately malformed.
    (input_dir / "first.csv").write_text(
        f"{CSV_HEADER}\n{to_csv_line(make_student(1))}\n2,cut short\n"
    )
    ingest.ingest_csv_folder(spark, str(input_dir), out)
    (input_dir / "second.csv").write_text("cgpa,student_id\n11,3\n")
    ingested_df = ingest.ingest_csv_folder(spark, str(input_dir), out)

    assert_same_rows(
        to_tuples(ingested_df.select("student_id", "is_valid", "avg_skill")),
        [(1, True, 71.0), (3, False, None)],
    )
    quarantined_df = read_output_table(spark, out, "quarantine").select(
        "line_no", "line_text", "reason"
    )
    assert to_tuples(quarantined_df) == [(3, "2,cut short", "bad_shape")]


def test_overview_uses_first_existing_path_or_falls_back_to_defaults(
    spark, tmp_path, out
):
    paths = [str(tmp_path / name) for name in ("a.parquet", "b.csv", "c.csv")]
    overview = publish_overview(spark, paths, out).first()
    assert (
        overview.dataset_path,
        overview.total_records_text,
        overview.avg_salary_placed_text,
    ) == (None, "-", "-")
    assert (
        read_output_table(spark, out, "form_defaults").first().asDict()
        == TYPICAL_INPUTS
    )

    for path in paths[1:]:
        Path(path).write_text(f"{CSV_HEADER}\n{to_csv_line(make_student(1))}")
    overview = publish_overview(spark, paths, out).first()
    assert (
        overview.dataset_path,
        overview.total_records_text,
        overview.avg_salary_placed_text,
    ) == (paths[1], "1", "0.00 LPA")


def test_scoring_without_dataset_uses_default_bands_and_quarantines_invalid_requests(
    spark, data, out
):
    requests = [
        make_request(1),
        make_request(1),
        make_request(2, cgpa=9.9, gender="Female"),
        make_request(3, cgpa=None, backlogs=51),
    ]
    folder = data(prediction_requests=requests)
    for _ in range(2):
        scores_df = scoring.score_requests(
            spark,
            table_path(folder, "prediction_requests"),
            table_path(folder, "saved_models"),
            out,
        )
    assert_same_rows(
        to_tuples(scores_df.drop("salary_lpa")),
        [(1, 0.5, "Not Placed", "Low"), (2, 0.7, "Placed", "High")],
    )
    quarantined_df = read_output_table(spark, out, "invalid_requests").select(
        "request_id", "missing_inputs", "rejected_inputs"
    )
    assert to_tuples(quarantined_df) == [(3, "cgpa", "backlogs")]


def test_scoring_fails_before_writing_if_model_is_missing(spark, data, out):
    with pytest.raises(ModelNotFoundError, match="best_regression"):
        scoring.request_scoring_job(spark, data(saved_models=saved_models()[:1]), out)
    assert not Path(out).exists()


def test_retraining_distributes_all_rows_across_bounded_partitions(
    spark, data, out, monkeypatch
):
    partition_stats = []
    original_training_rows = mllib._training_rows

    def spy_training_rows(valid_df, class_sizes, *args):
        train_df = original_training_rows(valid_df, class_sizes, *args)
        sizes_df = train_df.groupBy(named(task="spark_partition_id()")).count()
        partition_stats.append(
            (sum(class_sizes.values()), [size for _, size in to_tuples(sizes_df)])
        )
        return train_df

    monkeypatch.setattr(mllib, "MAX_ROWS_PER_TASK", 50)
    monkeypatch.setattr(mllib, "_training_rows", spy_training_rows)
    folder = data(students=random_students(400 * spark.sparkContext.defaultParallelism))
    fit_specs = [
        replace(spec, settings={"n_estimators": 1})
        for spec in (scoring.SERVED_CLASSIFIER, scoring.SERVED_REGRESSOR)
    ]
    scoring.train_publish_score_job(spark, folder, out, *fit_specs)
    assert [
        sum(sizes) == n_rows and max(sizes) < 80 for n_rows, sizes in partition_stats
    ] == [True, True]
