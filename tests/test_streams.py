"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pytest
from cohortlens.ml.model_store import ModelNotFoundError
from cohortlens.plans.quality import csv_load_report
from cohortlens.sources.store import Table
from cohortlens.streaming.requests import (
    request_monitor_stream,
    request_outcome_stream,
    request_scoring_stream,
)
from cohortlens.streaming.runs import best_runs_stream, running_metrics_stream
from cohortlens.streaming.students import (
    csv_ingest_stream,
    overview_cards_stream,
    watch_csv_folder,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.tables import make_metric, make_request, run, make_student, update


def slice_tables(
    tables: dict[str, list[dict]], names: list[str], offset: int
) -> dict[str, list[dict]]:
    """Return every third row of each named table, starting at `offset`. A CSV file's lines may span slices."""
    return {name: tables[name][offset::3] for name in names}


def test_monitor_approx_student_count_is_accurate_at_high_cardinality(spark, data):
    requests = [
        make_request(request_id, student_id=request_id // 2 * 977)
        for request_id in range(40_000)
    ]
    daily_stats = request_monitor_stream(
        spark, data(prediction_requests=requests)
    ).first()
    assert (daily_stats.n_requests, daily_stats.approx_students) == (
        40_000,
        pytest.approx(20_000, rel=0.03),
    )


def test_best_runs_reranks_on_correction_and_ignores_stale_metrics(spark, data, out):
    def ingest_and_rank_runs(*metrics: dict) -> list[int]:
        ranked_df = best_runs_stream(spark, data(run_metrics=metrics), out).orderBy(
            "run_rank"
        )
        return [row.run_id for row in ranked_df.collect()]

    data(tracked_runs=[run(run_id) for run_id in range(1, 5)])
    assert ingest_and_rank_runs(
        *(make_metric(run_id, run_id, run_id / 10) for run_id in range(1, 5))
    ) == [4, 3, 2]
    assert ingest_and_rank_runs(make_metric(5, 4, 0.0, hours=2)) == [3, 2, 1]
    assert ingest_and_rank_runs(make_metric(6, 4, 0.9, hours=1)) == [3, 2, 1]
    assert ingest_and_rank_runs(make_metric(7, 4, 0.25, hours=3)) == [3, 4, 2]


def test_overview_cards_retract_corrected_salary_outlier_and_drop_empty_campus(
    spark, data, out
):
    students = [
        make_student(1, salary_package_lpa=1e200),
        make_student(2, salary_package_lpa=4.5),
        make_student(3, campus_id=9),
    ]
    data_dir = data(
        students=students,
        student_updates=[update(1, 1, 0, salary_package_lpa=1.5), update(2, 3, None)],
    )
    assert to_tuples(overview_cards_stream(spark, data_dir, out)) == [
        (1, 3, 0, 0.0, 2.0, 0.0)
    ]


def test_incremental_card_updates_do_not_rescan_students_table(spark, data, out):
    data_dir = data(
        students=[make_student(1), make_student(2)],
        student_updates=[update(1, 1, 0, placement_status=1)],
    )
    overview_cards_stream(spark, data_dir, out)
    for path in Path(data_dir, "students.parquet").iterdir():
        path.write_text("made unreadable for the test")
    data(student_updates=[update(2, 2, 0, campus_id=9)])
    assert sorted(
        row[:3] for row in to_tuples(overview_cards_stream(spark, data_dir, out))
    ) == [(1, 1, 1), (9, 1, 0)]


def test_watch_csv_folder_keeps_latest_record_per_student(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text("student_id,cgpa,gender\n1,6,Male\n2,7,Male\n")
    watch_csv_folder(spark, str(input_dir), out)
    (input_dir / "second.csv").write_text("cgpa,student_id\n8,1\n9,1\n")
    (input_dir / "old.csv").write_text("student_id,cgpa\n2,5\n")
    os.utime(input_dir / "old.csv", (86_400, 86_400))
    latest_df = watch_csv_folder(spark, str(input_dir), out).select(
        "student_id", "n_lines", "cgpa", "gender"
    )
    assert_same_rows(to_tuples(latest_df), [(1, 3, 9.0, None), (2, 2, 7.0, "Male")])


def test_scoring_does_not_start_without_models(spark, data, out):
    with pytest.raises(ModelNotFoundError):
        request_scoring_stream(spark, data(saved_models=[]), out)
