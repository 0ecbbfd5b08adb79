"""End-to-end CLI tests, from CSV input to prediction."""

import json

import pytest

from cohortlens.catalog import all_queries
from cohortlens.cli import main
from cohortlens.sources.store import Table
from tests.tables import CSV_HEADER, to_csv_line, random_students


def parse_first_cell(stdout: str) -> str:
    """Return the first value of the first printed table."""
    return stdout.splitlines()[3].split("|")[1].strip()


def test_train_publish_and_predict(spark, tmp_path, out, capsys):
    dataset = tmp_path / "students.csv"
    spaces = tmp_path / "spaces.json"
    serving_dir = str(tmp_path / "serving")
    header = CSV_HEADER.removeprefix("student_id,")
    dataset.write_text(
        "\n".join([header, *(to_csv_line(row, header) for row in random_students(400))])
    )
    bounds = {
        "n_estimators": {"low": 10, "high": 12},
        "learning_rate": {"low": 0.3, "high": 0.5},
        "max_depth": [3],
    }
    spaces.write_text(
        json.dumps(
            {
                "grids": {"gbt_leaf": {"n_estimators": [5, 10]}},
                "bounds": {"gbt_leaf": bounds},
            }
        )
    )
    for task in ("classification", "regression"):
        main(
            [
                "train",
                task,
                str(dataset),
                f"--output={out}",
                f"--spaces={spaces}",
                "--trials=1",
                "--models=gbt_leaf",
            ]
        )
    main(["publish", out, serving_dir])
    capsys.readouterr()

    main(
        [
            "predict",
            f"--models={serving_dir}",
            f"--dataset={dataset}",
            "--cgpa=9.5",
            "--technical-skill-score=90",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        parse_first_cell(stdout) == "Placed"
        and "Placed Range" in stdout
        and "Placed Students Median Salary" in stdout
    )
    main(["predict", f"--models={serving_dir}", "--cgpa=4.5"])
    assert parse_first_cell(capsys.readouterr().out) == "Not Placed"
    with pytest.raises(SystemExit):
        main(["predict", f"--models={serving_dir}", "--cgpa=11"])
    assert "values given for cgpa" in capsys.readouterr().err


def test_lists_queries_and_runs_query_by_name(spark, small_dir, out, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["run", "placed_salary_histogram", small_dir, f"--output={out}"])
    assert Table(spark, f"{out}/placed_salary_histogram").read().count() == 30


def test_missing_model_is_reported_without_stack_trace(spark, out, capsys):
    with pytest.raises(SystemExit):
        main(["predict", f"--models={out}"])
    assert "No models are saved" in capsys.readouterr().err
