"""Row and table builders for tests. All students, files, runs and models are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from cohortlens.schema import INPUT_NAMES, INPUTS, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
TYPICAL_INPUTS = {field.name: field.fallback for field in INPUTS}
CSV_HEADER = ",".join(
    ["student_id", *INPUT_NAMES, "placement_status", "salary_package_lpa"]
)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append a Parquet file to each named table. Other missing tables start empty, or with the default saved models."""
    for name, ddl in TABLE_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, saved_models() if name == "saved_models" else [])
            arrow_table = pa.Table.from_pylist(
                list(rows), to_arrow_schema(StructType.fromDDL(ddl))
            )
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
            )
    return str(folder)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-31 00:00 UTC."""
    return datetime(2025, 1, 31, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_student(student_id: int, **overrides) -> dict:
    outcome = {"placement_status": 0, "salary_package_lpa": 0.0}
    return {
        "student_id": student_id,
        "campus_id": 1,
        **TYPICAL_INPUTS,
        **outcome,
        **overrides,
    }


def update(update_id: int, student_id: int, hours: float | None, **overrides) -> dict:
    changed_at = None if hours is None else at(hours)
    return make_student(
        student_id,
        update_id=update_id,
        changed_at=changed_at,
        received_at=at(0),
        **overrides,
    )


def make_request(request_id: int, **overrides) -> dict:
    timestamps = {"submitted_at": at(0), "received_at": at(0)}
    return {
        "request_id": request_id,
        "prediction_task": "Regression",
        **timestamps,
        **TYPICAL_INPUTS,
        **overrides,
    }


def run(run_id: int, **overrides) -> dict:
    return {
        "run_id": run_id,
        "job_id": 1,
        "experiment": "classification_experiment",
        "run_status": "FINISHED",
        "started_at": at(run_id),
        "ended_at": at(run_id + 1),
        "model_name": "random_forest",
        "feature_set": "original_features",
        "tuning_method": "GridSearch+Trials",
        "model_path": f"models/{run_id}",
        **overrides,
    }


def make_metric(
    entry_id: int,
    run_id: int,
    value: float | None,
    name: str = "f1_class_1",
    hours: float = 0,
) -> dict:
    return {
        "entry_id": entry_id,
        "run_id": run_id,
        "metric_name": name,
        "metric_value": value,
        "logged_at": at(hours),
    }


def prediction(
    run_id: int,
    student_id: int,
    y_true: int | None,
    y_pred: int | None,
    y_proba: float | None,
) -> dict:
    return {
        "run_id": run_id,
        "student_id": student_id,
        "y_true": y_true,
        "y_pred": y_pred,
        "y_proba": y_proba,
    }


def make_csv_file_rows(
    file_id: int, *lines: str, hours: float = 0, first_line: int = 1
) -> list[dict]:
    file_metadata = {
        "file_id": file_id,
        "file_name": f"export_{file_id}.csv",
        "delivered_at": at(hours),
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line)
    ]


def to_csv_line(row: dict, header: str = CSV_HEADER) -> str:
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in header.split(",")
    )


def make_stump(
    tree_no: int, feature: str, threshold: float, left_value: float, right_value: float
) -> list[dict]:
    """Build a single-split tree with unordered, non-contiguous node numbers."""
    split = {
        "feature": feature,
        "threshold": threshold,
        "left_child": 9,
        "right_child": 3,
    }
    return [
        {"tree_no": tree_no, "node_no": 3, "leaf_value": right_value},
        {"tree_no": tree_no, "node_no": 0, **split},
        {"tree_no": tree_no, "node_no": 9, "leaf_value": left_value},
    ]


def saved_models() -> list[dict]:
    """Return the default model rows. The served classifier predicts 'Placed' if and only if cgpa > 7.5."""

    def make_model(
        key: str,
        task: str,
        name: str,
        intercept: float,
        nodes: Sequence = (),
        terms: Sequence = (),
    ) -> dict:
        metadata = {
            "model_key": key,
            "model_task": task,
            "model_name": name,
            "feature_set": "original_features",
        }
        return {**metadata, "intercept": intercept, "nodes": nodes, "terms": terms}

    single_leaf_tree = [{"tree_no": 7, "node_no": 0, "leaf_value": 0.5}]
    cgpa_tree = make_stump(0, "cgpa", 7.5, 0.5, 0.9)
    regression_trees = make_stump(1, "academic_skill", 55.0, -2.5, 2.9) + make_stump(
        0, "gender=Male", 0.5, 2.0, 1.5
    )
    terms = [
        ("cgpa", 7.0, 2.0, 1.5),
        ("skill_experience", 400.0, 90.0, 0.2),
        ("gender=Female", 0.0, 1.0, 0.3),
    ]
    return [
        make_model(
            "best_classification",
            "classification",
            "random_forest",
            0.0,
            single_leaf_tree + cgpa_tree,
        ),
        make_model(
            "best_regression", "regression", "random_forest", 0.0, regression_trees
        ),
        make_model("Twin", "classification", "gbt_leaf", -0.7, cgpa_tree),
        make_model(
            "linear/it's 1", "classification", "logistic_regression", -0.4, terms=terms
        ),
        make_model("007", "regression", "gbt_level", 0.25, regression_trees),
    ]


def random_students(n: int, seed: int = 0, n_campuses: int = 3) -> list[dict]:
    """Generate valid students, labelled as placed when noisy CGPA and technical skill both exceed their thresholds."""
    rng, rows = random.Random(seed), []
    for student_id in range(1, n + 1):
        inputs = _random_inputs(rng)
        is_placed = (
            inputs["cgpa"] + rng.gauss(0, 0.4) > 6.5
            and inputs["technical_skill_score"] > 60
        )
        salary = (
            round(inputs["cgpa"] + inputs["live_projects"] + rng.random(), 1)
            if is_placed
            else 0.0
        )
        outcome = {"placement_status": int(is_placed), "salary_package_lpa": salary}
        rows.append(
            make_student(
                student_id, campus_id=rng.randrange(n_campuses), **inputs, **outcome
            )
        )
    return rows


def _random_inputs(rng: random.Random) -> dict:
    def sample_value(field) -> str | float:
        if field.choices:
            return rng.choice(field.choices)
        return (
            rng.randrange(4)
            if field.dtype == "int"
            else round(rng.uniform(0.4, 1) * field.high, 1)
        )

    return {field.name: sample_value(field) for field in INPUTS}


def _edge_case_inputs(rng: random.Random) -> dict:
    inputs = _random_inputs(rng)
    for field in rng.sample(INPUTS, rng.choice([0, 0, 0, 1, 3])):
        edge_values = {
            "string": [None, "", "male", " Yes", "Ｍale", "it's \\ 😀"],
            "double": [None, NAN, INF, -INF, -0.5, 0.0, 7.5, field.high, 1e6],
            "int": [None, -1, field.high, 2**31 - 1],
        }
        inputs[field.name] = rng.choice(edge_values[field.dtype])
    return inputs


def _random_record(rng: random.Random) -> dict:
    return {
        **_edge_case_inputs(rng),
        "campus_id": rng.choice([None, 1, 1, 1, 2, rng.randrange(40)]),
        "placement_status": rng.choice([0, 0, 0, 1, 1, 1, None, 2, -1]),
        "salary_package_lpa": rng.choice(
            [None, NAN, INF, -1.0, 0.0, 5.0, 5.0, 9.0, round(rng.uniform(2, 20), 2)]
        ),
    }


def _edge_case_request(request_id: int, rng: random.Random) -> dict:
    hours = rng.choice([-0.5, 0, 0, 0.25, 1, 23.99, 24])
    return make_request(
        request_id,
        student_id=rng.choice([None, 3, rng.randrange(120, 170)]),
        prediction_task=rng.choice(
            ["Classification", "Regression", "Regression", "regression", None]
        ),
        submitted_at=None if rng.random() < 0.1 else at(hours),
        received_at=at(hours + rng.choice([-0.1, 0, 1, 1.0001, 400])),
        **_edge_case_inputs(rng),
    )


def _edge_case_csv_lines() -> list[dict]:
    # Deliberately malformed CSV exports.
    valid_lines = [to_csv_line(row) for row in random_students(4)]
    value_cases = [
        "1,7.5,2,x",
        "2,85%,1,x",
        '3,"7,5",1,x',
        "4, 7,1,x",
        "5,1e3,1,x",
        "6,7.,1,x",
        "7,-0.50,2.00,NA",
    ]
    count_cases = [
        "8,7,2.5,x",
        "9,7,2147483648,x",
        "10.0,NaN,N/A,",
        '11,"null","",x',
        "12,٧,1,x",
        "013,7,-0,x",
    ]
    id_cases = [
        ",7,1,x",
        "NA,7,1,x",
        "9223372036854775808,7,1,x",
        "9223372036854775807,7,1,x",
    ]
    shape_cases = [
        "",
        "\r",
        "1,7",
        "1,7,1,x,y",
        '1,7,1,a"b',
        '1,7,1,"a"b',
        '1,7,1,"open',
        "1,7,1,x\r\r",
    ]
    quoted_lines = [
        '"1","8","0","say ""hi"", twice"',
        '2,8,0,"' + 'long, ""remark"" ' * 2_000 + '"',
    ]
    header = "student_id,cgpa,backlogs,gender"
    return [
        *make_csv_file_rows(
            1,
            "\ufeff" + CSV_HEADER + "\r",
            *(line + "\r" for line in valid_lines),
            CSV_HEADER,
            hours=5,
        ),
        *make_csv_file_rows(
            2,
            header,
            *value_cases,
            *count_cases,
            *id_cases,
            *shape_cases,
            *quoted_lines,
            hours=5,
        ),
        *make_csv_file_rows(
            3,
            'cgpa,"student_id",cgpa,Gender,extra',
            "6,1,oops,Male,2.0",
            "6,20,,Male,3",
        ),
        *make_csv_file_rows(4, header),
        *make_csv_file_rows(5, "1,7,1,x", first_line=2),
        *make_csv_file_rows(6, 'student_id,"cgpa', "1,7"),
        *make_csv_file_rows(7, "cgpa, student_id", "7,1"),
        *make_csv_file_rows(8, "", "1"),
    ]
