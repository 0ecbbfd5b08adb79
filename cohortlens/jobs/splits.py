"""Jobs that publish train/test splits and cross-validation folds. Training jobs derive the same assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.experiments import CLASSIFICATION, REGRESSION, Experiment
from cohortlens.ml.cohorts import Cohort
from cohortlens.operators.splits import split_balance
from cohortlens.session import resolve_output_folder
from cohortlens.sources.store import Table
from cohortlens.sources.tables import read_table


def placement_split_and_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out 20% of labelled students and assign the rest to folds, stratified by placement status."""
    students = read_table(spark, data_dir, "students")
    return _publish_split(
        students,
        CLASSIFICATION,
        "placement_rate",
        resolve_output_folder(spark, output_dir),
    )


def salary_split_and_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hold out a random 20% of students with a salary and assign the rest to five folds."""
    students = read_table(spark, data_dir, "students")
    return _publish_split(
        students,
        REGRESSION,
        "mean_log_salary",
        resolve_output_folder(spark, output_dir),
    )


def _publish_split(
    students: DataFrame, experiment: Experiment, mean_alias: str, output_dir: str
) -> DataFrame:
    spark = students.sparkSession
    task_dir = f"{output_dir}/{experiment.task}"
    cohort = Cohort.split(students, experiment)
    assignments = (
        Table(spark, f"{task_dir}/split")
        .replace(cohort.rows.selectExpr(*cohort.identity, "fold_no"))
        .read()
    )
    Table(spark, f"{task_dir}/split_balance").replace(
        split_balance(assignments, **{mean_alias: experiment.label})
    )
    return assignments
