"""Student dataset overview: summary metrics, form defaults, salary statistics and chart data.

Statistics cover all students, including invalid ones. Null, NaN and infinite values are ignored per column.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import choice_or_default, placement_label
from cohortlens.functions.sql import array, literal, named, struct
from cohortlens.functions.validity import (
    HAS_STATUS,
    PLACED_WITH_SALARY,
    finite_or_null,
    is_allowed,
    is_finite,
)
from cohortlens.operators.correlation import correlations
from cohortlens.operators.encoding import classify_columns
from cohortlens.operators.splits import uniform_sample
from cohortlens.operators.statistics import (
    exact_quantiles,
    histogram,
    medians,
    modes,
    summarise_columns,
    approx_quantiles,
)
from cohortlens.schema import (
    CATEGORIES,
    INPUT_NAMES,
    INPUTS,
    NUMERIC_INPUTS,
    OUTCOME_NAMES,
)
from cohortlens.session import repartition_small_scan
from cohortlens.sources.tables import read_table

HISTOGRAM_BINS = 30
SCATTER_SAMPLE_SIZE = 5_000

_SALARY = "salary_package_lpa"
_QUARTILES = {"salary_q1": 0.25, "salary_median": 0.5, "salary_q3": 0.75}
_SCATTER_AXES = ("cgpa", "technical_skill_score")


class SalaryStats(NamedTuple):
    """Salary statistics for placed students. All fields are None if no placed student has a salary."""

    mean: float | None = None
    q1: float | None = None
    median: float | None = None
    q3: float | None = None


def cards(students: DataFrame, *keys: str) -> DataFrame:
    """Compute the summary card metrics in a single pass. ``avg_salary_placed`` is 0 if no student is placed."""
    n_placed = "count_if(placement_status = 1)"
    return students.groupBy(*keys).agg(
        *named(
            total_records="count(*)",
            n_placed=n_placed,
            n_not_placed="count_if(placement_status = 0)",
            placement_rate_pct=f"try_divide(100 * {n_placed}, count_if({HAS_STATUS}))",
            avg_salary_overall=f"avg({finite_or_null(_SALARY)})",
            avg_salary_placed=f"IF({n_placed} = 0, 0D, avg({_SALARY}) FILTER (WHERE {PLACED_WITH_SALARY}))",
        )
    )


def label_counts(students: DataFrame) -> DataFrame:
    """Count students per placement label, ordered by descending count."""
    counts = (
        students.filter(HAS_STATUS)
        .groupBy("placement_status")
        .agg(*named(n_students="count(*)"))
    )
    labelled_df = counts.select(
        *named(placement_label=placement_label("placement_status")), "n_students"
    )
    return labelled_df.orderBy(F.desc("n_students"), "placement_label")


def typical_student(students: DataFrame) -> DataFrame:
    """Return one row of input medians (truncated for integers) and modes. Empty columns use the field's fallback."""
    numeric_cols, categorical_cols = classify_columns(students.select(*INPUT_NAMES))
    stats_df = medians(students, numeric_cols).unionByName(
        modes(students, categorical_cols), allowMissingColumns=True
    )
    default_exprs = {}
    for field in INPUTS:
        stat_expr = f"max({'mode' if field.choices else 'median'}) FILTER (WHERE column_name = {literal(field.name)})"
        default_exprs[field.name] = (
            f"CAST(coalesce({stat_expr}, {literal(field.fallback)}) AS {field.dtype})"
        )
    return stats_df.agg(*named(**default_exprs))


def salary_histogram(students: DataFrame) -> DataFrame:
    """Compute an equal-width histogram of placed students' salaries."""
    placed_df = students.filter(PLACED_WITH_SALARY)
    return histogram(placed_df, _SALARY, HISTOGRAM_BINS).withColumnRenamed(
        "n", "n_students"
    )


def numeric_correlations(students: DataFrame) -> DataFrame:
    """Compute pairwise correlations across all numeric inputs and outcomes."""
    columns = [*NUMERIC_INPUTS, *OUTCOME_NAMES]
    return correlations(repartition_small_scan(students.select(columns)), columns)


def scatter_points(students: DataFrame) -> DataFrame:
    """Return one point per student for the scatter plot of CGPA against technical skill score."""
    return students.select(
        "student_id",
        *_SCATTER_AXES,
        *named(placement_label=placement_label("placement_status")),
    )


def placed_salary_stats(students: DataFrame) -> SalaryStats:
    """Compute the mean and exact quartiles of placed students' salaries, used to benchmark predictions."""
    summary = _salary_summary(students.filter(PLACED_WITH_SALARY), "placement_status")
    return SalaryStats(*summary.select("salary_mean", *_QUARTILES).first() or ())


def campus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics and placed students' salary quartiles per campus. Null campus IDs form one group."""
    students = read_table(spark, data_dir, "students")
    quartiles = exact_quantiles(
        students.filter(PLACED_WITH_SALARY), ["campus_id"], _SALARY, _QUARTILES
    )
    return (
        cards(students, "campus_id")
        .join(
            quartiles.withColumnRenamed("campus_id", "campus"),
            F.expr("campus_id <=> campus"),
            "left",
        )
        .drop("campus", "n_not_placed")
    )


def placement_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution for the bar chart of placement outcomes."""
    return label_counts(read_table(spark, data_dir, "students"))


def form_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medians and modes used to prefill the prediction form."""
    return typical_student(read_table(spark, data_dir, "students"))


def placed_salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary histogram of placed students: 30 bins from minimum to maximum, including empty bins."""
    return salary_histogram(read_table(spark, data_dir, "students"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap correlations. A value is null if either column is constant over pairwise-complete rows."""
    return numeric_correlations(read_table(spark, data_dir, "students"))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students in 2D bins of 0.25 CGPA by 2 skill points, so the scatter plot scales to any dataset size."""
    in_range = " AND ".join(
        is_allowed(field) for field in INPUTS if field.name in _SCATTER_AXES
    )
    return (
        read_table(spark, data_dir, "students")
        .filter(f"{in_range} AND {HAS_STATUS}")
        .groupBy(
            named(
                cgpa_cell="int(floor(cgpa * 4))",
                skill_cell="int(floor(technical_skill_score / 2))",
            )
        )
        .agg(
            *named(
                n_placed="count_if(placement_status = 1)",
                n_not_placed="count_if(placement_status = 0)",
            )
        )
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic uniform sample of students with finite values on both scatter plot axes."""
    finite_df = read_table(spark, data_dir, "students").filter(
        " AND ".join(map(is_finite, _SCATTER_AXES))
    )
    return uniform_sample(scatter_points(finite_df), "student_id", size)


def placed_salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute placed students' salary mean and exact quartiles: overall, by gender and by extracurricular activity."""
    segments = {"all": "'all'"} | {
        name: choice_or_default(name, choices, "Unknown")
        for name, choices in CATEGORIES.items()
    }
    segments_expr = array(
        struct(segment_by=literal(name), segment_value=value)
        for name, value in segments.items()
    )
    placed_df = read_table(spark, data_dir, "students").filter(PLACED_WITH_SALARY)
    return _salary_summary(
        placed_df.selectExpr(f"inline({segments_expr})", _SALARY),
        "segment_by",
        "segment_value",
    )


def approx_input_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of each numeric input and of placed students' salaries (relative rank error 0.001)."""
    columns = {name: finite_or_null(name) for name in NUMERIC_INPUTS} | {
        _SALARY: f"IF({PLACED_WITH_SALARY}, {_SALARY}, NULL)"
    }
    students = read_table(spark, data_dir, "students")
    quartiles = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    return summarise_columns(
        students,
        columns,
        lambda df: approx_quantiles(df, ["column_no"], "value", quartiles),
    )


def _salary_summary(placed_df: DataFrame, *keys: str) -> DataFrame:
    mean_expr = f"sum({_SALARY} * n) / sum(n)"
    return exact_quantiles(
        placed_df, keys, _SALARY, _QUARTILES, n_salaries="sum(n)", salary_mean=mean_expr
    )
