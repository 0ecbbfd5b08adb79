"""Data quality checks: value ranges, CSV ingestion, and drift between prediction requests and training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.experiments import EXPERIMENTS
from cohortlens.functions.csv_fields import VALUE_KINDS, value_kind
from cohortlens.functions.sql import array, literal, named, struct, utc_date
from cohortlens.functions.validity import (
    INPUT_ERRORS,
    VALID_WITH_STATUS,
    is_allowed,
    missing_to_null,
)
from cohortlens.ml.cohorts import exclusion_reason_expr
from cohortlens.operators.encoding import scale_expr
from cohortlens.operators.statistics import summary_rows
from cohortlens.schema import INPUTS, NUMERIC_INPUTS, OUTCOMES, Field
from cohortlens.sources.csv_exports import (
    EXPECTED_NAMES,
    REJECT_REASONS,
    data_lines,
    file_headers,
    parse_lines,
)
from cohortlens.sources.tables import read_requests, read_table


def input_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, below-range, above-range, unknown and valid values per student input and outcome column."""
    return summary_rows(
        read_table(spark, data_dir, "students"),
        map(_build_violation_aggregates, (*INPUTS, *OUTCOMES)),
    )


def _build_violation_aggregates(field: Field) -> dict[str, str]:
    value = missing_to_null(field)
    violation_counts = {
        "n_below": "0L" if field.low is None else f"count_if({value} < {field.low})",
        "n_above": "0L" if field.high is None else f"count_if({value} > {field.high})",
        "n_unknown": f"count_if(NOT {is_allowed(field)})" if field.choices else "0L",
    }
    return {
        "column_name": literal(field.name),
        "n_missing": f"count(*) - count({value})",
        **violation_counts,
        "n_ok": " - ".join([f"count({value})", *violation_counts.values()]),
    }


def set_aside_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students that would be excluded from training, by task and exclusion reason."""
    students = read_table(spark, data_dir, "students").select(
        "*", *named(**INPUT_ERRORS)
    )
    reasons = array(
        struct(task=literal(experiment.task), reason=exclusion_reason_expr(experiment))
        for experiment in EXPERIMENTS
    )
    excluded_df = students.selectExpr(f"inline({reasons})").filter("reason IS NOT NULL")
    return excluded_df.groupBy("task", "reason").agg(*named(n_students="count(*)"))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, rejected lines (by first failed check) and missing expected columns per CSV file."""
    lines = read_table(spark, data_dir, "student_csv_lines")
    headers = file_headers(lines)
    count_exprs = {
        "n_data_lines": "count(*)",
        "n_accepted": "count_if(reason IS NULL)",
        **{
            f"n_{reason}": f"count_if(reason = {literal(reason)})"
            for reason in REJECT_REASONS
        },
    }
    line_counts = (
        parse_lines(lines, headers).groupBy("file_id").agg(*named(**count_exprs))
    )
    expected_cols = array(map(literal, EXPECTED_NAMES))
    return headers.join(line_counts, "file_id", "left").select(
        "file_id",
        *named(**{name: f"coalesce({name}, 0L)" for name in count_exprs}),
        *named(
            n_absent_columns=f"size(array_except({expected_cols}, coalesce(names, array())))"
        ),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, and classify each column as numeric or categorical.

    Lines with the wrong field count and repeated headers are ignored. Nulls never cause a string type to be inferred.
    """
    lines = read_table(spark, data_dir, "student_csv_lines")
    headers = file_headers(lines)
    type_counts = (
        data_lines(lines, headers, header="header", n_columns="size(names)")
        .selectExpr(
            "file_id",
            "posexplode(IF(size(fields) = n_columns AND content != header, fields, NULL))",
        )
        .selectExpr("file_id", "pos", f"{value_kind('col')} AS kind")
        .groupBy("file_id", "pos")
        .agg(
            *named(
                **{
                    f"n_{kind}": f"count_if(kind = {literal(kind)})"
                    for kind in VALUE_KINDS
                }
            )
        )
    )
    type_cols = named(
        inferred_type="IF(n_text > 0, 'string', IF(n_integer > 0 AND n_fraction = 0, 'integer', 'double'))",
        feature_kind="IF(n_text > 0, 'categorical', 'numeric')",
    )
    count_cols = named(
        **{f"n_{kind}": f"coalesce(n_{kind}, 0L)" for kind in VALUE_KINDS}
    )
    return (
        headers.selectExpr("file_id", "posexplode(names) AS (pos, column_name)")
        .join(type_counts, ["file_id", "pos"], "left")
        .select("file_id", *named(column_no="pos + 1"), "column_name", *count_cols)
        .select("*", *type_cols)
    )


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standardised mean shift of valid requests from the training data, per UTC month and numeric input."""
    training_stats = summary_rows(
        read_table(spark, data_dir, "students").filter(VALID_WITH_STATUS),
        (
            {
                "column_name": literal(name),
                "training_mean": f"avg({name})",
                "training_std": f"IF(min({name}) = max({name}), 0D, stddev_pop({name}))",
                "spread": scale_expr(name),
            }
            for name in NUMERIC_INPUTS
        ),
    )
    requests = (
        read_requests(spark, data_dir)
        .filter("submitted_at IS NOT NULL")
        .select(
            "request_id",
            *named(request_month=f"trunc({utc_date('submitted_at')}, 'month')"),
            *NUMERIC_INPUTS,
        )
        .distinct()
    )
    request_aggs = (
        {
            "column_name": literal(name),
            "n_requests": "count(*)",
            "request_mean": f"avg({name})",
        }
        for name in NUMERIC_INPUTS
    )
    # Safe to broadcast: the training statistics have one row per input, regardless of the number of students.
    return (
        summary_rows(requests, request_aggs, ["request_month"])
        .join(F.broadcast(training_stats), "column_name")
        .selectExpr(
            "request_month",
            "column_name",
            "n_requests",
            "request_mean",
            "training_mean",
            "training_std",
            "try_divide(request_mean - training_mean, spread) AS mean_shift",
        )
    )
