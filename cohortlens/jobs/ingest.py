"""Jobs that ingest CSV exports into a typed table and validate prediction requests before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.features import TRAINING_FORMULAS
from cohortlens.functions.sql import named
from cohortlens.functions.validity import INPUT_ERRORS, IS_VALID, ALL_INPUTS_ALLOWED
from cohortlens.schema import INPUT_NAMES
from cohortlens.session import cached, run_in_parallel, resolve_output_folder
from cohortlens.sources.csv_exports import (
    DELIVERY_ORDER,
    EXPECTED_NAMES,
    LINE_KEY,
    file_headers,
    parse_lines,
    read_csv_lines,
    rejected_lines,
)
from cohortlens.sources.store import Table
from cohortlens.sources.tables import read_table


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append well-formed lines, with derived features, to ``students`` and malformed lines to ``quarantine``.

    Out-of-range values are kept and flagged by ``is_valid``. Previously ingested lines are skipped.
    """
    spark = lines.sparkSession
    students = Table(spark, f"{output_dir}/students")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    with cached(parse_lines(lines, file_headers(lines))) as parsed:
        derived_cols = named(is_valid=IS_VALID, **TRAINING_FORMULAS)
        typed = parsed.filter("reason IS NULL").select(
            *DELIVERY_ORDER, *EXPECTED_NAMES, *derived_cols
        )
        run_in_parallel(
            spark,
            lambda: students.append_new(typed, LINE_KEY),
            lambda: quarantine.append_new(rejected_lines(parsed), LINE_KEY),
        )
    return students.read()


def ingest_csv_folder(spark: SparkSession, csv_path: str, output_dir: str) -> DataFrame:
    """Load a CSV file or directory into the typed student table."""
    return ingest_lines(read_csv_lines(spark, csv_path), output_dir)


def student_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into the typed student table and return its rows without the derived features."""
    lines = read_table(spark, data_dir, "student_csv_lines")
    return ingest_lines(lines, resolve_output_folder(spark, output_dir)).drop(
        "delivered_at", *TRAINING_FORMULAS
    )


def quarantine_requests(requests: DataFrame, output_dir: str) -> Table:
    """Write requests that fail validation to ``invalid_requests``, listing their missing and disallowed inputs."""
    invalid = (
        requests.filter(f"NOT {IS_VALID}").select("request_id", *INPUT_NAMES).distinct()
    )
    with_errors = invalid.select("*", *named(**INPUT_ERRORS))
    return Table(requests.sparkSession, f"{output_dir}/invalid_requests").replace(
        with_errors
    )


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split requests into ``valid_requests`` and ``invalid_requests``, and return each validation result."""
    output_dir = resolve_output_folder(spark, output_dir)
    requests = read_table(spark, data_dir, "prediction_requests")
    accepted = (
        requests.filter(ALL_INPUTS_ALLOWED)
        .select("request_id", *INPUT_NAMES)
        .distinct()
    )
    valid, invalid = run_in_parallel(
        spark,
        lambda: Table(spark, f"{output_dir}/valid_requests").replace(accepted).read(),
        lambda: quarantine_requests(requests, output_dir).read(),
    )
    valid_results = valid.select(
        "request_id", *named(is_valid="true", missing_inputs="''", rejected_inputs="''")
    )
    return valid_results.union(
        invalid.selectExpr("request_id", "false", "missing_inputs", "rejected_inputs")
    )
