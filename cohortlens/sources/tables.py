"""Readers for a data folder's input tables, each stored as ``<name>.parquet``: one file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.validity import ALL_INPUTS_ALLOWED
from cohortlens.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_requests(
    spark: SparkSession, data_dir: str, where: str = ALL_INPUTS_ALLOWED
) -> DataFrame:
    """Read prediction requests, by default only the valid ones.

    Duplicates are not removed. They are exact copies, so callers deduplicate after pruning columns.
    """
    return read_table(spark, data_dir, "prediction_requests").filter(where)


def read_predictions(
    spark: SparkSession, data_dir: str, name: str, *columns: str, where: str
) -> DataFrame:
    """Read, filter and deduplicate predictions. Duplicates are exact copies, so only selected columns are shuffled."""
    return (
        read_table(spark, data_dir, name)
        .filter(where)
        .selectExpr("run_id", "student_id", *columns)
        .distinct()
    )
