"""Jobs that publish the tables for the dataset overview page."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.sql import literal, named
from cohortlens.plans import overview
from cohortlens.schema import TABLE_SCHEMAS
from cohortlens.session import run_in_parallel, resolve_output_folder, create_small_df
from cohortlens.sources.datasets import (
    dataset_candidates,
    first_existing,
    read_students,
)
from cohortlens.sources.store import Table

_CHARTS = {
    "form_defaults": overview.typical_student,
    "correlations": overview.numeric_correlations,
    "salary_histogram": overview.salary_histogram,
    "scatter": overview.scatter_points,
    "label_counts": overview.label_counts,
}
_CARD_TEXTS = {
    "total_records_text": "format_number(total_records, 0)",
    "placement_rate_text": "format_number(placement_rate_pct, '0.00') || '%'",
    "avg_salary_overall_text": "format_number(avg_salary_overall, '0.00') || ' LPA'",
    "avg_salary_placed_text": "format_number(avg_salary_placed, '0.00') || ' LPA'",
}


def publish_overview(
    spark: SparkSession, candidate_paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Profile the first dataset that exists and return the ``cards`` table, with the source in ``dataset_path``.

    If no dataset exists, the cards show dashes, the charts are empty and the form uses its fixed defaults.
    """
    path = first_existing(spark, candidate_paths)
    students = (
        read_students(spark, path)
        if path
        else create_small_df(spark, [], TABLE_SCHEMAS["students"])
    )

    def publish_table(name: str, transform: Callable[[DataFrame], DataFrame]) -> Table:
        return Table(spark, f"{output_dir}/{name}").replace(transform(students))

    transforms = {**_CHARTS, "cards": partial(_format_cards, path)}
    return run_in_parallel(
        spark,
        *(
            partial(publish_table, name, transform)
            for name, transform in transforms.items()
        ),
    )[-1].read()


def _format_cards(path: str | None, students: DataFrame) -> DataFrame:
    text_exprs = {
        name: f"coalesce({expr if path else 'NULL'}, '-')"
        for name, expr in _CARD_TEXTS.items()
    }
    return overview.cards(students).select(
        "*", *named(**text_exprs, dataset_path=f"string({literal(path)})")
    )


def dataset_overview_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the overview of a data directory's students and return the unrounded summary metrics."""
    cards = publish_overview(
        spark, dataset_candidates(data_dir), resolve_output_folder(spark, output_dir)
    )
    return cards.drop("dataset_path", *_CARD_TEXTS)
