"""Preprocessing that is fitted on one DataFrame and applied to another: scaling, indicators and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from cohortlens.functions.features import feature_value
from cohortlens.functions.sql import array, literal, named
from cohortlens.operators.ordering import with_rank
from cohortlens.operators.skew import lookup_join
from cohortlens.operators.statistics import summarise_columns
from cohortlens.schema import FEATURE_SETS, INDICATORS


class ColumnKinds(NamedTuple):
    numeric: list[str]
    categorical: list[str]


def classify_columns(df: DataFrame) -> ColumnKinds:
    """Classify columns as numeric or categorical by data type. Columns of other types are omitted."""
    return ColumnKinds(
        [field.name for field in df.schema if isinstance(field.dataType, NumericType)],
        [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (StringType, BooleanType))
        ],
    )


def scale_expr(value: str) -> str:
    """Return the SQL aggregate for the scaling divisor: population standard deviation, or 1 for a constant column."""
    return f"IF(min({value}) = max({value}), 1D, stddev_pop({value}))"


def compute_scaling_stats(students_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_students``, ``centre`` and ``spread`` for each ``feature`` in one pass, even for empty input."""
    agg_exprs = named(
        n_students="count(value)", centre="avg(value)", spread=scale_expr("value")
    )
    columns = {feature: feature_value(feature) for feature in features}
    stats_df = summarise_columns(
        students_df,
        columns,
        lambda values_df: values_df.groupBy("column_no").agg(*agg_exprs),
    )
    return stats_df.withColumnRenamed("column_name", "feature")


class Preprocessing(NamedTuple):
    """Fitted parameters for building a feature vector, where each feature becomes ``(value - centre) / spread``."""

    features: tuple[str, ...]
    centre: tuple[float, ...]
    spread: tuple[float, ...]

    @classmethod
    def fit(
        cls, students_df: DataFrame, feature_set: str, scaled: bool
    ) -> Preprocessing | None:
        """Fit on valid students, or return None if the input is empty.

        The vector holds the set's numeric features, standardised for linear models and raw for trees, then
        one unscaled indicator per category that occurs among the students.
        """
        numeric = FEATURE_SETS[feature_set]
        stats_df = compute_scaling_stats(
            students_df, [*numeric, *INDICATORS] if scaled else INDICATORS
        )
        stats = {row.feature: row for row in stats_df.collect()}
        if not stats[INDICATORS[0]].n_students:
            return None
        numeric_params = [
            (f, stats[f].centre, stats[f].spread or 1.0) if scaled else (f, 0.0, 1.0)
            for f in numeric
        ]
        indicator_params = [
            (indicator, 0.0, 1.0)
            for indicator in INDICATORS
            if stats[indicator].centre > 0
        ]
        return cls(*zip(*numeric_params, *indicator_params))

    @property
    def vector(self) -> str:
        """The SQL expression that builds a row's feature vector."""
        return array(
            (
                value
                if (centre, scale) == (0, 1)
                else f"({value} - {literal(centre)}) / {literal(scale)}"
            )
            for value, centre, scale in zip(
                map(feature_value, self.features), self.centre, self.spread
            )
        )


def with_one_hot(
    df: DataFrame, train_df: DataFrame, row_id: str, **columns: str
) -> DataFrame:
    """Add a one-hot array for each ``output=input`` keyword, using the input's sorted categories in ``train_df``.

    Null and unseen values encode as all zeros. Free text can produce an unbounded vocabulary, so it is kept as a
    DataFrame. It is broadcast if its measured size is small; otherwise skewed values are salted by ``row_id``.
    """
    categories_df = (
        train_df.unpivot([], list(columns.values()), "_column", "_text")
        .dropna()
        .distinct()
    )
    vocabulary_df = with_rank(categories_df, ["_column"], ["_text"], "_slot")
    cardinalities = dict(vocabulary_df.groupBy("_column").count().collect())
    for output_col, input_col in columns.items():
        n = cardinalities.get(input_col, 0)
        index_df = vocabulary_df.filter(F.col("_column") == input_col).select(
            F.col("_text").alias(input_col), "_slot"
        )
        one_hot_expr = f"concat(array_repeat(0, _slot - 1), array(1), array_repeat(0, {n} - _slot))"
        df = lookup_join(df, index_df, input_col, row_id, "left").select(
            *df.columns,
            *named(
                **{
                    output_col: f"IF(_slot IS NULL, array_repeat(0, {n}), {one_hot_expr})"
                }
            ),
        )
    return df
