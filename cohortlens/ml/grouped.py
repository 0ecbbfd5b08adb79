"""Fit one logistic placement model per group of students, for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.features import feature_value
from cohortlens.functions.sql import array, literal, named
from cohortlens.ml.newton import NewtonSolver, compute_loss_terms, build_design_matrix
from cohortlens.ml.training_set import Moments, array_sum, to_matrix
from cohortlens.operators.encoding import scale_expr
from cohortlens.schema import INDICATORS, NUMERIC_INPUTS
from cohortlens.session import BYTES_PER_KEY, broadcast_if_small, cached, checkpoint

BLOCK_ROWS = 65_536
TOLERANCE = 1e-7
MAX_STEPS = 100

_FEATURES = (*NUMERIC_INPUTS, *INDICATORS)
_IS_NUMERIC = np.arange(len(_FEATURES)) < len(NUMERIC_INPUTS)
_FITTED_SCHEMA = "group_id bigint, n_students bigint, centre array<double>, spread array<double>, weights array<double>"


def fit_logistic_per_group(
    labelled_df: DataFrame, group_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Fit an L2-regularised model, with its own feature scaling, for each value of the bigint column ``group_col``.

    Null and single-class groups are skipped. A group of at most ``block_rows`` students is fitted in one task.
    Larger groups are salted into blocks of about that size and fitted with distributed Newton steps.
    """
    values = array([*map(feature_value, _FEATURES), "double(placement_status)"])
    rows = labelled_df.where(f"{group_col} IS NOT NULL").select(
        "student_id", *named(group_id=group_col, values=values)
    )
    group_sizes_df = rows.groupBy("group_id").agg(
        *named(n_blocks=f"ceil(count(*) / {block_rows})")
    )
    large_groups_df = checkpoint(group_sizes_df.where("n_blocks > 1"))
    n_large_groups = large_groups_df.count()
    large_groups_df = broadcast_if_small(
        large_groups_df, BYTES_PER_KEY * n_large_groups
    )

    fitted_df = (
        rows.join(large_groups_df, "group_id", "left_anti")
        .groupBy("group_id")
        .applyInArrow(_fit_small_group, _FITTED_SCHEMA)
    )
    if n_large_groups:
        fitted_df = fitted_df.unionByName(
            _fit_large_groups(rows.join(large_groups_df, "group_id")).select(
                fitted_df.columns
            )
        )
    coefficient_cols = named(
        feature=array(map(literal, [*_FEATURES, "intercept"])),
        centre="array_append(centre, 0D)",
        spread="array_append(spread, 1D)",
        weight="weights",
    )
    return (
        fitted_df.select(
            F.col("group_id").alias(group_col), "n_students", *coefficient_cols
        )
        .selectExpr(
            group_col,
            "n_students",
            "inline(arrays_zip(feature, centre, spread, weight))",
        )
        .select(group_col, "feature", "n_students", "centre", "spread", "weight")
    )


def _fit_small_group(rows: pa.Table) -> pa.Table:
    matrix = to_matrix(rows.sort_by("student_id")["values"].combine_chunks())
    moments = Moments.of(matrix)
    centre = np.where(_IS_NUMERIC, moments.mean[:-1], 0.0)
    scale = np.where(_IS_NUMERIC, moments.spread[:-1], 1.0)
    solver = NewtonSolver(
        np.zeros(matrix.shape[1]),
        False,
        TOLERANCE,
        MAX_STEPS,
        done=not moments.target_varies,
    )
    weights = solver.finish_on(
        build_design_matrix(matrix[:, :-1], centre, scale), matrix[:, -1], 1.0
    )
    fitted = {
        "n_students": [moments.n],
        "centre": [centre],
        "spread": [scale],
        "weights": [weights],
    }
    return pa.table({"group_id": rows["group_id"][:1], **fitted}).slice(
        0, int(moments.target_varies)
    )


def _fit_large_groups(rows: DataFrame) -> DataFrame:
    """Fit all large groups together, keeping solver state in a checkpointed DataFrame with one row per group."""
    columns = [f"values[{i}]" for i in range(len(_FEATURES) + 1)]
    zeros = f"array_repeat(0D, {len(columns)})"
    initial_state_cols = named(
        n_students="count(*)",
        both_classes=f"min({columns[-1]}) < max({columns[-1]})",
        centre=array(
            f"avg({column})" if is_numeric else "0D"
            for column, is_numeric in zip(columns, _IS_NUMERIC)
        ),
        spread=array(
            scale_expr(column) if is_numeric else "1D"
            for column, is_numeric in zip(columns, _IS_NUMERIC)
        ),
        weights=zeros,
        best_weights=zeros,
        best_objective="double('inf')",
        steps_left=str(MAX_STEPS),
        done="false",
    )
    state_df = checkpoint(
        rows.groupBy("group_id", "n_blocks")
        .agg(*initial_state_cols)
        .where("both_classes")
    )

    block_key = ["group_id", "block_no"]
    salted_df = rows.select(
        "*", *named(block_no="pmod(xxhash64(student_id), n_blocks)")
    )
    with cached(
        salted_df.groupBy(block_key).agg(
            *named(matrix="flatten(sort_array(collect_list(values)))")
        )
    ) as blocks_df:
        while not state_df.where("NOT done").isEmpty():
            block_state_df = state_df.where("NOT done").selectExpr(
                "*", "explode(sequence(0L, n_blocks - 1)) AS block_no"
            )
            terms = F.arrow_udf(_compute_block_terms, "array<double>")(
                "matrix", "centre", "spread", "weights"
            )
            group_terms_df = (
                blocks_df.join(block_state_df, block_key)
                .select("group_id", terms.alias("terms"))
                .groupBy("group_id")
                .agg(array_sum("terms"))
            )
            state_df = checkpoint(
                state_df.join(group_terms_df, "group_id", "left").mapInPandas(
                    _step_optimizers, state_df.schema.toNullable()
                )
            )
    return state_df


def _compute_block_terms(
    matrices: pa.Array, centres: pa.Array, spreads: pa.Array, weightings: pa.Array
) -> pa.Array:
    terms = []
    for row in zip(matrices, centres, spreads, weightings):
        values, centre, scale, weights = (item.values.to_numpy() for item in row)
        matrix = values.reshape(-1, len(weights))
        terms.append(
            compute_loss_terms(
                build_design_matrix(matrix[:, :-1], centre, scale),
                matrix[:, -1],
                1.0,
                weights,
            )
        )
    return pa.array(terms, pa.list_(pa.float64()))


def _step_optimizers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    state_fields = ("weights", "steps_left", "best_weights", "best_objective", "done")
    for batch in batches:
        groups = batch.to_dict("records")
        for group in groups:
            terms = group.pop("terms")
            if not group["done"]:
                solver = NewtonSolver(
                    l1=False,
                    tolerance=TOLERANCE,
                    **{name: group[name] for name in state_fields},
                ).advance(terms)
                group.update({name: getattr(solver, name) for name in state_fields})
        yield pd.DataFrame(groups)
