"""Hyperparameter search analysis from stored fold scores: best candidates, search spaces and parameter effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.experiments import CLASSIFICATION, EXPERIMENTS, N_FOLDS
from cohortlens.functions.csv_fields import is_decimal
from cohortlens.functions.sql import named, is_in
from cohortlens.functions.validity import is_finite
from cohortlens.ml.settings import UNLIMITED_DEPTHS
from cohortlens.ml.spaces import FULL_GRIDS, NARROWINGS
from cohortlens.operators.ordering import first_by
from cohortlens.session import create_small_df
from cohortlens.sources.tables import read_table

SEARCH_KEY = ("run_id", "search_stage")
# Scores that are equal after rounding to this many decimal places are tied.
SCORE_DECIMALS = 9
CANDIDATES_PER_CHUNK = 100_000

_FOLD_SUM = " + ".join(f"get({{scores}}, {fold})" for fold in range(N_FOLDS))
# The sum is finite only if every fold has a finite score.
_HAS_ALL_FOLD_SCORES = f"size(fold_scores) = {N_FOLDS} AND {is_finite(_FOLD_SUM.format(scores='fold_scores'))}"


def search_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters of each grid and trial search, with total and completed candidate counts."""
    candidates = _read_scored_candidates(spark, data_dir)
    # Duplicates can't change the best candidate, so deduplicate only for the counts, without the wide params column.
    counts = (
        candidates.select(
            *SEARCH_KEY, "candidate_no", *named(complete=_HAS_ALL_FOLD_SCORES)
        )
        .distinct()
        .groupBy(*SEARCH_KEY)
        .agg(*named(n_candidates="count(*)", n_complete="count_if(complete)"))
    )
    best_cols = named(
        best_candidate_no="candidate_no",
        best_score="mean_score",
        best_params="array_join(transform(sort_array(params), p -> concat(p.param_name, '=', p.param_value)), ', ')",
    )
    return counts.join(
        _select_best_candidates(candidates), list(SEARCH_KEY), "left"
    ).select(*counts.columns, *best_cols)


def narrowed_trial_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trial bounds around each classification run's best grid candidate, using the same rules as training."""
    rules = create_small_df(
        spark,
        [
            {"model_name": model_name, "param_name": name, **rule._asdict()}
            for model_name, rules_by_param in NARROWINGS.items()
            for name, rule in rules_by_param.items()
        ],
        "model_name string, param_name string, down int, up int, floor double, ceiling double, step int, "
        "unlimited_as int",
    )
    runs = read_table(spark, data_dir, "tracked_runs").filter(
        F.col("experiment") == CLASSIFICATION.name
    )
    is_unlimited = f"unlimited_as IS NOT NULL AND {is_in('param_value', map(str, UNLIMITED_DEPTHS))}"
    best_value = f"CASE WHEN {is_unlimited} THEN unlimited_as WHEN {is_decimal('param_value')} THEN double(param_value) END"
    bounds = named(
        low_bound="greatest(IF(step IS NULL, won / down, won - down), floor)",
        high_bound="least(IF(step IS NULL, won * up, won + up), ceiling)",
        step_size="step",
        allows_unlimited="unlimited_as IS NOT NULL",
    )
    return (
        _select_best_candidates(_read_grid_candidates(spark, data_dir))
        .join(runs, "run_id")
        .selectExpr("run_id", "model_name", "inline(params)")
        .join(F.broadcast(rules), ["model_name", "param_name"])
        .select("*", *named(won=best_value))
        .filter("won IS NOT NULL")
        .select("run_id", "param_name", *bounds)
    )


def pending_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-grid candidates that each interrupted or reduced grid search has not yet scored."""
    grid_rows = [
        {
            "experiment": experiment.name,
            "model_name": model_name,
            "candidate_no": candidate_no,
            "params_text": ", ".join(
                f"{name}={value}" for name, value in params.items()
            ),
        }
        for experiment in EXPERIMENTS
        for model_name, grid in FULL_GRIDS[experiment.task].items()
        for candidate_no, params in grid.candidates().items()
    ]
    grids = create_small_df(
        spark,
        grid_rows,
        "experiment string, model_name string, candidate_no int, params_text string",
    )
    # Collect only candidate numbers that exist in some grid, to bound the size of each run's sets.
    in_grid_range = (
        f"candidate_no BETWEEN 0 AND {max(row['candidate_no'] for row in grid_rows)}"
    )
    progress_aggs = named(
        tried=f"collect_set(candidate_no) FILTER (WHERE {in_grid_range})",
        scored=f"collect_set(candidate_no) FILTER (WHERE {in_grid_range} AND {_HAS_ALL_FOLD_SCORES})",
    )
    return (
        _read_grid_candidates(spark, data_dir)
        .groupBy("run_id")
        .agg(*progress_aggs)
        .join(read_table(spark, data_dir, "tracked_runs"), "run_id")
        .join(F.broadcast(grids), ["experiment", "model_name"])
        .filter("NOT array_contains(scored, candidate_no)")
        .selectExpr(
            "run_id",
            "candidate_no",
            "params_text",
            "array_contains(tried, candidate_no) AS was_tried",
        )
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each hyperparameter value scored best in a grid search, and its gap to the best score."""
    candidates = (
        _read_grid_candidates(spark, data_dir)
        .filter(_HAS_ALL_FOLD_SCORES)
        .selectExpr(
            "run_id",
            f"candidate_no DIV {CANDIDATES_PER_CHUNK} AS chunk",
            "candidate_no",
            "params",
            "score",
        )
    )
    # Salt the join key with the chunk number to avoid skew: a very large search is spread over many tasks.
    best_scores = (
        candidates.groupBy("run_id")
        .agg(*named(best_score="max(score)", chunks="collect_set(chunk)"))
        .join(
            read_table(spark, data_dir, "tracked_runs").filter(
                "model_name IS NOT NULL"
            ),
            "run_id",
        )
        .selectExpr(
            "run_id",
            "explode(chunks) AS chunk",
            "experiment",
            "model_name",
            "best_score",
        )
    )
    return (
        candidates.distinct()
        .join(best_scores, ["run_id", "chunk"])
        .selectExpr(
            "experiment", "model_name", "inline(params)", "best_score - score AS gap"
        )
        .groupBy("experiment", "model_name", "param_name", "param_value")
        .agg(
            *named(
                n_candidates="count(*)",
                n_best="count_if(gap = 0)",
                mean_gap="avg(gap)",
                max_gap="max(gap)",
            )
        )
    )


def _read_scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read search candidates and add ``mean_score`` (independent of fold order) and its rounded value, ``score``."""
    return (
        read_table(spark, data_dir, "search_candidates")
        .select("*", *named(sorted_scores="sort_array(fold_scores)"))
        .select(
            "*",
            *named(
                mean_score=f"({_FOLD_SUM.format(scores='sorted_scores')}) / {N_FOLDS}"
            ),
        )
        .select("*", *named(score=f"round(mean_score, {SCORE_DECIMALS})"))
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select the highest-scoring completed candidate per search, breaking ties by lowest ``candidate_no``."""
    completed_df = candidates.filter(_HAS_ALL_FOLD_SCORES).select(
        *SEARCH_KEY, "candidate_no", "params", "mean_score", "score"
    )
    return first_by(completed_df, SEARCH_KEY, ["-score", "candidate_no"])


def _read_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scored_candidates(spark, data_dir).filter("search_stage = 'grid'")
