"""Train random forests and boosted trees for all candidates and folds of a search at once, each on all its rows.

MLlib runs one Spark job per tree level and fit, about 90,000 for a five-trial search of the salary models. Here a
single job aggregates the next level's histograms for every fit. If the data fits in one block, no cross-task
aggregation is needed, so each fit runs in its own task on a copy of the block. Both strategies produce the same trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from cohortlens.experiments import CLASSIFICATION, FOREST, GBT_LEAF, N_FOLDS
from cohortlens.ml.binned import BinnedRows, FitProblem, build_binned_blocks
from cohortlens.ml.blocks import BLOCK_STORAGE
from cohortlens.ml.boosting import fit_boosted_trees
from cohortlens.ml.deep_forests import count_nodes, deep_trees
from cohortlens.ml.forests import grow_forests
from cohortlens.ml.growing import (
    FOREST_TREES_PER_BATCH,
    FittedTrees,
    TreeParams,
    Sample,
    grow_trees,
    grow_group,
)
from cohortlens.ml.model_store import LargeForest
from cohortlens.ml.models import TreeModel, compute_output_score_terms
from cohortlens.ml.newton import sigmoid
from cohortlens.ml.settings import FitSpec, get_covering_settings
from cohortlens.ml.training_set import RowBlock, TrainingSet, to_lists
from cohortlens.ml.trees import MAX_MODEL_NODES, Trees, check_broadcast_size

# Number of boosting rounds between checkpoints of the binned rows and their scores.
ROUNDS_PER_CHECKPOINT = 20
# Deep forests with more nodes than this are stored in a table instead of being collected to the driver.
MAX_COLLECTED_NODES = 500_000

_BINNED_SCHEMA = "fit_no int, draw array<bigint>, fold_no array<int>, target array<double>, codes binary"
_TREES_SCHEMA = "roots array<int>, feature array<int>, threshold array<double>, left array<int>, value array<double>"


def fit_ensembles(
    data: TrainingSet, specs: Sequence[FitSpec]
) -> list[TreeModel | LargeForest]:
    """Train forests and boosted trees in parallel, returning one model per spec."""
    problems, models = {
        fit_no: _build_problem(data, spec) for fit_no, spec in enumerate(specs)
    }, {}
    for fit_no, spec in enumerate(specs):
        cached_trees = data.refits.get(spec.family)
        if (
            cached_trees
            and spec.left_out is None
            and spec["n_estimators"] <= len(cached_trees.roots)
        ):
            models[fit_no] = problems.pop(fit_no).model(cached_trees)
        elif spec.is_deep_forest:
            models[fit_no] = _fit_deep_forest(data, problems.pop(fit_no))
    for batch in _batch_problems(data, problems):
        if data.n_blocks != 1:
            trees = {
                fit_no: fitted.trees
                for fit_no, fitted in _train_data_parallel(data.rows, batch).items()
            }
        else:
            trees = _train_task_parallel(data.rows, batch)
        models |= {
            fit_no: problem.model(trees[fit_no]) for fit_no, problem in batch.items()
        }
    return [models[fit_no] for fit_no in range(len(specs))]


def validate_ensembles(
    data: TrainingSet, families: Sequence[Sequence[FitSpec]]
) -> list[np.ndarray]:
    """Return each spec's ``compute_score_terms`` on its validation fold, training only one model per family.

    Boosting needs one scan per level regardless of how many fits share it. Each boosted family is therefore also
    fitted on all rows during its cross-validation scans, which avoids repeating them to refit the best candidate.
    """
    specs = [
        replace(
            family[0], settings={**family[0].settings, **get_covering_settings(family)}
        )
        for family in families
    ]

    def score_block(
        batch: Mapping[int, FitProblem],
        fitted: Mapping[int, FittedTrees],
        block: RowBlock,
    ) -> Iterator[tuple]:
        bin_indices = _codes(block, batch.values())
        for fit_no, problem in batch.items():
            is_validation = block.fold_no == problem.view.left_out
            totals = _sum_tree_predictions(
                families[fit_no],
                [(0, fitted[fit_no])],
                bin_indices[problem.binning][is_validation],
            )
            yield fit_no, _terms(
                problem, families[fit_no], totals, block.values[is_validation, -1]
            )

    problems, score_terms = {
        fit_no: _build_problem(data, spec) for fit_no, spec in enumerate(specs)
    }, {}
    if data.n_blocks != 1:
        for fit_no, spec in enumerate(specs):
            if spec.is_deep_forest:
                score_terms[fit_no] = _validate_deep_forest(
                    data, problems.pop(fit_no), families[fit_no]
                )
        boosted = {
            spec.family: replace(spec, left_out=None)
            for spec in specs
            if spec.model_name != FOREST
        }
        refits = {
            fit_no: _build_problem(data, spec)
            for fit_no, spec in enumerate(boosted.values(), len(specs))
        }
        for batch in _batch_problems(data, problems | refits):
            fitted = _train_data_parallel(data.rows, batch)
            data.refits |= {
                batch.pop(fit_no).fit.family: fitted.pop(fit_no).trees
                for fit_no in refits
                if fit_no in batch
            }
            score_terms |= data.sums(partial(score_block, batch, fitted))
    elif specs:

        def validate(rows: pa.Table) -> pa.Table:
            fit_no = rows["fit_no"][0].as_py()
            (sample, bin_indices, y), params = (
                _split_train_validation(problems[fit_no], rows),
                problems[fit_no].recipe,
            )
            # Forest trees are discarded after scoring, so memory does not limit the forest size.
            growers = (
                map(partial(grow_group, params), params.groups)
                if params.is_forest
                else [grow_trees(params)]
            )
            totals = _sum_tree_predictions(
                families[fit_no],
                zip(params.groups, map(sample.finish, growers)),
                bin_indices,
            )
            return pa.table(
                {
                    "fit_no": [fit_no],
                    "terms": [_terms(problems[fit_no], families[fit_no], totals, y)],
                }
            )

        score_terms = dict(
            _replicate_per_fit(data.rows, problems)
            .applyInArrow(validate, "fit_no bigint, terms array<double>")
            .collect()
        )
    return [
        np.reshape(score_terms.get(fit_no, np.zeros(2 * len(family))), (-1, 2))
        for fit_no, family in enumerate(families)
    ]


def _sum_tree_predictions(
    family: Sequence[FitSpec],
    groups: Iterable[tuple[int, FittedTrees]],
    bin_indices: np.ndarray,
) -> np.ndarray:
    """Sum the predictions of each spec's trees per row. Each group is paired with the index of its first tree."""
    totals = np.zeros((len(family), len(bin_indices)))
    bin_indices = np.asfortranarray(bin_indices)
    for first_tree, fitted in groups:
        for total, spec in zip(totals, family):
            if first_tree < spec["n_estimators"]:
                is_forest = spec.model_name == FOREST
                trees = (
                    fitted.pruned(spec.max_depth, spec["min_samples_split"])
                    if is_forest
                    else fitted.trees
                )
                for leaf in (
                    trees._replace(
                        roots=trees.roots[: spec["n_estimators"] - first_tree]
                    )
                    .for_bins()
                    .leaves(bin_indices)
                ):
                    total += trees.value.take(leaf)
    return totals


def _terms(
    problem: FitProblem, family: Sequence[FitSpec], totals: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute each spec's score terms from its ``_sum_tree_predictions`` totals over all trees."""
    if problem.recipe.is_forest:
        outputs = totals / np.array([[spec["n_estimators"]] for spec in family])
    else:
        scores = problem.recipe.intercept + totals
        outputs = sigmoid(scores) if problem.task == CLASSIFICATION.task else scores
    return np.concatenate(
        [compute_output_score_terms(problem.task, output, y) for output in outputs]
    )


def _fit_deep_forest(data: TrainingSet, problem: FitProblem) -> TreeModel | LargeForest:
    def build_single_tree_model(fitted: FittedTrees) -> TreeModel:
        check_broadcast_size(len(fitted.depth))
        return problem.model(fitted.trees)

    with deep_trees(data, problem) as forest_rdd:
        if count_nodes(forest_rdd) <= MAX_COLLECTED_NODES:
            trees = forest_rdd.flatMap(
                lambda partition: [tuple(fitted.trees) for _, fitted in partition]
            ).collect()
            return problem.model(
                Trees.concatenate([Trees(*columns) for columns in trees])
            )
        return LargeForest.store(
            data.spark,
            data.task,
            problem.fit,
            forest_rdd.flatMap(iter).mapValues(build_single_tree_model),
        )


def _validate_deep_forest(
    data: TrainingSet, problem: FitProblem, family: Sequence[FitSpec]
) -> np.ndarray:
    """Score the Cartesian product of forest partitions and validation blocks, collecting only the score terms."""

    def predict_block(pair: tuple) -> tuple[int, tuple]:
        partition, (block, block_no) = pair
        rows = BinnedRows(*block[problem.binning])
        first_tree = partition[0][0]
        return block_no, (
            first_tree,
            _sum_tree_predictions(family, partition, rows.codes.T),
            None if first_tree else rows.y,
        )

    def score_block(partial_sums: Iterable[tuple]) -> np.ndarray:
        _, totals, (y, *_) = zip(*sorted(partial_sums, key=itemgetter(0)))
        return _terms(problem, family, sum(totals), y)

    validation_df = data.rows.filter(f"fold_no = {problem.view.left_out}").coalesce(
        data.n_blocks // N_FOLDS + 1
    )
    blocks = build_binned_blocks(validation_df, [problem], left_out=True).persist(
        BLOCK_STORAGE
    )
    try:
        with deep_trees(data, problem) as forest_rdd:
            count_nodes(forest_rdd)
            partial_sums = (
                forest_rdd.cartesian(blocks.zipWithIndex())
                .map(predict_block)
                .groupByKey(max(1, blocks.getNumPartitions()), int)
            )
            terms = dict(partial_sums.mapValues(score_block).collect())
    finally:
        blocks.unpersist()
    return sum(map(terms.get, sorted(terms)), np.zeros(2 * len(family)))


def _build_problem(data: TrainingSet, spec: FitSpec) -> FitProblem:
    view = data.view(spec.features, spec.left_out)
    n_features = len(spec.features)
    moments = data.moments(view)
    is_classifier = data.task == CLASSIFICATION.task
    weights = moments.class_weights(spec.balanced) if is_classifier else None
    if spec.model_name == FOREST:
        subset_size_fn = {"sqrt": math.sqrt, "log2": math.log2, "all": int}[
            spec.features_per_split(data.task)
        ]
        model_params = {
            "min_rows_to_split": spec["min_samples_split"],
            "n_tried": int(subset_size_fn(n_features)),
        }
    else:
        intercept = float(moments.mean[-1])
        if is_classifier:
            positive_rate = min(max(intercept * weights[1], 1e-12), 1 - 1e-12)
            intercept = math.log(positive_rate / (1 - positive_rate))
        model_params = {
            "n_tried": min(
                max(1, round(n_features * spec["colsample_bytree"])), n_features
            ),
            "max_leaves": spec["num_leaves"] if spec.model_name == GBT_LEAF else None,
            "l1": spec["reg_alpha"],
            "l2": spec["reg_lambda"],
            "learning_rate": spec["learning_rate"],
            "row_share": spec["subsample"],
            "intercept": intercept,
        }
    params = TreeParams(
        n_trees=spec["n_estimators"],
        n_features=n_features,
        n_bins=spec["max_bins"],
        max_depth=spec.max_depth,
        min_rows_per_leaf=spec.min_rows_per_leaf,
        class_weights=weights,
        seed=spec["random_state"],
        **model_params,
    )
    return FitProblem(
        spec, data.task, view, data.bin_edges(view, params.n_bins), params
    )


def _codes(block: RowBlock, problems: Iterable[FitProblem]) -> dict[tuple, np.ndarray]:
    """Compute a block's bin indices once per distinct ``binning``."""
    return {
        binning: problem.codes(block)
        for binning, problem in {p.binning: p for p in problems}.items()
    }


def _batch_problems(
    data: TrainingSet, problems: Mapping[int, FitProblem]
) -> Iterator[dict[int, FitProblem]]:
    """Batch the fits, starting a new batch when the worst-case total node count would exceed ``MAX_MODEL_NODES``."""
    batch, n_nodes = {}, 0
    for fit_no, problem in sorted(
        problems.items(), key=lambda item: item[1].recipe.is_forest
    ):
        spec = problem.fit
        n_leaves = min(
            problem.recipe.max_leaves or math.inf,
            2**spec.max_depth,
            data.n_rows / spec.min_rows_per_leaf,
        )
        size = 2 * n_leaves * (problem.recipe.n_trees + FOREST_TREES_PER_BATCH)
        if batch and n_nodes + size > MAX_MODEL_NODES:
            yield batch
            batch, n_nodes = {}, 0
        batch[fit_no], n_nodes = problem, n_nodes + size
    if batch:
        yield batch


def _train_data_parallel(
    rows: DataFrame, problems: Mapping[int, FitProblem]
) -> dict[int, FittedTrees]:
    forests = {
        fit_no: problem
        for fit_no, problem in problems.items()
        if problem.recipe.is_forest
    }
    boosted = {
        fit_no: problem for fit_no, problem in problems.items() if fit_no not in forests
    }
    fitted = grow_forests(rows, forests) if forests else {}
    return fitted | (
        fit_boosted_trees(rows, boosted, ROUNDS_PER_CHECKPOINT) if boosted else {}
    )


def _train_task_parallel(
    rows: DataFrame, problems: Mapping[int, FitProblem]
) -> dict[int, Trees]:
    def fit_one(binned_table: pa.Table) -> pa.Table:
        problem = problems[binned_table["fit_no"][0].as_py()]
        trees = (
            _split_train_validation(problem, binned_table)[0]
            .finish(grow_trees(problem.recipe))
            .trees
        )
        return pa.table(
            [binned_table["fit_no"][:1], *(to_lists(column[None]) for column in trees)],
            ["fit_no", *trees._fields],
        )

    trees_table = (
        _replicate_per_fit(rows, problems)
        .applyInArrow(fit_one, f"fit_no int, {_TREES_SCHEMA}")
        .toArrow()
    )
    return {
        fit_no.as_py(): Trees(*(column.values.to_numpy() for column in columns))
        for fit_no, *columns in zip(*trees_table.columns)
    }


def _replicate_per_fit(
    rows: DataFrame, problems: Mapping[int, FitProblem]
) -> GroupedData:
    """Bin and replicate the rows of a single block for each fit, grouped by ``fit_no``."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(RowBlock.of, batches):
            shared_columns = [
                to_lists(column[None])
                for column in (block.draw, block.fold_no, block.values[:, -1])
            ]
            bin_indices = {
                binning: pa.array([indices.tobytes()])
                for binning, indices in _codes(block, problems.values()).items()
            }
            for fit_no, problem in problems.items():
                columns = [
                    pa.array([fit_no], pa.int32()),
                    *shared_columns,
                    bin_indices[problem.binning],
                ]
                yield pa.record_batch(
                    columns, ["fit_no", "draw", "fold_no", "target", "codes"]
                )

    return (
        rows.mapInArrow(replicate, _BINNED_SCHEMA)
        .repartitionById(len(problems), "fit_no")
        .groupBy("fit_no")
    )


def _split_train_validation(
    problem: FitProblem, binned_table: pa.Table
) -> tuple[Sample, np.ndarray, np.ndarray]:
    """Return the training sample, plus the bin indices and targets of the validation rows."""
    draw, fold_no, y = (
        binned_table[name].combine_chunks().flatten().to_numpy()
        for name in ("draw", "fold_no", "target")
    )
    bin_indices = np.frombuffer(
        b"".join(binned_table["codes"].to_pylist()), np.uint8
    ).reshape(len(y), -1)
    is_train = fold_no != problem.view.left_out
    return (
        Sample(
            problem.recipe,
            bin_indices[is_train],
            y[is_train],
            draw[is_train],
            np.zeros(is_train.sum()),
        ),
        bin_indices[~is_train],
        y[~is_train],
    )
