"""Save and load models as rows of a ``saved_models`` table, using plain Parquet rather than pickle.

Each model is stored as one row, except for a large forest, which is stored as one row per tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.experiments import FOREST, LOGISTIC
from cohortlens.functions.features import TRAINING_FORMULAS, feature_value
from cohortlens.functions.sql import array, named, is_in
from cohortlens.ml.blocks import from_blocks, to_blocks
from cohortlens.ml.models import LinearModel, Model, TreeModel
from cohortlens.ml.settings import FitSpec
from cohortlens.ml.training_set import to_matrix
from cohortlens.ml.trees import Trees, check_broadcast_size
from cohortlens.schema import NUMERIC_INPUTS, TABLE_SCHEMAS
from cohortlens.session import checkpoint, resolve_output_folder
from cohortlens.sources.files import Folder
from cohortlens.sources.store import Table

_SCHEMA = TABLE_SCHEMAS["saved_models"]


class ModelNotFoundError(FileNotFoundError):
    """Raised when a required model hasn't been saved."""


@dataclass(frozen=True, eq=False)
class LargeForest:
    """A forest backed by a table with one row per tree, because it may not fit in a single process's memory."""

    task: str
    feature_set: str
    n_trees: int
    rows: DataFrame
    name = FOREST

    @classmethod
    def store(
        cls, spark: SparkSession, task: str, fit: FitSpec, trees: RDD
    ) -> LargeForest:
        """Write an RDD of (tree number, single-tree model) pairs to the shared folder."""
        spark_schema = StructType.fromDDL(_SCHEMA)
        folder = resolve_output_folder(spark, None)
        arrow_schema = to_arrow_schema(spark_schema)
        from_blocks(
            spark,
            trees,
            lambda tree: _to_row(FOREST, tree[1], arrow_schema, tree[0]),
            spark_schema,
        ).write.parquet(folder)
        return cls(
            task,
            fit.feature_set,
            fit["n_estimators"],
            spark.read.schema(spark_schema).parquet(folder),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return FitSpec(FOREST, self.feature_set).features

    def collected(self) -> TreeModel:
        """Collect the forest to the driver as a single model. It must be small enough to broadcast."""
        check_broadcast_size(
            self.rows.selectExpr("sum(size(nodes.node_no))").first()[0]
        )
        features, trees = read_nodes(
            self.rows.select("nodes").toArrow()["nodes"].combine_chunks().flatten()
        )
        return TreeModel(self.task, FOREST, self.feature_set, features, 0.0, trees)

    def output(self, formulas: Mapping[str, str] = TRAINING_FORMULAS) -> Column:
        """Return the prediction as a column expression, as streaming requires. Collects the forest to the driver."""
        return self.collected().output(formulas)

    def with_output(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column by cross joining row blocks with tree blocks and averaging over all trees."""
        features, n_trees = self.features, self.n_trees

        def read_trees(batch: pa.RecordBatch) -> tuple[int, Trees]:
            nodes = batch["nodes"].flatten()
            used_features, trees = read_nodes(nodes)
            feature_indices = np.array(
                [
                    features.index(name) if name in features else 0
                    for name in used_features
                ],
                np.int32,
            )
            trees = trees._replace(
                feature=feature_indices[trees.feature], left=trees.left.astype(np.int32)
            )
            return nodes.field("tree_no")[0].as_py(), trees

        def read_rows(batch: pa.RecordBatch) -> tuple[int, tuple]:
            return batch["row_no"][0].as_py(), (
                batch["row"],
                np.asfortranarray(to_matrix(batch["values"])),
            )

        def score_block(pair: tuple) -> tuple[int, tuple]:
            (first_tree, trees), (block_no, (rows, x)) = pair
            return block_no, (
                first_tree,
                trees.total(x),
                rows if first_tree == min_tree_no else None,
            )

        def average_predictions(partial_sums: Iterable[tuple]) -> pa.Table:
            _, totals, (rows, *_) = zip(*sorted(partial_sums, key=itemgetter(0)))
            return pa.table({"row": rows, "output": sum(totals) / n_trees})

        columns = named(row="struct(*)", values=array(map(feature_value, features)))
        indexed_df = checkpoint(
            df.select(columns).withColumn("row_no", F.monotonically_increasing_id())
        )
        row_blocks = to_blocks(indexed_df, read_rows).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        tree_blocks = to_blocks(
            self.rows.select("nodes"), read_trees, n_rows=1
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            min_tree_no = tree_blocks.keys().min()
            partition_by_block = {
                block_no: idx
                for idx, block_no in enumerate(row_blocks.keys().collect())
            }
            partial_sums = (
                tree_blocks.cartesian(row_blocks)
                .map(score_block)
                .groupByKey(
                    max(1, len(partition_by_block)), partition_by_block.__getitem__
                )
            )
            schema = indexed_df.select(
                "row", F.lit(0.0).alias("output")
            ).schema.toNullable()
            predictions_df = checkpoint(
                from_blocks(
                    df.sparkSession,
                    partial_sums.values().map(average_predictions),
                    pa.table,
                    schema,
                )
            )
        finally:
            row_blocks.unpersist()
            tree_blocks.unpersist()
        return predictions_df.select(
            F.col("row").withField(output_col, F.col("output")).alias("row")
        ).select("row.*")


AnyModel = Model | LargeForest


def save_models(spark: SparkSession, path: str, models: Mapping[str, AnyModel]) -> str:
    """Atomically replace the models stored at ``path``.

    Returns this version's folder, from which these models can be loaded even after a newer version replaces them.
    """
    spark_schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    large_forests = {
        key: model for key, model in models.items() if isinstance(model, LargeForest)
    }
    model_dfs = [
        forest.rows.withColumn("model_key", F.lit(key))
        for key, forest in large_forests.items()
    ]
    if rows := [
        _to_row(key, model, arrow_schema)
        for key, model in models.items()
        if key not in large_forests
    ]:
        model_dfs.append(spark.createDataFrame(pa.concat_tables(rows), spark_schema))
    return Table(spark, path).replace(reduce(DataFrame.union, model_dfs)).folders()[0]


def load_models(
    spark: SparkSession, path: str, required: Sequence[str] = (), others: bool = True
) -> dict[str, AnyModel]:
    """Load the models at ``path`` by key. ``required`` models must exist; the rest are loaded if ``others`` is true.

    Large forests are not collected. The remaining selected models are checked against the broadcast size limit first,
    because they are sent to every executor. Models that aren't selected don't count towards the limit.
    """
    models_df = _read_model_rows(spark, path).where(
        "true" if others else is_in("model_key", required)
    )
    size_aggs = named(
        n_nodes="sum(size(nodes.tree_no))",
        n_parts="count(DISTINCT array_min(nodes.tree_no))",
    )
    model_sizes = (
        models_df.groupBy("model_key", "model_task", "model_name", "feature_set")
        .agg(*size_aggs)
        .collect()
    )
    models = {
        key: LargeForest(
            task, feature_set, n_parts, models_df.where(F.col("model_key") == key)
        )
        for key, task, name, feature_set, _, n_parts in model_sizes
        if name == FOREST and n_parts > 1
    }
    check_broadcast_size(
        sum(row.n_nodes or 0 for row in model_sizes if row.model_key not in models)
    )
    table = models_df.where(
        f"({is_in('model_key', models)}) IS NOT TRUE" if models else "true"
    ).toArrow()
    table = table.sort_by("model_key")
    models |= {
        key: _from_row(table.slice(idx, 1))
        for idx, key in enumerate(table["model_key"].to_pylist())
    }
    missing_keys = [key for key in required if key not in models]
    if missing_keys:
        raise ModelNotFoundError(
            f"{path} holds no model named {', '.join(missing_keys)}; train and publish it first"
        )
    return models


def load_model(spark: SparkSession, path: str, key: str) -> AnyModel:
    """Load a single model by key."""
    return load_models(spark, path, [key], others=False)[key]


def _read_model_rows(spark: SparkSession, path: str) -> DataFrame:
    folders = Table(spark, path).folders()
    if not folders and not Folder(spark, path).exists():
        raise ModelNotFoundError(
            f"No models are saved at {path}; train and publish them first"
        )
    return spark.read.schema(_SCHEMA).parquet(*folders or [path])


def _to_row(key: str, model: Model, schema: pa.Schema, first_tree: int = 0) -> pa.Table:
    list_columns = {"terms": [[]], "nodes": [[]]}
    if isinstance(model, LinearModel):
        name, columns = "terms", [
            model.features,
            model.centre,
            model.spread,
            model.weight,
        ]
    else:
        name, columns = "nodes", _node_columns(model, first_tree)
    fields = list(schema.field(name).type.value_type)
    items = pa.StructArray.from_arrays(
        [pa.array(c).cast(f.type) for c, f in zip(columns, fields)], fields=fields
    )
    list_columns[name] = pa.ListArray.from_arrays([0, len(items)], items)
    metadata = [key, model.task, model.name, model.feature_set, model.intercept]
    return pa.table(
        [*([value] for value in metadata), *list_columns.values()], schema=schema
    )


def _node_columns(model: TreeModel, first_tree: int) -> list[pa.Array]:
    """Return the reachable nodes as Arrow columns, numbered from 0 within each tree."""
    trees = model.trees
    tree_no = model.trees.tree_numbers()
    nodes = np.argsort(tree_no, kind="stable")[np.count_nonzero(tree_no < 0) :]
    node_no = np.zeros(len(tree_no) + 1, int)
    node_no[nodes] = np.arange(len(nodes)) - tree_no[nodes].searchsorted(tree_no[nodes])
    left = trees.left[nodes]
    is_leaf = left == nodes
    return [
        pa.array(first_tree + tree_no[nodes]),
        pa.array(node_no[nodes]),
        pa.array(model.features).take(pa.array(trees.feature[nodes], mask=is_leaf)),
        pa.array(trees.threshold[nodes], mask=is_leaf),
        pa.array(node_no[left], mask=is_leaf),
        pa.array(node_no[left + 1], mask=is_leaf),
        pa.array(trees.value[nodes], mask=~is_leaf),
    ]


def _from_row(row: pa.Table) -> Model:
    task, name, feature_set, intercept = (
        row[column][0].as_py()
        for column in ("model_task", "model_name", "feature_set", "intercept")
    )
    if name == LOGISTIC:
        terms = row["terms"][0].values.sort(by="feature")
        term_arrays = (
            terms.field(column).to_numpy() for column in ("centre", "spread", "weight")
        )
        return LinearModel(
            task,
            name,
            feature_set,
            tuple(terms.field("feature").to_pylist()),
            intercept,
            *term_arrays,
        )
    features, trees = read_nodes(row["nodes"][0].values)
    return TreeModel(task, name, feature_set, features, intercept, trees)


def read_nodes(nodes: pa.StructArray) -> tuple[tuple[str, ...], Trees]:
    """Deserialise nodes into feature names and trees, reindexed as the roots followed by each pair of siblings."""

    def read_column(name: str, fill_value: float = 0) -> np.ndarray:
        return nodes.field(name).fill_null(fill_value).to_numpy()

    tree_key = read_column("tree_no").astype(np.int64) * 2**32
    keys = tree_key + read_column("node_no")
    sort_order = np.argsort(keys)
    is_internal = nodes.field("feature").is_valid().to_numpy(zero_copy_only=False)
    children = (
        tree_key[:, None]
        + np.column_stack([read_column("left_child"), read_column("right_child")])
    )[is_internal]
    roots = np.unique(tree_key)
    source_idx = sort_order[
        keys.searchsorted(np.concatenate([roots, children.ravel()]), sorter=sort_order)
    ]

    feature_names = (
        nodes.field("feature").fill_null(NUMERIC_INPUTS[0]).dictionary_encode()
    )
    first_child = len(roots) + 2 * (is_internal.cumsum() - 1)
    return tuple(feature_names.dictionary.to_pylist()), Trees(
        roots=np.arange(len(roots)),
        feature=feature_names.indices.to_numpy()[source_idx],
        threshold=read_column("threshold", np.inf)[source_idx],
        left=np.where(
            is_internal[source_idx], first_child[source_idx], np.arange(len(source_idx))
        ),
        value=read_column("leaf_value")[source_idx],
    )
