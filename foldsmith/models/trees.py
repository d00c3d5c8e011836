"""Boosted-tree models stored as a node table: loading, scoring, staged evaluation and split-count importance.

A node table has one row per `(fold, tree_no, node_no)` and one model per fold. Node 1 is a tree's root, and node `n`
has children `2n` and `2n + 1`. A node with a `feature` is a split: values at or below its `threshold`, or in its
`left_categories`, go left. Any other node is a leaf, whose `leaf_value` is added to the log-odds of class 1.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldsmith.functions.labels import probability
from foldsmith.models.curves import Metric, evaluate_stages
from foldsmith.operators.batches import arrow_to_matrix, map_vectors
from foldsmith.operators.lookup import collect_small
from foldsmith.operators.ordering import top_k_per_group
from foldsmith.sources.folders import materialize
from foldsmith.sources.outputs import JobFolder
from foldsmith.sources.tables import SCHEMAS, create_small_table

NODE_SCHEMA = f"{SCHEMAS['saved_trees']}, left_categories array<double>"


class Node(NamedTuple):
    """A tree node, either a split or a leaf."""

    feature: str | int | None = None
    threshold: float | None = None
    leaf_value: float | None = None
    left_categories: Sequence[float] | None = None


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeModels:
    """Trees keyed by fold and tree number. The input is one array per row, with values in the order of `features`.

    Model size depends on the hyperparameters, not on the size of the training or scoring data.
    """

    features: Sequence[str]
    folds: Mapping[int, Mapping[int, Tree]]

    @classmethod
    def from_table(cls, nodes: DataFrame, features: Sequence[str]) -> Self:
        """Load models from a node table. The `left_categories` column is optional."""
        fields = [name for name in Node._fields if name in nodes.columns]
        rows = collect_small(
            nodes.select("fold", "tree_no", "node_no", *fields), "the tree models"
        )
        folds: dict[int, dict[int, dict[int, Node]]] = {}
        for fold, tree_no, node_no, *node in sorted(rows, key=lambda row: row[:3]):
            folds.setdefault(fold, {}).setdefault(tree_no, {})[node_no] = Node(*node)
        return cls(features, folds)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load models written by `save` in this or another session."""
        folder = JobFolder(spark, path)
        return cls.from_table(
            folder.read_table("nodes"), folder.read_report("inputs")["features"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table and the feature order."""
        folder = JobFolder(spark, path)
        folder.write_table("nodes", self.to_table(spark))
        folder.report("inputs", features=list(self.features))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the models as a node table."""
        rows = [
            (fold, tree_no, node_no, *node)
            for fold, trees in self.folds.items()
            for tree_no, tree in trees.items()
            for node_no, node in tree.items()
        ]
        return create_small_table(spark, rows, NODE_SCHEMA)

    def margins(self, vector: Column) -> Column:
        """Return an array of each model's log-odds, ordered by fold."""

        def predict_margins(rows: np.ndarray) -> np.ndarray:
            margins_by_fold = dict(self._running_sums(rows))
            return np.reshape(
                list(margins_by_fold.values()), (len(margins_by_fold), len(rows))
            ).T

        return map_vectors(vector, len(self.features), predict_margins)

    def probabilities(self, vector: Column) -> Column:
        """Return an array of each model's probability of class 1, ordered by fold."""
        return F.transform(self.margins(vector), probability)

    def learning_curves(
        self, labelled_df: DataFrame, vector: Column, metric: Metric
    ) -> dict[int, list[float | None]]:
        """Compute each model's exact `metric` after every tree, with None where it is undefined."""

        def staged_predict(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            labels = batch["label"].to_numpy()
            rows = arrow_to_matrix(batch["values"], len(self.features))
            return ((labels, margins) for _, margins in self._running_sums(rows))

        input_df = materialize(
            labelled_df.select(F.col("label").cast("int"), vector.alias("values"))
        )
        scores = iter(
            evaluate_stages(
                input_df, staged_predict, sum(map(len, self.folds.values())), metric
            )
        )
        return {
            fold: [next(scores) for _ in trees] for fold, trees in self.folds.items()
        }

    def _running_sums(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the fold and each row's cumulative log-odds after every tree."""
        columns = dict(zip(self.features, np.ascontiguousarray(rows.T)))
        for fold, trees in self.folds.items():
            margins = np.zeros(len(rows))
            for tree in trees.values():
                margins = margins + predict_tree(tree, columns, len(rows))
                yield fold, margins


def predict_tree(
    tree: Tree, columns: Mapping[str | int, np.ndarray], n_rows: int
) -> np.ndarray:
    """Return the tree's prediction for each row."""
    predictions = np.zeros(n_rows)
    for _, prediction, row_indices in iter_terminal_nodes(tree, columns, n_rows):
        predictions[row_indices] = prediction
    return predictions


def iter_terminal_nodes(
    tree: Tree, columns: Mapping[str | int, np.ndarray], n_rows: int
) -> Iterator[tuple[int, float, np.ndarray]]:
    """Yield `(node_no, prediction, row_indices)` for each terminal node, in a deterministic order.

    A node that is missing, uses an unknown feature or has a null in a required field is terminal and predicts 0.
    """
    stack = [(1, np.arange(n_rows))]
    while stack:
        node_no, row_indices = stack.pop()
        node = tree.get(node_no, Node())
        if node.feature in columns and (
            node.threshold is not None or node.left_categories is not None
        ):
            values = columns[node.feature][row_indices]
            left_categories = node.left_categories
            is_left = (
                values <= node.threshold
                if left_categories is None
                else np.isin(values, left_categories)
            )
            stack += [
                (2 * node_no, row_indices.compress(is_left)),
                (2 * node_no + 1, row_indices.compress(~is_left)),
            ]
        else:
            yield node_no, (
                (node.leaf_value or 0.0) if node.feature is None else 0.0
            ), row_indices


def compute_split_importance(
    nodes: DataFrame, features: Sequence[str] = ()
) -> DataFrame:
    """Compute per-fold `fold_splits`, their mean `importance` and `importance_rank` for each used or listed feature."""
    fold_features = collect_small(
        nodes.select("fold", "feature").distinct(), "the models' features"
    )
    folds = sorted({row.fold for row in fold_features})
    features_df = create_small_table(
        nodes.sparkSession, [(name,) for name in features], "feature string"
    )
    splits = (
        nodes.select("feature", "fold")
        .dropna()
        .unionByName(features_df, allowMissingColumns=True)
    )
    importance = splits.groupBy("feature").agg(
        F.array(*[F.count_if(F.col("fold") == fold) for fold in folds])
        .cast("array<int>")
        .alias("fold_splits"),
        F.try_divide(F.count("fold"), F.lit(len(folds))).alias("importance"),
    )
    return top_k_per_group(
        importance,
        len(fold_features) + len(features),
        F.col("importance"),
        "feature",
        "importance_rank",
    )
