"""Per-row feature contributions, node statistics and feature importance for boosted trees.

A node's mean is the average tree output over the rows that reach it. Each step on a row's decision path attributes the
change in that mean to the split feature. This only requires the row count of each terminal node, so fitting is a single
pass that sums a model-sized array, and explaining a row's log-odds is then a projection.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from foldsmith.models.trees import Node, Tree, TreeModels, iter_terminal_nodes
from foldsmith.operators.batches import arrow_to_matrix, map_vectors, sum_batches
from foldsmith.sources.tables import create_small_table


class NodeStats(NamedTuple):
    """A node's row count (`cover`), average tree output (`mean`) and sum of squared contributions (`gain`)."""

    cover: int
    mean: float
    gain: float


@dataclass(frozen=True)
class Explanation:
    """Tree `models` and the statistics of their reachable nodes, keyed by `(fold, tree_no)` and node number."""

    models: TreeModels
    figures: Mapping[tuple[int, int], Mapping[int, NodeStats]]

    @classmethod
    def fit(cls, models: TreeModels, df: DataFrame, features: Column) -> Self:
        """Compute node statistics by running the `features` of a materialized DataFrame through every tree."""
        n_features = len(models.features)
        terminal_nodes = list(_traverse_trees(models, np.empty((0, n_features))))

        def count_terminal_rows(batch: pa.RecordBatch) -> np.ndarray:
            return np.array(
                [
                    len(row_indices)
                    for *_, row_indices in _traverse_trees(
                        models, arrow_to_matrix(batch[0], n_features)
                    )
                ]
            )

        terminal_stats = {tree_key: {} for tree_key in _index_trees(models)}
        covers = sum_batches(
            df.select(features.alias("values")),
            count_terminal_rows,
            (len(terminal_nodes),),
        )
        for (tree_key, node_no, output, _), cover in zip(
            terminal_nodes, covers.tolist()
        ):
            terminal_stats[tree_key][node_no] = NodeStats(int(cover), output, 0.0)
        return cls(
            models,
            {
                tree_key: _aggregate_node_stats(stats)
                for tree_key, stats in terminal_stats.items()
            },
        )

    @property
    def base(self) -> float:
        """The mean log-odds of the fitted rows, averaged over the models."""
        return sum(node_stats[1].mean for node_stats in self.figures.values()) / max(
            len(self.models.folds), 1
        )

    def contributions(self, features: Column) -> Column:
        """Return each row's feature contributions, averaged over the models.

        The contributions plus `base` sum to the row's mean log-odds.
        """

        def compute_contributions(matrix: np.ndarray) -> np.ndarray:
            trees = _index_trees(self.models)
            totals = np.zeros(matrix.shape)
            for tree_key, node_no, _, row_indices in _traverse_trees(
                self.models, matrix
            ):
                totals[row_indices] += _path_contributions(
                    trees[tree_key],
                    self.figures[tree_key],
                    node_no,
                    self.models.features,
                )
            return totals / max(len(self.models.folds), 1)

        return map_vectors(features, len(self.models.features), compute_contributions)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return `(fold, tree_no, node_no, feature, cover, mean, gain)` per node. Unreached nodes have a null mean."""
        rows, empty_stats = [], NodeStats(0, 0.0, 0.0)
        for tree_key, tree in _index_trees(self.models).items():
            for node_no in sorted({*tree, *self.figures[tree_key]}):
                cover, mean, gain = self.figures[tree_key].get(node_no, empty_stats)
                rows.append(
                    (
                        *tree_key,
                        node_no,
                        tree.get(node_no, Node()).feature,
                        cover,
                        mean if cover else None,
                        gain,
                    )
                )
        schema = "fold int, tree_no int, node_no bigint, feature string, cover bigint, mean double, gain double"
        return create_small_table(spark, rows, schema)

    def importance(self) -> list[dict]:
        """Return each `feature` with its number of `splits` and their total `gain` and `cover`, highest gain first."""
        totals = {
            name: {"feature": name, "splits": 0, "gain": 0.0, "cover": 0}
            for name in self.models.features
        }
        for tree_key, tree in _index_trees(self.models).items():
            for node_no, (cover, _, gain) in self.figures[tree_key].items():
                if 2 * node_no in self.figures[tree_key]:
                    stats = totals[tree[node_no].feature]
                    stats.update(
                        splits=stats["splits"] + 1,
                        gain=stats["gain"] + gain,
                        cover=stats["cover"] + cover,
                    )
        return sorted(
            totals.values(), key=lambda stats: (-stats["gain"], stats["feature"])
        )


def _index_trees(models: TreeModels) -> dict[tuple[int, int], Tree]:
    return {
        (fold, tree_no): tree
        for fold, trees in models.folds.items()
        for tree_no, tree in trees.items()
    }


def _traverse_trees(
    models: TreeModels, matrix: np.ndarray
) -> Iterator[tuple[tuple[int, int], int, float, np.ndarray]]:
    columns = dict(zip(models.features, np.ascontiguousarray(matrix.T)))
    return (
        (tree_key, *terminal)
        for tree_key, tree in _index_trees(models).items()
        for terminal in iter_terminal_nodes(tree, columns, len(matrix))
    )


def _aggregate_node_stats(
    terminal_stats: Mapping[int, NodeStats],
) -> dict[int, NodeStats]:
    node_stats = dict(terminal_stats)
    for node_no in sorted(
        {
            terminal_no >> shift
            for terminal_no in terminal_stats
            for shift in range(1, terminal_no.bit_length())
        },
        reverse=True,
    ):
        children = node_stats[2 * node_no], node_stats[2 * node_no + 1]
        cover = sum(child.cover for child in children)
        mean = sum(child.cover / max(cover, 1) * child.mean for child in children)
        node_stats[node_no] = NodeStats(
            cover,
            mean,
            sum(child.cover * (child.mean - mean) ** 2 for child in children),
        )
    return node_stats


def _path_contributions(
    tree: Tree,
    node_stats: Mapping[int, NodeStats],
    terminal_no: int,
    feature_names: Sequence[str],
) -> np.ndarray:
    contributions = np.zeros(len(feature_names))
    for child in (
        terminal_no >> shift for shift in range(terminal_no.bit_length() - 1)
    ):
        contributions[feature_names.index(tree[child // 2].feature)] += (
            node_stats[child].mean - node_stats[child // 2].mean
        )
    return contributions
