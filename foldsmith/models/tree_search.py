"""Tree construction for one boosting round: split search, pruning and leaf value computation."""

import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from operator import itemgetter
from typing import Self

import numpy as np
from pyspark import RDD
from pyspark.errors import IllegalArgumentException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row

from foldsmith.models.curves import Metric
from foldsmith.models.histograms import find_best_splits, quantize_feature
from foldsmith.models.task_code import preserialize
from foldsmith.models.trees import Node, Tree

# Number of histogram bins per feature in the split search.
BINS = 32
# Samples up to this size are searched in one task per model. Larger ones use MLlib, which runs a job per tree level.
ROWS_PER_SEARCH_TASK = 100_000

_PRINTED_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict:"
)


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. `num_trees`, `num_leaves` and `max_depth` are upper bounds.

    Training stops early after `patience` trees with no improvement in the held-out `metric`. `balanced` gives both
    classes equal total weight. `l1` and `l2` regularize the leaf values. Each leaf has at least `min_rows_per_leaf` rows.

    `search_rows` is the approximate number of labelled rows sampled for the split search, resampled every round.
    It does not limit the rows used for binning, pruning, leaf values or early stopping.
    """

    learning_rate: float = 0.1
    num_trees: int = 10_000
    num_leaves: int = 31
    max_depth: int = 30
    row_share: float = 1.0
    column_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    min_rows_per_leaf: int = 20
    search_rows: int = 50_000
    balanced: bool = False
    metric: Metric = "auc"
    patience: int = 50
    seed: int = 0

    @property
    def reach(self) -> int:
        """The effective maximum depth, given both `max_depth` and `num_leaves`."""
        return min(self.max_depth, self.num_leaves - 1)


class UnexpandedLeaf(Node):
    """A leaf of a candidate tree that has not yet been evaluated for a split."""


@dataclass(frozen=True)
class SearchGuide:
    """Prioritizes the splits that will survive pruning. The search expands up to `followed` of them, best first.

    `gains` holds the known full-table gains. Other gains are estimated from the sample's sums multiplied by `scale`.
    """

    followed: float = math.inf
    scale: float = 1.0
    gains: Mapping[int, float] = field(default_factory=dict)


@dataclass(frozen=True)
class SearchSample:
    """The sampled rows for one split search. `number` is both their key and their partition index in `parts`.

    `unpack` converts a list of parts to ascending keys, features, labels and weights, with rows along the last axis.
    `orders` maps each categorical feature's index to a lookup array from category code to numeric value.
    """

    parts: RDD
    number: int = 0
    orders: Mapping[int, np.ndarray] = field(default_factory=dict)
    guide: SearchGuide = SearchGuide()
    unpack: Callable[[list[tuple]], tuple] = itemgetter(0)

    @classmethod
    def of_table(cls, residuals: DataFrame) -> Self:
        """Build a sample from all rows of a bounded-size `(features, label, weight)` DataFrame."""

        def pack_partition(rows: Iterable[Row]) -> Iterator[tuple]:
            if columns := list(
                zip(*[(row.features.toArray(), row.label, row.weight) for row in rows])
            ):
                yield 0, (
                    np.arange(len(columns[0])),
                    *[np.array(column).T for column in columns],
                )

        return cls(residuals.coalesce(1).rdd.mapPartitions(pack_partition))

    def to_table(self) -> DataFrame:
        """Return a `(features, label, weight)` DataFrame with deterministic partitioning and row order."""
        sample_key = self.number
        orders = self.orders
        unpack = self.unpack

        def to_rows(pair: tuple) -> Iterable[tuple]:
            keys, features, labels, weights = unpack([pair[1]])
            values = np.array(
                [
                    orders[i][col] if i in orders else col
                    for i, col in enumerate(features)
                ],
                float,
            )
            return zip(
                keys.tolist(), values.T.tolist(), labels.tolist(), weights.tolist()
            )

        rows = self.parts.filter(lambda pair: pair[0] == sample_key).flatMap(to_rows)
        df = rows.toDF(
            "key bigint, features array<double>, label double, weight double"
        )
        partitioned_df = df.repartition(
            self.parts.context.defaultParallelism, "key"
        ).sortWithinPartitions("key")
        return partitioned_df.select(
            array_to_vector(partitioned_df["features"]).alias("features"),
            "label",
            "weight",
        )

    def collect(self) -> list[Row]:
        """Collect the rows of `to_table` to inspect the search input."""
        return self.to_table().collect()


def depth_of(tree: Tree) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    return max(tree).bit_length() - 1


def search_tree(
    residuals: DataFrame | SearchSample, settings: TreeSettings, seed: int
) -> Tree:
    """Fit a regression tree to `(features, label, weight)` rows. Empty input produces a single leaf.

    Splits reference features by index, and each leaf's value is its left-to-right index.
    """
    is_packed = isinstance(residuals, SearchSample)
    if settings.search_rows > ROWS_PER_SEARCH_TASK:
        return _search_by_level(
            residuals.to_table() if is_packed else residuals, settings, seed
        )
    sample = residuals if is_packed else SearchSample.of_table(residuals)
    search = preserialize(
        partial(
            _search_in_task, settings, seed, sample.orders, sample.guide, sample.unpack
        )
    )
    return sample.parts.context.runJob(
        sample.parts,
        lambda pairs: [search([part for _, part in pairs])],
        [sample.number],
    )[0]


def _search_in_task(
    settings: TreeSettings,
    seed: int,
    orders: Mapping[int, np.ndarray],
    guide: SearchGuide,
    unpack: Callable,
    parts: list,
) -> Tree:
    _, features, labels, weights = unpack(parts) if parts else [()] * 4
    if not len(labels):
        return {1: Node(leaf_value=0)}

    @cache
    def quantize(index: int) -> tuple[np.ndarray, np.ndarray]:
        return quantize_feature(
            orders[index][features[index]] if index in orders else features[index], BINS
        )

    def is_binned(index: int) -> bool:
        return features.dtype.kind == "u" and index not in orders

    @cache
    def get_bin_midpoints(index: int) -> np.ndarray:
        nonempty_bins = np.flatnonzero(np.bincount(features[index]))
        return (nonempty_bins[:-1] + nonempty_bins[1:]) / 2

    def get_threshold(index: int, split_bin: int) -> float:
        if is_binned(index):
            return float(
                get_bin_midpoints(index)[
                    get_bin_midpoints(index).searchsorted(split_bin)
                ]
            )
        return float(quantize(index)[1][split_bin])

    def estimate_gain(node_no: int, left: np.ndarray, right: np.ndarray) -> float:
        return guide.gains.get(
            node_no, _split_gain(left * guide.scale, right * guide.scale, settings)
        )

    binned_features = np.array(
        [col if is_binned(i) else quantize(i)[0] for i, col in enumerate(features)],
        np.uint8,
    )
    limits = settings.reach, max(settings.min_rows_per_leaf, 1), settings.column_share
    row_stats = np.array([labels * weights, weights])
    splits, unexpanded = find_best_splits(
        binned_features, row_stats, *limits, seed, estimate_gain, guide.followed
    )
    tree = {
        node_no: Node(index, get_threshold(index, split_bin))
        for node_no, (index, split_bin) in splits.items()
    }
    leaves = {
        1,
        *(2 * node_no + side for node_no in tree for side in (0, 1)),
    } - tree.keys()
    for leaf_index, node_no in enumerate(sorted(leaves, key=bin)):
        tree[node_no] = (UnexpandedLeaf if node_no in unexpanded else Node)(
            leaf_value=leaf_index
        )
    return tree


def _search_by_level(residuals: DataFrame, settings: TreeSettings, seed: int) -> Tree:
    # Use a single-tree forest because MLlib's decision tree does not support feature subsampling.
    forest = RandomForestRegressor(
        weightCol="weight",
        numTrees=1,
        bootstrap=False,
        maxDepth=settings.reach,
        maxBins=BINS,
        featureSubsetStrategy=str(float(settings.column_share)),
        minInstancesPerNode=settings.min_rows_per_leaf,
        seed=seed,
    )
    try:
        model = forest.fit(residuals)
    except IllegalArgumentException:
        if not residuals.isEmpty():
            raise
        return {1: Node(leaf_value=0)}
    # Parse and validate the debug string, since saving the model to read its node table would cost several more jobs.
    node_matches = list(_PRINTED_NODE.finditer(model.toDebugString))
    if len(node_matches) != model.totalNumNodes:
        raise RuntimeError(
            "this release of MLlib prints its trees in a form that is not understood"
        )
    return dict(_parse_subtree(iter(node_matches), 1, itertools.count()))


def compute_node_sums(candidate: Tree, leaf_sums: np.ndarray) -> dict[int, np.ndarray]:
    """Aggregate the leaves' residual sums, Hessian sums and row counts up to every node of a candidate tree."""
    sums = {}
    for node_no in sorted(candidate, reverse=True):
        node = candidate[node_no]
        is_leaf = node.feature is None
        sums[node_no] = (
            leaf_sums[node.leaf_value]
            if is_leaf
            else sums[2 * node_no] + sums[2 * node_no + 1]
        )
    return sums


def compute_split_gains(
    sums: Mapping[int, np.ndarray], settings: TreeSettings
) -> dict[int, float]:
    """Compute the regularized gain of every split from the output of `compute_node_sums`."""
    splits = [node_no for node_no in sums if 2 * node_no in sums]
    return {
        node_no: _split_gain(sums[2 * node_no], sums[2 * node_no + 1], settings)
        for node_no in splits
    }


def select_best_splits(gains: Mapping[int, float], num_leaves: int) -> list[int]:
    """Return positive-gain splits in best-first order from the root, stopping at `num_leaves` leaves."""
    splits, leaf_gains = [], {1: gains.get(1, 0.0)}
    while len(leaf_gains) < num_leaves and max(leaf_gains.values()) > 0:
        splits.append(best_leaf := max(leaf_gains, key=leaf_gains.get))
        del leaf_gains[best_leaf]
        leaf_gains |= {
            child: gains.get(child, 0.0) for child in (2 * best_leaf, 2 * best_leaf + 1)
        }
    return splits


def build_pruned_tree(
    candidate: Tree,
    splits: list[int],
    sums: Mapping[int, np.ndarray],
    settings: TreeSettings,
    offset: float,
) -> Tree:
    """Prune a candidate tree to `splits`. Each leaf's value is `offset` plus the learning rate times its Newton step."""
    leaves = {
        1,
        *(2 * node_no + side for node_no in splits for side in (0, 1)),
    }.difference(splits)
    return {node_no: candidate[node_no] for node_no in splits} | {
        node_no: Node(
            leaf_value=offset
            + settings.learning_rate * _newton_step_and_gain(sums[node_no], settings)[0]
        )
        for node_no in sorted(leaves)
    }


def _newton_step_and_gain(
    sums: np.ndarray, settings: TreeSettings
) -> tuple[float, float]:
    """Return a node's regularized Newton step and the resulting gain."""
    residual, hessian, _ = sums.tolist()
    soft_thresholded = math.copysign(max(abs(residual) - settings.l1, 0.0), residual)
    step = soft_thresholded / (hessian + settings.l2) if soft_thresholded else 0.0
    return step, step * soft_thresholded


def _split_gain(left: np.ndarray, right: np.ndarray, settings: TreeSettings) -> float:
    if min(left[2], right[2]) < settings.min_rows_per_leaf:
        return 0.0
    return (
        _newton_step_and_gain(left, settings)[1]
        + _newton_step_and_gain(right, settings)[1]
        - _newton_step_and_gain(left + right, settings)[1]
    )


def _parse_subtree(
    matches: Iterator[re.Match], node_no: int, leaf_indices: Iterator[int]
) -> Iterator[tuple[int, Node]]:
    node_match = next(matches)
    if node_match["feature"] is None:
        yield node_no, Node(leaf_value=next(leaf_indices))
    else:
        yield node_no, Node(int(node_match["feature"]), float(node_match["threshold"]))
        yield from _parse_subtree(matches, 2 * node_no, leaf_indices)
        yield from _parse_subtree(matches, 2 * node_no + 1, leaf_indices)
