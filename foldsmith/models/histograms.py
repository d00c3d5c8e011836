"""Histogram-based least-squares split finding on a bounded sample of rows."""

import heapq
import math
from collections.abc import Callable

import numpy as np

# Smaller gains are treated as rounding error.
_MIN_GAIN = 1e-12
# Histograms are built in chunks of about this many values, so that each chunk fits in the CPU cache.
_VALUES_PER_COUNT = 1 << 15


def quantize_feature(
    values: np.ndarray, max_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Quantize a feature into at most `max_bins` bins, returning the bin indices and the thresholds between bins."""
    int_values = values.astype(np.intp)
    if (
        int_values.min() >= 0
        and int_values.max() < max_bins
        and np.array_equal(int_values, values)
    ):
        is_present = np.bincount(int_values) > 0
        distinct = np.flatnonzero(is_present)
        return (np.cumsum(is_present) - 1).astype(np.uint8)[int_values], (
            distinct[:-1] + distinct[1:]
        ) / 2
    distinct, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, max_bins) * len(values) / max_bins
        )
        split_indices = np.unique(np.minimum(quantiles, split_indices[-1]))
    thresholds = (distinct[split_indices] + distinct[split_indices + 1]) / 2
    return np.searchsorted(thresholds, values).astype(np.uint8), thresholds


def find_best_splits(
    bins: np.ndarray,
    row_stats: np.ndarray,
    depth: int,
    min_rows: int,
    column_share: float,
    seed: int,
    priority_fn: Callable[[int, np.ndarray, np.ndarray], float],
    followed: float,
) -> tuple[dict[int, tuple[int, int]], set[int]]:
    """Return each split's feature and last left bin, keyed by node number, and the set of unexplored nodes.

    `bins` has one row per feature, and `row_stats` holds the weighted labels and the weights. The search is best-first:
    it expands up to `followed` splits, always picking the highest `priority_fn(node_no, left_sums, right_sums)`. Column
    sampling is seeded by node number, so a longer search reproduces the splits of a shorter one.
    """
    n_features = len(bins)
    n_bins = int(bins.max()) + 1
    splits, frontier = {}, []
    # Row-major layout lets a node gather whole rows. Packing both stats as a complex number sums them in one operation.
    offsets = np.arange(
        0, n_features * n_bins, n_bins, dtype=np.min_scalar_type(n_features * n_bins)
    )
    cells_by_row = np.ascontiguousarray(bins.T) + offsets
    packed_stats = row_stats[0] + 1j * row_stats[1]

    def build_cumulative_histogram(row_indices: np.ndarray) -> np.ndarray:
        sums = np.zeros(n_features * n_bins, complex)
        counts = np.zeros(n_features * n_bins, np.intp)
        chunk_size = _VALUES_PER_COUNT // n_features + 1
        for start in range(0, len(row_indices), chunk_size):
            chunk = row_indices[start : start + chunk_size]
            cells = cells_by_row.take(chunk, axis=0).ravel().astype(np.intp)
            np.add.at(sums, cells, packed_stats.take(chunk).repeat(n_features))
            np.add.at(counts, cells, 1)
        return (
            np.array([sums.real, sums.imag, counts])
            .reshape(3, n_features, n_bins)
            .cumsum(axis=2)
        )

    def split_node(
        node_no: int, row_indices: np.ndarray, left_sums: np.ndarray
    ) -> None:
        is_allowed = (left_sums[2] >= min_rows) & (
            left_sums[2] <= len(row_indices) - min_rows
        )
        if column_share < 1:
            columns = np.random.default_rng((seed % 2**64, node_no)).permutation(
                n_features
            )
            is_allowed[columns[math.ceil(column_share * n_features) :]] = False
        candidates = np.flatnonzero(is_allowed)
        (total, weight), (left_total, left_weight) = left_sums[:2, 0, -1], left_sums[
            :2
        ].reshape(2, -1).take(candidates, axis=1)
        gains = (left_total * weight - total * left_weight) ** 2 / (
            weight * left_weight * (weight - left_weight)
        )
        if not (best_gain := gains.max(initial=0)) > _MIN_GAIN:
            return
        feature, split_bin = splits[node_no] = divmod(
            int(candidates[np.argmax(gains >= best_gain * (1 - _MIN_GAIN))]), n_bins
        )
        child_sums = (
            left_sums[:, feature, split_bin],
            left_sums[:, 0, -1] - left_sums[:, feature, split_bin],
        )
        if (
            node_no.bit_length() < depth
            and max(sums[2] for sums in child_sums) >= 2 * min_rows
        ):
            heapq.heappush(
                frontier,
                (-priority_fn(node_no, *child_sums), node_no, row_indices, left_sums),
            )

    if depth:
        all_indices = np.arange(bins.shape[1])
        split_node(1, all_indices, build_cumulative_histogram(all_indices))
    while frontier and followed > 0:
        _, node_no, row_indices, left_sums = heapq.heappop(frontier)
        feature, split_bin = splits[node_no]
        is_left = bins[feature].take(row_indices) <= split_bin
        children = (2 * node_no, row_indices.compress(is_left)), (
            2 * node_no + 1,
            row_indices.compress(~is_left),
        )
        smaller, larger = sorted(children, key=lambda child: len(child[1]))
        smaller_sums = build_cumulative_histogram(smaller[1])
        split_node(*smaller, smaller_sums)
        split_node(*larger, left_sums - smaller_sums)
        followed -= 1
    return splits, {
        2 * node_no + side for _, node_no, *_ in frontier for side in (0, 1)
    }
