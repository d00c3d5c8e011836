"""Compute bin boundaries from each feature's exact value counts over the full dataset.

Counts are shuffled as sorted arrays, one per feature and value range, rather than as one row per value.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from foldsmith.operators.batches import arrow_to_matrix

# Approximate number of rows in each value range of a feature.
_ROWS_PER_RANGE = 1_000_000
_SAMPLE_PER_RANGE, _LARGEST_SAMPLE = 100, 20_000
# Approximate number of values per partial count and per merge task. A task merges one range at a time.
_VALUES_PER_TALLY = 4_000_000
_VALUES_PER_TASK = 8_000_000

# (feature index, range or bin index)
BinKey = tuple[int, int]


def compute_bin_spans(
    rows: DataFrame,
    width: int,
    feature_indices: Sequence[int],
    num_rows: int,
    max_bins: int,
) -> dict[BinKey, tuple[float, float]]:
    """Return each bin's minimum and maximum finite value, for `feature_indices` into `features` of length `width`.

    The first pass over the shuffled counts totals each range. The second assigns bins using the cumulative totals.
    """

    def merge_counts(
        partial_counts: Iterable[Row],
    ) -> Iterator[tuple[BinKey, tuple[np.ndarray, np.ndarray]]]:
        for key, group in groupby(partial_counts, lambda row: row[:2]):
            values, counts = map(b"".join, zip(*(row[2:] for row in group)))
            distinct, inverse = np.unique(np.frombuffer(values), return_inverse=True)
            counts = np.bincount(inverse, np.frombuffer(counts, np.int32)).astype(
                np.int64
            )
            # Cap a very frequent value's weight at one bin, leaving the remaining bins for other values.
            yield key, (distinct, np.minimum(counts * max_bins, num_rows))

    def assign_bins(
        merged: tuple[BinKey, tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[tuple[BinKey, tuple[float, float]]]:
        key, (values, weights) = merged
        (rank_offset, weight_offset), feature_index = offsets[key], key[0]
        if cardinalities[feature_index] > max_bins:
            bin_ids = (
                (weight_offset + np.cumsum(weights) - weights / 2)
                * max_bins
                / total_weights[feature_index]
            )
        else:
            bin_ids = rank_offset + np.arange(len(values))
        bin_ids, starts = np.unique(bin_ids.astype(np.int64), return_index=True)
        for bin_id, bin_values in zip(bin_ids.tolist(), np.split(values, starts[1:])):
            yield (feature_index, bin_id), (float(bin_values[0]), float(bin_values[-1]))

    num_partitions = max(
        math.ceil(num_rows * width / _VALUES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    partial_counts = _partial_value_counts(
        rows, width, _range_bounds(rows, width, feature_indices, num_rows)
    )
    partitioned = partial_counts.repartition(
        num_partitions, "position", "range"
    ).sortWithinPartitions("position", "range")
    ranges = partitioned.rdd.mapPartitions(merge_counts)
    offsets = {}
    cardinalities = Counter()
    total_weights = Counter()
    for key, (num_distinct, weight) in sorted(
        ranges.mapValues(lambda hist: (len(hist[0]), int(hist[1].sum()))).collect()
    ):
        offsets[key] = cardinalities[key[0]], total_weights[key[0]]
        cardinalities[key[0]] += num_distinct
        total_weights[key[0]] += weight
    spans = ranges.flatMap(assign_bins).reduceByKeyLocally(
        lambda a, b: (min(a + b), max(a + b))
    )
    ranges.cleanShuffleDependencies()
    return spans


def _range_bounds(
    rows: DataFrame, width: int, feature_indices: Sequence[int], num_rows: int
) -> dict[int, np.ndarray]:
    """Estimate each feature's range boundaries from a sample. They balance the load and do not affect the result."""
    num_ranges = math.ceil(num_rows / _ROWS_PER_RANGE)
    if num_ranges <= 1:
        return dict.fromkeys(feature_indices, np.empty(0))
    fraction = min(_SAMPLE_PER_RANGE * num_ranges, _LARGEST_SAMPLE, num_rows) / num_rows
    sample = (
        rows.select("features")
        .sample(fraction, seed=0)
        .toArrow()["features"]
        .combine_chunks()
    )
    quantiles = np.sort(arrow_to_matrix(sample, width), axis=0)[
        :: len(sample) // num_ranges + 1
    ][1:]
    return {
        feature_index: np.unique(quantiles[:, feature_index])
        for feature_index in feature_indices
    }


def _partial_value_counts(
    rows: DataFrame, width: int, bounds: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return the distinct finite values and their counts per batch of rows, packed by feature and non-empty range."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrices in _batch_matrices(
            arrow_to_matrix(batch["features"], width).T for batch in batches
        ):
            for feature_index, feature_bounds in bounds.items():
                feature_values = np.concatenate(
                    [matrix[feature_index] for matrix in matrices]
                )
                # Adding zero normalizes -0.0 to 0.0.
                values, counts = np.unique(
                    feature_values[np.isfinite(feature_values)] + 0.0,
                    return_counts=True,
                )
                range_ids, starts = np.unique(
                    np.searchsorted(feature_bounds, values), return_index=True
                )
                if len(range_ids):
                    arrays = values, counts.astype(np.int32)
                    packed = [
                        [part.tobytes() for part in np.split(array, starts[1:])]
                        for array in arrays
                    ]
                    names = ["position", "range", "values", "counts"]
                    yield pa.record_batch(
                        [np.full(len(range_ids), feature_index), range_ids, *packed],
                        names,
                    )

    return rows.select("features").mapInArrow(
        count_values, "position bigint, range bigint, values binary, counts binary"
    )


def _batch_matrices(matrices: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Group the matrices into batches of about `_VALUES_PER_TALLY` values."""
    buffer = []
    for matrix in matrices:
        buffer.append(matrix)
        if sum(buffered.size for buffered in buffer) >= _VALUES_PER_TALLY:
            yield buffer
            buffer = []
    if buffer:
        yield buffer
