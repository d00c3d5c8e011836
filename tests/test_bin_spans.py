"""Tests that bins use exact counts, shuffled as a few arrays, and are independent of range partitioning."""

import math
from collections import Counter

import numpy as np
import pytest

from foldsmith.models import bin_spans

ROWS, BINS = 600, 8
FEATURES = [
    "hash(id) / 7",
    "IF(id % 3 = 0, id, 300)",
    "IF(id = 77, 9, id % 4)",
    "double(array('NaN', 'Inf', '-Inf', NULL, '-0.0', '0.0', '1')[id % 7])",
    "double('NaN')",
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, ROWS, numPartitions=2).selectExpr(
        f"array({', '.join(FEATURES)}) AS features"
    )


def reference_bin_spans(column):
    counts = Counter(
        value for value in column if value is not None and math.isfinite(value)
    )
    weights = {value: min(counts[value] * BINS, ROWS) for value in sorted(counts)}
    values_by_bin = {}
    cumulative_weight = 0
    total_weight = sum(weights.values())
    for rank, (value, weight) in enumerate(weights.items()):
        cumulative_weight += weight
        bin_index = (
            math.floor((cumulative_weight - weight / 2) * BINS / total_weight)
            if len(weights) > BINS
            else rank
        )
        values_by_bin.setdefault(bin_index, []).append(value)
    return [
        (bin_index, (values[0], values[-1]))
        for bin_index, values in values_by_bin.items()
    ]


@pytest.mark.parametrize("rows_per_range", [ROWS, 50])
def test_bin_spans_are_independent_of_range_partitioning(
    rows, monkeypatch, rows_per_range
):
    monkeypatch.setattr(bin_spans, "_ROWS_PER_RANGE", rows_per_range)
    columns = enumerate(zip(*[row.features for row in rows.collect()]))
    expected = {
        (feature_index, bin_index): span
        for feature_index, values in columns
        for bin_index, span in reference_bin_spans(values)
    }
    assert (
        bin_spans.compute_bin_spans(
            rows, len(FEATURES), range(len(FEATURES)), ROWS, BINS
        )
        == expected
    )


def test_task_shuffles_one_row_per_feature_and_nonempty_range(rows):
    assert (
        bin_spans._partial_value_counts(
            rows, len(FEATURES), dict.fromkeys(range(len(FEATURES)), np.empty(0))
        ).count()
        == 2 * 4
    )
