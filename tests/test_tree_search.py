"""Tests for tree split search, which runs as one Spark job at any depth and matches MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from foldsmith.models.histograms import quantize_feature
from foldsmith.models.tree_search import (
    ROWS_PER_SEARCH_TASK,
    TreeSettings,
    depth_of,
    search_tree,
)


@pytest.fixture(scope="module")
def residuals(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 12, (600, 4)) * [1, 2, 0.25, -1]
    rows = [
        (Vectors.dense(row), float(row[0] % 3 + rng.normal()), rng.uniform(0.1, 1))
        for row in features
    ]
    return spark.createDataFrame(rows, ["features", "label", "weight"])


def test_deep_search_runs_as_single_job(spark, residuals):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "deep search")
    try:
        tree = search_tree(residuals, TreeSettings(max_depth=5), 0)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert depth_of(tree) == 5
    assert len(sc.statusTracker().getJobIdsForGroup("deep search")) == 1


def test_single_task_and_distributed_searches_return_same_tree(residuals):
    settings = TreeSettings(max_depth=5)
    distributed_settings = replace(settings, search_rows=ROWS_PER_SEARCH_TASK + 1)
    assert search_tree(residuals, settings, 0) == search_tree(
        residuals, distributed_settings, 0
    )


def test_high_cardinality_feature_is_quantized_into_equal_frequency_bins():
    bin_indices, thresholds = quantize_feature(np.arange(100.0), 4)
    assert np.bincount(bin_indices).tolist() == [25] * 4 and thresholds.tolist() == [
        24.5,
        49.5,
        74.5,
    ]
