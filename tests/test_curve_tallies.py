"""Tests for the data shuffled when computing exact per-stage AUC."""

import numpy as np

from foldsmith.models import curves


def test_partial_label_counts_have_distinct_scores_and_int32_counts(spark):
    df = spark.range(0, 12, numPartitions=1).selectExpr(
        "int(id < 4) AS label", "double(2 - id % 3) AS score"
    )
    counts_df = curves._partial_label_counts(
        df, lambda batch: [(batch[0].to_numpy(), batch[1].to_numpy())], [np.empty(0)]
    )
    assert [tuple(row) for row in counts_df.collect()] == [
        (0, 0, [0, 1, 2], [1, 1, 2], [3, 3, 2])
    ]
    assert [dtype for _, dtype in counts_df.dtypes[-2:]] == ["array<int>"] * 2


def test_single_range_stages_use_one_shuffle(spark):
    df = spark.range(0, 12, numPartitions=2).selectExpr(
        "int(id < 4) AS label", "double(2 - id % 3) AS score"
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "one range")
    try:
        stage_aucs = curves.evaluate_stages(
            df, lambda batch: [(batch[0].to_numpy(), batch[1].to_numpy())], 1, "auc"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert stage_aucs == [20 / 32]
    assert len(sc.statusTracker().getJobIdsForGroup("one range")) == 2
