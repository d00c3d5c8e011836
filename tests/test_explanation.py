"""Tests for feature contributions, gain and cover on a hand-computed tree and on the saved models."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from foldsmith.models.explanation import Explanation
from foldsmith.models.trees import Node, TreeModels
from foldsmith.plans.reports.saved_trees import explain_report_scores
from tests.support import read_report, collect_sorted_rows, write_tables


def test_explains_tree_with_categorical_missing_and_unreachable_nodes(spark):
    splits = {1: Node("x", 0.5), 3: Node("kind", left_categories=[7.0])}
    leaves = {
        2: Node(leaf_value=-2.0),
        6: Node(leaf_value=8.0),
        9: Node(leaf_value=5.0),
    }
    models = TreeModels(
        ["idle", "kind", "x"],
        {0: {0: splits | leaves}, 1: {0: {1: Node(leaf_value=3.0)}}},
    )
    df = spark.createDataFrame(
        [([0, 7, 0],), ([1, 3, 0],), ([2, 7, 1],), ([3, 3, 1],)], "values array<int>"
    )
    explanation = Explanation.fit(models, df, F.col("values"))
    # The first tree predicts -2, -2, 8 and 0, so the mean is 1 at the root and 4 at node 3. The two models are averaged.
    assert explanation.base == (1 + 3) / 2
    assert [
        row[1]
        for row in collect_sorted_rows(
            df.select("values", explanation.contributions(F.col("values")))
        )
    ] == [[0, 0, -1.5], [0, 0, -1.5], [0, 2, 1.5], [0, -2, 1.5]]
    assert [
        row[2:]
        for row in collect_sorted_rows(explanation.node_table(spark).where("fold = 0"))
    ] == [
        (1, "x", 4, 1, 36),
        (2, None, 2, -2, 0),
        (3, "kind", 2, 4, 32),
        (6, None, 1, 8, 0),
        (7, None, 1, 0, 0),
        (9, None, 0, None, 0),
    ]
    assert [tuple(row.values()) for row in explanation.importance()] == [
        ("x", 1, 36, 4),
        ("kind", 1, 32, 2),
        ("idle", 0, 0, 0),
    ]


def test_contributions_sum_to_margin_and_have_zero_mean(spark, small_dir, tmp_path):
    pdf = explain_report_scores(spark, small_dir, str(tmp_path)).toPandas()
    contributions = np.stack(pdf.contributions)
    np.testing.assert_allclose(
        pdf.base + contributions.sum(axis=1), pdf.margin, atol=1e-12
    )
    np.testing.assert_allclose(contributions.mean(axis=0), 0, atol=1e-12)

    nodes = pd.read_parquet(tmp_path / "nodes")
    importance = pd.DataFrame(read_report(tmp_path, "importance")["features"])
    assert (
        nodes.cover[nodes.node_no == 1] == len(pdf)
    ).all() and importance.gain.is_monotonic_decreasing
    totals = (
        nodes.groupby("feature")[["gain", "cover"]]
        .sum()
        .reindex(importance.feature, fill_value=0)
    )
    np.testing.assert_allclose(importance[["gain", "cover"]], totals)


def test_explanation_is_zero_without_models(spark, tmp_path):
    data_dir = write_tables(tmp_path, hazard_reports=[(1, *[None] * 6)])
    assert collect_sorted_rows(explain_report_scores(spark, data_dir)) == [
        (1, 0, [0] * 12, 0)
    ]
