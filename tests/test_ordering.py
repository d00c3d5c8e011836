"""Tests for row numbering, ranking, folds and holdout splits, against pandas and under different partitionings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.operators import folds, ordering
from foldsmith.plans.reports.splits import holdout_split, stratified_folds
from foldsmith.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_balanced_folds,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "id": np.arange(3_001),
            "group": rng.choice(["hot", "hot", "hot", "warm", None], 3_001),
            "score": np.where(
                rng.random(3_001) < 0.4, 0.5, rng.integers(0, 500, 3_001) / 500
            ),
            "label": pd.array(rng.choice([0, 0, 0, 1, None], 3_001), "Int32"),
        }
    )


@pytest.fixture(scope="module")
def table(spark, sample):
    return spark.createDataFrame(
        sample.astype(object).where(sample.notna(), None).values.tolist(), list(sample)
    )


def to_pandas_by_id(df):
    return df.toPandas().sort_values("id", ignore_index=True)


def test_running_totals_match_cumulative_sums(table, sample, either_size):
    actual = to_pandas_by_id(
        ordering.with_running_totals(table, ["group"], [F.desc("score"), "id"], ["id"])
    )
    groups = (
        sample.sort_values(["score", "id"], ascending=[False, True])
        .groupby("group", dropna=False)
        .id
    )
    assert actual.running_id.tolist() == groups.cumsum().sort_index().tolist()
    assert actual.total_id.tolist() == groups.transform("sum").sort_index().tolist()


def test_row_numbering_distributes_single_group_across_partitions(table, as_if_large):
    numbered_df = ordering.with_row_number(table, [], ["id"], "number").withColumn(
        "task", F.spark_partition_id()
    )
    actual = to_pandas_by_id(numbered_df)
    assert actual.number.equals(actual.id)
    assert actual.task.nunique() > 3


def test_input_with_small_size_estimate_is_not_broadcast(spark):
    assert "Broadcast" not in get_physical_plan(
        folds.with_folds(spark.range(9).withColumn("label", F.col("id") % 2), "id", 1)
    )


def test_top_k_breaks_ties_and_limits_before_shuffle(table, sample):
    global_top_df = ordering.top_k_per_group(table, 20, F.col("score"), "id", "rank")
    expected = sample.sort_values(["score", "id"], ascending=[False, True]).id[:20]
    assert collect_sorted_rows(global_top_df.select("rank", "id")) == list(
        enumerate(expected, start=1)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(global_top_df)
    assert "1000, Partial" in get_physical_plan(
        ordering.top_k_per_group(
            table, 1_000, F.col("score"), "id", "rank", by=["group"]
        )
    )


@pytest.mark.parametrize("deal", [folds.with_folds, folds.with_roles])
def test_splits_depend_only_on_keys_labels_and_seed(spark, table, deal):
    baseline = collect_sorted_rows(deal(table, "id", 1))
    with session_settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert (
            collect_sorted_rows(
                deal(table.orderBy(F.desc("id")).repartition(5), "id", 1)
            )
            == baseline
        )
    assert collect_sorted_rows(deal(table, "id", 2)) != baseline


def test_folds_are_balanced_and_randomized(table):
    assignments = to_pandas_by_id(folds.with_folds(table, "id", 2021))
    assert_balanced_folds(assignments)
    fold_deltas = assignments[assignments.label == 0].fold.diff().dropna() % 5
    assert fold_deltas.value_counts(normalize=True).between(0.15, 0.25).all()


def test_holdout_is_20_percent_rounded_up_and_unbiased_by_id(table, sample):
    roles = to_pandas_by_id(folds.with_roles(table, "id", 1))
    assert (roles.role == "unlabelled").equals(roles.label.isna())
    assert (roles.role == "holdout").sum() == -(-sample.label.count() // 5)
    assert roles[roles.role == "holdout"].id.mean() == pytest.approx(1_500, abs=150)


def test_report_splits_cover_labelled_edge_case_rows(spark, odd_dir):
    assignments = to_pandas_by_id(stratified_folds(spark, odd_dir))
    roles = to_pandas_by_id(holdout_split(spark, odd_dir))
    assert (
        assignments.id.tolist()
        == roles.id.tolist()
        == [1, 2, 3, 5, 13, 21, 34, 89, 144, 233]
    )
    assert_balanced_folds(assignments)
    assert roles.role.value_counts().to_dict() == {"fit": 8, "holdout": 2}
