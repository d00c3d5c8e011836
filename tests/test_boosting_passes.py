"""Tests that boosting with packed rows and a pruned split search produces the same trees as an exhaustive search."""

import math
from dataclasses import replace
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldsmith.models import boosting
from foldsmith.models.boosting import fit_boosted_trees
from foldsmith.models.features import Binning, FeatureSpace, assemble_features
from foldsmith.models.residuals import BinnedTree, seeded_hash
from foldsmith.models.tree_search import ROWS_PER_SEARCH_TASK, TreeSettings, search_tree
from foldsmith.models.trees import Node, predict_tree

SETTINGS = TreeSettings(
    num_trees=3, num_leaves=8, row_share=0.8, min_rows_per_leaf=2, search_rows=1_000
)
HOLDOUT_FILTER = "id % 5 = 0"


@pytest.fixture(scope="module")
def rows(spark):
    features = [f"pmod(hash(id, {seed}), 20) AS x{seed}" for seed in range(5)]
    df = spark.range(4_000).selectExpr("id", "string(id % 11) AS city", *features)
    labelled_df = df.withColumn(
        "label", F.expr("int(x0 + x1 + 3 * x2 + 8 * (id % 11 % 2) > 50)")
    ).drop("x2")
    return assemble_features(labelled_df, ["id", "label"], ["city"])


def test_guided_search_builds_same_trees_from_fewer_candidate_splits(rows, monkeypatch):
    def fit_with_search_width(width_per_leaf):
        search_results = []
        monkeypatch.setattr(boosting, "_FOLLOWED_PER_LEAF", width_per_leaf)
        monkeypatch.setattr(
            boosting,
            "search_tree",
            lambda *args: search_results.append(search_tree(*args))
            or search_results[-1],
        )
        return fit_boosted_trees(rows, F.expr(HOLDOUT_FILTER), SETTINGS), list(
            map(len, search_results)
        )

    default_fit, default_sizes = fit_with_search_width(boosting._FOLLOWED_PER_LEAF)
    exhaustive_fit, exhaustive_sizes = fit_with_search_width(math.inf)
    narrow_fit, narrow_sizes = fit_with_search_width(1 / SETTINGS.num_leaves)
    assert default_fit == exhaustive_fit == narrow_fit
    assert max(default_sizes) < max(exhaustive_sizes) and len(narrow_sizes) > len(
        exhaustive_sizes
    )


def test_distributed_search_matches_single_task_search(rows):
    single_task = replace(
        SETTINGS,
        num_trees=1,
        num_leaves=4,
        min_rows_per_leaf=50,
        search_rows=ROWS_PER_SEARCH_TASK,
    )
    distributed = replace(single_task, search_rows=ROWS_PER_SEARCH_TASK + 1)
    assert fit_boosted_trees(
        rows, F.expr(HOLDOUT_FILTER), single_task
    ) == fit_boosted_trees(rows, F.expr(HOLDOUT_FILTER), distributed)


@pytest.mark.parametrize("seed", [0, 2021, -3, 1 << 40])
def test_seeded_hash_matches_spark_xxhash64(spark, seed):
    hashed_df = (
        spark.range(50)
        .select(F.xxhash64("id").alias("draw"))
        .withColumn("hash", F.xxhash64("draw", F.lit(seed)))
    )
    sampling_keys, expected = np.array(hashed_df.collect()).T
    assert seeded_hash(sampling_keys, seed).tolist() == expected.tolist()


def test_large_tree_predictions_match_on_binned_and_raw_values():
    rng = np.random.default_rng(3)
    binning = Binning(
        FeatureSpace(["size", "city"], {"city": 300}), {0: np.arange(31) + 0.5}
    )
    tree = {node_no: Node(leaf_value=rng.normal()) for node_no in range(512, 1024)}
    for node_no in range(1, 512):
        cities = np.flatnonzero(rng.random(300) < 0.5).astype(float).tolist()
        tree[node_no] = (
            Node("city", left_categories=cities)
            if node_no % 3
            else Node("size", node_no % 31 + 0.5)
        )
    values = np.column_stack(
        [rng.integers(0, 32, 2_000), rng.integers(0, 300, 2_000)]
    ).astype(float)
    actual = BinnedTree.of(tree, binning).outputs(
        binning.bins(pa.array(values.tolist()))
    )
    assert (
        actual.tolist()
        == predict_tree(
            tree, dict(zip(binning.space.names, values.T)), len(values)
        ).tolist()
    )


def test_rounds_and_models_share_sampling_pass(rows, monkeypatch):
    passes, original_draw = [], boosting._draw
    monkeypatch.setattr(
        boosting, "_draw", lambda *args: passes.append(args[1]) or original_draw(*args)
    )
    requests = [(F.col("id") % 5 == fold, SETTINGS) for fold in range(2)]
    shared_pass_fits = boosting.fit_multiple_models(rows, requests)
    assert passes == [[0], [1, 2]]
    monkeypatch.setattr(boosting, "_ROUNDS_PER_DRAW", 1)
    assert boosting.fit_multiple_models(rows, requests) == shared_pass_fits


def test_incomplete_search_increases_search_width_in_later_rounds(rows, monkeypatch):
    initial_widths = {}

    def spy_search_tree(sample, settings, seed):
        initial_widths.setdefault(seed, sample.guide.followed)
        return search_tree(sample, settings, seed)

    monkeypatch.setattr(boosting, "_FOLLOWED_PER_LEAF", 1 / SETTINGS.num_leaves)
    monkeypatch.setattr(boosting, "search_tree", spy_search_tree)
    fit_boosted_trees(rows, F.expr(HOLDOUT_FILTER), SETTINGS)
    assert initial_widths[0] == 1 < min(initial_widths[1], initial_widths[2])


def test_search_retry_does_not_block_other_models(rows, monkeypatch):
    def estimate_depth(state):
        """Underestimate the depth once per model, each in a different round."""
        return 1 if len(state.progress.trees) == state.number + 1 else SETTINGS.reach

    requests = [(F.col("id") % 5 == fold, SETTINGS) for fold in range(2)]
    expected = boosting.fit_multiple_models(rows, requests)
    passes = []
    original_leaf_sums = boosting._leaf_sums
    monkeypatch.setattr(boosting, "_FOLLOWED_PER_LEAF", math.inf)
    monkeypatch.setattr(boosting._FitState, "likely_depth", property(estimate_depth))
    monkeypatch.setattr(
        boosting,
        "_leaf_sums",
        lambda *args: passes.append(len(args[1])) or original_leaf_sums(*args),
    )
    assert boosting.fit_multiple_models(rows, requests) == expected
    assert passes == [2, 2, 2, 2]


def test_next_sample_is_prefetched_during_tree_search(rows, monkeypatch):
    sampling_started = {seed: Event() for seed in range(SETTINGS.num_trees)}
    original_draw = boosting._draw

    def search_after_prefetch(residuals, settings, seed):
        assert seed != 1 or sampling_started[2].wait(30)
        return search_tree(residuals, settings, seed)

    monkeypatch.setattr(boosting, "_ROUNDS_PER_DRAW", 1)
    monkeypatch.setattr(
        boosting,
        "_draw",
        lambda *args: sampling_started[args[1][0]].set() or original_draw(*args),
    )
    monkeypatch.setattr(boosting, "search_tree", search_after_prefetch)
    assert (
        len(fit_boosted_trees(rows, F.expr(HOLDOUT_FILTER), SETTINGS).held_out_curve)
        == SETTINGS.num_trees
    )


def test_fit_on_feature_subset_matches_fit_on_projected_table(spark):
    features = [f"pmod(hash(id, {seed}), 20) AS x{seed}" for seed in range(3)]
    df = spark.range(2_000).selectExpr("id", "string(id % 11) AS city", *features)
    df = df.withColumn("label", F.expr("int(x0 + x1 + x2 + 15 * (id % 11 % 2) > 35)"))
    request = (F.expr(HOLDOUT_FILTER), replace(SETTINGS, column_share=0.6))
    feature_subsets = [["x2", "x0", "city"], ["x1", "x0"]]
    fits = boosting.fit_multiple_models(
        assemble_features(df, ["id", "label"], ["city"]),
        [request] * 2,
        inputs=feature_subsets,
    )
    for fit, feature_cols in zip(fits, feature_subsets):
        assert fit == fit_boosted_trees(
            assemble_features(
                df.select("id", "label", *feature_cols),
                ["id", "label"],
                feature_cols[2:],
            ),
            *request,
        )
