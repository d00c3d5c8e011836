"""Tests for sequential pattern mining against brute force, and for a classifier whose only signal is tag order."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.operators import patterns
from foldsmith.operators.patterns import Patterns
from foldsmith.plans.users.patterns import (
    propensity_from_tag_patterns,
    tag_order_patterns,
)
from foldsmith.sources.tables import create_small_table
from tests.support import (
    assert_balanced_folds,
    assert_csv_rows,
    f1,
    pairwise_auc,
    collect_sorted_rows,
    write_tables,
)


def users(labelled_sequences):
    return [
        (pid, label, None, None, str(tags), *[None] * 5)
        for pid, (label, tags) in enumerate(labelled_sequences)
    ]


def subsequences(items, max_length=3):
    return {
        pattern
        for length in range(1, max_length + 1)
        for pattern in combinations(items, length)
    }


def brute_force_frequent_patterns(sequences, min_holders, max_length=3):
    support_counts = Counter(
        pattern for items in sequences for pattern in subsequences(items, max_length)
    )
    return {
        pattern: count
        for pattern, count in support_counts.items()
        if count >= min_holders
    }


def test_tag_order_patterns_match_hand_computed_example(spark, tmp_path):
    labelled_sequences = [
        *[(1, [7, 9, 8])] * 3,
        *[(0, [7, 7, 8, 8])] * 2,
        (0, [8, 7]),
        (0, "[7"),
        *[(None, [9, 9])] * 5,
    ]
    patterns_df = tag_order_patterns(
        spark, write_tables(tmp_path, user_profiles=users(labelled_sequences))
    )
    assert collect_sorted_rows(patterns_df) == [
        ("7", 1, 6, 3, 0.5),
        ("7 8", 2, 5, 3, 0.6),
        ("8", 1, 6, 3, 0.5),
    ]


def test_mining_and_matching_agree_with_brute_force(spark, monkeypatch):
    monkeypatch.setattr(patterns, "_CELLS_PER_STEP", 2_000)
    rng = random.Random(1)
    sequences = [
        rng.choices([-1, 0, 1, 2, 3, 1 << 62, 100 + key], k=rng.randint(0, 9))
        for key in range(70)
    ]
    df = create_small_table(spark, enumerate(sequences), "key int, items array<bigint>")
    mined = Patterns.mine(df, 7, max_length=4)
    expected = brute_force_frequent_patterns(sequences, 7, max_length=4)
    support_df = mined.count_holders(df, {"holders": F.count("*")})
    assert {
        tuple(items): support for items, support in support_df.collect()
    } == expected
    for key, pattern_ids in df.select(
        "key", mined.held(spark, F.col("items"))
    ).collect():
        assert {
            mined.sequences[pattern_id] for pattern_id in pattern_ids
        } == subsequences(sequences[key], 4) & expected.keys()


@pytest.mark.slow
def test_classifier_learns_tag_order_at_any_position_and_distance(spark, tmp_path):
    rng = random.Random(2)
    sequences = [
        rng.sample(tags, len(tags))
        for tags in ([1, 2, *rng.sample(range(10, 90), 9)] for _ in range(800))
    ]
    labels = np.array([tags.index(1) < tags.index(2) for tags in sequences])
    labelled_sequences = [
        (int(label) if pid < 700 else None, tags)
        for pid, (label, tags) in enumerate(zip(labels, sequences))
    ]
    data_dir = write_tables(tmp_path, user_profiles=users(labelled_sequences))
    predictions = (
        propensity_from_tag_patterns(spark, data_dir, str(tmp_path / "out"))
        .toArrow()
        .sort_by("pid")
        .to_pandas()
    )
    assert ((predictions.score > 0.5) == labels).mean() > 0.99

    match_counts = []
    for fold in range(5):
        saved_patterns = pd.read_parquet(
            tmp_path / "out" / "model" / f"fold_{fold}" / "patterns"
        )
        expected = brute_force_frequent_patterns(
            [sequences[pid] for pid in predictions.dropna().query("fold != @fold").pid],
            min_holders=6,
        )
        assert (
            dict(zip(saved_patterns["items"].map(tuple), saved_patterns.n_users))
            == expected
        )
        match_counts.append(
            [len(subsequences(tags) & expected.keys()) for tags in sequences]
        )
    expected_counts = [
        counts.mean() if pd.isna(fold) else counts[int(fold)]
        for counts, fold in zip(np.array(match_counts).T, predictions.fold)
    ]
    np.testing.assert_allclose(predictions.n_patterns, expected_counts)


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "unlabelled_dir"])
def test_job_writes_predictions_thresholded_at_median(request, spark, folder, tmp_path):
    predictions_df = propensity_from_tag_patterns(
        spark, request.getfixturevalue(folder), str(tmp_path)
    )
    predictions = predictions_df.toArrow().sort_by("pid").to_pandas()
    assert_balanced_folds(predictions)
    assert predictions.score.between(0, 1).all() and (
        folder != "small_dir"
        or pairwise_auc(predictions.label, predictions.score) > 0.62
    )
    assert (
        predictions[predictions.n_patterns == 0]
        .groupby("fold", dropna=False)
        .score.nunique()
        .eq(1)
        .all()
    )
    unlabelled = predictions[predictions.label.isna()]
    assert (
        unlabelled.category_id == (unlabelled.score.rank() > len(unlabelled) // 2)
    ).all()
    output_name = f"predictions_{str(f1(predictions.label, predictions.category_id)).partition('.')[2]}"
    assert_csv_rows(
        tmp_path / output_name,
        ["user_id", "category_id"],
        unlabelled[["pid", "category_id"]],
    )
