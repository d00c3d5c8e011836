"""Tests that split finding on histograms accumulated in batches matches an exhaustive search."""

import math

import numpy as np
import pytest

from foldsmith.models import histograms


@pytest.mark.parametrize("values_per_count", [100, 1 << 15])
@pytest.mark.parametrize("width", [1, 8, 20])
def test_find_best_splits_matches_exhaustive_search(
    monkeypatch, width, values_per_count
):
    monkeypatch.setattr(histograms, "_VALUES_PER_COUNT", values_per_count)
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 32, (width, 400), np.uint8)
    weights = rng.uniform(0.1, 1, 400)
    row_stats = np.array([rng.normal(size=400) * weights, weights])
    splits, _ = histograms.find_best_splits(
        bins, row_stats, 2, 30, 1.0, 0, lambda *_: 0.0, math.inf
    )

    def score_split(node_mask, feature, threshold):
        children = [
            row_stats[:, node_mask & mask]
            for mask in (bins[feature] <= threshold, bins[feature] > threshold)
        ]
        return sum(
            child[0].sum() ** 2 / child[1].sum() if child.shape[1] >= 30 else -math.inf
            for child in children
        )

    node_masks = {1: np.ones(400, bool)}
    assert len(splits) > 1
    for node_id, (feature, threshold) in sorted(splits.items()):
        node_mask, is_left = node_masks[node_id], bins[feature] <= threshold
        assert (feature, threshold) == max(
            np.ndindex(width, 32), key=lambda split: score_split(node_mask, *split)
        )
        node_masks |= {
            2 * node_id: node_mask & is_left,
            2 * node_id + 1: node_mask & ~is_left,
        }
