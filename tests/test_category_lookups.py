"""Tests that multiple categorical splits in a tree share a single lookup per row."""

import numpy as np

from foldsmith.models.features import Binning, FeatureSpace
from foldsmith.models.residuals import BinnedTree
from foldsmith.models.trees import Node, predict_tree


def test_eight_categorical_splits_share_one_lookup():
    rng = np.random.default_rng(0)
    codes = np.arange(500, dtype=np.uint16)
    tree = {node_no: Node(leaf_value=node_no) for node_no in range(16, 32)}
    for node_no in range(1, 16):
        tree[node_no] = Node(
            "city",
            left_categories=np.flatnonzero(rng.random(400) < 0.5)
            .astype(float)
            .tolist(),
        )
    binned_tree = BinnedTree.of(
        tree, Binning(FeatureSpace(["city"], {"city": 500}), {})
    )
    assert len(binned_tree.lookups) == 2
    assert (
        binned_tree.outputs(codes[None]).tolist()
        == predict_tree(tree, {"city": codes}, 500).tolist()
    )
