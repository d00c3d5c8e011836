"""Tests for metrics and threshold searches against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from foldsmith.models.stopping import best_step, remaining_patience
from foldsmith.operators import metrics
from tests.support import best_threshold, f1, pairwise_auc

SCORES_SCHEMA = "label int, score double"


@pytest.fixture(scope="module")
def sample():
    """Generate many small groups with scores in multiples of 0.1, so they fall on or next to the thresholds."""
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 1_200)
    scores = (rng.integers(-40, 40, 1_200) + 10 * labels) * 0.1
    return pd.DataFrame(
        {"group": np.arange(1_200) % 60, "label": labels, "score": scores}
    )


def test_auc_gives_ties_half_weight(spark, sample, either_size):
    actual = dict(metrics.roc_auc(spark.createDataFrame(sample), ["group"]).collect())
    assert actual == pytest.approx(
        {
            key: pairwise_auc(group.label, group.score)
            for key, group in sample.groupby("group")
        }
    )


@pytest.mark.parametrize("rows", [[(0, 0.1), (1, 0.1)], [(1, 0.1), (1, 0.2)], []])
def test_correlation_is_null_for_constant_or_empty_columns(spark, rows):
    assert tuple(
        metrics.label_correlation(spark.createDataFrame(rows, SCORES_SCHEMA)).first()
    ) == (len(rows), None, None)


@pytest.mark.parametrize(
    ("curve", "best", "to_go"),
    [
        ([], 0, 3),
        ([1, 2], 1, 2),
        ([1, 2, 2], 1, 1),
        ([1, 2, 2, 0, 9], 1, 0),
        ([1, 0, 2], 2, 2),
        ([None] * 3, 0, 0),
    ],
)
def test_early_stopping_with_patience_of_two(curve, best, to_go):
    assert (best_step(curve, 2), remaining_patience(curve, 2)) == (best, to_go)
