"""Tests that task code shared across jobs is pickled once, while its arguments are pickled per job."""

import gc
from functools import partial

import numpy as np

from foldsmith.models import task_code
from foldsmith.models.residuals import seeded_hash


def test_jobs_reuse_pickled_code_with_different_arguments(spark):
    values = np.arange(5)
    task_code._cached_dumps.cache_clear()
    for seed in range(3):
        serialized_fn = task_code.preserialize(partial(seeded_hash, seed=seed))
        (actual,) = (
            spark.sparkContext.parallelize([values], 1).map(serialized_fn).collect()
        )
        assert actual.tolist() == seeded_hash(values, seed).tolist()
    assert task_code._cached_dumps.cache_info().misses == 1


def test_worker_excludes_library_objects_from_garbage_collection(spark):
    get_tracked_objects = task_code.preserialize(gc.get_objects)
    counts = (
        spark.sparkContext.parallelize(range(4), 4)
        .map(lambda _: len(get_tracked_objects()))
        .collect()
    )
    assert max(counts) < 21_000
